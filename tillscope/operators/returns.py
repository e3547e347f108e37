"""Analyses that relate cancellations, which cleaning removes, to the remaining purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tillscope.functions import rules
from tillscope.functions.dates import elapsed_days, moment_literal
from tillscope.functions.money import line_revenue
from tillscope.functions.scores import segment_from_scores
from tillscope.operators.cleaning import deduplicate_lines
from tillscope.operators.joins import lookup_join, prefilter_by_keys
from tillscope.operators.scoring import score_customers
from tillscope.operators.stacking import union_all
from tillscope.schema import TRANSACTION_COLUMNS
from tillscope.sources.scratch import materialize

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "stock_code"]


def segment_net_of_returns(
    raw_lines_df: DataFrame, segmented_df: DataFrame
) -> DataFrame:
    """Recompute each customer's spend, monetary score and segment net of returns."""
    returns_df = (
        deduplicate_lines(raw_lines_df.filter(rules.is_return()))
        .groupBy("customer_id")
        .agg(F.sum(-line_revenue()).alias("returned_value"))
    )
    net_df = materialize(
        segmented_df.join(returns_df, "customer_id", "left")
        .withColumn("returned_value", coalesce("returned_value", lit(0)))
        .withColumn("net_monetary", col("monetary") - col("returned_value"))
    )
    return score_customers(net_df, ["net_monetary"]).select(
        "customer_id",
        "monetary",
        "returned_value",
        "net_monetary",
        "net_monetary_score",
        "segment",
        segment_from_scores(
            "recency_score", "frequency_score", "net_monetary_score"
        ).alias("net_segment"),
    )


def _join_purchases_as_of(
    cancellations_df: DataFrame, purchases_df: DataFrame
) -> DataFrame:
    """As-of join each cancellation to the latest purchase at or before it, by customer and product.

    Both inputs are unioned into a timeline with one row per key and timestamp. The latest purchase
    is forward-filled within each minute, then across minutes using one row per minute. Window sizes
    are therefore bounded by the time range even for hot keys, and no many-to-many join is needed.
    """
    event_time = col("invoice_date")
    events_df = union_all(
        purchases_df.select(
            *_CUSTOMER_PRODUCT_KEYS,
            event_time,
            struct(event_time, "invoice_no").alias("purchase"),
        ),
        cancellations_df.select(
            *_CUSTOMER_PRODUCT_KEYS, event_time, lit(True).alias("asked")
        ),
    )
    minute = (
        (event_time - moment_literal("1970-01-01"))
        .cast("interval minute")
        .alias("minute")
    )
    aggregates = [F.max("purchase").alias("purchase"), F.max("asked").alias("asked")]
    timeline_df = materialize(
        events_df.groupBy(*_CUSTOMER_PRODUCT_KEYS, minute, event_time).agg(*aggregates)
    )

    prior_minutes_window = (
        Window.partitionBy(*_CUSTOMER_PRODUCT_KEYS)
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_purchases_df = (
        timeline_df.groupBy(*_CUSTOMER_PRODUCT_KEYS, "minute")
        .agg(*aggregates)
        .withColumn("earlier", F.max("purchase").over(prior_minutes_window))
        .filter("asked")
        .select(*_CUSTOMER_PRODUCT_KEYS, "minute", "earlier")
    )
    same_minute_window = Window.partitionBy(*_CUSTOMER_PRODUCT_KEYS, "minute").orderBy(
        event_time
    )
    return (
        timeline_df.join(prior_purchases_df, [*_CUSTOMER_PRODUCT_KEYS, "minute"])
        .withColumn(
            "purchase", coalesce(F.max("purchase").over(same_minute_window), "earlier")
        )
        .filter("asked")
        .select(
            *_CUSTOMER_PRODUCT_KEYS,
            "invoice_date",
            col("purchase.invoice_no").alias("matched_invoice_no"),
            col("purchase.invoice_date").alias("matched_date"),
        )
    )


def match_cancellations(raw_lines_df: DataFrame) -> DataFrame:
    """Match each distinct cancellation to the customer's latest prior purchase of the same product.

    Purchases do not need deduplicating here. Nearly all purchases with no cancellation for the same
    customer and product are filtered out during the scan.
    """
    cancellations_df = materialize(
        deduplicate_lines(raw_lines_df.filter(rules.is_cancellation()))
    )
    matchable_df = cancellations_df.dropna(
        subset=[*_CUSTOMER_PRODUCT_KEYS, "invoice_date"]
    )
    purchases_df = prefilter_by_keys(
        raw_lines_df.filter(rules.is_purchase()).select(
            *_CUSTOMER_PRODUCT_KEYS, "invoice_date", "invoice_no"
        ),
        matchable_df.select(*_CUSTOMER_PRODUCT_KEYS),
    )
    matches_df = materialize(_join_purchases_as_of(matchable_df, purchases_df))
    return lookup_join(
        cancellations_df, matches_df, [*_CUSTOMER_PRODUCT_KEYS, "invoice_date"], "left"
    ).select(
        *TRANSACTION_COLUMNS,
        "matched_invoice_no",
        "matched_date",
        elapsed_days(col("matched_date"), col("invoice_date")).alias(
            "days_since_purchase"
        ),
    )
