"""Recency, frequency and monetary value: one row per customer, from transaction lines."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from tillscope.errors import require_numeric, require_rows
from tillscope.functions.dates import TimestampLike, elapsed_days, moment_literal
from tillscope.operators.joins import lookup_join
from tillscope.operators.ranking import cumulative_counts, quantile
from tillscope.operators.sales import with_line_revenue
from tillscope.schema import METRICS
from tillscope.sources.scratch import materialize


def customer_totals(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each customer's `last_purchase`, distinct invoice count (`frequency`) and exact spend.

    Spark first shuffles by customer and invoice, then partially aggregates before shuffling by
    customer, so a customer with a large share of the lines is distributed across all tasks.
    """
    return sales.groupBy(*by, "customer_id").agg(
        F.max("invoice_date").cast("timestamp_ntz").alias("last_purchase"),
        count_distinct("invoice_no").alias("frequency"),
        coalesce(F.sum("revenue"), lit(0)).alias("monetary"),
    )


def get_latest_purchase_time(totals_df: DataFrame) -> datetime | None:
    """Return the latest `last_purchase` in a stored or materialised customer table."""
    return totals_df.agg(F.max("last_purchase")).first()[0]


def with_recency(
    totals_df: DataFrame,
    reference_date: TimestampLike | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Materialise the customer totals and add `recency_days` and its `reference_date`.

    The reference date defaults to the latest purchase in the table, or in each `by` group. Rows
    with a null customer ID contribute to that date but are excluded from the result.
    """
    totals_df = materialize(totals_df)
    if reference_date is None and by:
        reference_dates_df = totals_df.groupBy(*by).agg(
            F.max("last_purchase").alias("reference_date")
        )
        dated_df = lookup_join(totals_df, materialize(reference_dates_df), by)
    else:
        timestamp = (
            get_latest_purchase_time(totals_df)
            if reference_date is None
            else reference_date
        )
        dated_df = totals_df.withColumn("reference_date", moment_literal(timestamp))
    return dated_df.filter(col("customer_id").isNotNull()).select(
        *by,
        "customer_id",
        "last_purchase",
        elapsed_days(col("last_purchase"), col("reference_date")).alias("recency_days"),
        "frequency",
        "monetary",
        "reference_date",
    )


def customer_metrics(
    lines_df: DataFrame,
    reference_date: TimestampLike | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute RFM metrics for every customer in `lines_df`, without cleaning the input."""
    return with_recency(
        customer_totals(with_line_revenue(lines_df), by), reference_date, by
    )


def summarise_customer_metrics(customers_df: DataFrame) -> DataFrame:
    """Summarise customer metrics in one row: count, means, recency range and exact medians."""
    require_numeric(customers_df, METRICS, "customer table")
    require_rows(customers_df, "customer table")
    values_df = customers_df.unpivot([], list(METRICS), "metric", "value").dropna()
    metric_stats_df = (
        cumulative_counts(values_df, ["metric"])
        .groupBy("metric")
        .agg(
            F.sum("n").alias("count"),
            (F.sum(col("value") * col("n")).cast("double") / F.sum("n")).alias("avg"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            quantile(0.5).cast("double").alias("median"),
        )
    )

    def get_statistic(name: str, metric: str) -> Column:
        return F.max(when(col("metric") == metric, col(name)))

    return metric_stats_df.agg(
        F.max("count").alias("customer_count"),
        *[get_statistic("avg", metric).alias(f"avg_{metric}") for metric in METRICS],
        get_statistic("min", "recency_days").cast("long").alias("min_recency_days"),
        get_statistic("max", "recency_days").cast("long").alias("max_recency_days"),
        get_statistic("median", "frequency").alias("median_frequency"),
        get_statistic("median", "monetary").alias("median_monetary"),
    )
