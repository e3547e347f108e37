"""Point-in-time segment snapshots, transitions, history, backtests and projections."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    try_divide,
)

from tillscope.functions.dates import duration_literal, elapsed_days, moment_literal
from tillscope.functions.rows import explode_range
from tillscope.operators.review_calendar import (
    with_reference_date,
    with_prior_review_counts,
)
from tillscope.operators.scoring import score_by_group
from tillscope.operators.segments import assign_segments
from tillscope.schema import SEGMENTS
from tillscope.sources.scratch import materialize
from tillscope.sources.tables import create_literal_table

NEW_CUSTOMER = "New"
FOLLOW_UP_PERIOD = timedelta(days=90)


def compute_metric_snapshots(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each customer's RFM metrics as of each date from `build_review_calendar`.

    To avoid duplicating sales per review date, each sale is assigned to the first review that
    includes it, and each invoice is counted at the first review that includes any of its sales.
    The metrics are then running totals per customer.
    """
    period = col("period")
    review_count = calendar.count()
    customer_window = Window.partitionBy("customer_id").orderBy(period)
    is_new = period == F.min(period).over(
        Window.partitionBy("customer_id", "invoice_no")
    )
    period_totals = (
        with_prior_review_counts(sales, calendar, period=col("invoice_date"))
        .filter(isnotnull("invoice_date") & (period < review_count))
        .groupBy("customer_id", "invoice_no", period)
        .agg(
            F.max("invoice_date").alias("last_purchase"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("is_new", is_new)
        .groupBy("customer_id", period)
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            count_if("is_new").alias("invoices"),
            F.sum("revenue").alias("revenue"),
        )
    )
    running_totals = period_totals.withColumns(
        {
            "frequency": F.sum("invoices").over(customer_window),
            "monetary": F.sum("revenue").over(customer_window),
            "next_gain": lead(period, default=review_count).over(customer_window),
        }
    )
    snapshots = running_totals.withColumn(
        "review", explode_range(period, col("next_gain"))
    )
    return with_reference_date(snapshots, calendar).select(
        "reference_date",
        "customer_id",
        "last_purchase",
        elapsed_days(col("last_purchase"), col("reference_date")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def build_segment_snapshots(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Score and segment customers independently at each date from `build_review_calendar`."""
    metrics = materialize(compute_metric_snapshots(sales, calendar))
    return assign_segments(score_by_group(metrics, ["reference_date"]))


def count_segment_transitions(snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the customers in each segment transition between consecutive review dates."""
    customer_window = Window.partitionBy("customer_id").orderBy("reference_date")
    previous_monetary = coalesce(lag("monetary").over(customer_window), lit(0))
    transitions = snapshots.select(
        col("reference_date").alias("to_date"),
        lag("segment", default=NEW_CUSTOMER)
        .over(customer_window)
        .alias("from_segment"),
        col("segment").alias("to_segment"),
        (col("monetary") - previous_monetary).alias("spend"),
    )
    counts = transitions.groupBy("to_date", "from_segment", "to_segment").agg(
        F.count("*").alias("customers"), F.sum("spend").alias("revenue_between")
    )
    periods = calendar.select("previous_date", "reference_date").toDF(
        "from_date", "to_date"
    )
    return counts.join(periods.dropna(), "to_date").select("from_date", *counts.columns)


def restate_history(
    history: DataFrame, snapshots: DataFrame, since: datetime
) -> DataFrame:
    """Return the history rows that change when `snapshots` replaces all data from `since` onward.

    The history is an SCD Type 2 table: each row covers consecutive review dates on which a customer
    had the same segment. A row that no longer starts an interval is returned with a null segment.
    """
    since = moment_literal(since)
    key_cols = ["customer_id", "valid_from"]
    affected = history.filter(coalesce(col("valid_to") >= since, lit(True)))
    prior_segments = affected.filter(col("valid_from") < since).select(
        *key_cols, "segment"
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    intervals = (
        prior_segments.union(
            snapshots.select("customer_id", "reference_date", "segment")
        )
        .withColumn("earlier", lag("segment").over(customer_window))
        .filter(~col("segment").eqNullSafe(col("earlier")))
        .withColumn("valid_to", lead("valid_from").over(customer_window))
    )
    value_struct = struct("valid_to", "segment")
    return (
        intervals.join(
            affected.select(*key_cols, value_struct.alias("stored")), key_cols, "full"
        )
        .filter(~value_struct.eqNullSafe(col("stored")))
        .select(
            *key_cols, "valid_to", "segment", isnull("valid_to").alias("is_current")
        )
    )


def history_to_snapshots(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Expand a history into each customer's `segment` at each date from `build_review_calendar`."""
    end = coalesce("valid_to", moment_literal(datetime.max))
    intervals = with_prior_review_counts(
        history, calendar, first=col("valid_from"), stop=end
    )
    review_index = explode_range(col("first"), col("stop")).alias("review")
    return with_reference_date(
        intervals.select("customer_id", "segment", review_index), calendar
    )


def backtest(
    sales: DataFrame, calendar: DataFrame, follow_up: timedelta = FOLLOW_UP_PERIOD
) -> DataFrame:
    """Compute repeat customers and revenue in the follow-up period, per review date and segment.

    Review dates whose follow-up period ends after the latest sale are excluded. `sales` should
    already be materialised.
    """
    invoice_date = col("invoice_date")
    horizon = duration_literal(follow_up)
    max_invoice_date = moment_literal(sales.agg(F.max(invoice_date)).first()[0])
    calendar = calendar.filter(max_invoice_date - col("reference_date") >= horizon)
    revenue_by_review = (
        with_prior_review_counts(
            sales, calendar, closed=invoice_date - horizon, opened=invoice_date
        )
        .withColumn("review", explode_range(col("closed"), col("opened")))
        .groupBy("review", "customer_id")
        .agg(F.sum("revenue").alias("later"))
    )
    follow_up_revenue = with_reference_date(revenue_by_review, calendar)
    return (
        build_segment_snapshots(sales, calendar)
        .join(follow_up_revenue, ["reference_date", "customer_id"], "left")
        .groupBy("reference_date", "segment")
        .agg(
            F.count("*").alias("customers"),
            F.count("later").alias("repeat_customers"),
            (F.count("later") / F.count("*")).alias("repeat_rate"),
            coalesce(F.sum("later"), lit(0)).alias("later_revenue"),
        )
    )


def project_segment_shares(snapshots: DataFrame, steps: int = 12) -> DataFrame:
    """Project segment sizes for future review periods, assuming historical transition rates hold.

    Transitions are counted in Spark, then the five-state Markov chain is evaluated on the driver.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("reference_date")
    transitions = snapshots.select(
        "segment", lead("segment").over(customer_window).alias("next")
    )
    sizes = np.zeros(len(SEGMENTS))
    transition_counts = np.zeros((len(SEGMENTS), len(SEGMENTS)))
    for segment, next_segment, count in (
        transitions.groupBy("segment", "next").count().collect()
    ):
        # Customers never drop out, so rows with no next segment belong to the latest snapshot.
        if next_segment is None:
            sizes[SEGMENTS.index(segment)] = count
        else:
            transition_counts[SEGMENTS.index(segment), SEGMENTS.index(next_segment)] = (
                count
            )

    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    rates = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    rows = [
        (step, segment, float(expected_size))
        for step in range(steps + 1)
        for segment, expected_size in zip(
            SEGMENTS, sizes @ np.linalg.matrix_power(rates, step)
        )
    ]
    projection = create_literal_table(
        snapshots.sparkSession,
        rows,
        "step int, segment string, expected_customers double",
    )
    return projection.withColumn(
        "share", try_divide("expected_customers", lit(float(sizes.sum())))
    )
