"""Point-in-time customer features and labels for the following forecast horizon."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    lit,
    log1p,
    when,
)

from tillscope.functions.dates import duration_literal, elapsed_days, moment_literal
from tillscope.operators.grouping import aggregate_by_key
from tillscope.sources.scratch import materialize

FORECAST_HORIZON = timedelta(days=90)


def get_latest_sale_time(sales: DataFrame) -> datetime:
    """Return the latest invoice timestamp, or the Unix epoch if there are no sales."""
    return sales.agg(F.max("invoice_date")).first()[0] or datetime(1970, 1, 1)


def build_customer_features(
    sales: DataFrame, moments: Sequence[datetime], horizon: timedelta = FORECAST_HORIZON
) -> DataFrame:
    """Build one row per `as_of` timestamp in `moments` and customer with a purchase by then.

    The labels `lapsed` and `actual_revenue` cover the horizon after `as_of`, and `window` is that
    horizon's length relative to the default 90 days. Features use only purchases up to `as_of`.
    """
    aggregate = partial(_aggregate_customer_features, moments=moments, horizon=horizon)
    return aggregate_by_key(sales, ["customer_id"], aggregate, growth=len(moments))


def _aggregate_customer_features(
    sales: DataFrame, moments: Sequence[datetime], horizon: timedelta
) -> DataFrame:
    invoice_date = col("invoice_date")
    revenue = col("revenue")
    age = col("age")
    is_historical = invoice_date <= col("as_of")
    invoices = (
        sales.withColumn("as_of", explode(array(*map(moment_literal, moments))))
        .filter(invoice_date <= col("as_of") + duration_literal(horizon))
        .groupBy("as_of", "customer_id", "invoice_no")
        .agg(
            F.min(when(is_historical, elapsed_days(invoice_date, col("as_of")))).alias(
                "age"
            ),
            F.sum(when(is_historical, revenue)).alias("revenue"),
            F.sum(when(~is_historical, revenue)).alias("later"),
        )
    )
    return (
        invoices.groupBy("as_of", "customer_id")
        .agg(
            F.min(age).alias("recency_days"),
            count(age).alias("frequency"),
            F.sum(revenue).alias("monetary"),
            F.max(age).alias("tenure_days"),
            count_if(age < 90).alias("quarter_invoices"),
            count_if(age < 365).alias("year_invoices"),
            avg(log1p(revenue)).alias("mean_log_invoice"),
            lit(horizon / FORECAST_HORIZON).alias("window"),
            (count("later") == 0).alias("lapsed"),
            coalesce(F.sum("later"), lit(0)).alias("actual_revenue"),
        )
        .filter(col("frequency") > 0)
    )


def build_training_set(sales: DataFrame, cutoff: datetime) -> DataFrame:
    """Materialise features and labels using only sales up to `cutoff`.

    Includes every consecutive label window that contains sales and is preceded by a full horizon of
    history. If the history is too short for one such window, it is split at its midpoint instead.
    """
    invoice_date = col("invoice_date")
    training_sales = sales.filter(invoice_date <= moment_literal(cutoff))
    window_offset = (
        floor(
            elapsed_days(invoice_date, moment_literal(cutoff)) / FORECAST_HORIZON.days
        )
        + 1
    )
    first_sale_time, active_offsets = training_sales.agg(
        F.min(invoice_date), collect_set(window_offset)
    ).first()
    history_span = cutoff - (first_sale_time or cutoff)
    horizon = min(FORECAST_HORIZON, history_span / 2)
    offsets = sorted(
        offset for offset in active_offsets if offset < history_span // FORECAST_HORIZON
    ) or [1]
    return materialize(
        build_customer_features(
            training_sales, [cutoff - offset * horizon for offset in offsets], horizon
        )
    )
