"""Build a review calendar of any length and look up timestamps in it with a day-level join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    log2,
    min_by,
    sequence,
    size,
    sort_array,
    unix_date,
    when,
)

from tillscope.functions.dates import moment_literal
from tillscope.functions.rows import explode_range, evaluate_once
from tillscope.operators.joins import lookup_join
from tillscope.operators.ranking import add_row_numbers
from tillscope.sources.scratch import materialize


def build_review_calendar(dates_df: DataFrame) -> DataFrame:
    """Return each distinct `reference_date` with its 0-based `review` index and `previous_date`."""
    reference_date = col("reference_date")
    distinct_df = (
        dates_df.select(reference_date.cast("timestamp_ntz")).dropna().distinct()
    )
    numbered_df = add_row_numbers(distinct_df, [reference_date], "number")
    previous_df = numbered_df.select(
        col("number").alias("review"), reference_date.alias("previous_date")
    )
    current_df = numbered_df.select((col("number") - 1).alias("review"), reference_date)
    return materialize(current_df.join(previous_df, "review", "left"))


def with_reference_date(df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Replace each row's `review` index with its `reference_date`."""
    return lookup_join(
        df, calendar_df.select("review", "reference_date"), ["review"]
    ).drop("review")


def with_prior_review_counts(
    df: DataFrame, calendar_df: DataFrame, **moments: Column
) -> DataFrame:
    """Add a column per entry in `moments`, counting review dates strictly before that timestamp."""
    reference_date = col("reference_date")
    review_count, first_date = calendar_df.agg(
        F.count("*"), F.min(reference_date)
    ).first()
    review_days_df = calendar_df.groupBy(_day(reference_date).alias("review_day")).agg(
        F.min("review").alias("_earlier"),
        min_by(_day(col("previous_date")), "review").alias("previous_day"),
        sort_array(collect_list(reference_date)).alias("dates"),
    )
    # One row per day from first to last review, with the prior review count and that day's reviews.
    review_day = col("review_day")
    start_day = coalesce(col("previous_day") + 1, review_day)
    day_lookup_df = materialize(
        review_days_df.withColumn(
            "_day", explode_range(start_day, review_day + 1)
        ).select(
            "_day",
            "_earlier",
            when(col("_day") == review_day, col("dates")).alias("_dates"),
        )
    )
    for name, timestamp in moments.items():
        out_of_range_count = when(
            timestamp > moment_literal(first_date), review_count
        ).otherwise(0)
        prior_count = coalesce(
            col("_earlier") + _count_below(col("_dates"), timestamp), out_of_range_count
        )
        joined_df = lookup_join(
            df.withColumn("_day", _day(timestamp)), day_lookup_df, ["_day"], "left"
        )
        df = joined_df.select(*df.columns, evaluate_once(**{name: prior_count}))
    return df


def _day(timestamp: Column) -> Column:
    return unix_date(timestamp.cast("date"))


def _count_below(sorted_array: Column, value: Column) -> Column:
    """Count elements below `value` by binary search of an ascending array; 0 for a null array."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, next_count - 1) < value, next_count).otherwise(
            count
        )

    exponents = sequence(ceil(log2(size(sorted_array))).cast("int"), lit(0))
    return coalesce(aggregate(exponents, lit(0), advance), lit(0))
