"""Exact ranks, quantiles and row numbers without a single-partition sort.

A window over a whole table, or over its largest group, runs in a single task, and Spark's exact
`percentile` holds every distinct value in one task. This module instead buckets values into ranges
of similar size, ranks each bucket independently and offsets it by the preceding bucket totals.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    row_number,
    spark_partition_id,
    when,
)

from tillscope.operators.partitioning import get_shuffle_partitions
from tillscope.sources.scratch import materialize
from tillscope.sources.tables import create_literal_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_MIN_RANGES = 64
# Limits the bucket boundaries in the query plan and the bucket totals one task sums per group.
_MAX_RANGES = 8_192
# Limits how many partial results, such as quantile sketches, one task has to merge.
_MAX_PARTIALS = 2_048


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Iterable[float], accuracy: int
) -> list[list]:
    """Return approximate quantiles per column, with a relative rank error of at most 1/`accuracy`.

    A column with no non-null values yields an empty list.
    """
    probability_array = expr(
        "array({})".format(", ".join(f"{p}D" for p in probabilities))
    )
    estimates = [
        percentile_approx(name, probability_array, accuracy) for name in columns
    ]
    return [
        values or [] for values in df.coalesce(_MAX_PARTIALS).agg(*estimates).first()
    ]


def _with_value_range(df: DataFrame) -> DataFrame:
    """Add `_range`, a bucket index that increases with `value`, with nulls last.

    Bucket boundaries are approximate quantiles. They only balance the load and never affect the
    result. Because they are constants, bucket assignment is stable across task retries.
    """
    num_buckets = min(max(get_shuffle_partitions(df), _MIN_RANGES), _MAX_RANGES)
    numeric_df = df.withColumn("_number", col("value").cast("double"))
    probabilities = [step / num_buckets for step in range(num_buckets)]
    (estimates,) = estimate_quantiles(
        numeric_df, ["_number"], probabilities, accuracy=4 * num_buckets
    )
    boundaries = sorted({-math.inf, 0.0, math.inf, *filter(math.isfinite, estimates)})
    bucketizer = Bucketizer(
        splits=boundaries, inputCol="_number", outputCol="_range", handleInvalid="keep"
    )
    bucket_index = coalesce(col("_range").cast("int"), lit(len(boundaries)))
    return bucketizer.transform(numeric_df).withColumn("_range", bucket_index)


def cumulative_counts(
    df: DataFrame, by: Sequence[str], weights: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count the rows at and below each distinct `value`, within each group of non-null `by` keys.

    Returns one row per group and value with `n` (rows at the value), `n_below` (rows strictly below
    it) and `n_total` (rows in the group). If `weights` is given, each weight produces three such
    columns with sums instead of counts. Null values are included in the total and sort last.

    Ties are aggregated before the shuffle, so skewed values or groups are not a bottleneck. `df` is
    scanned three times and should be stored or materialised.
    """
    weights = weights or {"n": lit(1)}
    weight_sums = [F.sum(weight).alias(name) for name, weight in weights.items()]
    bucketed_df = _with_value_range(df)
    bucket_keys = [*by, "_range"]

    bucket_window = Window.partitionBy(*by).orderBy("_range")
    running_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_value_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bucket_columns, value_columns = [], []
    for name in weights:
        offset = F.sum(name).over(running_bucket_window) - col(name)
        total = F.sum(name).over(total_window)
        below = (
            col(f"{name}_offset") + F.sum(name).over(running_value_window) - col(name)
        )
        bucket_columns += [offset.alias(f"{name}_offset"), total.alias(f"{name}_total")]
        value_columns += [name, below.alias(f"{name}_below"), f"{name}_total"]

    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*weight_sums)
        .select(*bucket_keys, *bucket_columns)
    )
    counts_df = bucketed_df.groupBy(*bucket_keys, "value").agg(*weight_sums)
    return counts_df.join(offsets_df, bucket_keys).select(*by, "value", *value_columns)


def quantile(probability: float, condition: Column | bool = True) -> Column:
    """Return an aggregate over `cumulative_counts` for the exact, linearly interpolated quantile.

    `condition` selects one group when the aggregated rows span several.
    """
    # Scale ranks by the denominator so that per-row arithmetic uses only integers.
    numerator, denominator = Decimal(str(probability)).as_integer_ratio()
    position = when(lit(condition), (col("n_total") - 1) * numerator)
    start = col("n_below") * denominator
    low = F.max(when(start <= position, col("value")))
    high = F.max(when(start < position + denominator, col("value")))
    return low + (high - low) * (
        F.max(position % denominator) * lit(1 / Decimal(denominator))
    )


def quartiles() -> list[Column]:
    """Return the `q1`, `median` and `q3` aggregates over `cumulative_counts`."""
    return [
        quantile(probability).alias(name) for name, probability in QUARTILES.items()
    ]


def centred_rank(n_tied: Column, n_below: Column, n_total: Column) -> Column:
    """Return the mean rank of ties minus the overall mean rank, which keeps large sums precise."""
    return (2 * n_below + n_tied - n_total) / 2


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. `order_by` must define a total order."""
    spark = df.sparkSession
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_partition": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per sorted partition.
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_serial"), count("*")).collect()
    )
    starts = accumulate((row_count for _, _, row_count in partition_stats), initial=1)
    offsets = [
        (partition, start - min_id)
        for (partition, min_id, _), start in zip(partition_stats, starts)
    ]
    offsets_df = create_literal_table(spark, offsets, "_partition int, _shift long")
    return sorted_df.join(broadcast(offsets_df), "_partition").select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_column)
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    unique_key: str,
) -> DataFrame:
    """Return the top `n` rows per group in the given total order, with their `position`.

    Each group is first salted by `unique_key` and reduced to the top rows per salt, so the final
    ranking processes at most `n` rows per salt regardless of group size.
    """
    salt_count = min(get_shuffle_partitions(df), _MAX_PARTIALS)

    def take_top_n(input_df: DataFrame, *keys: str | Column) -> DataFrame:
        position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("position", position).filter(col("position") <= n)

    return take_top_n(take_top_n(df, *by, pmod(F.hash(unique_key), salt_count)), *by)
