"""High-cardinality aggregations (nearly as many groups as rows) with bounded task sizes.

Spark runs a partial aggregation in each scan task before the shuffle. When few rows share a key,
this buffers the task's entire input in memory, spills it, and then shuffles all of it anyway. These
functions scan their input several times, so it should be stored or materialised.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from tillscope.functions.rows import evaluate_once
from tillscope.operators.joins import find_skewed_keys, split_by_bloom_filter
from tillscope.sources.scratch import materialize

GROUPED_ROWS_SETTING = "spark.tillscope.groupedRows"
DEFAULT_GROUPED_ROWS = 1_000_000


def _get_grouped_rows_per_task(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(GROUPED_ROWS_SETTING, str(DEFAULT_GROUPED_ROWS))
    )


def estimate_num_partitions(df: DataFrame, row_count: int) -> int:
    """Return the partition count for grouping or sorting `row_count` rows: 1, or at least one per core."""
    num_partitions = math.ceil(row_count / _get_grouped_rows_per_task(df))
    return (
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)
        if num_partitions > 1
        else 1
    )


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[DataFrame], DataFrame],
    growth: int = 1,
) -> DataFrame:
    """Compute `agg_func(df)`, where every grouping in `agg_func` must include `keys`.

    Rows are repartitioned by key once, before `agg_func` expands each into up to `growth` rows, so
    its groupings need no further shuffle. Skewed keys too large for one task skip the repartition
    and use Spark's default partial aggregation, which spreads the work across tasks.
    """
    num_partitions = estimate_num_partitions(df, df.count() * growth)
    if num_partitions == 1:
        return agg_func(df)
    skewed_keys_df = find_skewed_keys(
        df, keys, math.ceil(_get_grouped_rows_per_task(df) / growth)
    )
    if skewed_keys_df.isEmpty():
        return agg_func(df.repartition(num_partitions, *keys))
    non_skewed_df, skewed_df = (
        df.join(
            broadcast(skewed_keys_df), xxhash64(*keys) == col("_key_hash"), join_type
        )
        for join_type in ("left_anti", "left_semi")
    )
    return agg_func(non_skewed_df.repartition(num_partitions, *keys)).union(
        agg_func(skewed_df)
    )


def count_row_occurrences(df: DataFrame, sort_cols: Sequence[str] = ()) -> DataFrame:
    """Return each distinct row with its exact occurrence count in `copies`, using `merge_duplicates`."""
    with_copies_df = df.withColumn("copies", lit(1).cast("long"))
    return merge_duplicates(with_copies_df, "copies", count, sort_cols)


def merge_duplicates(
    df: DataFrame,
    measure_col: str,
    agg_func: Callable[[str], Column],
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge rows that match on every column except `measure_col`, using null-safe equality.

    `agg_func` aggregates the measure across duplicates and must leave a single row's value unchanged.

    For large tables, only the row hashes are shuffled at first. A row whose hash occurs once is
    unique and needs no shuffle. The remaining rows are shuffled and compared on all columns, so hash
    collisions never merge different rows, and are then sorted by `sort_cols` within each partition.
    Task sizes stay bounded even if every row has a duplicate.
    """

    def deduplicate(input_df: DataFrame) -> DataFrame:
        grouped = input_df.groupBy(*input_df.drop(measure_col).columns)
        merged_df = grouped.agg(agg_func(measure_col).alias(measure_col)).select(
            *df.columns
        )
        return merged_df.sortWithinPartitions(*sort_cols) if sort_cols else merged_df

    def find_duplicate_hashes(hashes_df: DataFrame) -> DataFrame:
        return (
            hashes_df.groupBy("_row_hash")
            .count()
            .filter("count > 1")
            .select("_row_hash")
        )

    if estimate_num_partitions(df, df.count()) == 1:
        return deduplicate(df)
    row_hash = xxhash64(*df.drop(measure_col).columns)
    duplicate_hashes_df = materialize(
        aggregate_by_key(
            df.select(row_hash.alias("_row_hash")), ["_row_hash"], find_duplicate_hashes
        )
    )
    candidates_df, unique_with_hash_df = split_by_bloom_filter(
        df.select("*", evaluate_once(_row_hash=row_hash)), duplicate_hashes_df
    )
    unique_df = unique_with_hash_df.drop("_row_hash")
    if estimate_num_partitions(df, duplicate_hashes_df.count()) == 1:
        return unique_df.union(deduplicate(candidates_df.drop("_row_hash")))
    return unique_df.union(aggregate_by_key(candidates_df, ["_row_hash"], deduplicate))
