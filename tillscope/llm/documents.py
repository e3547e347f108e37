"""Shared DataFrame helpers for the document operators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillscope.operators.joins import DEFAULT_ROWS_PER_TASK, lookup_join
from tillscope.sources.scratch import materialize
from tillscope.sources.tables import create_literal_table

ROW_KEY = ("id_hash", "text_hash")


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is expanded with a generator so that filter pushdown cannot evaluate it twice.
    """
    fields = inline(array(struct_col))
    return df.drop(*df.select(fields).columns).select("*", fields)


def row_key() -> list[Column]:
    """Return the `ROW_KEY` hash columns: never null, and equal for rows with the same id and text."""
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join documents to the materialised `findings` on `ROW_KEY`.

    `findings` must have one row per key. Document columns are nested in a `row` struct to avoid
    column name collisions.
    """
    return lookup_join(
        docs.select(struct("*").alias("row"), *row_key()), findings, ROW_KEY, "left"
    )


def estimate_num_partitions(df: DataFrame, num_rows: int) -> int:
    """Estimate the partition count for an iterative step over `num_rows` narrow rows."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(num_rows / DEFAULT_ROWS_PER_TASK))


def with_prefix_sums(
    df: DataFrame, order_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add `<name>_before`, the exclusive prefix sum, for each integer column in `value_cols`.

    Rows are range-partitioned. Each partition is summed in parallel and then offset by the totals
    of the preceding partitions. Only those totals, one row per partition, are collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_cols).withColumn("range", spark_partition_id())
    )
    totals = sorted_df.groupBy("range").agg(*[F.sum(name) for name in value_cols])
    offsets, running_totals = [], [0] * len(value_cols)
    for partition_id, *sums in sorted(totals.collect()):
        offsets.append((partition_id, *running_totals))
        running_totals = [
            total + subtotal
            for total, subtotal in zip(running_totals, sums, strict=True)
        ]
    schema = ", ".join(["range int", *[f"{name}_before long" for name in value_cols]])
    # Hash partitioning on the id would assign several ranges to some tasks and leave others idle.
    repartitioned = sorted_df.repartitionById(
        offsets[-1][0] + 1 if offsets else 1, "range"
    )
    joined = repartitioned.join(
        broadcast(create_literal_table(df.sparkSession, offsets, schema)), "range"
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        f"{name}_before": col(f"{name}_before")
        + F.sum(name).over(running_window)
        - col(name)
        for name in value_cols
    }
    return joined.withColumns(prefix_sums).drop("range")
