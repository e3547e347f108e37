"""Hilbert curve sharding, so that a filter on any clustering column can skip most files.

Each dimension is quantised into roughly equal-frequency bins. Documents are ordered by the Hilbert
index of their bins and split into contiguous shards. Shard boundaries are planned on a narrow
projection of all rows, so the texts are shuffled only once. Uses DataFrame expressions only.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    count,
    floor,
    from_json,
    get,
    grouping,
    isnull,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillscope.errors import require_columns
from tillscope.functions.rows import evaluate_once
from tillscope.llm.documents import with_prefix_sums
from tillscope.llm.hilbert import hilbert_index
from tillscope.operators.partitioning import get_shuffle_partitions
from tillscope.sources.scratch import materialize

# The sort key is the curve index followed by a document hash, which splits skewed grid cells.
_KEY_BITS = 63
_MAX_CURVE_BITS = 40
_MAX_BITS_PER_DIMENSION = 12


def document_size() -> Column:
    """Return the text's UTF-8 byte length plus one for its separator, so no size is zero."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    balance: Literal["rows", "bytes"] = "rows",
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot` (the zero-based row number within the shard).

    When balanced by `rows`, shard row counts differ by at most one. When balanced by `bytes`, each
    shard's size is within the largest `document_size` of the mean. Dimensions are columns of any
    sortable primitive type, each quantised into up to `2**bits` bins, with nulls in the lowest.
    Documents in the same grid cell are ordered by a hash of id and text, so a dominant source or a
    large group of copies is spread across shards and tasks. Duplicate rows get consecutive
    positions. Small inputs may leave some shards empty.

    `docs` is scanned twice, so it should be stored or materialised. Null text has zero bytes and a
    null id is treated like any other id. Texts are never truncated, empty input gives empty output,
    and existing output columns are replaced.
    """
    require_columns(docs, ["doc_id", "text", *dimensions], "documents")
    if shards < 1 or balance not in ("rows", "bytes"):
        raise ValueError(
            "There must be at least one shard, balanced by rows or by bytes"
        )
    curve_bits = bits * len(dimensions)
    if not (0 < curve_bits <= _MAX_CURVE_BITS and bits <= _MAX_BITS_PER_DIMENSION):
        raise ValueError(
            f"The curve takes 1 to {_MAX_BITS_PER_DIMENSION} bits per dimension"
            f" and {_MAX_CURVE_BITS} in all"
        )

    axes = [f"axis_{i}" for i in range(len(dimensions))]
    annotated = docs.select(
        struct("*").alias("row"),
        *[docs[name].alias(axis) for name, axis in zip(dimensions, axes, strict=True)],
        shiftrightunsigned(xxhash64("doc_id", "text"), curve_bits + 1).alias("tie"),
        lit(1).alias("rows"),
        document_size().alias("bytes"),
    )
    metadata = materialize(annotated.drop("row"))
    sums = metadata.agg(
        F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")
    ).first()
    totals = {name: value or 1 for name, value in sums.asDict().items()}

    curve_index = hilbert_index(_quantise(metadata, axes, totals["rows"], bits), bits)
    key = evaluate_once(key=shiftleft(curve_index, _KEY_BITS - curve_bits) + col("tie"))
    shard = _bucket_index(balance, totals[balance], shards).alias("shard")
    plan = materialize(
        with_prefix_sums(
            metadata.select(key, "rows", "bytes"), ["key", "bytes"], ["rows", "bytes"]
        )
    )
    shard_offsets = dict(plan.groupBy(shard).agg(F.min("rows_before")).collect())
    shard_offset = _long_array_literal(
        [shard_offsets.get(i, 0) for i in range(shards)]
    )[shard]

    output_cols = {
        "curve_index": shiftright("key", _KEY_BITS - curve_bits),
        "shard": shard,
        "slot": col("rows_before") - shard_offset,
    }
    row = col("row")
    for name, value in output_cols.items():
        row = row.withField(name, value)
    with_offsets = _add_cumulative_offsets(
        annotated.select("row", key, "rows", "bytes"), plan, totals
    )
    return with_offsets.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to a new path, partitioned by shard, and read it back.

    Every file holds consecutive slots, so its Parquet statistics are tight in all dimensions.
    """
    sorted_docs = sharded.sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's size and the min and max of each dimension, for pruning."""
    bounds = [F.min(name).alias(f"min_{name}") for name in dimensions]
    bounds += [F.max(name).alias(f"max_{name}") for name in dimensions]
    return sharded.groupBy("shard").agg(
        count("*").alias("documents"), F.sum(document_size()).alias("bytes"), *bounds
    )


def _bucket_index(weight_col: str, total: int, n_buckets: int) -> Column:
    """Split `total` into equal buckets and return the one holding a row's cumulative midpoint."""
    twice_midpoint = (2 * col(f"{weight_col}_before") + col(weight_col)).cast(
        "decimal(20,0)"
    )
    return call_function("div", twice_midpoint * n_buckets, lit(2 * total)).cast("int")


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant array, passed to Spark in a single call regardless of its length."""
    return from_json(lit(str(list(values))), "array<long>")


def _find_floor_index(bounds: Column, n_bounds: int, value: Column) -> Column:
    """Binary search a sorted constant array for the index of the last bound <= `value`.

    Returns 0 if the value is null or below all bounds.
    """
    strides = lit(
        [1 << power for power in reversed(range(max(n_bounds.bit_length(), 1)))]
    )
    return aggregate(
        strides,
        lit(0),
        lambda i, stride: when(get(bounds, i + stride) <= value, i + stride).otherwise(
            i
        ),
    )


def _quantise(
    metadata: DataFrame, axes: Sequence[str], n_rows: int, bits: int
) -> list[Column]:
    """Return a quantile bin expression for each axis, based on each value's exact midrank."""
    counts = metadata.groupingSets([[axis] for axis in axes], *axes).agg(
        sum((1 - grouping(axis)) * i for i, axis in enumerate(axes)).alias("place"),
        count("*").alias("rows"),
    )
    ranked = with_prefix_sums(counts, ["place", *axes], ["rows"])
    # Each axis counts every row once, so its ranks are offset by a multiple of the row count.
    # The modulo removes that offset.
    bin_index = _bucket_index("rows", n_rows, 1 << bits) % (1 << bits)
    min_aggs = [F.min(axis).alias(axis) for axis in axes]
    all_bins = sorted(
        ranked.groupBy("place", bin_index.alias("cell")).agg(*min_aggs).collect()
    )

    def quantise_axis(axis: str) -> Column:
        bins = [row for row in all_bins if row[axis] is not None]
        if not bins:
            return lit(0)
        bounds = array(
            *[lit(row[axis]).cast(metadata.schema[axis].dataType) for row in bins]
        )
        idx = _find_floor_index(bounds, len(bins), col(axis))
        return when(isnull(axis), 0).otherwise(
            _long_array_literal([row.cell for row in bins])[idx]
        )

    return [quantise_axis(axis) for axis in axes]


def _add_cumulative_offsets(
    keyed: DataFrame, plan: DataFrame, totals: dict[str, int]
) -> DataFrame:
    """Add the plan's `rows_before` and `bytes_before` offsets to the full rows in one shuffle.

    Each `run` is a key range handled by one task, with at most about twice the mean rows and bytes.
    """
    fraction = sum(
        col(f"{name}_before") / total for name, total in totals.items()
    ) / len(totals)
    min_offsets = [F.min(name).alias(name) for name in ("rows_before", "bytes_before")]
    key_ranges = (
        plan.groupBy("key")
        .agg(*min_offsets)
        .groupBy(floor(fraction * get_shuffle_partitions(plan)).alias("run"))
        .agg(F.min("key").alias("key"), *min_offsets)
    )
    starts = sorted(key_ranges.collect())
    range_id = _find_floor_index(
        _long_array_literal([start.key for start in starts]), len(starts), col("key")
    )
    cumulative_window = (
        Window.partitionBy("run")
        .orderBy("key", "bytes")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset_cols = {
        f"{name}_before": _long_array_literal(
            [start[f"{name}_before"] for start in starts]
        )[col("run")]
        + F.sum(name).over(cumulative_window)
        - col(name)
        for name in totals
    }
    partitioned = keyed.withColumn("run", range_id).repartitionById(
        max(len(starts), 1), "run"
    )
    return partitioned.withColumns(offset_cols)
