"""Join operators that handle data skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillscope.functions.rows import evaluate_once
from tillscope.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.tillscope.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.tillscope.rowsPerTask"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_ROWS_PER_TASK = 2_000_000

# Upper bound on the size of a field in a Spark row, excluding variable-length data.
_FIELD_OVERHEAD_BYTES = 24
# Only the most skewed keys are salted, to bound the key list. All others join unsalted.
_MAX_SKEWED_KEYS = 100_000
# Skew detection samples about this many rows for a key that fills one task.
_SAMPLE_ROWS_PER_TASK = 100
# The Bloom filter uses one 64-bit word per two keys, capped here to bound the broadcast size.
_MAX_BLOOM_FILTER_WORDS = 4_000_000
# Shuffling a batch this small is cheaper than the checkpoint and Bloom filter needed to avoid it.
_SMALL_BATCH_ROWS = 1_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a stored or materialised table's estimated size fits the broadcast limit."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = sum(
        _estimate_bytes(col(field.name), field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    data_bytes = lit(0).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        data_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        data_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        data_bytes = aggregate(
            value,
            data_bytes,
            lambda acc, element: acc + _estimate_bytes(element, data_type.elementType),
        )
    return coalesce(data_bytes, lit(0)) + _FIELD_OVERHEAD_BYTES


def find_skewed_keys(
    fact_df: DataFrame, join_keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Detect skewed keys by sampling and return their `_key_hash` and salt count (`_parts`)."""
    sample_fraction = min(_SAMPLE_ROWS_PER_TASK / rows_per_task, 1.0)
    return materialize(
        fact_df.sample(sample_fraction, seed=0)
        .groupBy(xxhash64(*join_keys).alias("_key_hash"))
        .agg(ceil(count("*") / (sample_fraction * rows_per_task)).alias("_parts"))
        .filter(col("_parts") > 1)
        .orderBy(desc("_parts"))
        .limit(_MAX_SKEWED_KEYS)
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join a large fact table to a lookup table with one or a few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise, keys that exceed the per-task
    row limit are salted and their lookup rows are replicated once per salt. The salt is derived
    from the input partition ID, which distributes even identical rows and, unlike a random salt, is
    stable across task retries. Skewed keys are estimated from a sample, which does not affect the
    result. Both inputs may be read twice, so they should be stored or materialised.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), list(join_keys), how)

    rows_per_task = int(
        fact_df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    key_hash = xxhash64(*join_keys)
    skewed_keys_df = find_skewed_keys(fact_df, join_keys, rows_per_task)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", key_hash).join(
            broadcast(skewed_keys_df), "_key_hash", "left"
        )

    salt_count = coalesce("_parts", lit(1))
    fact_salt = (spark_partition_id() % salt_count).alias("_part")
    lookup_salts = explode(sequence(lit(0), salt_count - 1)).alias("_part")
    salted_df = with_salt_count(fact_df).select(*fact_df.columns, fact_salt)
    replicated_df = with_salt_count(lookup_df).select(*lookup_df.columns, lookup_salts)
    return salted_df.join(replicated_df, [*join_keys, "_part"], how).drop("_part")


def _cast_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    cast_columns = [col(key).cast(df.schema[key].dataType) for key in keys_df.columns]
    return keys_df.select(*cast_columns).toDF(
        *[f"_wanted_{key}" for key in keys_df.columns]
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` to a superset of the rows matching the materialised `keys_df`, without a shuffle.

    Matching uses null-safe equality on all columns of `keys_df`. If `keys_df` is small enough to
    broadcast, the result is exact; otherwise a bounded-size Bloom filter is used.
    """
    cast_keys_df = _cast_join_keys(df, keys_df)
    if fits_broadcast(cast_keys_df):
        join_condition = [
            col(key).eqNullSafe(col(f"_wanted_{key}")) for key in keys_df.columns
        ]
        return df.join(broadcast(cast_keys_df), join_condition, "left_semi")
    return split_by_bloom_filter(df, keys_df)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches for the materialised `keys_df`.

    A bounded-size Bloom filter is applied during the scan, so equal keys go to the same output.
    """
    join_keys = keys_df.columns
    keys_df = _cast_join_keys(df, keys_df)
    num_words = min(keys_df.count() // 2 + 1, _MAX_BLOOM_FILTER_WORDS)

    def get_index_and_mask(columns: Sequence[str]) -> tuple[Column, Column]:
        key_hash = xxhash64(*columns)
        one = lit(1).cast("long")
        bit_positions = [
            shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(4)
        ]
        masks = [
            call_function("shiftleft", one, position) for position in bit_positions
        ]
        return shiftrightunsigned(key_hash, 24) % num_words, reduce(
            lambda a, b: a.bitwiseOR(b), masks
        )

    word_index, mask = get_index_and_mask(keys_df.columns)
    bloom_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word_index, mask = get_index_and_mask(join_keys)
    might_match = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask)
    return df.join(bloom_df, might_match, "left_semi"), df.join(
        bloom_df, might_match, "left_anti"
    )


def anti_join(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    join_keys: Sequence[str],
    repeats: bool = False,
) -> DataFrame:
    """Return rows of the materialised `incoming_df` with no null-safe key match in `existing_df`.

    Keys must be unique in `incoming_df`, and in `existing_df` unless `repeats` is set. A plain
    anti-join would shuffle all of `existing_df`, so it is prefiltered during the scan. For large
    batches, incoming rows that a Bloom filter identifies as new also skip the shuffle.
    """
    existing_keys_df = prefilter_by_keys(
        existing_df.select(*join_keys), incoming_df.select(*join_keys)
    )
    existing_keys_df = (
        existing_keys_df.distinct() if repeats else existing_keys_df
    ).toDF(*[f"_stored_{key}" for key in join_keys])
    join_condition = [col(key).eqNullSafe(col(f"_stored_{key}")) for key in join_keys]
    if fits_broadcast(incoming_df) or incoming_df.count() <= _SMALL_BATCH_ROWS:
        return incoming_df.join(existing_keys_df, join_condition, "left_anti")

    existing_keys_df = materialize(existing_keys_df)
    key_hash = xxhash64(
        *[col(key).cast(existing_df.schema[key].dataType) for key in join_keys]
    )
    candidates_df, new_df = split_by_bloom_filter(
        incoming_df.select("*", evaluate_once(_key_hash=key_hash)),
        existing_keys_df.select(xxhash64(*existing_keys_df.columns).alias("_key_hash")),
    )
    return new_df.union(
        candidates_df.join(existing_keys_df, join_condition, "left_anti")
    ).drop("_key_hash")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows of `df` that match the materialised `keys_df` on all of its columns."""
    if fits_broadcast(keys_df):
        return df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    return prefilter_by_keys(df, keys_df).join(
        keys_df.distinct(), keys_df.columns, "left_semi"
    )
