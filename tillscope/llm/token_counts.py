"""Token counts cached by content digest, so each distinct text is tokenized only once.

The cache is a Parquet table of (`digest`, `n_tokens`), partitioned by tokenizer version. An entry
depends only on its key, so rows appended by interrupted or concurrent runs are still valid. The
cache is read once and filtered during the scan, so a small run does not shuffle a large cache.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    unhex,
)

from tillscope.errors import require_columns
from tillscope.llm.batches import apply_batch_udf
from tillscope.llm.documents import sanitize_text
from tillscope.llm.tokenizer_file import TokenizerFile
from tillscope.operators.joins import (
    fits_broadcast,
    lookup_join,
    prefilter_by_keys,
    semi_join,
)
from tillscope.sources import filesystem
from tillscope.sources.scratch import materialize
from tillscope.sources.tables import create_literal_table

_CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_path: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row, appending new counts to the cache.

    Before hashing and counting, text is sanitized to valid UTF-8, null becomes the empty string
    (zero tokens), and `normalise` is applied if given. Case and whitespace are preserved by default
    because they affect token counts. Duplicate rows and rows with null ids are kept. `docs` is
    scanned again if there are cache misses, so it should be stored or materialised. Texts are never
    truncated, empty input gives empty output, and other columns are ignored.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    spark = docs.sparkSession
    cache_dir = f"{cache_path}/tokenizer={tokenizer.digest}"
    content = (
        coalesce(normalise(sanitize_text()), lit("")) if normalise else sanitize_text()
    )
    hashed_docs = docs.select("doc_id", content.alias("content")).withColumn(
        "digest", unhex(sha2("content", 256))
    )
    n_bytes = octet_length("content").cast("long").alias("n_bytes")
    metadata = materialize(hashed_docs.select("doc_id", "digest", n_bytes))
    digests = metadata.select("digest")

    hits = semi_join(_read_cached_counts(spark, cache_dir), digests)
    counts = materialize(hits.dropDuplicates(["digest"]))
    misses = materialize(digests.distinct().join(counts, "digest", "left_anti"))
    if not misses.isEmpty():
        n_tokens = apply_batch_udf(
            partial(_make_token_counter, tokenizer), "long", col("content")
        )
        texts = _get_uncached_texts(hashed_docs, misses)
        new_counts = materialize(texts.select("digest", n_tokens.alias("n_tokens")))
        new_counts.write.mode("append").parquet(cache_dir)
        counts = counts.union(new_counts)
    return lookup_join(metadata, counts, ["digest"], "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _read_cached_counts(spark: SparkSession, cache_dir: str) -> DataFrame:
    if filesystem.exists(spark, cache_dir):
        return spark.read.schema(_CACHE_SCHEMA).parquet(cache_dir)
    return create_literal_table(spark, [], _CACHE_SCHEMA)


def _get_uncached_texts(hashed_docs: DataFrame, misses: DataFrame) -> DataFrame:
    """Return the text for each cache miss, pruning hits and duplicates before the only shuffle."""
    texts = hashed_docs.select("digest", "content")
    if fits_broadcast(misses):
        return texts.join(broadcast(misses), "digest").dropDuplicates(["digest"])
    return (
        prefilter_by_keys(texts, misses)
        .dropDuplicates(["digest"])
        .join(misses, "digest")
    )


def _make_token_counter(tokenizer: TokenizerFile) -> Callable[[pa.Array], pa.Array]:
    encode = tokenizer.encoder()
    return lambda texts: pa.array(np.diff(encode(texts)[1]))
