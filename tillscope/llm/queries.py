"""Named text queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Intermediate files are written to the application's scratch directory; call the operators directly
to choose another location. Tokenizers are loaded from `$TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillscope.llm import (
    decontamination,
    near_duplicates,
    piece_sampling,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    token_store,
)
from tillscope.llm.mentions import ENTITY_TYPES
from tillscope.llm.token_counts import count_tokens
from tillscope.llm.tokenizer_file import TokenizerFile
from tillscope.sources.scratch import new_scratch_path
from tillscope.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"

SHARDS = 16
FOLDS = 5
QUALITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 4096
EOS_TOKEN_ID = 0


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to row-balanced shards, clustered by language, source and length."""
    docs = read_table(spark, data_dir, "documents")
    sharded = sharding.assign_shards(
        docs, ["lang", "source", "n_chars"], SHARDS, balance="rows"
    )
    return sharding.write_shards(sharded, new_scratch_path(spark, "shards")).select(
        "doc_id",
        sharding.document_size().alias("size"),
        coalesce(crc32(col("text").cast("binary")), lit(0)).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained with one of five folds held out."""
    docs = read_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    labels = read_table(spark, data_dir, "labels").filter(fold != 0)
    model = quality_classifier.train(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    return quality_classifier.score(docs, model).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one reproducible segmentation per document and flag whether it round-trips."""
    docs = read_table(spark, data_dir, "documents")
    return piece_sampling.sample_pieces(docs, TokenizerFile.read(PIECE_MODEL)).select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_pieces"),
        "round_trip",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=4, radius=4)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    return decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def cached_token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. Without a `cache_path`, the cache starts empty."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        TokenizerFile.read(PIECE_MODEL),
        cache_path or new_scratch_path(spark, "token_counts"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with per-type counts and a digest for `ENTITY_TYPES`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_TYPES
        ],
        sha2(format_spans(filter_spans(*ENTITY_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to a token store and read back their offsets, token counts and checksums."""
    docs = read_table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "token_store")
    token_store.write_token_store(
        docs, TokenizerFile.read(BYTE_MODEL), path, EOS_TOKEN_ID
    )
    return token_store.read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, a short-or-repetitive flag, and whether it is kept."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    short, repetitive = (
        rule.rejects(*map(col, rule.counts))
        for rule in (quality_rules.TOO_SHORT, quality_rules.REPETITIVE)
    )
    results = quality_rules.apply_rules(
        read_table(spark, data_dir, "documents"), report=count_cols
    )
    return results.select(
        "doc_id", *count_cols, (short | repetitive).alias("base_failed"), "kept"
    )
