"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All but the last preserve the input schema. Extra columns pass through regardless of their names,
nulls outside `text` never cause a row to be dropped, texts are never truncated, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillscope.llm import (
    decontamination,
    near_duplicates,
    piece_sampling,
    pii,
    quality_rules,
)
from tillscope.llm.queries import PIECE_MODEL
from tillscope.llm.tokenizer_file import TokenizerFile
from tillscope.session import build_session
from tillscope.sources.scratch import new_scratch_path
from tillscope.sources.tables import read_table


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality_rules.drop_rejected(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates, choosing the smallest ID."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`. No rows are dropped."""
    return pii.redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with sampled `piece_ids` (empty for null or empty text) and `round_trip`."""
    return piece_sampling.sample_pieces(docs, TokenizerFile.read(PIECE_MODEL)).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to Parquet and reading it back.

    Each stage writes a new directory under `output_dir` (default: the application's scratch space).
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
