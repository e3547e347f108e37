"""Compute digests from formatted conversations to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillscope.functions.rows import evaluate_once
from tillscope.llm.chat import INSTRUCTION_TEMPLATE, ChatTemplate


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Return one row of digests per conversation in the output of `format_conversations`.

    `turns_sha256` hashes the newline-terminated role and text of each of the `n_turns` turns parsed
    from the formatted text. `loss_sha256` and `loss_chars` cover the unescaped text selected by the
    loss mask. Character counts are in code points. Multi-part conversations are hashed
    incrementally in part order, so they never have to fit in memory.
    """
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parts = formatted.select(
        "conv_id",
        "part",
        "n_parts",
        length("formatted").cast("long").alias("formatted_chars"),
        evaluate_once(
            turns=template.read_turns(col("formatted")),
            loss=template.unescape(array_join(loss_texts, "")),
        ),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts = parts.withColumns(
        {"n_turns": size("turns").cast("long"), "turns": array_join(lines, "")}
    )
    single_part_digests = parts.where("n_parts = 1").select(
        "conv_id",
        "n_turns",
        sha2("turns", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    multi_part = parts.where("n_parts > 1").repartition("conv_id")
    multi_part_digests = multi_part.sortWithinPartitions("conv_id", "part").mapInArrow(
        partial(_stream_digests, to_arrow_schema(single_part_digests.schema)),
        single_part_digests.schema,
    )
    return single_part_digests.union(multi_part_digests)


def _stream_digests(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns_hash.update(part["turns"].encode())
            loss_hash.update(part["loss"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss"])
            formatted_chars += part["formatted_chars"]
        row = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        yield pa.record_batch([[value] for value in row], schema=schema)
