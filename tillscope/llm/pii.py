"""Detect and redact PII using context patterns bootstrapped from known entity formats.

Validated e-mail addresses, IP addresses, card and phone numbers are the seeds. Together with the
other identifiers in the corpus, they form a bipartite graph of lexical patterns and values. Each
iteration scores patterns by the confidence of their values, then propagates confidence from trusted
patterns to unlabelled values (after Agichtein and Gravano, 2000). Edges are deduplicated, so a
repeated passage counts as evidence only once.

Short identifiers such as "4711" are excluded from the graph because they are ambiguous out of
context. If any pattern is trusted, an extra pass finds the occurrences that match a trusted pattern.

The final pass detects seed entities map-side. Only discovered spans are joined to the documents, so
PII with a known format adds nothing to a broadcast or a shuffle of texts, regardless of its volume.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillscope.errors import require_columns
from tillscope.llm.batches import apply_batch_udf
from tillscope.llm.documents import (
    ROW_KEY,
    row_key,
    estimate_num_partitions,
    sanitize_text,
    join_findings,
)
from tillscope.llm.mentions import extract_mentions, prefilter_texts, find_seed_entities
from tillscope.operators.joins import lookup_join
from tillscope.sources.scratch import materialize

# Entity type for spans detected by context rather than by format.
DISCOVERED_ENTITY_TYPE = "identifier"


class _Span(NamedTuple):
    start: int
    end: int
    kind: str
    resembles: str
    confidence: float


_SPAN_FIELD_TYPES = (pa.int32(), pa.int32(), pa.string(), pa.string(), pa.float64())
_SPAN_LIST_TYPE = pa.list_(
    pa.struct(zip(_Span._fields, _SPAN_FIELD_TYPES, strict=True))
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit and pattern thresholds for bootstrapping.

    A pattern's confidence for an entity type is the summed confidence of its values of that type,
    divided by its total value count plus one. A pattern is trusted if it has at least `min_support`
    values of that type and reaches `min_confidence`.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.7


def find_pii(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Add `spans`: an array of (`start`, `end`, `kind`, `resembles`, `confidence`).

    Offsets are in code points, end exclusive; spans are sorted by start, then in `ENTITY_TYPES`
    order. Every seed entity is a span with confidence 1. Every occurrence of a discovered value, and
    every short identifier that matches a trusted pattern, is a `DISCOVERED_ENTITY_TYPE` span with
    its inferred type in `resembles`. A discovered span nested in another is dropped. Null, empty and
    PII-free texts get an empty array, and duplicate rows get identical spans. `docs` is read more
    than once, so it should be stored. Null is a valid id. Texts are never truncated, empty input
    returns no rows, and an existing `spans` column is replaced.
    """
    return_type = from_arrow_type(_SPAN_LIST_TYPE).simpleString()
    spans = apply_batch_udf(
        lambda: _find_spans_batch,
        return_type,
        sanitize_text("row.text"),
        col("discovered"),
    )
    row = col("row").withField("spans", spans)
    return _with_discovered_spans(docs, config).select(row.alias("row")).select("row.*")


def redact_pii(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each `find_pii` span with a tag such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged into one tag. Null texts and texts without spans are unchanged.
    """
    text = sanitize_text("row.text")
    redacted = apply_batch_udf(lambda: _redact_batch, "string", text, col("discovered"))
    row = col("row").withField("text", coalesce(redacted, "row.text"))
    return _with_discovered_spans(docs, config).select(row.alias("row")).select("row.*")


def bootstrap_entities(
    mentions: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each seed or discovered `value`, and each trusted `pattern`, from materialised mentions.

    Both DataFrames include `kind` and `confidence`.
    """
    num_partitions = estimate_num_partitions(mentions, mentions.count())
    edges = mentions.select("value", explode("patterns").alias("pattern")).distinct()
    edges = materialize(edges.coalesce(num_partitions))
    seeds = (
        mentions.where(isnotnull("kind"))
        .groupBy("value")
        .agg(F.min("kind").alias("kind"))
    )
    entities = materialize(
        seeds.withColumn("confidence", lit(1.0)).coalesce(num_partitions)
    )
    trusted_patterns = entities.withColumnRenamed("value", "pattern").limit(0)
    for _ in range(config.iterations):
        trusted_patterns = materialize(
            _select_trusted_patterns(edges, entities, config).coalesce(num_partitions)
        )
        discovered = materialize(
            lookup_join(edges, trusted_patterns, ["pattern"])
            .groupBy("value")
            .agg(F.max(struct("confidence", "kind")).alias("best"))
            .select("value", "best.kind", "best.confidence")
            .join(entities, "value", "left_anti")
            .coalesce(num_partitions)
        )
        if discovered.isEmpty():
            break
        entities = entities.union(discovered)
    return entities, trusted_patterns


def _with_discovered_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return each document as a `row` struct with its `discovered` spans (null if there are none)."""
    require_columns(docs, ["doc_id", "text"], "documents")
    mentions = materialize(
        docs.select(*row_key(), inline(extract_mentions(sanitize_text())))
    )
    entities, trusted_patterns = bootstrap_entities(mentions, config)
    spans = lookup_join(
        mentions.where(isnull("kind")).drop("kind"), entities, ["value"]
    )
    spans = spans.select(*ROW_KEY, "start", "end", "kind", "confidence")
    if not trusted_patterns.isEmpty():
        spans = spans.unionByName(_find_short_identifier_spans(docs, trusted_patterns))
    discovered = materialize(
        spans.withColumnRenamed("kind", "resembles")
        .withColumn("kind", lit(DISCOVERED_ENTITY_TYPE))
        .groupBy(*ROW_KEY)
        .agg(collect_set(struct(*_Span._fields)).alias("discovered"))
    )
    return join_findings(docs, discovered)


def _find_short_identifier_spans(
    docs: DataFrame, trusted_patterns: DataFrame
) -> DataFrame:
    """Find short identifiers matching trusted patterns, with the best match's `kind` and `confidence`."""
    short_mentions = docs.select(
        *row_key(), inline(extract_mentions(sanitize_text(), brief=True))
    )
    candidates = short_mentions.select(
        *ROW_KEY, "start", "end", explode("patterns").alias("pattern")
    )
    return (
        lookup_join(candidates, trusted_patterns, ["pattern"])
        .groupBy(*ROW_KEY, "start", "end")
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select(*ROW_KEY, "start", "end", "best.*")
    )


def _select_trusted_patterns(
    edges: DataFrame, entities: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the patterns whose top-scoring `kind` meets the support and confidence thresholds."""
    stats_by_type = (
        lookup_join(edges, entities, ["value"], "left")
        .groupBy("pattern", "kind")
        .agg(F.sum("confidence").alias("evidence"), count("*").alias("support"))
    )
    scored = stats_by_type.groupBy("pattern").agg(
        F.max(struct("evidence", "kind", "support")).alias("best"),
        F.sum("support").alias("values"),
    )
    confidence = col("best.evidence") / (col("values") + 1)
    return scored.where(
        (col("best.support") >= config.min_support)
        & (confidence >= config.min_confidence)
    ).select("pattern", "best.kind", confidence.alias("confidence"))


def _iter_text_spans(
    texts: pa.Array, discovered: pa.Array
) -> Iterator[tuple[str, list[_Span]]]:
    """Yield each prefiltered text with its seed and discovered spans, sorted by start offset."""
    for text, discovered_spans in zip(
        prefilter_texts(texts), discovered.to_pylist(), strict=True
    ):
        spans = [
            _Span(start, end, kind, kind, 1.0)
            for start, end, kind in find_seed_entities(text)
        ]
        spans += _drop_nested_spans([_Span(**span) for span in discovered_spans or ()])
        yield text, sorted(spans, key=attrgetter("start"))


def _drop_nested_spans(spans: list[_Span]) -> Iterator[_Span]:
    max_end = 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end > max_end:
            max_end = span.end
            yield span


def _find_spans_batch(texts: pa.Array, discovered: pa.Array) -> pa.Array:
    return pa.array(
        [spans for _, spans in _iter_text_spans(texts, discovered)], _SPAN_LIST_TYPE
    )


def _redact_batch(texts: pa.Array, discovered: pa.Array) -> pa.Array:
    """Redact a batch of texts, returning null for those without spans to avoid sending them back."""
    text_spans = _iter_text_spans(texts, discovered)
    return pa.array(
        [_redact(text, spans) if spans else None for text, spans in text_spans],
        "string",
    )


def _redact(text: str, spans: list[_Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
