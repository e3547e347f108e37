import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    with_conflicting_columns,
    documents,
    generate_text,
    read_rows,
)
from tillscope.llm import batches, queries
from tillscope.llm.piece_sampling import Vocabulary, decode_pieces, sample_pieces
from tillscope.sources.tables import create_literal_table


def enumerate_segmentations(data, piece_to_id):
    if not data:
        yield ()
    for end in range(1, len(data) + 1):
        if data[:end] in piece_to_id:
            yield from (
                (piece_to_id[data[:end]], *rest)
                for rest in enumerate_segmentations(data[end:], piece_to_id)
            )


def exact_probabilities(tokenizer, text, alpha):
    vocabulary = Vocabulary.of(tokenizer)
    fallback_ids = set(vocabulary.byte_ids.tolist())
    piece_to_id = {
        piece: n
        for n, piece in enumerate(vocabulary.spellings)
        if n not in fallback_ids
    }
    weights = {
        path: math.exp(alpha * vocabulary.log_probabilities[list(path)].sum())
        for path in enumerate_segmentations(f" {text}".encode(), piece_to_id)
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def collect_sampled_pieces(docs, tokenizer, **options):
    rows = (
        sample_pieces(docs, tokenizer, **options)
        .select("doc_id", "piece_ids")
        .collect()
    )
    return {doc_id: tuple(ids) for doc_id, ids in rows}


@pytest.mark.parametrize(
    ("text", "alpha"), [("the the", 0.1), ("hé  in", 0.0), ("reading", 0.3)]
)
def test_sampled_segmentations_match_exact_distribution(spark, piece_file, text, alpha):
    n_samples = 40_000
    docs = spark.range(n_samples, numPartitions=2).selectExpr(
        "id AS doc_id", f"'{text}' AS text"
    )
    counts = Counter(collect_sampled_pieces(docs, piece_file, alpha=alpha).values())
    probabilities = exact_probabilities(piece_file, text, alpha)
    assert set(counts) <= set(probabilities)
    for path, prob in probabilities.items():
        assert (
            abs(counts[path] - n_samples * prob) <= 5 * math.sqrt(n_samples * prob) + 2
        )


def test_sampling_depends_only_on_seed_key_and_text(spark, piece_file):
    rows = [(n, generate_text(n % 10)) for n in range(40)]
    baseline = collect_sampled_pieces(documents(spark, rows), piece_file)
    assert len(set(baseline.values())) == 40
    repartitioned_docs = documents(
        spark, [(99, generate_text(99)), *rows[::-2]]
    ).repartition(3)
    resampled = collect_sampled_pieces(repartitioned_docs, piece_file)
    assert all(resampled[doc_id] == baseline[doc_id] for doc_id, _ in rows[::-2])
    reseeded = collect_sampled_pieces(documents(spark, rows), piece_file, seed=1)
    assert not set(baseline.values()) & set(reseeded.values())


def test_edge_case_rows_round_trip(spark, piece_file, piece_library):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "piece_ids", "Round_Trip"
    )
    encoded = sample_pieces(docs, piece_file, alpha=0.2)
    rows = decode_pieces(
        encoded.withColumnRenamed("text", "original"), piece_file
    ).collect()
    assert to_multiset((row.doc_id, row.original) for row in rows) == to_multiset(
        EDGE_CASE_ROWS
    )
    for row in rows:
        assert row.text == piece_library.decode(row.piece_ids) == (row.original or "")
        assert row.round_trip and bool(row.piece_ids) == bool(row.original)
        assert min(row.piece_ids, default=3) >= 3


def test_long_text_sampling_is_independent_of_slice_size(
    spark, piece_file, monkeypatch
):
    docs = documents(spark, [(1, generate_text(1, 2_000)), (2, "a" * 900)])
    baseline = collect_sampled_pieces(docs, piece_file)
    monkeypatch.setattr(batches, "_SLICE_BYTES", 200)
    assert collect_sampled_pieces(docs, piece_file) == baseline


def test_decodes_edge_case_piece_ids(spark, piece_file, piece_library):
    word_id, invalid_byte_id = piece_library.piece_to_id(["▁the", "<0xFF>"])
    rows = [(None,), ([],), ([1, word_id, None, word_id, 2],), ([invalid_byte_id],)]
    decoded = decode_pieces(
        create_literal_table(spark, rows, "piece_ids array<int>"), piece_file
    )
    assert [row.text for row in decoded.coalesce(1).collect()] == [
        "",
        "",
        "the the",
        "\ufffd",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_or_null_text_yields_no_pieces(spark, piece_file, rows):
    assert collect_sampled_pieces(documents(spark, rows), piece_file) == {
        doc_id: () for doc_id, _ in rows
    }


def test_rejects_non_sentencepiece_tokenizers(byte_file):
    with pytest.raises(ValueError, match="SentencePiece"):
        Vocabulary.of(byte_file)


def test_query_encodes_every_document(spark, small_dir, piece_library):
    rows = queries.sampled_pieces(spark, small_dir).collect()
    decoded = [(row.doc_id, piece_library.decode(row.piece_ids)) for row in rows]
    assert to_multiset(decoded) == to_multiset(read_rows(spark, small_dir))
