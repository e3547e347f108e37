import random
from dataclasses import replace
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, lower, sha2, unhex
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    to_multiset,
    with_conflicting_columns,
    documents,
    generate_text,
    read_rows,
)
from tillscope.llm import batches, queries
from tillscope.llm.token_counts import count_tokens
from tillscope.llm.tokenizer_file import TokenizerFile

CHARACTERS = "  \n\n\t\r'.,<|>-_19aAstéß日▁\x00\x1c\x85\xa0\u2003\u3000🙂"
FRAGMENTS = [*CHARACTERS, "'ll", "<|endoftext|>", "the"]


@pytest.mark.parametrize(
    "name", [queries.PIECE_MODEL, queries.BYTE_MODEL, "word_bpe_49k.json"]
)
def test_chunked_encoding_matches_library_token_ids(name, piece_library, monkeypatch):
    monkeypatch.setattr(batches, "_MEMO_BYTES", 400_000)
    rng = random.Random(0)
    tokenizer = TokenizerFile.read(name)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))) for _ in range(30_000)
    ]
    texts += [text for text in EDGE_CASE_TEXTS[:-1] if text is not None]
    if tokenizer.library == "tokenizers":
        reference_tokenizer = Tokenizer.from_buffer(tokenizer.content)
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
    else:
        expected = piece_library.encode(texts)
    encode, text_array, actual = tokenizer.encoder(), pa.array(texts), []
    for start in range(0, len(texts), 500):
        ids, offsets = encode(text_array[start : start + 500])
        actual += [ids[low:high].tolist() for low, high in pairwise(offsets)]
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, actual, expected)
        if actual_ids != expected_ids
    ] == []


def expected_counts(rows, tokenizer):
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return to_multiset(
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, piece_file, piece_library, tmp_path
):
    cache_path = str(tmp_path / "cache")
    next_batch = [*EDGE_CASE_ROWS[:6], *[(n, generate_text("new")) for n in range(9)]]
    n_distinct = len({text or "" for _, text in EDGE_CASE_ROWS})
    for rows, expected_entries in [
        (EDGE_CASE_ROWS, n_distinct),
        (next_batch, n_distinct + 1),
        (next_batch, n_distinct + 1),
    ]:
        counts_df = count_tokens(
            with_conflicting_columns(documents(spark, rows), "n_tokens"),
            piece_file,
            cache_path,
        )
        assert to_multiset(counts_df) == expected_counts(rows, piece_library)
        assert spark.read.parquet(cache_path).count() == expected_entries


def test_cache_hits_require_same_tokenizer(spark, byte_file, tmp_path):
    docs = documents(spark, [(1, "Hello"), (2, "HELLO")])
    cache_df = docs.select(unhex(sha2(lit("hello"), 256)), lit(77).cast("long"))
    cache_df.toDF("digest", "n_tokens").write.parquet(
        f"{tmp_path}/tokenizer={byte_file.digest}"
    )
    modified_file = replace(byte_file, content=byte_file.content + b"\n")
    for tokenizer, n_tokens in [(byte_file, 77), (modified_file, 1)]:
        counts_df = count_tokens(docs, tokenizer, str(tmp_path), normalise=lower)
        assert to_multiset(counts_df) == to_multiset(
            [(1, 5, n_tokens), (2, 5, n_tokens)]
        )


def test_heavily_duplicated_text_is_encoded_once(
    spark, piece_file, piece_library, tmp_path, without_broadcasts
):
    rows = [(n, generate_text(n % 3 and n)) for n in range(60)]
    for batch, expected_entries in [(rows[:30], 21), (rows, 41)]:
        counts_df = count_tokens(documents(spark, batch), piece_file, str(tmp_path))
        assert to_multiset(counts_df) == expected_counts(batch, piece_library)
        assert spark.read.parquet(str(tmp_path)).count() == expected_entries


def test_empty_table(spark, piece_file, tmp_path):
    assert count_tokens(documents(spark, []), piece_file, str(tmp_path)).count() == 0


def test_query_matches_reference_tokenizer(spark, small_dir, piece_library):
    rows = queries.cached_token_counts(spark, small_dir).collect()
    expected = expected_counts(read_rows(spark, small_dir), piece_library)
    assert to_multiset(row[:3] for row in rows) == expected
    assert all(row.over_limit == (row.n_tokens > 4096) for row in rows)
