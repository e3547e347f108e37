import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    with_conflicting_columns,
    documents,
    read_rows,
)
from tillscope.errors import MissingInputError
from tillscope.llm import queries, token_store
from tillscope.llm.token_store import (
    TOKEN_ID_DTYPE,
    compress_byte_planes,
    decompress_byte_planes,
)


def encode_token_bytes(text, tokenizer, end_id):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end_id], TOKEN_ID_DTYPE).tobytes()


@pytest.mark.parametrize(
    ("largest", "planes"), [(0, 1), (255, 1), (65_535, 2), (2**32 - 1, 4)]
)
def test_byte_planes_round_trip_ids_of_any_width(largest, planes):
    ids = np.linspace(0, largest, 1_000).astype(TOKEN_ID_DTYPE)
    frames = compress_byte_planes(ids, level=3)
    assert len(frames) == planes and decompress_byte_planes(frames) == ids.tobytes()
    assert zstandard.decompress(frames[0]) == bytes((ids % 256).tolist())


def test_corrupted_byte_plane_raises():
    (frame,) = compress_byte_planes(np.arange(200, dtype=TOKEN_ID_DTYPE), level=3)
    with pytest.raises(zstandard.ZstdError):
        decompress_byte_planes([frame[:50] + b"\xff" + frame[51:]])


def test_edge_case_rows_round_trip_in_order_across_blocks_and_parts(
    spark, byte_file, byte_library, tmp_path, without_broadcasts
):
    path = str(tmp_path)
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS[::-1]), "part", "ids"
    )
    token_store.write_token_store(docs, byte_file, path, end_id=70_000, block_ids=300)
    rows = sorted(
        token_store.read_documents(spark, path).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, encode_token_bytes(text, byte_library, 70_000))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset((row.doc_id, bytes(row.ids)) for row in rows) == to_multiset(
        expected
    )
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)
    *doc_offsets, total_tokens = accumulate((row.n_tokens for row in rows), initial=0)
    assert [row.start for row in rows] == doc_offsets

    index = sorted(token_store.read_index(spark, path).collect())
    block_offsets = list(accumulate((row.n_ids for row in index), initial=0))
    assert block_offsets == [row.start for row in index] + [total_tokens]
    assert (
        1 < len({row.part for row in index}) >= sum(row.n_ids != 300 for row in index)
    )

    stream = b"".join(row.ids for row in rows)
    for start, stop in [
        (299, 1_000),
        (total_tokens - 5, total_tokens + 5),
        (total_tokens, total_tokens + 1),
    ]:
        blocks = sorted(token_store.read_range(spark, path, start, stop).collect())
        assert b"".join(block.ids for block in blocks) == stream[4 * start : 4 * stop]


def test_empty_store_is_readable_and_incomplete_store_raises(
    spark, byte_file, tmp_path
):
    with pytest.raises(MissingInputError, match="index"):
        token_store.read_documents(spark, str(tmp_path))
    token_store.write_token_store(
        documents(spark, []), byte_file, str(tmp_path), end_id=0
    )
    assert token_store.read_documents(spark, str(tmp_path)).count() == 0


def test_query_matches_reference_tokenizer(spark, small_dir, byte_library):
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(spark, small_dir)):
        token_bytes = encode_token_bytes(text, byte_library, 0)
        expected.append((doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes)))
        start += len(token_bytes) // 4
    assert to_multiset(queries.stored_token_ids(spark, small_dir)) == to_multiset(
        expected
    )
