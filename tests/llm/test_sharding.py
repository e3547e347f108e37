import zlib
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    with_conflicting_columns,
    documents,
    generate_text,
    read_rows,
)
from tests.support import get_physical_plan
from tillscope.llm import queries
from tillscope.llm.hilbert import hilbert_index
from tillscope.llm.sharding import assign_shards, compute_shard_bounds, write_shards
from tillscope.sources.tables import create_literal_table

DIMENSIONS = ["lang", "source", "n_chars"]


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    curve_indices = [
        row.curve_index for shard_rows in shards.values() for row in shard_rows
    ]
    assert curve_indices == sorted(curve_indices)
    return shards


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells = [(list(cell),) for cell in product(range(2**bits), repeat=axes)]
    index = hilbert_index([col("cell")[axis] for axis in range(axes)], bits)
    path = sorted(
        create_literal_table(spark, cells, "cell array<int>")
        .select(index, "cell")
        .collect()
    )
    assert [curve_index for curve_index, _ in path] == list(range(len(cells)))
    for (_, current_cell), (_, next_cell) in pairwise(path):
        assert sum(abs(a - b) for a, b in zip(current_cell, next_cell)) == 1


def test_edge_case_rows_are_written_once_with_balanced_row_counts(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *[(7, "same")] * 20]), "Shard", "slot"
    )
    sharded_df = assign_shards(docs, DIMENSIONS, shards=6)
    plan = get_physical_plan(sharded_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    stored_df = write_shards(sharded_df, f"{tmp_path}/shards")
    counts = [
        len(shard_rows) for shard_rows in group_by_shard(stored_df.collect()).values()
    ]
    assert len(counts) == 6 and max(counts) - min(counts) <= 1
    assert to_multiset(stored_df.drop("curve_index", "shard", "slot")) == to_multiset(
        docs.drop("shard", "slot")
    )


def test_shard_bytes_are_balanced_despite_skew_from_duplicates(
    spark, without_broadcasts
):
    rows = [
        (n, generate_text(0) if n % 3 == 0 else generate_text(n, n % 150))
        for n in range(600)
    ]
    docs = documents(spark, rows)
    assignments = assign_shards(docs, DIMENSIONS, shards=7, balance="bytes").collect()
    sizes = [
        [len(row.text.encode()) + 1 for row in shard]
        for shard in group_by_shard(assignments).values()
    ]
    mean_shard_bytes = sum(map(sum, sizes)) / 7
    max_doc_bytes = max(map(max, sizes))
    assert len(sizes) == 7 and all(
        abs(sum(shard) - mean_shard_bytes) <= max_doc_bytes for shard in sizes
    )
    resharded_df = assign_shards(
        docs.repartition(5, "text"), DIMENSIONS, shards=7, balance="bytes"
    )
    assert to_multiset(resharded_df) == to_multiset(assignments)


def test_filter_on_either_dimension_prunes_most_shards(spark):
    days = [date(2024, 1, 1) + timedelta(days=n**2) for n in range(16)]
    grid = [
        (n, "x", day, 1.5**power)
        for n, (day, power) in enumerate(product(days, range(16)))
    ]
    docs = create_literal_table(
        spark, grid, "doc_id long, text string, day date, rank double"
    )
    bounds = compute_shard_bounds(
        assign_shards(docs, ["day", "rank"], 16), ["day", "rank"]
    ).collect()
    assert sum(row.min_day <= days[5] <= row.max_day for row in bounds) == 4
    assert sum(row.min_rank <= 1.5**9 <= row.max_rank for row in bounds) == 4


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_fewer_documents_than_shards(spark, tmp_path, rows):
    sharded_df = assign_shards(documents(spark, rows), DIMENSIONS, shards=4)
    stored_df = write_shards(sharded_df, f"{tmp_path}/shards")
    assert to_multiset(stored_df.select("doc_id", "text", "slot")) == to_multiset(
        (*row, 0) for row in rows
    )


def test_query_returns_metadata_for_every_stored_document(spark, small_dir):
    result_df = queries.hilbert_shards(spark, small_dir)
    encoded = [(doc_id, text.encode()) for doc_id, text in read_rows(spark, small_dir)]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows") for doc_id, data in encoded
    ]
    assert to_multiset(
        result_df.select("doc_id", "size", "text_crc32", "law")
    ) == to_multiset(expected)
    assert list(group_by_shard(result_df.collect())) == list(range(16))
