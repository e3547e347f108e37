import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tillscope.sources.tables import create_literal_table

# Synthetic benchmark item and email address.
ITEM = generate_text("item", 30)
ADDRESS = "kim@example.org"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("tables")
    rows = [
        (1, generate_text(1)),
        (2, generate_text(2, 20)),
        (3, generate_text(3).upper()),
        (4, generate_text(3)),
        (5, generate_text(5, 900)),
        (6, f"{generate_text(5, 900)} more"),
        (7, f"{generate_text(7)} {ITEM} {generate_text(70)}"),
        (8, f"{generate_text(8)} {ADDRESS}"),
        (1, generate_text(1)),
        (9, None),
    ]
    documents(spark, rows).write.parquet(f"{table_dir}/documents.parquet")
    benchmark = create_literal_table(spark, [(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{table_dir}/benchmark.parquet")
    return str(table_dir)


def test_each_stage_consumes_previous_stage_output(
    spark, tables, piece_library, tmp_path
):
    encoded = corpus_pipeline.run(spark, tables, str(tmp_path)).collect()
    doc_ids_by_stage = [
        sorted(row.doc_id for row in spark.read.parquet(f"{tmp_path}/{name}").collect())
        for name, _ in corpus_pipeline.STAGES
    ]
    assert doc_ids_by_stage == [
        [1, 1, 4, 5, 6, 7, 8],
        [1, 4, 5, 7, 8],
        *[[1, 4, 5, 8]] * 3,
    ]
    expected_texts = {
        1: generate_text(1),
        4: generate_text(3),
        5: generate_text(5, 900),
        8: f"{generate_text(8)} [EMAIL]",
    }
    actual = [
        (row.doc_id, piece_library.decode(row.piece_ids), row.n_chars)
        for row in encoded
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_and_empty_input(spark, tables, rows, name, stage):
    docs = with_conflicting_columns(documents(spark, rows))
    result = stage(spark, docs, tables)
    assert name == "sentencepiece" or result.dtypes == docs.dtypes
    n_dropped = {"quality_rules": 12, "near_duplicates": 7}.get(name, 0)
    assert len(result.collect()) == max(len(rows) - n_dropped, 0)
