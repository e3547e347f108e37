"""Tests for cleaning rules, quality gates, fingerprints and reconciliation on known bad data."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.support import assert_rows, column_values, line, make_lines_df
from tillscope.errors import InvalidDataError
from tillscope.jobs.analysis import run_overview
from tillscope.jobs.cleaning import CleaningStats
from tillscope.operators import cleaning, gates, integrity, segments
from tillscope.schema import CHAMPIONS, REQUIRED_COLUMNS

VALID_LINES = [
    line(),
    line(invoice_no="A2", customer_id=2, description=None, quantity=80_000),
]


@pytest.mark.parametrize("name", REQUIRED_COLUMNS)
def test_null_in_required_column_raises_with_name_and_count(spark, name):
    with pytest.raises(InvalidDataError, match=rf"{name} \(2\)"):
        cleaning.require_complete(
            make_lines_df(spark, *VALID_LINES, *[line(**{name: None})] * 2)
        )


def test_validity_rules_allow_nulls_and_borderline_values(spark):
    valid = [
        *VALID_LINES,
        line(invoice_no="c1"),
        line(invoice_no=" C1"),
        line(unit_price=1e-9),
    ]
    incomplete = [line(**{name: None}) for name in REQUIRED_COLUMNS]
    invalid = [line(invoice_no="C1"), line(quantity=0), line(unit_price=float("nan"))]
    lines = make_lines_df(spark, *valid, *incomplete, *invalid)
    assert_rows(cleaning.drop_invalid(lines), valid + incomplete)
    assert_rows(cleaning.purchases(lines.union(lines)), valid)


def test_column_types(spark):
    types = gates.get_column_types(
        make_lines_df(spark).select("invoice_date", "quantity")
    )
    assert_rows(
        types, [(1, "invoice_date", "timestamp_ntz"), (2, "quantity", "bigint")]
    )


def append_row(**overrides):
    return lambda df: df.union(make_lines_df(df.sparkSession, line(**overrides)))


def cast_column(name, spark_type):
    return lambda df: df.withColumn(name, col(name).try_cast(spark_type))


ALL_GATES = "filtering types outliers grain"
ALL_CHECKS = "schema dtypes customerid duplicates invalid_records transaction_level"

# Fault name -> (transform that injects it, expected failed gates, expected failed final checks).
FAILURE_CASES = {
    "none": (lambda df: df, "", ""),
    "lost column": (lambda df: df.drop("country"), ALL_GATES, ALL_CHECKS),
    "aggregate column": (
        lambda df: df.withColumn("frequency", lit(1)),
        ALL_GATES,
        "schema transaction_level",
    ),
    "reordered": (lambda df: df.select(df.columns[::-1]), "grain", "transaction_level"),
    "no customer": (
        append_row(customer_id=None),
        "filtering outliers grain",
        "customerid",
    ),
    "repeat": (append_row(), "filtering outliers", "duplicates"),
    "cancellation": (
        append_row(invoice_no="C9"),
        "filtering outliers",
        "invalid_records",
    ),
    "date as text": (cast_column("invoice_date", "string"), "types outliers", "dtypes"),
    "price as text": (cast_column("unit_price", "string"), "types outliers", "dtypes"),
    "fractional quantity": (cast_column("quantity", "double"), "types", ""),
    "numeric country": (cast_column("country", "int"), "outliers", ""),
    "quantity as date": (
        lambda df: df.withColumn("quantity", col("invoice_date")),
        "types outliers",
        "dtypes",
    ),
}


@pytest.mark.parametrize("fault", FAILURE_CASES)
def test_each_fault_fails_only_expected_gates(spark, fault):
    inject_fault, failed_gates, failed_checks = FAILURE_CASES[fault]
    lines = inject_fault(make_lines_df(spark, *VALID_LINES))
    gate_results = gates.summarise_checks(lines).collect()
    assert column_values(gate_results, "gate", verified=False) == failed_gates.split()

    checks = gates.run_final_checks(lines, raw_intact=True).first().asDict()
    failed = [
        name
        for name, passed in checks.items()
        if name.endswith("_valid") and not passed
    ]
    assert failed == [f"{check}_valid" for check in failed_checks.split()]
    assert checks["decision"] == ("FAILED" if failed else "PASSED")


def test_gates_report_failure_reasons(spark):
    lines = make_lines_df(
        spark, *VALID_LINES, line(), line(customer_id=None), line(quantity=0)
    )
    invalid_lines = cast_column("unit_price", "string")(lines).withColumn(
        "frequency", lit(1)
    )
    row = gates.summarise_checks(invalid_lines).filter("gate = 'outliers'").first()
    assert (row.unexpected_columns, row.dtype_issues) == ("frequency", "unit_price")
    assert "unit_price:string" in row.observed_dtypes.split(",")
    assert [row[name] for name in gates.ROW_VIOLATION_COLUMNS] == [1, 1, 1]
    gate_results = gates.summarise_checks(lines.drop("country", "quantity")).collect()
    assert column_values(gate_results, "missing_columns") == ["quantity,country"] * 4


def test_revenue_overflow_error_reports_quantity_and_price(spark):
    with pytest.raises(PySparkException, match="quantity 2 at unit_price 1.0E35"):
        segments.segment_customers(
            make_lines_df(spark, line(quantity=2, unit_price=1e35))
        )


def test_fingerprint_detects_changes_and_ignores_row_order(spark):
    variants = {
        "two_more_copies": [*VALID_LINES, VALID_LINES[0], VALID_LINES[0]],
        "two_other_copies": [*VALID_LINES, VALID_LINES[1], VALID_LINES[1]],
        "emptied": [line(description=""), VALID_LINES[1]],
        "nulled": [line(description=None), VALID_LINES[1]],
        "moved_past_a_null": [line(stock_code=None, description="S1"), VALID_LINES[1]],
        "moved_border": [line(stock_code="S1l", description="amp"), VALID_LINES[1]],
        "upper_case": [line(description="Lamp"), VALID_LINES[1]],
        "nothing": [],
    }
    tables = {name: make_lines_df(spark, *rows) for name, rows in variants.items()}
    tables["copy"] = make_lines_df(spark, *VALID_LINES[::-1]).repartition(3)
    rows = integrity.compare_fingerprints(
        make_lines_df(spark, *VALID_LINES), **tables
    ).collect()
    assert sorted(column_values(rows, "dataset", matches_raw=True)) == ["copy", "raw"]
    assert len(set(column_values(rows, "fingerprint"))) == len(variants) + 1


def test_reconciliation_counts_violations_per_stage(spark):
    segmented = segments.segment_customers(make_lines_df(spark, *VALID_LINES))
    scored = segmented.drop("segment")
    result = integrity.reconcile_stages(
        make_lines_df(spark, *VALID_LINES, VALID_LINES[0], line(quantity=-1)),
        scored.union(scored.limit(1)).union(
            scored.limit(1).withColumn("customer_id", lit(None))
        ),
        segmented.withColumn("segment", lit(CHAMPIONS)),
        run_overview(segmented, CleaningStats(2, 2)),
    )
    expected = [
        ("working_set", 4, 2),
        ("rfm", 4, 2),
        ("segments", 2, 2),
        ("report", 5, 3),
    ]
    assert_rows(result.select("stage", "row_count", "violations"), expected)
