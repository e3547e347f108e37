"""Read-only quality gates for transaction lines. Failures are returned as rows, never raised."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillscope.functions import rules
from tillscope.operators.cleaning import (
    count_rows_where,
    count_line_occurrences,
    null_counts,
)
from tillscope.operators.stacking import union_with_label
from tillscope.schema import REQUIRED_COLUMNS, TRANSACTION_COLUMNS
from tillscope.sources.scratch import materialize
from tillscope.sources.tables import create_literal_table

_TIMESTAMP_TYPES = (TimestampNTZType, TimestampType)

# Strict types need no conversion; compatible types are looser but still usable for analysis.
STRICT_TYPES = {
    "invoice_date": _TIMESTAMP_TYPES,
    "quantity": IntegralType,
    "unit_price": NumericType,
    "customer_id": IntegralType,
}
COMPATIBLE_TYPES = {**STRICT_TYPES, "quantity": NumericType, "customer_id": NumericType}
TEXT_TYPES = dict.fromkeys(
    ["invoice_no", "stock_code", "description", "country"], StringType
)

ROW_VIOLATION_COLUMNS = (
    "missing_customer_id",
    "duplicate_rows",
    "invalid_rows_remaining",
)


def get_column_types(df: DataFrame) -> DataFrame:
    """Return each column's position, name and Spark type without reading any data."""
    rows = [(position, *column) for position, column in enumerate(df.dtypes, start=1)]
    return create_literal_table(
        df.sparkSession, rows, "position int, column_name string, type string"
    )


def _find_missing_columns(lines: DataFrame) -> list[str]:
    return [name for name in TRANSACTION_COLUMNS if name not in lines.columns]


def _find_unexpected_columns(
    lines: DataFrame, group_cols: Sequence[str] = ()
) -> list[str]:
    return [
        name
        for name in lines.columns
        if name not in (*TRANSACTION_COLUMNS, *group_cols)
    ]


def _type_mismatches(
    lines: DataFrame, accepted_types: Mapping[str, type | tuple[type, ...]]
) -> Column:
    if _find_missing_columns(lines):
        return lit(None).cast("string")
    types = {field.name: field.dataType for field in lines.schema}
    return lit(
        ",".join(
            name
            for name in accepted_types
            if not isinstance(types[name], accepted_types[name])
        )
    )


def _schema_diff_columns(
    lines: DataFrame, group_cols: Sequence[str] = ()
) -> dict[str, Column]:
    return {
        "missing_columns": lit(",".join(_find_missing_columns(lines))),
        "unexpected_columns": lit(
            ",".join(_find_unexpected_columns(lines, group_cols))
        ),
    }


def all_equal(value: int | str, *columns: str) -> Column:
    """Check that all `columns` equal `value`. A null (a skipped check) evaluates to false."""
    return reduce(and_, [col(name).eqNullSafe(value) for name in columns])


def _count_row_violations(
    lines: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count` and `ROW_VIOLATION_COLUMNS` (null if a column is missing) per group."""
    if _find_missing_columns(lines):
        placeholders = [
            lit(None).cast("long").alias(name) for name in ROW_VIOLATION_COLUMNS
        ]
        return lines.groupBy(*group_cols).agg(
            count("*").alias("row_count"), *placeholders
        )
    # Type mismatches are reported separately, so the rules use a best-effort cast via string.
    numeric_casts = {
        name: col(name).cast("string").try_cast("double")
        for name in ("quantity", "unit_price")
        if not isinstance(lines.schema[name].dataType, NumericType)
    }
    return (
        count_line_occurrences(lines, group_cols)
        .withColumns({"invoice_no": col("invoice_no").cast("string"), **numeric_casts})
        .groupBy(*group_cols)
        .agg(
            count_rows_where().alias("row_count"),
            count_rows_where(isnull("customer_id")).alias("missing_customer_id"),
            (count_rows_where() - count("*")).alias("duplicate_rows"),
            count_rows_where(rules.is_invalid()).alias("invalid_rows_remaining"),
        )
    )


def check_required_fields(
    lines: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Check each group for nulls in required columns and report the first failing column."""
    counts = lines.groupBy(*group_cols).agg(
        count("*").alias("row_count"), *null_counts([*REQUIRED_COLUMNS, "description"])
    )
    has_nulls = {name: col(name) > 0 for name in REQUIRED_COLUMNS}
    return counts.select(
        *group_cols,
        "row_count",
        all_equal(0, *REQUIRED_COLUMNS).alias("accepted"),
        coalesce(*[when(cond, name) for name, cond in has_nulls.items()]).alias(
            "failed_column"
        ),
        coalesce(*[when(cond, col(name)) for name, cond in has_nulls.items()]).alias(
            "failed_nulls"
        ),
        col("description").alias("description_nulls"),
    )


def check_filtering(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Check each group for column mismatches, null customer IDs, duplicates and invalid lines."""
    schema_issues = _schema_diff_columns(lines, group_cols)
    verified = all_equal("", *schema_issues) & all_equal(0, *ROW_VIOLATION_COLUMNS)
    return (
        _count_row_violations(lines, group_cols)
        .withColumns(schema_issues)
        .withColumn("verified", verified)
    )


def check_types(lines: DataFrame) -> DataFrame:
    """Check that the table has exactly the expected columns and needs no type conversion."""
    schema_issues = {
        **_schema_diff_columns(lines),
        "dtype_issues": _type_mismatches(lines, STRICT_TYPES),
    }
    counts = lines.agg(count("*").alias("row_count"))
    return counts.withColumns(schema_issues).withColumn(
        "verified", all_equal("", *schema_issues)
    )


def check_outliers(
    lines: DataFrame, filtering_result: DataFrame | None = None
) -> DataFrame:
    """Validate the schema, types and rows. Outliers do not fail the check.

    Pass the `check_filtering` output for the same lines as `filtering_result` to avoid recounting.
    """
    type_issues = _type_mismatches(lines, {**COMPATIBLE_TYPES, **TEXT_TYPES})
    return (
        (check_filtering(lines) if filtering_result is None else filtering_result)
        .withColumn("dtype_issues", type_issues)
        .withColumn("verified", col("verified") & all_equal("", "dtype_issues"))
    )


def check_grain(lines: DataFrame) -> DataFrame:
    """Check the table for invoice-line grain: expected columns in order, no null customer IDs."""
    null_id_count = (
        lit(None) if _find_missing_columns(lines) else count_if(isnull("customer_id"))
    )
    return lines.agg(
        count("*").alias("row_count"),
        lit(tuple(lines.columns) == TRANSACTION_COLUMNS).alias("transaction_level"),
        null_id_count.cast("long").alias("missing_customer_id"),
    ).withColumn(
        "verified", col("transaction_level") & all_equal(0, "missing_customer_id")
    )


def summarise_checks(lines: DataFrame) -> DataFrame:
    """Return the results and details of all four gates, with nulls for inapplicable fields."""
    filtering_result = materialize(check_filtering(lines))
    results = {
        "filtering": filtering_result,
        "types": check_types(lines),
        "outliers": check_outliers(lines, filtering_result),
        "grain": check_grain(lines),
    }
    observed_dtypes = ",".join(
        f"{name}:{spark_type}" for name, spark_type in lines.dtypes
    )
    return union_with_label("gate", results).select(
        "gate",
        "row_count",
        "verified",
        *[column.alias(name) for name, column in _schema_diff_columns(lines).items()],
        lit(observed_dtypes).alias("observed_dtypes"),
        "dtype_issues",
        "transaction_level",
        *ROW_VIOLATION_COLUMNS,
    )


def run_final_checks(
    lines: DataFrame, raw_intact: bool, expected_rows: int | None = None
) -> DataFrame:
    """Run all checks and return a single row with a PASSED or FAILED decision.

    `raw_intact` indicates whether the raw data still matches its recorded fingerprint.
    `expected_rows` is the row count recorded during cleaning, if available.
    """
    count_matches = (
        lit(True) if expected_rows is None else col("row_count") == expected_rows
    )
    flags = {
        "schema_valid": lit(sorted(lines.columns) == sorted(TRANSACTION_COLUMNS)),
        "dtypes_valid": _type_mismatches(lines, COMPATIBLE_TYPES).eqNullSafe(""),
        "customerid_valid": all_equal(0, "missing_customer_id"),
        "duplicates_valid": all_equal(0, "duplicate_rows"),
        "invalid_records_valid": all_equal(0, "invalid_rows_remaining"),
        "transaction_level_valid": count_matches
        & (tuple(lines.columns) == TRANSACTION_COLUMNS),
        "raw_integrity_valid": lit(raw_intact),
    }
    return (
        _count_row_violations(lines)
        .withColumns(flags)
        .drop(*ROW_VIOLATION_COLUMNS)
        .withColumn("verified", all_equal(True, *flags))
        .withColumn("decision", when(col("verified"), "PASSED").otherwise("FAILED"))
    )


def build_unreadable_result(spark: SparkSession, raw_intact: bool) -> DataFrame:
    """Build the `run_final_checks` result for unreadable data: empty schema, null row count."""
    empty_df = spark.range(0).select()
    return run_final_checks(empty_df, raw_intact).withColumn(
        "row_count", lit(None).cast("long")
    )
