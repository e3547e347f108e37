"""Read-only quality gates that validate the raw text of each CSV export.

Missing, empty or unreadable files are skipped and produce no result row. As with loading, each
file is processed within a single row, so no shuffle is needed.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_repeat,
    array_sort,
    col,
    concat,
    get,
    inline,
    isnull,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from tillscope.functions import csv_text
from tillscope.functions.rules import CANCELLATION_PREFIX
from tillscope.operators.exports import missing_header_columns, get_field, parse_files
from tillscope.operators.gates import ROW_VIOLATION_COLUMNS, TEXT_TYPES, all_equal
from tillscope.schema import TRANSACTION_COLUMNS

_NUMERIC = ["integer", "number"]

# Strict types need no conversion; compatible types are looser but still usable for analysis.
STRICT_CSV_TYPES = {
    "invoice_date": ["timestamp"],
    "quantity": ["integer"],
    "unit_price": _NUMERIC,
    "customer_id": ["integer"],
}
COMPATIBLE_CSV_TYPES = {
    **STRICT_CSV_TYPES,
    "quantity": _NUMERIC,
    "customer_id": _NUMERIC,
    **dict.fromkeys(TEXT_TYPES, ["text", "timestamp"]),
}


def _parse_readable_files(files: DataFrame) -> DataFrame:
    return (
        parse_files(files.select("file_id", "content"))
        .filter(isnull("fault"))
        .withColumn("row_count", size("records").cast("long"))
    )


def _non_null_values_at(index: Column) -> Column:
    return array_compact(transform("records", lambda record: get(record, index)))


def _when_columns_present(result: Column) -> Column:
    return when(size(missing_header_columns()) == 0, result)


def _type_mismatches(accepted_types: Mapping[str, list[str]]) -> Column:
    def is_mismatch(rule: Column) -> Column:
        return ~array_contains(
            rule["kinds"], csv_text.infer_type(_non_null_values_at(rule["position"]))
        )

    rules = [
        struct(
            lit(name).alias("name"),
            col("position_of")[name].alias("position"),
            lit(["empty", *types]).alias("kinds"),
        )
        for name, types in accepted_types.items()
    ]
    return _when_columns_present(
        array_join(F.filter(array(*rules), is_mismatch)["name"], ",")
    )


def _count_records(predicate: Callable[[Column], Column]) -> Column:
    return _when_columns_present(size(F.filter("records", predicate)).cast("long"))


def _is_missing_customer(record: Column) -> Column:
    return get_field(record, "customer_id").isNull()


def _is_invalid(record: Column) -> Column:
    return (
        get_field(record, "invoice_no").startswith(CANCELLATION_PREFIX)
        | (csv_text.as_number(get_field(record, "quantity")) <= 0)
        | (csv_text.as_number(get_field(record, "unit_price")) <= 0)
    )


def _count_duplicate_records() -> Column:
    def serialize_record(record: Column) -> Column:
        padding = array_repeat(lit(None).cast("string"), size("header") - size(record))
        return to_json(concat(record, padding))

    # Serialize first: array_distinct hashes strings but compares nested arrays pairwise.
    distinct_count = size(array_distinct(transform("records", serialize_record)))
    return _when_columns_present(col("row_count") - distinct_count)


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return the inferred type and null count of each column in each file."""

    def build_column_struct(name: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("position"),
            name.alias("column_name"),
            _non_null_values_at(index).alias("values"),
        )

    columns = _parse_readable_files(files).select(
        "file_id", "row_count", inline(transform("header", build_column_struct))
    )
    return columns.select(
        "file_id",
        "position",
        "column_name",
        csv_text.infer_type(col("values")).alias("kind"),
        (col("row_count") - size("values")).alias("nulls"),
    )


def check_types(files: DataFrame) -> DataFrame:
    """Check that each file has exactly the expected columns and needs no type conversion."""
    unexpected = F.filter("header", lambda name: ~name.isin(*TRANSACTION_COLUMNS))
    schema_issues = {
        "missing_columns": array_join(missing_header_columns(), ","),
        "unexpected_columns": array_join(unexpected, ","),
        "dtype_issues": _type_mismatches(STRICT_CSV_TYPES),
    }
    verified = all_equal("", *schema_issues) & (size(unexpected) == 0)
    return (
        _parse_readable_files(files)
        .withColumns(schema_issues)
        .select("file_id", "row_count", *schema_issues, verified.alias("verified"))
    )


def check_outliers(files: DataFrame) -> DataFrame:
    """Validate each file's schema, types and records. Outliers do not fail the check."""
    metrics = _parse_readable_files(files).select(
        "file_id",
        "row_count",
        (array_sort("header") == lit(sorted(TRANSACTION_COLUMNS))).alias(
            "columns_valid"
        ),
        _type_mismatches(COMPATIBLE_CSV_TYPES).alias("dtype_issues"),
        _count_records(_is_missing_customer).alias("missing_customer_id"),
        _count_duplicate_records().alias("duplicate_rows"),
        _count_records(_is_invalid).alias("invalid_rows_remaining"),
    )
    verified = (
        col("columns_valid")
        & all_equal("", "dtype_issues")
        & all_equal(0, *ROW_VIOLATION_COLUMNS)
    )
    return metrics.withColumn("verified", verified)


def check_grain(files: DataFrame) -> DataFrame:
    """Check each file for invoice-line grain: expected columns in order, no null customer IDs."""
    metrics = _parse_readable_files(files).select(
        "file_id",
        "row_count",
        (col("header") == lit(list(TRANSACTION_COLUMNS))).alias("transaction_level"),
        _count_records(_is_missing_customer).alias("missing_customer_id"),
    )
    verified = col("transaction_level") & all_equal(0, "missing_customer_id")
    return metrics.withColumn("verified", verified)
