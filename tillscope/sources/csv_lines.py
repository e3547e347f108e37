"""CSV reader for transaction lines, with per-file headers and strict type parsing."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    is_valid_utf8,
    isnull,
    left,
    lit,
    make_valid_utf8,
    size,
    struct,
    when,
)

from tillscope.functions import csv_text
from tillscope.functions.rows import evaluate_once
from tillscope.operators.joins import lookup_join
from tillscope.schema import TRANSACTION_COLUMNS
from tillscope.sources.csv_records import CsvRecords, first_fault_of, read_records
from tillscope.sources.scratch import spool

_MAX_EXCERPT_LENGTH = 80


@dataclass(frozen=True)
class CsvLayout:
    """A source system's CSV format: its eight header names, timestamp format and encoding.

    `compression`, such as "gzip", applies only to writes. Reads infer it from the file extension.
    """

    header: tuple[str, ...] = TRANSACTION_COLUMNS
    timestamp_format: str | None = None
    encoding: str = "UTF-8"
    compression: str | None = None

    def readers(self) -> dict[str, Callable[[Column], Column]]:
        """Return a parser for each non-string column. Parsers return null for invalid input."""
        return {
            "quantity": csv_text.as_integer,
            "invoice_date": partial(
                csv_text.as_precise_timestamp, pattern=self.timestamp_format
            ),
            "unit_price": csv_text.as_double,
            "customer_id": csv_text.as_integer,
        }


def read_csv_lines(
    spark: SparkSession, path: str, layout: CsvLayout, strict: bool
) -> DataFrame:
    """Parse the files once into a materialised table, resolving columns from their headers.

    A malformed record always raises an error naming its file. If `strict`, so does a missing
    transaction column or a value of the wrong type. Otherwise, columns missing from any file are
    dropped and those with unparseable values are returned as strings, so that data quality checks
    can report them.
    """
    csv = read_records(spark, path, layout.encoding)
    columns = _resolve_columns(csv, layout, strict)
    parsers = {
        name: parse for name, parse in layout.readers().items() if name in columns
    }
    parsed = spool(_parse_records(csv, columns, parsers))

    type_error_exprs = [
        concat(
            lit(f"{name} cannot be "), left(f"unread_{name}", lit(_MAX_EXCERPT_LENGTH))
        )
        for name in parsers
    ]
    error_exprs = [col("fault"), *type_error_exprs]
    invalid_records = parsed.filter(coalesce(*error_exprs).isNotNull())
    record_error, *type_errors = invalid_records.agg(
        *map(first_fault_of, error_exprs)
    ).first()
    for error in [record_error, *type_errors] if strict else [record_error]:
        if error:
            raise csv.refusal(*error)

    values = {name: col(f"value_{index}") for index, name in enumerate(columns)}
    for name, error in zip(parsers, type_errors, strict=True):
        if error:
            values[name] = coalesce(f"unread_{name}", values[name].cast("string"))
    return parsed.select(*[value.alias(name) for name, value in values.items()])


def _resolve_columns(
    csv: CsvRecords, layout: CsvLayout, strict: bool
) -> dict[str, str]:
    """Map output columns to header names, using the order of a mismatched header if one exists."""
    expected = lit(list(layout.header))
    missing_expr = array_except(expected, "names")
    error_message = concat(lit("it lacks "), array_join(missing_expr, ", "))
    error, (_, header_order), missing, extra = csv.headers.agg(
        first_fault_of(when(size(missing_expr) > 0, error_message)),
        F.max(struct(col("names") != expected, "names")),
        flatten(collect_set(missing_expr)),
        flatten(collect_set(array_except("names", expected))),
    ).first()
    if strict and error:
        raise csv.refusal(*error)
    column_by_header = dict(zip(layout.header, TRANSACTION_COLUMNS, strict=True))
    for name in extra:
        # Spark column names are case-insensitive, so prefix extra columns that would collide.
        column_by_header[name] = (
            f"other {name}" if name.lower() in TRANSACTION_COLUMNS else name
        )
    return {
        column_by_header[name]: name
        for name in (*header_order, *sorted(extra))
        if name not in missing
    }


def _parse_records(
    csv: CsvRecords,
    columns: dict[str, str],
    parsers: dict[str, Callable[[Column], Column]],
) -> DataFrame:
    """Parse records into `file`, `fault`, `value_<index>` and `unread_<column>` (unparsed text)."""
    positions = [
        array_position("names", name).cast("int") - 1 for name in columns.values()
    ]
    layouts = csv.headers.select(
        "file",
        "header_serial",
        size("names").alias("width"),
        *[position.alias(f"place_{index}") for index, position in enumerate(positions)],
    )
    excerpt = make_valid_utf8(left("text", lit(_MAX_EXCERPT_LENGTH)))
    record_error = when(
        ~size("fields").eqNullSafe(col("width")),
        when(~is_valid_utf8("text"), "it is not UTF-8")
        .when(isnull("fields"), concat(lit("misplaced quotes in "), excerpt))
        .otherwise(concat(lit("too many or too few fields in "), excerpt)),
    )
    raw_values = {
        f"value_{index}": csv_text.parse_field(get("fields", col(f"place_{index}")))
        for index in range(len(columns))
    }
    aliases = dict(zip(columns, raw_values, strict=True))
    extracted = (
        lookup_join(csv.records, layouts, ["file"])
        .filter("serial != header_serial")
        .select("file", evaluate_once(fault=record_error, **raw_values))
    )
    typed = extracted.withColumns(
        {name: parse(col(aliases[name])) for name, parse in parsers.items()}
    )
    unparsed_values = {
        f"unread_{name}": when(isnull(name), col(aliases[name])) for name in parsers
    }
    parsed_values = {aliases[name]: col(name) for name in parsers}
    return typed.withColumns(unparsed_values | parsed_values).drop(*parsers)
