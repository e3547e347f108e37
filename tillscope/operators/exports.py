"""Load CSV exports that arrive as one binary value per file.

A malformed file is rejected entirely instead of having its bad values coerced to null. Each file
is parsed, validated and cast within a single row, so loading needs no shuffle and one bad file
cannot affect another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    concat_ws,
    exists,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tillscope.functions import csv_text
from tillscope.functions.rows import evaluate_once
from tillscope.operators.partitioning import ensure_min_partitions
from tillscope.schema import REQUIRED_COLUMNS, TRANSACTION_COLUMNS

LOADED = "loaded"

# Parsers for the non-string columns.
COLUMN_PARSERS = {
    "quantity": csv_text.as_integer,
    "invoice_date": csv_text.as_timestamp,
    "unit_price": csv_text.as_number,
    "customer_id": csv_text.as_integer,
}


def parse_files(files: DataFrame) -> DataFrame:
    """Replace each file's `content` with its `header` and data `records`, as arrays of fields.

    `fault` is a (status, message) struct for missing, empty or unreadable files, and null
    otherwise. `position_of` holds the index of each transaction column's first header occurrence.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    lines = csv_text.split_records(csv_text.decode_utf8(col("content")))
    with_lines = ensure_min_partitions(files, "file_id").select(
        *passthrough_cols, evaluate_once(absent=isnull("content"), lines=lines)
    )
    with_fields = with_lines.select(
        *passthrough_cols,
        "absent",
        evaluate_once(
            open_quote=csv_text.has_unclosed_quote(try_element_at("lines", lit(-1))),
            fields=transform("lines", csv_text.split_fields),
        ),
    )

    header = get("fields", 0)
    has_extra_fields = exists("fields", lambda record: size(record) > size(header))
    parse_error = (
        when(col("absent"), _status_struct("missing", "The file has no content"))
        .when(
            isnull("fields"),
            _status_struct("unreadable", "The file is not valid UTF-8"),
        )
        .when(size("fields") == 0, _status_struct("empty", "The file is empty"))
        .when(
            col("open_quote"), _status_struct("unreadable", "A quote is never closed")
        )
        .when(
            has_extra_fields,
            _status_struct("unreadable", "A record has more fields than the header"),
        )
    )
    positions = [
        (array_position(header, name) - 1).cast("int").alias(name)
        for name in TRANSACTION_COLUMNS
    ]
    return with_fields.select(
        *passthrough_cols,
        evaluate_once(
            fault=parse_error,
            header=transform(header, lambda name: coalesce(name, lit(""))),
            position_of=struct(*positions),
            records=F.slice("fields", 2, size("fields")),
        ),
    )


def _status_struct(
    status: str, message: str, column_names: Column | None = None
) -> Column:
    details = [] if column_names is None else [array_join(column_names, ", ")]
    return struct(
        lit(status).alias("status"),
        concat_ws(": ", lit(message), *details).alias("message"),
    )


def get_field(record: Column, name: str) -> Column:
    """Return a record's value for a transaction column, or null if it is empty or missing."""
    return get(record, col("position_of")[name])


def missing_header_columns() -> Column:
    """Return the transaction columns missing from the header, in schema order."""
    return array_except(lit(list(TRANSACTION_COLUMNS)), "header")


def _names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving input order."""
    return array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )


def _parse_record(record: Column) -> Column:
    fields = {name: get_field(record, name) for name in TRANSACTION_COLUMNS}
    fields |= {name: parser(fields[name]) for name, parser in COLUMN_PARSERS.items()}
    return struct(*[value.alias(name) for name, value in fields.items()])


def _has_bad_value(name: str) -> Column:
    parse_failures = zip_with(
        col(f"lines.{name}"),
        "records",
        lambda value, record: value.isNull() & get_field(record, name).isNotNull(),
    )
    return array_contains(parse_failures, True)


def validate_files(files: DataFrame, require_complete: bool = False) -> DataFrame:
    """Return each file's `status`, `message`, `records`, `missing_columns` and typed `lines`.

    `lines` is null for rejected files. If `require_complete` is set, files with a null in a
    required column are also rejected.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    parse_error = col("fault")
    missing = col("missing")
    unparseable = col("unreadable")
    typed = parse_files(files).select(
        "*",
        evaluate_once(
            missing=array_sort(missing_header_columns()),
            lines=when(parse_error.isNull(), transform("records", _parse_record)),
        ),
    )
    validated = typed.select(
        "*",
        evaluate_once(
            unreadable=_names_where({n: _has_bad_value(n) for n in COLUMN_PARSERS})
        ),
    )
    load_status = (
        when(parse_error.isNotNull(), parse_error)
        .when(
            size(missing) > 0,
            _status_struct("missing_columns", "The header lacks", missing),
        )
        .when(
            size(unparseable) > 0,
            _status_struct("bad_values", "Values do not parse in", unparseable),
        )
    )
    if require_complete:
        null_cols = _names_where(
            {n: exists(f"lines.{n}", isnull) for n in REQUIRED_COLUMNS}
        )
        load_status = load_status.when(
            size(null_cols) > 0, _status_struct("incomplete", "Nulls in", null_cols)
        )
    load_status = load_status.otherwise(_status_struct(LOADED, "The file loads"))
    return validated.select("*", inline(array(load_status))).select(
        *passthrough_cols,
        "status",
        when(parse_error.isNull(), size("records").cast("long")).alias("records"),
        when(parse_error.isNull(), array_join(missing, ",")).alias("missing_columns"),
        "message",
        when(col("status") == LOADED, col("lines")).alias("lines"),
    )


def extract_loaded_lines(validated: DataFrame) -> DataFrame:
    """Explode loaded files into one typed row per record, numbered from 1 within each file."""
    return (
        validated.filter(col("status") == LOADED)
        .select("file_id", posexplode("lines").alias("index", "line"))
        .select("file_id", (col("index") + 1).cast("long").alias("record_no"), "line.*")
    )


def refused_files(validated: DataFrame) -> DataFrame:
    """Return the rejected files with their names and rejection reasons."""
    return validated.filter(col("status") != LOADED).select(
        "file_id", "file_name", "status", "message"
    )


def get_load_status(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the load status and any failure reason for each received or expected file."""
    validated = validate_files(files.select("file_id", "content")).drop("lines")
    return validated.join(manifest.select("file_id"), "file_id", "full").fillna(
        {"status": "missing", "message": "The file is listed but never arrived"}
    )
