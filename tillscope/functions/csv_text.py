"""Column expressions for splitting CSV text and strictly parsing its values.

Spark's CSV reader applies one schema to all files, `from_csv` parses a single record, and neither
reports unclosed quotes. These expressions allow each file to be validated against its own header.
All patterns are possessive, so they run in linear time and constant stack on fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    from_csv,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
# An opening quote must start the field. An unclosed quote consumes the rest of the input.
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_TEXT}'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_TEXT}'
_LINE_WITHOUT_QUOTES = r'[^"\r\n]++(?=\r?\n)'
_RECORD = rf"{_LINE_WITHOUT_QUOTES}|(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_RECORD = rf'\A(?:{_CLOSED_FIELD},)*+"{_QUOTED_CONTENT}\z'
# Strict patterns: no text after a closing quote, and line breaks only inside quoted fields.
_VALID_FIELD = rf'"{_QUOTED_CONTENT}"|(?!")[^,\n]*+'
_VALID_RECORD = rf"\A(?:{_VALID_FIELD})(?:,(?:{_VALID_FIELD}))*+\z"

_INTEGER = r"\A-?[0-9]++\z"
_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_DOUBLE = r"\A(?:-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[Ee][+-]?[0-9]++)?|NaN|-?Inf(?:inity)?)\z"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-5][0-9]"
_TIMESTAMP = rf"\A{_DATE} {_TIME}\z"
_PRECISE_TIMESTAMP = rf"\A{_DATE}[ T]{_TIME}(?:\.[0-9]{{1,6}}0*+)?\z"


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes and strip any byte order mark. Return null for invalid UTF-8."""
    text = content.cast("string")
    start = when(text.startswith("\ufeff"), 2).otherwise(1)
    return when(is_valid_utf8(text), substr(text, start))


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping line endings and blank lines outside quotes."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a record ends inside a quoted field, which only a file's last record can."""
    return record.rlike(_UNCLOSED_RECORD)


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'\A"({_QUOTED_CONTENT})"?'
    content = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    suffix = regexp_replace(field, quoted_pattern, "")
    stripped = replace(field, lit('"'))
    only_outer_quotes = field.endswith('"') & (
        octet_length(field) - octet_length(stripped) == 2
    )
    return (
        when(~field.startswith('"'), field)
        .when(only_outer_quotes, stripped)
        .otherwise(concat(content, suffix))
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. Empty fields become null."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    plain_fields = split(record, ",")
    fields = when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        plain_fields
    )
    return transform(fields, lambda field: when(octet_length(field) > 0, field))


def split_fields_strict(record: Column) -> Column:
    """Split a record into raw fields. Return null for invalid UTF-8 or malformed quoting."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_VALID_FIELD})"), 1
    )
    return (
        when(~is_valid_utf8(record), None)
        .when(~record.contains('"'), split(record, ","))
        .when(record.rlike(_VALID_RECORD), raw_fields)
    )


def parse_field(field: Column) -> Column:
    """Unquote a field from `split_fields_strict`. An empty field becomes null unless quoted."""
    content = substr(field, lit(2), length(field) - 2)
    unquoted = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def as_integer(field: Column) -> Column:
    """Parse digits with an optional minus sign as a long; null if invalid or out of range."""
    return when(field.rlike(_INTEGER), field.try_cast("long"))


def as_number(field: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double; null if invalid."""
    return when(field.rlike(_NUMBER), field.try_cast("double"))


def as_timestamp(field: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss timestamp; null if invalid."""
    return when(field.rlike(_TIMESTAMP), field.try_cast("timestamp_ntz"))


def as_double(field: Column) -> Column:
    """Parse like `as_number`, but accept any double, including exponents, NaN and infinity."""
    return when(field.rlike(_DOUBLE), field.try_cast("double"))


def as_precise_timestamp(field: Column, pattern: str | None = None) -> Column:
    """Parse like `as_timestamp`, allowing a T separator and microseconds, or by `pattern` if set."""
    if pattern:
        options = {
            "timestampNTZFormat": pattern,
            "sep": "\N{INFORMATION SEPARATOR ONE}",
        }
        return from_csv(field, "moment timestamp_ntz", options)["moment"]
    return when(field.rlike(_PRECISE_TIMESTAMP), field.try_cast("timestamp_ntz"))


def infer_type(values: Column) -> Column:
    """Infer the narrowest type that fits an array of non-null fields."""

    def all_parse_with(parser) -> Column:
        return forall(values, lambda value: parser(value).isNotNull())

    return (
        when(size(values) == 0, "empty")
        .when(all_parse_with(as_integer), "integer")
        .when(all_parse_with(as_number), "number")
        .when(all_parse_with(as_timestamp), "timestamp")
        .otherwise("text")
    )
