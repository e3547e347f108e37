"""The errors that jobs raise on purpose, and the input checks that raise them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType


class InvalidDataError(ValueError):
    """The input cannot be analysed as it is."""


class MissingInputError(FileNotFoundError):
    """A path that a job reads does not exist."""


class UnsafeDestinationError(ValueError):
    """Writing to a destination would damage raw data or unrelated files."""


def require_columns(table: DataFrame, names: Iterable[str], what: str) -> None:
    """Fail unless `table` has all the named columns; the message lists the absent ones, sorted."""
    missing = sorted(set(names) - set(table.columns))
    if missing:
        raise InvalidDataError(f"Missing columns in the {what}: {', '.join(missing)}")


def require_numeric(table: DataFrame, names: Iterable[str], what: str) -> None:
    """Fail unless all the named columns exist and have a numeric type."""
    names = sorted(names)
    require_columns(table, names, what)
    wrong = [
        name
        for name in names
        if not isinstance(table.schema[name].dataType, NumericType)
    ]
    if wrong:
        raise InvalidDataError(
            f"Columns of the {what} must be numeric: {', '.join(wrong)}"
        )


def require_rows(table: DataFrame, what: str) -> None:
    """Fail if `table` is empty. This runs a job, so pass a stored or materialised table."""
    if table.isEmpty():
        raise InvalidDataError(f"The {what} is empty")
