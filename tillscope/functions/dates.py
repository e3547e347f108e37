"""Date arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import extract, lit, make_dt_interval, substring_index

from tillscope.errors import InvalidDataError

TimestampLike = datetime | date | str


def moment_literal(moment: TimestampLike | None) -> Column:
    """Build a timestamp literal from a datetime, date or ISO string. Dates default to midnight."""
    if isinstance(moment, str):
        try:
            moment = datetime.fromisoformat(moment)
        except ValueError as error:
            raise InvalidDataError(f"Not an ISO date or time: {moment!r}") from error
    return lit(None if moment is None else moment.isoformat()).cast("timestamp_ntz")


def duration_literal(duration: timedelta) -> Column:
    """Build a day-time interval literal."""
    return make_dt_interval(secs=lit(duration.total_seconds()))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count whole 24-hour periods from `start` to `end`, rounding toward negative infinity.

    Unlike `datediff`, this gives 0 from 18:00 to noon the next day, and -1 for one hour earlier.
    """
    interval = end - start
    truncated_days = extract(lit("DAY"), interval)
    return truncated_days - (interval < make_dt_interval(truncated_days)).cast("long")


def year_month(moment: Column) -> Column:
    """Format a timestamp as yyyy-MM."""
    return substring_index(moment.cast("date").cast("string"), "-", 2)
