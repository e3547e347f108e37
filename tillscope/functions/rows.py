"""Generator expressions that explode one row into multiple rows."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, lit, sequence, struct, when


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Generate one output row per record of named columns or literals.

    This allows many metrics to be computed in a single scan and then unpivoted to long format.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def explode_range(start: Column, stop: Column) -> Column:
    """Generate one output row per integer from `start` (inclusive) to `stop` (exclusive)."""
    return explode(when(start < stop, sequence(start, stop - 1)))


def evaluate_once(**columns: Column) -> Column:
    """Add the named columns through a single-row generator to avoid repeated evaluation.

    The optimiser inlines a regular column's expression into the filters and array functions that
    use it, where it may run once per element. A generator acts as an optimisation barrier.
    """
    return explode_records([columns])
