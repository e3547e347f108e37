"""Validation rules that identify purchases and give rejection reasons for other lines.

Nulls never violate a validation rule; the required-field policy handles missing values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tillscope.functions.money import is_positive_finite
from tillscope.schema import REQUIRED_COLUMNS

CANCELLATION_PREFIX = "C"


def _null_as_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def is_cancellation() -> Column:
    """Check whether the invoice number starts with an uppercase C; null if it is missing."""
    return col("invoice_no").startswith(CANCELLATION_PREFIX)


def rule_violations() -> dict[str, Column]:
    """Return a non-null violation flag for each rule, keyed by name in order of precedence.

    Cancellations are expected to have negative quantities, so they are exempt from `bad_quantity`.
    """
    cancellation = _null_as_false(is_cancellation())
    return {
        "cancellation": cancellation,
        "bad_quantity": _null_as_false(col("quantity") <= 0) & ~cancellation,
        "bad_price": _null_as_false(~is_positive_finite(col("unit_price"))),
    }


def is_invalid() -> Column:
    """Check whether the line violates any validation rule."""
    cancellation, bad_quantity, bad_price = rule_violations().values()
    return cancellation | bad_quantity | bad_price


def first_violated_rule() -> Column:
    """Return the name of the first violated rule, or null for a valid line."""
    return coalesce(
        *[when(is_violated, name) for name, is_violated in rule_violations().items()]
    )


def first_missing_field() -> Column:
    """Return the name of the first required column that is null, or null for a complete line."""
    return coalesce(*[when(isnull(name), name) for name in REQUIRED_COLUMNS])


def is_purchase() -> Column:
    """Check whether the line is complete and valid. Simple comparisons allow predicate pushdown."""
    return (
        ~is_cancellation()
        & (col("quantity") > 0)
        & is_positive_finite(col("unit_price"))
        & col("customer_id").isNotNull()
        & col("invoice_date").isNotNull()
    )


def is_return() -> Column:
    """Check whether the line is a refund: a cancellation with negative quantity and valid price."""
    return (
        is_cancellation()
        & (col("quantity") < 0)
        & is_positive_finite(col("unit_price"))
    )
