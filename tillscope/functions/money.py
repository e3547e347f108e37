"""Exact decimal arithmetic for monetary amounts.

Floating-point sums depend on addition order, which is nondeterministic on a cluster. Rounding
errors would break ties between customers with equal spend, so amounts stay decimal until output.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    greatest,
    lit,
    raise_error,
    rint,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 4)
_SCALE_FACTOR = 10**MONEY.scale
# Below this limit, an amount times _SCALE_FACTOR fits exactly in both a double and a long.
_FAST_PATH_LIMIT = 1e10


def is_positive_finite(value: Column) -> Column:
    """Check that a value is positive and finite. This excludes NaN, which sorts above infinity."""
    return (value > 0) & (value < float("inf"))


def to_decimal_amount(value: Column, decimal_type: DecimalType = MONEY) -> Column:
    """Cast to decimal, rounding half up to four places by default; null if not finite."""
    return when(F.abs(value) < float("inf"), value.cast(decimal_type))


def line_revenue() -> Column:
    """Compute quantity times unit price as a decimal; null if either is null or not finite.

    Revenue that overflows `MONEY` fails the job with an error reporting the quantity and price.
    """
    quantity = col("quantity")
    price = col("unit_price")
    magnitude = greatest(F.abs(quantity.cast("double")), lit(1)) * F.abs(price)
    overflows = (magnitude >= 10.0 ** (MONEY.precision - MONEY.scale)) & (
        F.abs(price) < float("inf")
    )
    message = format_string(
        "Revenue too large: quantity %s at unit_price %s", quantity, price
    )
    # Spark casts doubles to decimals via strings. Skip that when the scaled price is an integer.
    scaled_price = rint(price.cast("double") * _SCALE_FACTOR)
    use_fast_path = (magnitude < _FAST_PATH_LIMIT) & (
        scaled_price / _SCALE_FACTOR == price
    )
    return (
        when(
            use_fast_path,
            quantity * scaled_price.cast("long") * (Decimal(1) / _SCALE_FACTOR),
        )
        .when(overflows, raise_error(message))
        .otherwise(quantity * to_decimal_amount(price))
    )


def round_ratio_to_cents(numerator: Column, denominator: Column) -> Column:
    """Round a non-negative exact ratio to two decimals, half to even; null on division by zero.

    Decimal division keeps only six places, which can turn a near tie into an exact tie, so the
    remainder determines the rounding direction instead.
    """
    scaled = numerator.cast(MONEY) * 100
    remainder = try_mod(scaled, denominator)
    cents = try_divide(scaled - remainder, denominator)
    excess = 2 * remainder - denominator
    should_round_up = (excess > 0) | ((excess == 0) & (cents % 2 == 1))
    return (cents + should_round_up.cast("int")) / 100


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Call this only after all arithmetic is done."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
