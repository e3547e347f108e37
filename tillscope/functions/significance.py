"""Column expressions for test statistics and p-values over pre-aggregated rows.

Tail probabilities are computed directly rather than as 1 - CDF, because on a large customer base
most p-values are far below the precision of a double near 1.
"""

import math
from collections import Counter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    cbrt,
    coalesce,
    java_method,
    lit,
    log,
    nanvl,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    try_divide,
    udf,
    when,
)

SIGNIFICANCE_LEVEL = 0.05
MIN_P_VALUE = 1e-300
_PERFECT_CORRELATION = 1 - 1e-14


def _call_commons_math(class_name: str, method_name: str, *args: Column) -> Column:
    """Call a special function from Commons Math, which is always on the Spark classpath."""
    double_args = [coalesce(arg.cast("double"), lit(math.nan)) for arg in args]
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    return nanvl(
        java_method(java_class, lit(method_name), *double_args).cast("double"),
        lit(None),
    )


def _clamp_p_value(p_value: Column) -> Column:
    return when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def is_non_constant(column: str) -> Column:
    """Check whether a group has multiple distinct values. Unlike a variance check, this is exact."""
    return F.min(column) < F.max(column)


def pearson(x: str, y: str) -> Column:
    """Compute a group's Pearson correlation; null instead of an error if a column is constant."""
    denominator = sqrt(regr_sxx(x, y)) * sqrt(regr_syy(x, y))
    r = when(
        is_non_constant(x) & is_non_constant(y), try_divide(regr_sxy(x, y), denominator)
    )
    return when(F.abs(r) > _PERFECT_CORRELATION, signum(r)).otherwise(r)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return a correlation's two-sided p-value, using Student's t with n - 2 degrees of freedom."""
    p_value = _call_commons_math(
        "Beta", "regularizedBeta", (1 - r) * (1 + r), (n - 2) / 2, lit(0.5)
    )
    return (
        when(r.isNull(), None)
        .when(n == 2, 1.0)
        .when(F.abs(r) == 1, 0.0)
        .otherwise(_clamp_p_value(p_value))
    )


def chi_squared_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability of the chi-squared distribution."""
    return _clamp_p_value(
        _call_commons_math("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)
    )


def two_sided_normal_p_value(z: Column) -> Column:
    """Return twice the upper-tail probability of the standard normal distribution, capped at 1."""
    return when(z <= 0, 1.0).otherwise(
        _clamp_p_value(_call_commons_math("Erf", "erfc", z / math.sqrt(2)))
    )


def skewness_z(skewness: Column, n: Column) -> Column:
    """Return D'Agostino's (1970) z-score for population skewness. `n` must be a double >= 8."""
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    kurtosis = 18 * (n * n + 27 * n - 70) / (variance * (n + 5) * (n + 7) * (n + 9))
    omega = sqrt(2 * kurtosis - 2) - 1
    return asinh(skewness * sqrt((omega - 1) / (2 * variance))) / sqrt(log(omega) / 2)


def kurtosis_z(excess_kurtosis: Column, n: Column) -> Column:
    """Return Anscombe and Glynn's (1983) z-score for population excess kurtosis."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardised = (excess_kurtosis + 6 / (n + 1)) / sqrt(variance)
    skewness = 72 * (n * n - 5 * n + 2) / ((n + 1) * (n + 7) * (n + 9) * sqrt(variance))
    dof = 6 + 8 * (2 + sqrt(skewness**2 + 4)) / skewness**2
    ratio = try_divide(1 - 2 / dof, 1 + standardised * sqrt(2 / (dof - 4)))
    cube_root_variance = 2 / (9 * dof)
    return (1 - cube_root_variance - cbrt(ratio)) / sqrt(cube_root_variance)


def exact_rank_sum_p_value(lower_u: Column, size_a: Column, size_b: Column) -> Column:
    """Return the exact two-sided Mann-Whitney p-value, assuming no ties; null if `lower_u` is null.

    The number of orderings with U <= u is the coefficient of q^u in the Gaussian binomial
    coefficient divided by 1 - q. The Bostan-Mori algorithm (2021) computes it in O(log u) steps, so
    one of the two groups can be arbitrarily large. The helpers are nested so that they are
    serialised to the executors with the UDF.
    """

    def poly_mul(left: dict[int, int], right: dict[int, int]) -> dict[int, int]:
        product: dict[int, int] = Counter()
        for power, coeff in left.items():
            for other_power, other_coeff in right.items():
                product[power + other_power] += coeff * other_coeff
        return product

    def halve_powers(terms: dict[int, int], parity: int) -> dict[int, int]:
        return {
            power // 2: coeff for power, coeff in terms.items() if power % 2 == parity
        }

    def p_value(u: int | None, a: int, b: int) -> float | None:
        if u is None:
            return None
        numer, denom = {0: 1}, {0: 1, 1: -1}
        for i in range(1, min(a, b) + 1):
            numer = poly_mul(numer, {0: 1, max(a, b) + i: -1})
            denom = poly_mul(denom, {0: 1, i: -1})
        while u:
            conjugate = {power: coeff * (-1) ** power for power, coeff in denom.items()}
            numer, denom = halve_powers(
                poly_mul(numer, conjugate), u % 2
            ), halve_powers(poly_mul(denom, conjugate), 0)
            u //= 2
        return min(1.0, 2 * numer[0] / math.comb(a + b, min(a, b)))

    p_value_udf = udf(p_value, "double", useArrow=True)
    return _clamp_p_value(p_value_udf(lower_u.cast("long"), size_a, size_b))
