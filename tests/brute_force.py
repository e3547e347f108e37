"""Reference implementations of the statistics, using textbook definitions on plain lists."""

import math
import statistics
from collections import Counter
from functools import cache

import numpy as np


def clamp_p_value(p):
    return 0.0 if p < 1e-300 else min(p, 1.0)


def average_ranks(values):
    sorted_values = np.sort(values)
    left, right = (
        np.searchsorted(sorted_values, values, side) for side in ("left", "right")
    )
    return ((left + right + 1) / 2).tolist()


def scores(values, population=None):
    """Return each value's ascending quintile score within `population` (default: `values`)."""
    population = values if population is None else population

    def score(value):
        non_null = [other for other in population if other is not None]
        twice_midpoint = sum(other < value for other in non_null) + sum(
            other <= value for other in non_null
        )
        return min(5, 5 * twice_midpoint // (2 * len(population)) + 1)

    return [1 if value is None else score(value) for value in values]


def pearson(x, y):
    both_vary = len(set(x)) > 1 and len(set(y)) > 1
    return statistics.correlation(x, y) if both_vary else None


def spearman(x, y):
    return pearson(average_ranks(x), average_ranks(y))


def correlation_p_value(r, n):
    """Compute the two-sided p-value by numerically integrating r's null density over asin(r)."""
    if r is None or n == 2:
        return r and 1.0
    nodes, weights = np.polynomial.legendre.leggauss(400)
    start = math.asin(min(abs(r), 1))
    half_width = (math.pi / 2 - start) / 2
    area = half_width * weights @ np.cos(start + half_width * (nodes + 1)) ** (n - 3)
    scale = math.exp(math.lgamma((n - 1) / 2) - math.lgamma(n / 2 - 1)) / math.sqrt(
        math.pi
    )
    return clamp_p_value(float(2 * scale * area))


def normality_test(values):
    n = len(values)
    if n < 8 or len(set(values)) == 1:
        return None, None
    m2, m3, m4 = (
        np.mean((np.array(values) - np.mean(values)) ** power) for power in (2, 3, 4)
    )

    y = m3 / m2**1.5 * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2 = math.sqrt(2 * (beta - 1)) - 1
    ratio = y / math.sqrt(2 / (w2 - 1))
    z_skew = math.log(ratio + math.sqrt(ratio**2 + 1)) / math.sqrt(
        math.log(math.sqrt(w2))
    )

    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (m4 / m2**2 - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    sqrt_beta1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    sqrt_beta1 *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    cube = (1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4)))
    z_kurtosis = (1 - 2 / (9 * a) - math.cbrt(cube)) / math.sqrt(2 / (9 * a))

    statistic = z_skew**2 + z_kurtosis**2
    return statistic, clamp_p_value(math.exp(-statistic / 2))


def _tie_term(values):
    return sum(size**3 - size for size in Counter(values).values())


def chi_squared_tail(x, dof):
    if dof <= 2:
        return math.exp(-x / 2) if dof == 2 else math.erfc(math.sqrt(x / 2))
    term = (x / 2) ** (dof / 2 - 1) * math.exp(-x / 2) / math.gamma(dof / 2)
    return chi_squared_tail(x, dof - 2) + term


def kruskal_wallis(groups):
    pooled = [value for group in groups for value in group]
    n = len(pooled)
    if len(groups) < 2 or min(map(len, groups)) < 2 or len(set(pooled)) == 1:
        return None, None
    ranks = dict(zip(pooled, average_ranks(pooled)))
    rank_sum_term = sum(
        sum(ranks[value] for value in group) ** 2 / len(group) for group in groups
    )
    h = (12 / (n * (n + 1)) * rank_sum_term - 3 * (n + 1)) / (
        1 - _tie_term(pooled) / (n**3 - n)
    )
    return h, clamp_p_value(chi_squared_tail(max(h, 0), len(groups) - 1))


@cache
def _count_orderings(a, b, u):
    """Count the orderings of two samples of sizes `a` and `b` whose U statistic is at most `u`."""
    if u < 0 or a == 0 or b == 0:
        return int(u >= 0)
    return _count_orderings(a - 1, b, u - b) + _count_orderings(a, b - 1, u)


def mann_whitney(sample_a, sample_b):
    a = len(sample_a)
    b = len(sample_b)
    tie_term = _tie_term(sample_a + sample_b)
    if not a or not b:
        return None, None
    u = sum((x > y) + (x == y) / 2 for x in sample_a for y in sample_b)
    if min(a, b) <= 8 and not tie_term:
        return u, clamp_p_value(
            2 * _count_orderings(a, b, min(u, a * b - u)) / math.comb(a + b, a)
        )
    variance = a * b / 12 * (a + b + 1 - tie_term / ((a + b) * (a + b - 1)))
    if variance == 0:
        return u, 1.0
    return u, clamp_p_value(
        math.erfc((abs(u - a * b / 2) - 0.5) / math.sqrt(2 * variance))
    )


def roc_auc(risk_scores, labels):
    positive_ranks = [
        rank for rank, label in zip(average_ranks(risk_scores), labels) if label
    ]
    n_pos = len(positive_ranks)
    return (sum(positive_ranks) - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(risk_scores) - n_pos)
    )
