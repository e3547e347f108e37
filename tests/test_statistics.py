import math
import random

import pytest
from pyspark.sql.functions import col, kurtosis, lit, skewness, when

from tests import brute_force
from tests.support import assert_rows, column_values, expected_customers
from tillscope.functions import significance
from tillscope.operators.segments import rank_by_segment
from tillscope.plans import statistics as plans
from tillscope.plans.customers_sql import SEGMENTS_WITHIN_COUNTRY
from tillscope.schema import CHAMPIONS, LOST, METRICS, SEGMENTS


@pytest.fixture(scope="module")
def customers(data_dir):
    return expected_customers(data_dir)


def group_by_segment(customers, metric):
    groups = {
        segment: column_values(customers, metric, segment=segment)
        for segment in SEGMENTS
    }
    return {segment: values for segment, values in groups.items() if values}


def kruskal_across_segments(customers, metric):
    return brute_force.kruskal_wallis(
        list(group_by_segment(customers, metric).values())
    )


def mann_whitney_best_vs_worst(customers, metric):
    best, worst = (
        column_values(customers, metric, segment=segment)
        for segment in (CHAMPIONS, LOST)
    )
    return len(best), len(worst), *brute_force.mann_whitney(best, worst)


def test_normality_matches_brute_force(spark, data_dir, customers):
    expected = []
    for metric in METRICS:
        statistic, p = brute_force.normality_test(column_values(customers, metric))
        expected.append((metric, len(customers), statistic, p, p >= 0.05))
    assert_rows(plans.normality_tests(spark, data_dir), expected)


def test_z_scores_match_published_examples(spark):
    skewed_df = spark.range(1, 9).select(
        when(col("id") == 8, 8000).otherwise(col("id"))
    )
    z = significance.skewness_z(skewness("x"), lit(8.0))
    assert skewed_df.toDF("x").agg(z).first()[0] == pytest.approx(3.571773510360407)
    z = significance.kurtosis_z(kurtosis("id"), lit(20.0))
    assert spark.range(20).agg(z).first()[0] == pytest.approx(-1.7058104152122062)


def test_p_values_are_accurate_for_large_samples(spark):
    n = lit(10_000_000_000)
    p_values_df = spark.range(1).select(
        significance.correlation_p_value(lit(2e-5), n),
        significance.correlation_p_value(lit(0.0), n),
        significance.correlation_p_value(lit(0.3), n),
        significance.chi_squared_p_value(lit(8e9), lit(3)),
        significance.chi_squared_p_value(lit(0.0), lit(1)),
        significance.two_sided_normal_p_value(lit(1e5)),
    )
    assert_rows(p_values_df, [(math.erfc(math.sqrt(2)), 1.0, 0.0, 0.0, 1.0, 0.0)], 1e-5)


def test_exact_rank_sum_p_value_with_one_large_group(spark):
    group_size = 10**12
    p = significance.exact_rank_sum_p_value(
        lit(group_size // 10), lit(1), lit(group_size)
    )
    assert spark.range(1).select(p).first()[0] == pytest.approx(0.2)
