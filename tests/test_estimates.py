"""Test that sketch, sample and bootstrap estimates stay within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests import brute_force
from tests.support import (
    assert_rows,
    column_values,
    expected_customers,
    run_sql,
    make_segmented_df,
)
from tillscope.operators import approximate, bootstrap, campaigns, scoring
from tillscope.plans import estimates, marketing
from tillscope.plans.inputs_sql import WITH_PURCHASES
from tillscope.schema import (
    AVERAGE,
    CHAMPIONS,
    LOST,
    METRICS,
    SCORE_COLUMN_BY_METRIC,
    SEGMENT_SCORE_RANGES,
    SEGMENTS,
)


def test_distinct_counts(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""{WITH_PURCHASES}
        SELECT period, count(DISTINCT customer_id), count(DISTINCT invoice_no)
        FROM (SELECT *, unnest([month, month[:4], 'all']) AS period FROM purchases) GROUP BY 1""",
    )
    expected = {period: counts for period, *counts in zip(*exact.to_pydict().values())}
    rows = estimates.approx_distinct_counts(spark, data_dir).collect()
    assert sorted(column_values(rows, "period")) == sorted(expected)
    for period, *counts in rows:
        assert counts == pytest.approx(expected[period], rel=0.05, abs=2)


def test_line_quartiles(spark, medium_dir):
    lines = run_sql(medium_dir, f"{WITH_PURCHASES} SELECT * FROM purchases").to_pandas()
    rows = estimates.approx_line_quartiles(spark, medium_dir).collect()
    assert len(rows) == 3 * (lines.month.nunique() + 1)
    for period, name, n, *quartiles in rows:
        values = lines[name][(lines.month == period) | (period == "all")].astype(float)
        assert n == len(values) and quartiles == sorted(quartiles)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < estimate).sum() <= (quantile + 0.001) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * n - 1


def assert_scores_are_close(rows):
    for metric, score_column in SCORE_COLUMN_BY_METRIC.items():
        percentile_ranks = (
            np.array(brute_force.average_ranks(column_values(rows, metric))) - 0.5
        ) / len(rows)
        scores = np.array(column_values(rows, score_column))
        quintiles = 6 - scores if metric == "recency_days" else scores
        assert (np.floor(5 * (percentile_ranks - 0.002)) + 1 <= quintiles).all()
        assert (quintiles <= np.floor(5 * (percentile_ranks + 0.002)) + 1).all()


def test_estimated_segments(spark, data_dir):
    result_df = estimates.approx_customer_segments(spark, data_dir)
    columns = ["customer_id", *METRICS]
    expected = [[row[name] for name in columns] for row in expected_customers(data_dir)]
    assert_rows(result_df.select(columns), expected)
    assert_scores_are_close(rows := result_df.collect())
    for row in rows:
        min_score, max_score = SEGMENT_SCORE_RANGES[row.segment]
        assert (
            min_score
            <= sum(row[name] for name in SCORE_COLUMN_BY_METRIC.values())
            <= max_score
        )


def test_estimated_scale_with_heavy_ties(spark):
    customers = spark.range(100_000, numPartitions=7).selectExpr(
        "pmod(hash(id), 700) AS recency_days",
        "CASE WHEN id % 1000 < 394 THEN 1 WHEN id % 1000 < 812 THEN 2 ELSE id END AS frequency",
        "if(id % 3 = 0, 5.0D, pmod(hash(id, 1), 100000) / 1e4) AS monetary",
    )
    scored_df = scoring.apply_scale(customers, approximate.estimate_scale(customers))
    assert_scores_are_close(scored_df.collect())


def test_stratified_sample_has_expected_members_sizes_and_weights(spark, medium_dir):
    population = expected_customers(medium_dir)
    sample = marketing.segment_sample(spark, medium_dir).collect()
    assert sum(column_values(sample, "weight")) == pytest.approx(len(population))
    for segment in SEGMENTS:
        member_ids = set(column_values(population, "customer_id", segment=segment))
        sampled_ids = set(column_values(sample, "customer_id", segment=segment))
        assert sampled_ids <= member_ids and len(sampled_ids) == min(
            500, len(member_ids)
        )


def test_sample_is_uniform_and_deterministic(spark):
    segment = when(col("id") < 3, LOST).otherwise(CHAMPIONS).alias("segment")
    columns = [col("id").alias(name) for name in ("customer_id", *METRICS)]
    customers = spark.range(50_000).select(*columns, segment)
    sample = campaigns.sample_by_segment(customers).collect()
    sampled_ids = np.sort(column_values(sample, "customer_id", segment=CHAMPIONS))
    assert np.abs(sampled_ids / 50_000 - np.arange(500) / 500).max() < 0.08
    assert column_values(sample, "weight", segment=LOST) == [1, 1, 1]
    assert_rows(campaigns.sample_by_segment(customers.repartition(5)), sample)
    assert set(campaigns.sample_by_segment(customers, seed=1).collect()) != set(sample)


def compute_segment_shares(rows):
    """Return each segment's customer and revenue share, weighting customers by their draw count."""
    sample = [row for row in rows for _ in range(row.draws)]
    ranks = np.array(
        [brute_force.average_ranks(column_values(sample, metric)) for metric in METRICS]
    )
    recency, frequency, monetary = 5 * (2 * ranks - 1) // (2 * len(sample)) + 1
    rfm_score = 6 - recency + frequency + monetary
    spend = np.array(column_values(sample, "monetary"), float)
    segment_masks = [
        (low <= rfm_score) & (rfm_score <= high)
        for low, high in SEGMENT_SCORE_RANGES.values()
    ]
    return [(mask.mean(), spend[mask].sum() / spend.sum()) for mask in segment_masks]


@pytest.mark.parametrize("size", [40, 8_000])
def test_bootstrap_recomputes_scores_for_each_replicate(spark, size):
    rng = np.random.default_rng(5)
    spends = rng.integers(1, 10**5, size) / 8
    metrics = (rng.integers(0, 700, size), rng.geometric(0.4, size), spends)
    rows = [
        (AVERAGE, *values) for values in zip(*[metric.tolist() for metric in metrics])
    ]
    customers = make_segmented_df(spark, *rows)
    replicates = 20
    resampled_rows = bootstrap.resample(customers, replicates, seed=0).collect()
    observed_shares, *replicate_shares = (
        compute_segment_shares([row for row in resampled_rows if row.replicate == n])
        for n in range(replicates + 1)
    )
    low, high = np.quantile(replicate_shares, [0.025, 0.975], axis=0)
    share_stats = (
        np.stack([observed_shares, low, high], axis=-1)
        .reshape(len(SEGMENTS), -1)
        .tolist()
    )
    expected = [
        (n + 1, name, *share_stats[n], 0.95, replicates)
        for n, name in enumerate(SEGMENTS)
    ]
    assert_rows(bootstrap.bootstrap_share_intervals(customers, replicates), expected)


def test_bootstrap_draws_are_poisson(spark):
    customers = spark.range(2_000).selectExpr(
        *[f"id AS {n}" for n in ("customer_id", *METRICS)]
    )
    resampled_df = bootstrap.resample(customers, 100, seed=0).where("replicate > 0")
    moments = resampled_df.agg(
        F.sum("draws") / 200_000, F.sum(col("draws") ** 2) / 200_000
    ).first()
    assert moments == pytest.approx((1, 2), rel=0.02)


def test_confidence_intervals_contain_observed_shares(spark, small_dir):
    population = expected_customers(small_dir)
    for row in estimates.segment_share_intervals(spark, small_dir).collect():
        segment_size = len(column_values(population, "segment", segment=row.segment))
        assert row.customer_share == pytest.approx(segment_size / len(population))
        assert row.customer_share_low < row.customer_share < row.customer_share_high
        assert row.revenue_share_low < row.revenue_share < row.revenue_share_high
