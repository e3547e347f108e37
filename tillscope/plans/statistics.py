"""Queries that run statistical tests on customer metrics and differences between segments."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs import analysis
from tillscope.operators import comparisons, statistics
from tillscope.operators.comparisons import ALL_PAIRS, COMPARED_METRICS
from tillscope.operators.segments import rank_by_segment, segment_by_group
from tillscope.plans import inputs
from tillscope.plans.inputs import query
from tillscope.sources.scratch import materialize, new_scratch_path


@query
def statistical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all statistics on the stored working set and return one row per test and subject."""
    working = inputs.working_set(spark, data_dir)
    output_dir = new_scratch_path(spark, "statistics")
    return analysis.statistics(spark, working, output_dir)["tests"]


@query
def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linear and rank correlations between the RFM metrics, with p-values."""
    segmented = inputs.segmented(spark, data_dir)
    return statistics.metric_correlations(
        segmented, materialize(rank_by_segment(segmented))
    )


@query
def correlation_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each Pearson correlation by strength and flag the strongest."""
    correlations = statistics.pearson_correlations(inputs.customers(spark, data_dir))
    return statistics.correlation_strength(correlations)


@query
def normality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each metric for normality."""
    return statistics.normality_tests(inputs.customers(spark, data_dir))


@query
def kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Kruskal-Wallis tests on frequency and spend across segments."""
    segmented = inputs.segmented(spark, data_dir)
    comparisons.require_comparable(segmented)
    ranks = rank_by_segment(segmented, COMPARED_METRICS)
    return comparisons.kruskal_wallis(ranks).drop("customers")


@query
def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Mann-Whitney U tests on frequency and spend between Champions and Lost Customers."""
    ranks = rank_by_segment(inputs.segmented(spark, data_dir), COMPARED_METRICS)
    return (
        comparisons.mann_whitney(ranks)
        .select("metric", "n_a", "n_b", "statistic", "p_value")
        .withColumnsRenamed({"n_a": "n_champions", "n_b": "n_lost"})
    )


@query
def pairwise_segment_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every segment pair for differences in frequency and spend, with effect sizes."""
    ranks = rank_by_segment(inputs.segmented(spark, data_dir), COMPARED_METRICS)
    return comparisons.mann_whitney(ranks, ALL_PAIRS)


@query
def country_segment_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both segment comparison tests within each country, regardless of sample size."""
    segmented = segment_by_group(inputs.purchases(spark, data_dir), ["country"])
    ranks = materialize(rank_by_segment(segmented, COMPARED_METRICS, ["country"]))
    return comparisons.compare_within(ranks, ["country"])


@query
def test_conclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the segment tests as text, reporting a difference only if it is significant."""
    ranks = materialize(
        rank_by_segment(inputs.segmented(spark, data_dir), COMPARED_METRICS)
    )
    kruskal_wallis_df = comparisons.kruskal_wallis(ranks)
    mann_whitney_df = comparisons.mann_whitney(ranks)
    return comparisons.conclusions(kruskal_wallis_df, mann_whitney_df)
