"""Queries that summarise the five segments for reports and charts."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs import analysis
from tillscope.operators import charts, profiles, segments
from tillscope.operators.comparisons import COMPARED_METRICS
from tillscope.operators.study import study_segments
from tillscope.plans import inputs
from tillscope.plans.inputs import query
from tillscope.reporting.facts import gather_facts
from tillscope.reporting.findings import findings_table
from tillscope.sources.scratch import materialize, new_scratch_path


def _compute_segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    segmented = inputs.segmented(spark, data_dir)
    ranks = segments.rank_by_segment(segmented, COMPARED_METRICS)
    return profiles.segment_figures(segmented, ranks)


@query
def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each segment."""
    return segments.segment_sizes(inputs.segmented(spark, data_dir))


@query
def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and standard deviation of frequency and spend per segment."""
    return profiles.segment_profiles(_compute_segment_stats(spark, data_dir))


@query
def segment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's customer share and its mean and median frequency and spend."""
    return profiles.segment_insights(_compute_segment_stats(spark, data_dir))


@query
def segment_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's mean recency and mean RFM scores."""
    return profiles.segment_characteristics(inputs.segmented(spark, data_dir))


@query
def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's total revenue, revenue share and revenue per customer."""
    return profiles.segment_revenue(_compute_segment_stats(spark, data_dir))


@query
def segment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom segments by mean spend, size and revenue; no report is written."""
    return profiles.segment_ranking(_compute_segment_stats(spark, data_dir))


@query
def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by metric and score."""
    return charts.score_distribution(inputs.segmented(spark, data_dir))


@query
def segment_monetary_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot quartiles, whiskers and outlier counts for spend in each segment."""
    ranks = segments.rank_by_segment(inputs.segmented(spark, data_dir), ["monetary"])
    return charts.monetary_box(materialize(ranks))


@query
def metric_pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in logarithmic 2D bins for each scatter plot panel."""
    return charts.metric_pair_bins(inputs.segmented(spark, data_dir))


@query
def chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four chart tables and read back the per-customer scatter plot table."""
    working = inputs.working_set(spark, data_dir)
    output_dir = new_scratch_path(spark, "charts")
    return analysis.chart(spark, working, output_dir)["metric_scatter"]


@query
def insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the findings report and return its headline metrics."""
    working = inputs.working_set(spark, data_dir)
    output_dir = new_scratch_path(spark, "report")
    return analysis.report(spark, working, output_dir)["headline"]


@query
def final_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven final findings, each with its supporting metrics and interpretation."""
    segmented = inputs.segmented(spark, data_dir)
    segment_analysis = study_segments(
        segmented, materialize(segments.rank_by_segment(segmented))
    )
    return findings_table(spark, gather_facts(segment_analysis))
