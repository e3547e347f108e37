"""Exploratory analysis queries on the cleaned transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs import analysis
from tillscope.operators import exploration, revenue
from tillscope.operators.sales import with_line_revenue
from tillscope.plans.inputs import purchases, query, working_set
from tillscope.sources.scratch import new_scratch_path


@query
def exploratory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis on the stored working set and return its summary."""
    output_dir = new_scratch_path(spark, "exploration")
    return analysis.explore(spark, working_set(spark, data_dir), output_dir)[
        "dataset_summary"
    ]


@query
def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase line with its revenue."""
    return with_line_revenue(purchases(spark, data_dir))


@query
def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by revenue."""
    return exploration.revenue_by_country(with_line_revenue(purchases(spark, data_dir)))


@query
def numeric_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, standard deviation, min, max and exact quartiles of quantity and unit price."""
    return exploration.numeric_distribution(purchases(spark, data_dir))


@query
def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice count and revenue per month."""
    return exploration.monthly_trends(with_line_revenue(purchases(spark, data_dir)))


@query
def transaction_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between quantity, unit price and line revenue."""
    return exploration.transaction_correlations(purchases(spark, data_dir))


@query
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by month for each monthly acquisition cohort."""
    return revenue.compute_cohort_retention(purchases(spark, data_dir))
