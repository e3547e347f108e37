"""Queries that track segments across review dates."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs.snapshots import merge_history, store_snapshots
from tillscope.operators import snapshots
from tillscope.operators.review_calendar import build_review_calendar
from tillscope.operators.sales import aggregate_invoice_sales, with_line_revenue
from tillscope.plans.inputs import purchases, query
from tillscope.sources.scratch import new_scratch_path
from tillscope.sources.tables import read_table


def _load_line_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_line_revenue(purchases(spark, data_dir))


def _dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_review_calendar(read_table(spark, data_dir, "reference_dates"))


@query
def segment_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a point-in-time segmentation snapshot for each review date."""
    path = new_scratch_path(spark, "snapshots")
    return store_snapshots(
        _load_line_sales(spark, data_dir), _dates(spark, data_dir), path
    )


@query
def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions between consecutive review dates."""
    dates = _dates(spark, data_dir)
    snapshots_df = snapshots.build_segment_snapshots(
        _load_line_sales(spark, data_dir), dates
    )
    return snapshots.count_segment_transitions(snapshots_df, dates)


@query
def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment history with validity intervals (SCD Type 2)."""
    snapshots_df = snapshots.build_segment_snapshots(
        _load_line_sales(spark, data_dir), _dates(spark, data_dir)
    )
    return merge_history(snapshots_df, new_scratch_path(spark, "segment_history"))


@query
def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's repeat rate and revenue in the 90 days after each review date."""
    return snapshots.backtest(
        aggregate_invoice_sales(purchases(spark, data_dir)), _dates(spark, data_dir)
    )


@query
def segment_share_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast segment sizes over the next twelve review periods."""
    snapshots_df = snapshots.build_segment_snapshots(
        _load_line_sales(spark, data_dir), _dates(spark, data_dir)
    )
    return snapshots.project_segment_shares(snapshots_df)
