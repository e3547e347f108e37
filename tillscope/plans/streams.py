"""Queries that backfill a streaming job from the archived feed and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.plans import inputs
from tillscope.plans.inputs import deliveries, query
from tillscope.sources.scratch import new_scratch_path
from tillscope.streaming.customers import LiveSegments, WinbackAlerts
from tillscope.streaming.lines import (
    CleanLines,
    CsvIntake,
    CustomerMetrics,
    DailyRevenue,
)
from tillscope.streaming.quality import QualityMonitor

MICRO_BATCHES = 3


@query
def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and clean each CSV export on arrival and return the monthly trend."""
    job = CsvIntake(spark, new_scratch_path(spark, "csv_intake"))
    return job.replay(inputs.export_files(spark, data_dir), MICRO_BATCHES)


@query
def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated invoice lines from the live feed."""
    job = CleanLines(spark, new_scratch_path(spark, "clean_lines"))
    return job.replay(deliveries(spark, data_dir), MICRO_BATCHES)


@query
def stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last purchase time, invoice count and spend in the live feed."""
    job = CustomerMetrics(spark, new_scratch_path(spark, "customer_metrics"))
    return job.replay(deliveries(spark, data_dir), MICRO_BATCHES)


@query
def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day and country, excluding lines more than seven days late."""
    job = DailyRevenue(spark, new_scratch_path(spark, "daily_revenue"))
    return job.replay(deliveries(spark, data_dir), MICRO_BATCHES)


@query
def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid and duplicate rows in the live feed by arrival date."""
    job = QualityMonitor(spark, new_scratch_path(spark, "quality_monitor"))
    return job.replay(deliveries(spark, data_dir), MICRO_BATCHES)


@query
def stream_live_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live feed buyer's current segment, scored against the historical baseline."""
    job = LiveSegments(
        inputs.purchases(spark, data_dir), new_scratch_path(spark, "live_segments")
    )
    return job.replay(deliveries(spark, data_dir), MICRO_BATCHES)


@query
def stream_winback_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each At-Risk or Lost customer who buys again in the live feed."""
    job = WinbackAlerts(
        inputs.segmented(spark, data_dir), new_scratch_path(spark, "winback")
    )
    return job.replay(deliveries(spark, data_dir), MICRO_BATCHES)
