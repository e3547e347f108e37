"""Queries that initialise tables from the history and update them incrementally from the feed."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs.deliveries import DeliveryStore
from tillscope.plans.inputs import deliveries, purchases, query
from tillscope.sources.scratch import new_scratch_path

BATCHES = 3


def _create_delivery_store(spark: SparkSession, data_dir: str) -> DeliveryStore:
    return DeliveryStore(
        purchases(spark, data_dir), new_scratch_path(spark, "deliveries")
    )


@query
def merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into the working set, deduplicating redelivered lines."""
    return _create_delivery_store(spark, data_dir).merge_lines(
        deliveries(spark, data_dir), BATCHES
    )


@query
def upsert_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the customers affected by each delivery and return the final customer table."""
    return _create_delivery_store(spark, data_dir).upsert_customers(
        deliveries(spark, data_dir), BATCHES
    )


@query
def refresh_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all customers after the deliveries and return those whose segment changed."""
    return _create_delivery_store(spark, data_dir).refresh_segments(
        deliveries(spark, data_dir)
    )


@query
def restate_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trends after all deliveries, flagging new and restated months."""
    return _create_delivery_store(spark, data_dir).restate_months(
        deliveries(spark, data_dir)
    )
