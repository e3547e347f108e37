"""Queries that compute customer RFM metrics, scores and segments."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.dates import TimestampLike
from tillscope.jobs import analysis
from tillscope.operators import adapters, rfm, scoring, segments
from tillscope.plans import inputs
from tillscope.plans.inputs import query
from tillscope.sources.scratch import new_scratch_path
from tillscope.sources.tables import read_table


@query
def rfm_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's recency, frequency and monetary value, scored from 1 to 5."""
    source = inputs.working_set(spark, data_dir)
    output_dir = new_scratch_path(spark, "scores")
    return analysis.score(spark, source, output_dir)["scored_customers"]


@query
def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM metrics, scores and segment."""
    source = inputs.working_set(spark, data_dir)
    output_dir = new_scratch_path(spark, "segments")
    return analysis.segment(spark, source, output_dir)["customers"]


@query
def rfm_at_reference_date(
    spark: SparkSession, data_dir: str, reference_date: TimestampLike = "2024-10-01"
) -> DataFrame:
    """Score customers with recency relative to `reference_date`; later purchases still count."""
    customers = rfm.customer_metrics(inputs.purchases(spark, data_dir), reference_date)
    return scoring.score_customers(customers.drop("reference_date"))


@query
def rfm_uncleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers from the raw feed, where returns reduce revenue and fields may be null."""
    customers = rfm.customer_metrics(inputs.deliveries(spark, data_dir))
    return scoring.score_customers(customers.drop("reference_date"))


@query
def event_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the users in an event log based on their purchase events."""
    lines = adapters.events_to_invoice_lines(read_table(spark, data_dir, "events"))
    return segments.segment_customers(lines).withColumnRenamed("customer_id", "user_id")


@query
def order_history_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers using the `lineitem`, `orders` and `part` tables."""
    tables = [
        read_table(spark, data_dir, name) for name in ("lineitem", "orders", "part")
    ]
    return segments.score_and_segment(
        rfm.with_recency(adapters.aggregate_orders_by_customer(*tables))
    )


@query
def segments_within_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each country separately so the largest market does not dominate the thresholds."""
    return segments.segment_by_group(inputs.purchases(spark, data_dir), ["country"])


@query
def rfm_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the customer RFM metrics in a single row."""
    return rfm.summarise_customer_metrics(inputs.customers(spark, data_dir))


@query
def score_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum metric value for each score."""
    return scoring.get_score_ranges(
        scoring.score_customers(inputs.customers(spark, data_dir))
    )
