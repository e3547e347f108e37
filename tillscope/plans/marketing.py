"""Queries for revenue breakdowns, returns analysis and campaign targeting."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.rules import is_purchase
from tillscope.operators import baskets, campaigns, returns, revenue
from tillscope.operators.sales import aggregate_invoice_sales
from tillscope.operators.segments import segment_customers, segment_sales
from tillscope.plans import inputs
from tillscope.plans.inputs import query


@query
def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue share of the top 1% to 50% of customers, and the Gini coefficient."""
    return revenue.compute_concentration(inputs.customers(spark, data_dir))


@query
def segment_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, invoices and revenue by segment, month and country, with subtotals."""
    sales = aggregate_invoice_sales(inputs.purchases(spark, data_dir))
    return revenue.build_revenue_cube(sales, segment_sales(sales))


@query
def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each segment."""
    lines = inputs.materialise_purchases(spark, data_dir)
    return campaigns.get_top_products(lines, segment_customers(lines))


@query
def product_affinity(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Find products that are bought together and compute their lift."""
    purchase_lines = inputs.read_raw_lines(spark, data_dir).filter(is_purchase())
    return baskets.compute_product_affinity(purchase_lines, min_baskets)


@query
def reengagement_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all At-Risk customers by value, with their latest country and favourite product."""
    lines = inputs.materialise_purchases(spark, data_dir)
    return campaigns.reengagement_list(lines, segment_customers(lines))


@query
def segment_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of 500 customers per segment, with sampling weights."""
    return campaigns.sample_by_segment(inputs.segmented(spark, data_dir))


@query
def net_of_returns_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's segment before and after subtracting returns."""
    raw_lines = inputs.read_raw_lines(spark, data_dir)
    return returns.segment_net_of_returns(raw_lines, inputs.segmented(spark, data_dir))


@query
def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation line to its most likely original purchase."""
    return returns.match_cancellations(inputs.read_raw_lines(spark, data_dir))
