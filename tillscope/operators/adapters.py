"""Adapters for purchase data that is not stored as a flat table of invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DecimalType

from tillscope.functions.money import to_decimal_amount, is_positive_finite
from tillscope.operators.joins import lookup_join

# Precision is low enough that multiplying two values preserves all eight decimal places.
_FACTOR_TYPE = DecimalType(18, 4)


def events_to_invoice_lines(events: DataFrame) -> DataFrame:
    """Convert deduplicated purchase events to one-unit invoice lines priced at the event value."""
    is_purchase = (col("event_type") == "purchase") & is_positive_finite(col("value"))
    return (
        events.filter(is_purchase & col("user_id").isNotNull() & col("ts").isNotNull())
        .distinct()
        .select(
            col("user_id").alias("customer_id"),
            col("event_id").alias("invoice_no"),
            col("ts").alias("invoice_date"),
            lit(1).alias("quantity"),
            col("value").alias("unit_price"),
        )
    )


def aggregate_orders_by_customer(
    lineitem: DataFrame, orders: DataFrame, part: DataFrame
) -> DataFrame:
    """Compute `rfm.customer_totals` for a normalised order schema, using part retail prices.

    Line items are aggregated per order first, so the join to `orders` is one-to-one.
    """
    prices = part.filter(is_positive_finite(col("p_retailprice"))).select(
        col("p_partkey").alias("l_partkey"),
        to_decimal_amount(col("p_retailprice"), _FACTOR_TYPE).alias("price"),
    )
    valid_lines = lineitem.filter(is_positive_finite(col("l_quantity")))
    order_values = (
        lookup_join(valid_lines, prices, ["l_partkey"])
        .distinct()
        .groupBy(col("l_orderkey").alias("o_orderkey"))
        .agg(
            F.sum(
                to_decimal_amount(col("l_quantity"), _FACTOR_TYPE) * col("price")
            ).alias("value")
        )
    )
    return (
        orders.filter(col("o_custkey").isNotNull() & col("o_orderdate").isNotNull())
        .join(order_values, "o_orderkey")
        .groupBy(col("o_custkey").alias("customer_id"))
        .agg(
            F.max("o_orderdate").cast("timestamp_ntz").alias("last_purchase"),
            count("*").alias("frequency"),
            F.sum("value").alias("monetary"),
        )
    )
