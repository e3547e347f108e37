"""Marketing campaign outputs: re-engagement lists, top products and customer samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillscope.functions.dates import moment_literal
from tillscope.functions.money import line_revenue
from tillscope.operators.grouping import aggregate_by_key
from tillscope.operators.ranking import add_row_numbers, top_n_per_group
from tillscope.operators.revenue import with_segment
from tillscope.operators.segments import aggregate_by_segment
from tillscope.schema import AT_RISK, METRICS
from tillscope.sources.scratch import spool


def reengagement_list(
    lines: DataFrame, segmented: DataFrame, segment: str = AT_RISK
) -> DataFrame:
    """Rank a segment's customers by spend and add their latest country and top product."""
    segment_customers = segmented.filter(col("segment") == segment)
    recency_key = moment_literal("1970-01-01") - col("invoice_date")
    country = col("country")
    stock_code = col("stock_code")
    profiles = (
        with_segment(lines, segment_customers)
        .groupBy("customer_id", stock_code)
        .agg(
            F.sum(line_revenue()).alias("spend"),
            F.min(when(country.isNotNull(), struct(recency_key, country))).alias(
                "latest"
            ),
        )
        .groupBy("customer_id")
        .agg(
            F.min("latest").alias("latest"),
            F.min(
                when(stock_code.isNotNull(), struct(-col("spend"), stock_code))
            ).alias("favourite"),
        )
    )
    ranked = add_row_numbers(
        segment_customers.select("customer_id", "recency_days", "monetary"),
        [desc("monetary"), asc("recency_days"), asc("customer_id")],
        "priority",
    )
    return ranked.join(profiles, "customer_id", "left").select(
        "customer_id",
        "priority",
        "recency_days",
        "monetary",
        "latest.country",
        col("favourite.stock_code").alias("top_stock_code"),
    )


def get_top_products(
    lines: DataFrame, segmented: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each segment's top products by revenue and the share of its customers buying each."""

    def sum_revenue(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id", "stock_code").agg(
            F.sum(line_revenue()).alias("revenue")
        )

    spend = spool(
        aggregate_by_key(
            lines.dropna(subset=["stock_code"]), ["customer_id"], sum_revenue
        )
    )
    products = (
        with_segment(spend, segmented)
        .groupBy("segment", "stock_code")
        .agg(F.sum("revenue").alias("revenue"), count("*").alias("buyers"))
    )
    order = [desc("revenue"), asc("stock_code")]
    top_products = top_n_per_group(products, ["segment"], order, top_n, "stock_code")
    return top_products.join(
        broadcast(aggregate_by_segment(segmented)), "segment"
    ).select(
        "segment",
        "position",
        "stock_code",
        "revenue",
        "buyers",
        (col("buyers") / col("customers")).alias("buyer_share"),
    )


def sample_by_segment(
    segmented: DataFrame, sample_size: int = 500, seed: int = 0
) -> DataFrame:
    """Randomly sample up to `sample_size` customers per segment and add a sampling `weight`.

    Customers are selected by a seeded hash of their ID, so the sample is reproducible regardless
    of partitioning or row order.
    """
    order = [xxhash64("customer_id", lit(seed)), col("customer_id")]
    customers = segmented.select("customer_id", "segment", *METRICS)
    sampled = top_n_per_group(customers, ["segment"], order, sample_size, "customer_id")
    weight = col("customers") / least("customers", lit(sample_size))
    return sampled.join(broadcast(aggregate_by_segment(segmented)), "segment").select(
        *customers.columns, weight.alias("weight")
    )
