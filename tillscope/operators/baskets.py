"""Market basket analysis. A basket is the set of products on one customer's invoice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from tillscope.functions.rows import explode_range
from tillscope.operators.grouping import aggregate_by_key
from tillscope.operators.joins import lookup_join
from tillscope.operators.partitioning import get_shuffle_partitions
from tillscope.operators.ranking import add_row_numbers
from tillscope.sources.scratch import materialize, spool

_BASKET = ["customer_id", "invoice_no"]
_CODES_PER_SIDE = 256


def compute_product_affinity(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute support, confidence and lift for product pairs in at least `min_baskets` baskets.

    Counts are exact. Duplicate lines and lines without a product are ignored.
    """
    basket_items = lines.select(*_BASKET, "stock_code").dropna()
    # Prune infrequent products: a pair's basket count cannot exceed either product's line count.
    frequent_products = (
        basket_items.groupBy("stock_code").count().filter(col("count") >= min_baskets)
    )
    product_ids = add_row_numbers(
        materialize(frequent_products), [col("stock_code")], "product"
    )
    product_ids = product_ids.select("stock_code", col("product").cast("int"))

    def collect_baskets(df: DataFrame) -> DataFrame:
        return df.groupBy(*_BASKET).agg(
            sort_array(collect_set("product")).alias("products")
        )

    def count_pairs(df: DataFrame) -> DataFrame:
        return (
            df.select("product_a", explode("partners").alias("product_b"))
            .groupBy("product_a", "product_b")
            .agg(count("*").alias("baskets"))
            .filter(col("baskets") >= min_baskets)
        )

    basket_items = lookup_join(basket_items, product_ids, ["stock_code"], "left").drop(
        "stock_code"
    )
    baskets = spool(
        aggregate_by_key(basket_items, _BASKET, collect_baskets).select("products")
    )
    basket_counts = (
        baskets.select(explode("products").alias("product")).groupBy("product").count()
    )
    products = materialize(product_ids.join(basket_counts, "product"))
    pairs = spool(
        aggregate_by_key(_generate_product_pairs(baskets), ["product_a"], count_pairs)
    )
    for suffix in "ab":
        counts = products.toDF(
            f"product_{suffix}", f"stock_code_{suffix}", f"baskets_{suffix}"
        )
        pairs = lookup_join(pairs, counts, [f"product_{suffix}"])
    pair_count = col("baskets")
    total_baskets = baskets.count()
    return pairs.select(
        "stock_code_a",
        "stock_code_b",
        pair_count,
        "baskets_a",
        "baskets_b",
        (pair_count / total_baskets).alias("support"),
        (pair_count / col("baskets_a")).alias("confidence_a_to_b"),
        (pair_count / col("baskets_b")).alias("confidence_b_to_a"),
        (pair_count / col("baskets_a") * total_baskets / col("baskets_b")).alias(
            "lift"
        ),
    )


def _generate_product_pairs(baskets: DataFrame) -> DataFrame:
    """Emit each product pair once per basket, as `product_a` and its higher-id `partners`.

    To avoid skew, large baskets are split into chunks with one row per pair of chunks. This spreads
    pair generation across tasks and limits each `partners` array to the chunk size.
    """
    basket_size = size("products")
    left_index = col("low")
    right_index = col("high")
    num_chunks = ceil(basket_size / _CODES_PER_SIDE).cast("int")
    left_chunk, right_chunk = (
        F.slice("products", index * _CODES_PER_SIDE + 1, _CODES_PER_SIDE)
        for index in (left_index, right_index)
    )
    chunk_pairs = (
        baskets.filter(basket_size > _CODES_PER_SIDE)
        .withColumn("low", explode_range(lit(0), num_chunks))
        .withColumn("high", explode_range(left_index, num_chunks))
        .select(
            left_chunk.alias("ones"),
            when(left_index < right_index, right_chunk).alias("others"),
        )
        .repartition(get_shuffle_partitions(baskets), "ones", "others")
    )
    small_baskets = baskets.filter(basket_size.between(2, _CODES_PER_SIDE)).select(
        "products", lit(None)
    )
    rest_of_chunk = F.slice("ones", col("place") + 2, _CODES_PER_SIDE)
    return (
        chunk_pairs.union(small_baskets)
        .select("*", posexplode("ones").alias("place", "product_a"))
        .select("product_a", coalesce("others", rest_of_chunk).alias("partners"))
    )
