"""Cross-sell recommendations from market basket association rules.

The model stores each product's most frequently co-purchased products. A candidate's score is the
sum of the confidences of rules from products the customer has bought. Best sellers break ties and
fill any remaining positions.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    explode_outer,
    expr,
    floor,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
)

from tillscope.functions.dates import moment_literal
from tillscope.models.features import FORECAST_HORIZON, get_latest_sale_time
from tillscope.operators.baskets import compute_product_affinity
from tillscope.operators.grouping import aggregate_by_key, estimate_num_partitions
from tillscope.operators.joins import lookup_join
from tillscope.operators.ranking import add_row_numbers, top_n_per_group
from tillscope.operators.segments import segment_customers
from tillscope.operators.stacking import union_all
from tillscope.session import run_concurrently
from tillscope.sources.scratch import materialize, spool

NUM_RECOMMENDATIONS = 10
MAX_RELATED_PRODUCTS = 20
_MIN_BASKETS = 2
_CUSTOMER_PRODUCT_KEYS = ["customer_id", "stock_code"]


class HoldoutResult(NamedTuple):
    """The model's recommendations, with hit counts for the model and the best-seller baseline."""

    offers: DataFrame
    bought: int
    best_sellers_bought: int


class PurchaseHistory(NamedTuple):
    """Each customer's purchased `stock_codes`, and each product's `rank` by buyer `count`."""

    shelves: DataFrame
    ranked: DataFrame


def _collect_customer_products(lines: DataFrame) -> DataFrame:
    def collect_products(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id").agg(
            collect_set("stock_code").alias("stock_codes")
        )

    return spool(
        aggregate_by_key(
            lines.select(*_CUSTOMER_PRODUCT_KEYS), ["customer_id"], collect_products
        )
    )


def build_purchase_history(lines: DataFrame) -> PurchaseHistory:
    """Build per-customer product sets and product popularity ranks from materialised `lines`."""
    customer_products = _collect_customer_products(lines)
    purchases = customer_products.select(explode("stock_codes").alias("stock_code"))
    buyer_counts = purchases.groupBy("stock_code").count()
    order_by = [desc("count"), col("stock_code")]
    return PurchaseHistory(
        customer_products, materialize(add_row_numbers(buyer_counts, order_by, "rank"))
    )


def fit_association_rules(
    lines: DataFrame, max_related_products: int = MAX_RELATED_PRODUCTS
) -> DataFrame:
    """Return the top `companion` products for each `stock_code`, scored by rule confidence."""
    pairs = compute_product_affinity(lines, _MIN_BASKETS)
    rules = pairs.select("stock_code_a", "stock_code_b", "confidence_a_to_b").union(
        pairs.select("stock_code_b", "stock_code_a", "confidence_b_to_a")
    )
    rules = rules.toDF("stock_code", "companion", "score")
    order_by = [desc("score"), "companion"]
    return materialize(
        top_n_per_group(
            rules, ["stock_code"], order_by, max_related_products, "companion"
        )
    )


def recommend_products(
    lines: DataFrame,
    model: DataFrame | None,
    num_recommendations: int = NUM_RECOMMENDATIONS,
    holdings: PurchaseHistory | None = None,
) -> DataFrame:
    """Recommend the top products that each customer in the materialised `lines` has not bought.

    Without a model, falls back to best sellers, ranked by distinct buyers. Pass `holdings` to reuse
    a purchase history across calls on the same lines.

    Rows are repartitioned by customer before candidate generation, so scoring and ranking stay
    within a partition. Candidates per customer are bounded by the catalogue size.
    """
    customer_products, popularity = holdings or build_purchase_history(lines)
    num_products, num_purchases = popularity.agg(count("*"), F.sum("count")).first()
    num_candidates = (
        num_purchases or 0
    ) + num_recommendations * customer_products.count()
    if model is not None:
        num_candidates += (
            lookup_join(model, popularity, ["stock_code"])
            .agg(F.sum("count"))
            .first()[0]
            or 0
        )
    ranks = popularity.select("stock_code", "rank")
    purchases = customer_products.repartition(
        estimate_num_partitions(customer_products, num_candidates), "customer_id"
    ).select("customer_id", explode_outer("stock_codes").alias("stock_code"))
    # Take extra best sellers so that enough remain after excluding the customer's purchases.
    top_ranks = sequence(
        lit(1), least(size("owned") + num_recommendations, lit(num_products))
    )
    customers = (
        lookup_join(purchases, ranks, ["stock_code"], "left")
        .groupBy("customer_id")
        .agg(collect_list("rank").alias("owned"))
        .withColumn(
            "best_sellers",
            F.slice(array_except(top_ranks, "owned"), 1, num_recommendations),
        )
    )
    if model is None:
        recommendations = customers.select(
            "customer_id", posexplode("best_sellers").alias("place", "rank")
        )
        recommendations = recommendations.withColumn("position", col("place") + 1)
    else:
        recommendations = _select_top_candidates(
            customers, _build_scoring_rules(model, ranks), num_recommendations
        )
    return lookup_join(spool(recommendations), ranks, ["rank"]).select(
        "customer_id", "position", "stock_code"
    )


def _build_scoring_rules(model: DataFrame, ranks: DataFrame) -> DataFrame:
    """Build a lookup from a `source` product and purchased flag (`has`) to each candidate `rank`.

    A purchased product scores its related products and excludes itself. An unpurchased best seller
    adds only itself as an unscored candidate.
    """
    rules = lookup_join(model, ranks.toDF("stock_code", "source"), ["stock_code"])
    rules = lookup_join(rules, ranks.toDF("companion", "rank"), ["companion"])
    # Use fixed-point integer scores so that summation order cannot affect the ranking.
    score = floor(col("score") * 2**30).alias("score")
    related_rules = rules.select("source", lit(True).alias("has"), "rank", score)
    self_rules = ranks.select(
        col("rank").alias("source"), explode(lit([True, False])).alias("has"), "rank"
    )
    return materialize(
        union_all(related_rules, self_rules.withColumn("barred", col("has")))
    )


def _select_top_candidates(
    customers: DataFrame, scoring_rules: DataFrame, num_recommendations: int
) -> DataFrame:
    sources = customers.select(
        "customer_id",
        size("owned").alias("held"),
        concat("owned", "best_sellers").alias("sources"),
    ).select("customer_id", "held", posexplode("sources").alias("place", "source"))
    sources = sources.select("customer_id", "source", expr("place < held").alias("has"))
    ranking_window = Window.partitionBy("customer_id").orderBy(
        desc_nulls_last("score"), "rank"
    )
    return (
        lookup_join(sources, scoring_rules, ["source", "has"])
        .groupBy("customer_id", "rank")
        .agg(F.sum("score").alias("score"), count_if("barred").alias("bars"))
        .filter("bars = 0")
        .select(
            "customer_id", "rank", row_number().over(ranking_window).alias("position")
        )
        .filter(col("position") <= num_recommendations)
    )


def evaluate_holdout(lines: DataFrame) -> HoldoutResult:
    """Hold out the last 90 days of the materialised `lines` and count recommendation hits."""
    cutoff = get_latest_sale_time(lines) - FORECAST_HORIZON
    is_training = col("invoice_date") <= moment_literal(cutoff)
    training_lines = lines.filter(is_training)
    purchase_history, holdout_purchases = run_concurrently(
        lines.sparkSession,
        lambda: build_purchase_history(training_lines),
        lambda: _collect_customer_products(lines.filter(~is_training)),
    )

    def evaluate(model: DataFrame | None) -> DataFrame:
        return _with_outcome(
            recommend_products(training_lines, model, holdings=purchase_history),
            holdout_purchases,
        )

    recommendations, baseline_hits, segmented = run_concurrently(
        lines.sparkSession,
        lambda: spool(evaluate(fit_association_rules(training_lines))),
        lambda: evaluate(None).filter("bought_later").count(),
        lambda: segment_customers(training_lines, cutoff),
    )
    segmented_recommendations = recommendations.join(segmented, "customer_id").select(
        "customer_id", "position", "segment", "stock_code", "bought_later"
    )
    return HoldoutResult(
        segmented_recommendations,
        recommendations.filter("bought_later").count(),
        baseline_hits,
    )


def _with_outcome(
    recommendations: DataFrame, holdout_purchases: DataFrame
) -> DataFrame:
    is_hit = array_contains("stock_codes", col("stock_code")).eqNullSafe(True)
    joined = recommendations.join(holdout_purchases, "customer_id", "left")
    return joined.select(*recommendations.columns, is_hit.alias("bought_later"))
