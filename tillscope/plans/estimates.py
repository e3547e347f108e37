"""Estimation queries based on sketches, bootstrapping, clustering and ML models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.rules import is_purchase
from tillscope.models import clustering, cross_sell, forecasts
from tillscope.operators import approximate, bootstrap, scoring, segments
from tillscope.operators.sales import aggregate_invoice_sales
from tillscope.plans import inputs
from tillscope.plans.inputs import query
from tillscope.schema import METRICS
from tillscope.sources.outputs import overwrite_table
from tillscope.sources.scratch import new_scratch_path


@query
def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and invoices per month, year and overall from daily sketches."""
    sketches = approximate.daily_sketches(
        inputs.read_raw_lines(spark, data_dir).filter(is_purchase())
    )
    return approximate.estimate_distinct_counts(
        overwrite_table(sketches, new_scratch_path(spark, "daily_sketches"))
    )


@query
def approx_line_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of quantity, unit price and line revenue, per month and overall."""
    return approximate.estimate_line_quartiles(inputs.purchases(spark, data_dir))


@query
def approx_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers using approximate score thresholds, which avoids ranking them."""
    customers = inputs.customers(spark, data_dir).select("customer_id", *METRICS)
    scored = scoring.apply_scale(customers, approximate.estimate_scale(customers))
    return segments.assign_segments(scored)


@query
def segment_share_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each segment's customer and revenue shares."""
    return bootstrap.bootstrap_share_intervals(inputs.customers(spark, data_dir))


@query
def refine_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a cluster using k-means initialised from the segments."""
    return clustering.refine_segments(inputs.segmented(spark, data_dir))


@query
def customer_cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster centroids, sizes and costs for k = 2 to 8, to check whether k = 5 fits."""
    return clustering.sweep_cluster_counts(inputs.segmented(spark, data_dir))


@query
def lapse_risk_model(
    spark: SparkSession, data_dir: str, model_path: str = ""
) -> DataFrame:
    """Return each customer's predicted risk of not buying for 90 days and the actual outcome."""
    sales = _load_invoice_sales(spark, data_dir)
    path = model_path or new_scratch_path(spark, "model")
    predictions = forecasts.hold_out(sales, forecasts.fit_lapse_risk, path)
    return predictions.select("customer_id", *METRICS, "lapsed", "risk")


@query
def future_spend_model(
    spark: SparkSession, data_dir: str, model_path: str = ""
) -> DataFrame:
    """Return each customer's predicted and actual 90-day spend."""
    sales = _load_invoice_sales(spark, data_dir)
    path = model_path or new_scratch_path(spark, "model")
    predictions = forecasts.hold_out(sales, forecasts.fit_future_spend, path)
    return predictions.select(
        "customer_id", *METRICS, "actual_revenue", "predicted_revenue"
    )


@query
def segment_outlook(
    spark: SparkSession, data_dir: str, model_path: str = ""
) -> DataFrame:
    """Forecast 90-day lapses and revenue per segment, with forecast errors for the last 90 days."""
    path = model_path or new_scratch_path(spark, "model")
    return forecasts.forecast_segment_revenue(
        _load_invoice_sales(spark, data_dir), path
    )


@query
def cross_sell_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer and flag those bought in the 90-day holdout period.

    The hit counts of the model and the best-seller baseline are logged and stored as the column
    comment of `bought_later`.
    """
    recommendations, model_hits, baseline_hits = cross_sell.evaluate_holdout(
        inputs.materialise_purchases(spark, data_dir)
    )
    comment = (
        f"{model_hits} offers were bought, against {baseline_hits} of the best sellers"
    )
    logging.getLogger(__name__).info(comment)
    return recommendations.withMetadata("bought_later", {"comment": comment})


def _load_invoice_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_invoice_sales(inputs.purchases(spark, data_dir))
