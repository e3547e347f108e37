"""Approximate aggregations that use bounded-size sketches to avoid expensive shuffles."""

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    substring_index,
    to_date,
    xxhash64,
)

from tillscope.functions.dates import year_month
from tillscope.functions.scores import MAX_SCORE, ScoreThreshold
from tillscope.operators.exploration import LINE_MEASURES
from tillscope.operators.ranking import QUARTILES, estimate_quantiles
from tillscope.operators.sales import with_line_revenue
from tillscope.operators.scoring import CUT_STEPS, Scale
from tillscope.schema import METRICS

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
# KLL sketches of this size have a normalised rank error below 0.0004 with 99% confidence.
KLL_SIZE = 8_192
_MERGE_PARTITIONS = 512
# Estimated score thresholds have a normalised rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 5_000
# Number of evenly spaced quantiles used to summarise a distribution.
SCALE_QUANTILE_COUNT = 1_000


def daily_sketches(lines: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of customers and invoices. Duplicates have no effect."""
    return lines.groupBy(to_date("invoice_date").alias("day")).agg(
        hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS).alias("customers"),
        hll_sketch_agg(xxhash64("invoice_no"), SKETCH_BITS).alias("invoices"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and overall distinct customers and invoices from daily sketches."""
    month = year_month(col("day"))
    periods = array(month, substring_index(month, "-", 1), lit("all"))
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("customers", "invoices")
    ]
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(*estimates)
    )


def estimate_line_quartiles(lines: DataFrame) -> DataFrame:
    """Estimate quartiles of quantity, unit price and revenue, per month and overall.

    Sketches are built per partition and merged in two stages, so no single task has to merge a
    sketch from every partition.
    """
    sketches = [
        kll_sketch_agg_double(col(name).cast("double"), KLL_SIZE).alias(name)
        for name in LINE_MEASURES
    ]
    merged = (
        with_line_revenue(lines)
        .withColumn("part", spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy(year_month(col("invoice_date")).alias("month"), "part")
        .agg(*sketches)
        .unpivot("month", list(LINE_MEASURES), "column_name", "sketch")
        .withColumn("period", explode(array("month", lit("all"))))
        .groupBy("period", "column_name")
        .agg(kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"))
    )
    return merged.select(
        "period",
        "column_name",
        kll_sketch_get_n_double("sketch").alias("n"),
        *[
            kll_sketch_get_quantile_double("sketch", lit(probability)).alias(name)
            for name, probability in QUARTILES.items()
        ],
    )


def estimate_scale(customers: DataFrame) -> Scale:
    """Estimate score thresholds in a single scan without ranking, with rank error below 0.002.

    Evenly spaced quantiles preserve the proportion of frequently repeated values, so applying the
    exact threshold rule to them also handles heavily tied data well.
    """
    probabilities = [
        (i + 0.5) / SCALE_QUANTILE_COUNT for i in range(SCALE_QUANTILE_COUNT)
    ]
    metric_quantiles = estimate_quantiles(
        customers, METRICS, probabilities, RANK_ACCURACY
    )

    def compute_threshold(values: list, step: int) -> ScoreThreshold:
        value = values[step * SCALE_QUANTILE_COUNT // MAX_SCORE - 1]
        midrank = (bisect_left(values, value) + bisect_right(values, value)) / 2
        return ScoreThreshold(value, MAX_SCORE * midrank >= step * SCALE_QUANTILE_COUNT)

    return {
        metric: (
            [compute_threshold(values, step) for step in CUT_STEPS] if values else []
        )
        for metric, values in zip(METRICS, metric_quantiles, strict=True)
    }
