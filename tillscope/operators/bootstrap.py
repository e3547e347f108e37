"""Bootstrap confidence intervals for segment shares."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    percentile,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tillscope.functions.money import cast_decimals_to_double
from tillscope.functions.rows import explode_records, explode_range
from tillscope.functions.scores import MAX_SCORE
from tillscope.operators.partitioning import ensure_min_partitions
from tillscope.operators.ranking import estimate_quantiles
from tillscope.operators.scoring import CUT_STEPS, score_by_group
from tillscope.operators.segments import assign_segments
from tillscope.operators.stacking import sum_columns
from tillscope.schema import METRICS, SEGMENTS
from tillscope.sources.scratch import materialize

_OBSERVED_REPLICATE = 0
_MAX_DRAWS = 17
_RANK_ACCURACY = 10_000


def _poisson_draw(uniform: Column) -> Column:
    """Sample from Poisson(1) by inverting its CDF, accurate to double precision."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_DRAWS)
    )
    cases = [when(uniform < threshold, count) for count, threshold in enumerate(cdf)]
    return coalesce(*cases, lit(_MAX_DRAWS))


def _bin_values_between_cuts(customers: DataFrame) -> DataFrame:
    """Bin metric values too far from any score cut point for resampling to change their score.

    With n customers, resampling shifts a value's percentile rank with a standard deviation of at
    most 0.5 / sqrt(n). Values more than eight standard deviations from a cut point keep their
    score, so only about sqrt(n) distinct values need to be re-ranked in each replicate.
    """
    margin = 4 / math.sqrt(max(customers.count(), 1)) + 1 / _RANK_ACCURACY
    edges = [step / MAX_SCORE + sign * margin for step in CUT_STEPS for sign in (-1, 1)]
    probabilities = [min(max(edge, 0.0), 1.0) for edge in edges]
    quantiles = estimate_quantiles(customers, METRICS, probabilities, _RANK_ACCURACY)
    binned_columns = {}
    for metric, bounds in zip(METRICS, quantiles, strict=True):
        value = col(metric)
        binned = greatest(value, lit(min(bounds, default=0.0) - 1))
        for low, high in zip(bounds[::2], bounds[1::2]):
            binned = when(value >= low, least(value, lit(high + 1))).otherwise(binned)
        binned_columns[metric] = binned
    return customers.withColumns(binned_columns)


def resample(customers: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Return each customer's draw count per `replicate`; replicate 0 is the observed data.

    The Poisson bootstrap approximates sampling with replacement without coordination between
    tasks. Counts are derived from a hash, so task retries are deterministic.
    """
    hash_bits = xxhash64("customer_id", "replicate", lit(seed))
    draws = _poisson_draw(col("uniform"))
    return (
        customers.withColumn(
            "replicate", explode_range(lit(_OBSERVED_REPLICATE), lit(replicates + 1))
        )
        .withColumn("uniform", shiftrightunsigned(hash_bits, 11) / 2**53)
        .withColumn(
            "draws", when(col("replicate") == _OBSERVED_REPLICATE, 1).otherwise(draws)
        )
        .drop("uniform")
    )


def bootstrap_share_intervals(
    customers: DataFrame, replicates: int = 200, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Compute each segment's customer and revenue shares with percentile bootstrap intervals.

    Each replicate is rescored, so the intervals include the variability of the score cut points.
    """
    metrics = cast_decimals_to_double(customers.select("customer_id", *METRICS))
    binned = _bin_values_between_cuts(metrics.withColumn("spend", col("monetary")))
    bin_totals = (
        resample(ensure_min_partitions(binned, "customer_id"), replicates, seed)
        .filter(col("draws") > 0)
        .withColumn("spend", col("draws") * col("spend"))
        .groupBy("replicate", *METRICS)
        .agg(*sum_columns("draws", "spend"))
    )
    scored = assign_segments(
        score_by_group(materialize(bin_totals), ["replicate"], col("draws"))
    )
    segment_totals = scored.groupBy("replicate", "segment").agg(
        *sum_columns("draws", "spend")
    )
    measures = {"customer_share": "draws", "revenue_share": "spend"}

    def segment_share(name: str, segment: str) -> Column:
        segment_value = when(col("segment") == segment, col(name)).otherwise(0)
        return try_divide(F.sum(segment_value), F.sum(name))

    shares = segment_totals.groupBy("replicate").agg(
        explode_records(
            {"segment_order": order, "segment": segment}
            | {
                name: segment_share(measure, segment)
                for name, measure in measures.items()
            }
            for order, segment in enumerate(SEGMENTS, start=1)
        )
    )
    is_observed = col("replicate") == _OBSERVED_REPLICATE
    tail_prob = (1 - confidence) / 2
    agg_exprs = []
    for name in measures:
        resampled = when(~is_observed, col(name))
        agg_exprs += [
            F.max(when(is_observed, col(name))).alias(name),
            percentile(resampled, tail_prob).alias(f"{name}_low"),
            percentile(resampled, 1 - tail_prob).alias(f"{name}_high"),
        ]
    return shares.groupBy("segment_order", "segment").agg(
        *agg_exprs,
        lit(confidence).alias("confidence"),
        F.count(when(~is_observed, col("customer_share"))).alias("replicates"),
    )
