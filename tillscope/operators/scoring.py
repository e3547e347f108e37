"""Quintile scoring (1 to 5) in which tied values always get the same score.

Among n customers, with b strictly below a value and c equal to it, the value scores
floor(5(2b + c) / 2n) + 1, the quintile containing its midrank. Recency is scored in reverse. The
score is monotonic in the value, so four thresholds per metric fully define it. Customers are scored
by comparison with those thresholds, which avoids joining them to their ranks.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nanvl, when

from tillscope.errors import require_numeric
from tillscope.functions.rows import explode_records, explode_range
from tillscope.functions.scores import MAX_SCORE, ScoreThreshold, score_by_thresholds
from tillscope.operators.joins import lookup_join
from tillscope.operators.ranking import cumulative_counts
from tillscope.schema import METRICS, SCORE_COLUMN_BY_METRIC, SCORE_COLUMNS
from tillscope.sources.scratch import materialize

Scale = Mapping[str, Sequence[ScoreThreshold]]
CUT_STEPS = range(1, MAX_SCORE)


def _nan_as_null(customers_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    require_numeric(customers_df, metrics, "customer table")
    dtypes = dict(customers_df.dtypes)
    float_columns = [name for name in metrics if dtypes[name] in ("float", "double")]
    return customers_df.withColumns(
        {name: nanvl(name, lit(None)) for name in float_columns}
    )


def _compute_cut_points(
    customers_df: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str],
    weight: Column | int,
) -> DataFrame:
    """Return one row of `ScoreThreshold` fields per group, metric and `step` (1 to 4).

    Threshold k is the value at which the cumulative population share reaches k/5. Any greater
    value, even an unobserved one, passes the threshold; the value itself passes only if its midrank
    does. Thresholds that fall on null values are omitted.
    """
    weighted_df = _nan_as_null(customers_df, metrics).withColumn("_weight", lit(weight))
    values_df = weighted_df.unpivot([*by, "_weight"], list(metrics), "metric", "value")
    counts_df = cumulative_counts(values_df, [*by, "metric"], {"n": col("_weight")})

    def get_next_step(count_expr: str) -> Column:
        return expr(
            f"least({MAX_SCORE} * ({count_expr}) div nullif(n_total, 0) + 1, {MAX_SCORE})"
        )

    scaled_midrank = MAX_SCORE * (2 * col("n_below") + col("n"))
    return (
        counts_df.withColumn(
            "step",
            explode_range(get_next_step("n_below"), get_next_step("n_below + n")),
        )
        .withColumn("inclusive", scaled_midrank >= 2 * col("step") * col("n_total"))
        .dropna(subset=["value"])
        .select(*by, "metric", "step", *ScoreThreshold._fields)
    )


def fit_scale(customers_df: DataFrame, metrics: Sequence[str] = METRICS) -> Scale:
    """Compute the four exact thresholds per metric from a stored or materialised customer table."""
    scale = {metric: [] for metric in metrics}
    for metric, _, *fields in sorted(
        _compute_cut_points(customers_df, metrics, by=(), weight=1).collect()
    ):
        scale[metric].append(ScoreThreshold(*fields))
    return scale


def apply_scale(customers_df: DataFrame, scale: Scale) -> DataFrame:
    """Add a score column per metric in `scale`, which may be fitted on another population."""
    return _nan_as_null(customers_df, list(scale)).withColumns(
        {
            SCORE_COLUMN_BY_METRIC.get(metric, f"{metric}_score"): score_by_thresholds(
                metric, thresholds
            )
            for metric, thresholds in scale.items()
        }
    )


def score_customers(
    customers_df: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Score a stored or materialised customer table using thresholds fitted on the same table."""
    return apply_scale(customers_df, fit_scale(customers_df, metrics))


def score_by_group(
    customers_df: DataFrame, by: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Score each group independently, counting each row as `weight` customers."""
    scale = {metric: [] for metric in METRICS}
    pivot_columns = []
    for metric, step in product(METRICS, CUT_STEPS):
        is_threshold = (col("metric") == metric) & (col("step") == step)
        aliases = {
            field: f"_{metric}_{field}_{step}" for field in ScoreThreshold._fields
        }
        pivot_columns += [
            F.max(when(is_threshold, col(field))).alias(aliases[field])
            for field in aliases
        ]
        scale[metric].append(ScoreThreshold(*map(col, aliases.values())))
    thresholds_df = (
        _compute_cut_points(customers_df, METRICS, by, weight)
        .groupBy(*by)
        .agg(*pivot_columns)
    )
    joined_df = lookup_join(customers_df, materialize(thresholds_df), by)
    return apply_scale(joined_df, scale).select(*customers_df.columns, *SCORE_COLUMNS)


def get_score_ranges(scored_df: DataFrame) -> DataFrame:
    """Return the minimum and maximum value for each metric and observed score."""
    values_df = scored_df.select(
        explode_records(
            {
                "metric": metric,
                "score": col(score_column),
                "value": col(metric).cast("double"),
            }
            for metric, score_column in SCORE_COLUMN_BY_METRIC.items()
        )
    )
    return values_df.groupBy("metric", "score").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )
