"""Map RFM metrics to scores from 1 to 5, and scores to customer segments."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, lit, nanvl, when

from tillscope.schema import LOST, SEGMENT_SCORE_RANGES, SEGMENTS

MAX_SCORE = 5
LOWER_IS_BETTER = frozenset({"recency_days"})


class ScoreThreshold(NamedTuple):
    """The threshold between two adjacent scores. Fields may be literals or columns.

    Values above `value` pass the threshold; equal values pass only if `inclusive` is true.
    """

    value: Any
    inclusive: Any


def score_by_thresholds(metric: str, thresholds: Sequence[ScoreThreshold]) -> Column:
    """Score a metric column against four ascending thresholds. Nulls pass no threshold."""
    value = col(metric)
    score = lit(1)
    for bucket, threshold in enumerate(thresholds, start=2):
        boundary = lit(threshold.value)
        passes = when(lit(threshold.inclusive), value >= boundary).otherwise(
            value > boundary
        )
        score = when(passes, bucket).otherwise(score)
    return MAX_SCORE + 1 - score if metric in LOWER_IS_BETTER else score


def segment_from_scores(*score_columns: str) -> Column:
    """Assign a segment from the sum of the score columns, treating null and NaN as 0."""
    total = sum(coalesce(nanvl(name, lit(0)), lit(0)) for name in score_columns)
    candidates = [
        when(total >= min_score, name)
        for name, (min_score, _) in SEGMENT_SCORE_RANGES.items()
    ]
    return coalesce(*candidates[:-1], lit(LOST))


def segment_order(segment_column: str = "segment") -> Column:
    """Return the segment's rank from 1 (best) to 5 (worst), or 0 for an unknown label."""
    return array_position(lit(list(SEGMENTS)), col(segment_column)).cast("int")
