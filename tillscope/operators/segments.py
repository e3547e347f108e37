"""Assignment, aggregation and metric ranking for the five customer segments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, expr

from tillscope.errors import require_columns, require_numeric, require_rows
from tillscope.functions.dates import TimestampLike
from tillscope.functions.rows import explode_records
from tillscope.functions.scores import segment_from_scores
from tillscope.operators.ranking import cumulative_counts
from tillscope.operators.rfm import customer_metrics, customer_totals, with_recency
from tillscope.operators.scoring import score_customers, score_by_group
from tillscope.schema import METRICS, SCORE_COLUMNS, SEGMENTS
from tillscope.sources.scratch import materialize

# Maps each segment to its customer count column in the output of `rank_by_segment`.
COUNT_COLUMN_BY_SEGMENT = {
    segment: f"n{order}" for order, segment in enumerate(SEGMENTS, start=1)
}


def assign_segments(scored_df: DataFrame) -> DataFrame:
    """Add `segment` to a table with the three numeric RFM scores."""
    require_numeric(scored_df, SCORE_COLUMNS, "scored table")
    return scored_df.withColumn("segment", segment_from_scores(*SCORE_COLUMNS))


def score_and_segment(customers_df: DataFrame) -> DataFrame:
    """Score and segment a stored or materialised table of customer metrics.

    The result is materialised because many analyses read it, and predicate pushdown would otherwise
    copy the whole scoring expression into any filter on `segment`.
    """
    return materialize(
        assign_segments(score_customers(customers_df.drop("reference_date")))
    )


def segment_customers(
    lines_df: DataFrame, reference_date: TimestampLike | None = None
) -> DataFrame:
    """Return one row per customer in `lines_df` with RFM metrics, scores and segment."""
    return score_and_segment(customer_metrics(lines_df, reference_date))


def segment_sales(sales: DataFrame) -> DataFrame:
    """Segment customers like `segment_customers`, from sales that already have `revenue`."""
    return score_and_segment(with_recency(customer_totals(sales)))


def segment_by_group(lines_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Segment customers independently within each group, dropping rows with a null group key."""
    customers_df = customer_metrics(lines_df.dropna(subset=list(by)), by=by)
    return materialize(
        assign_segments(score_by_group(customers_df.drop("reference_date"), by))
    )


def aggregate_by_segment(segmented_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return `segment_order`, `segment`, `customers` and `aggregates` for all five segments.

    Empty segments have 0 customers and null aggregates. Unknown segment labels are ignored.
    """
    require_columns(segmented_df, ["segment"], "segmented table")
    all_segments_df = segmented_df.sparkSession.range(1, numPartitions=1).select(
        explode_records(
            {"segment_order": n, "segment": name}
            for n, name in enumerate(SEGMENTS, start=1)
        )
    )
    aggregated_df = (
        segmented_df.filter(col("segment").isin(*SEGMENTS))
        .groupBy("segment")
        .agg(count("*").alias("customers"), *aggregates)
    )
    return (
        all_segments_df.join(broadcast(aggregated_df), "segment", "left")
        .fillna({"customers": 0})
        .select("segment_order", *aggregated_df.columns)
    )


def segment_sizes(segmented_df: DataFrame) -> DataFrame:
    """Return the customer count for each of the five segments, best segment first."""
    sizes_df = aggregate_by_segment(segmented_df)
    require_rows(segmented_df, "segmented table")
    return sizes_df


def count_by_segment(segmented_df: DataFrame) -> dict[str, int]:
    """Return the customer count for each non-empty segment, best segment first."""
    require_columns(segmented_df, ["segment"], "segmented table")
    sizes = segmented_df.agg(
        *[count_if(col("segment") == name) for name in SEGMENTS]
    ).first()
    return {name: size for name, size in zip(SEGMENTS, sizes, strict=True) if size}


def rank_by_segment(
    segmented_df: DataFrame, metrics: Sequence[str] = METRICS, by: Sequence[str] = ()
) -> DataFrame:
    """Count each segment's customers at and below every distinct value of each metric.

    Medians, box plots, rank correlations and all rank tests derive from this table without ranking
    again. The columns are those of `cumulative_counts` for the names in `COUNT_COLUMN_BY_SEGMENT`.
    """
    require_columns(segmented_df, ["segment", *metrics], "segmented table")
    require_numeric(segmented_df, metrics, "segmented table")
    values_df = segmented_df.unpivot([*by, "segment"], list(metrics), "metric", "value")
    weights = {
        name: (col("segment") == segment).cast("int")
        for segment, name in COUNT_COLUMN_BY_SEGMENT.items()
    }
    return cumulative_counts(
        values_df.dropna(subset=["value"]), [*by, "metric"], weights
    )


def pooled_counts(
    count_columns: Sequence[str] = tuple(COUNT_COLUMN_BY_SEGMENT.values()),
) -> tuple[Column, Column, Column]:
    """Return customer counts at a value, below it and in total, summed across `count_columns`."""
    return tuple(
        expr(" + ".join(name + suffix for name in count_columns))
        for suffix in ("", "_below", "_total")
    )


def unpivot_segment_ranks(ranks_df: DataFrame) -> DataFrame:
    """Unpivot `rank_by_segment` to `n`, `n_below` and `n_total` per metric, value and segment."""
    segment_counts = explode_records(
        {
            "segment": segment,
            "n": col(name),
            "n_below": col(f"{name}_below"),
            "n_total": col(f"{name}_total"),
        }
        for segment, name in COUNT_COLUMN_BY_SEGMENT.items()
    )
    return ranks_df.select("metric", "value", segment_counts).filter(col("n") > 0)
