"""K-means clustering on customer metrics, for comparison with the rule-based segments.

Spark's KMeans estimator does not accept initial centres and fits one k at a time. Lloyd's
algorithm is a grouped mean per iteration, so it is implemented here to fit every k in one scan.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    bit_xor,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    tanh,
    when,
    xxhash64,
)

from tillscope.functions.scores import segment_order
from tillscope.functions.significance import is_non_constant
from tillscope.schema import METRICS, SEGMENTS
from tillscope.sources.scratch import kept_in_memory, materialize
from tillscope.sources.tables import create_literal_table

CENTRE_COLUMNS = ("centre_recency", "centre_frequency", "centre_monetary")

Point = tuple[float, ...]
# Both mappings are keyed by cluster count k, then by 1-based cluster id.
Centres = Mapping[int, Mapping[int, Point]]
ClusterSummaries = dict[int, dict[int, Row]]


def standardise_features(segmented: DataFrame) -> DataFrame:
    """Return each customer's segment and log1p metrics, scaled to zero mean and unit variance."""
    log_metrics = segmented.select(
        "customer_id",
        "segment",
        *[
            log1p(metric).alias(column)
            for metric, column in zip(METRICS, CENTRE_COLUMNS)
        ],
    )
    stats = log_metrics.agg(
        *[
            array(avg(column), when(is_non_constant(column), stddev_pop(column)))
            for column in CENTRE_COLUMNS
        ]
    ).first()
    scaled_columns = {
        column: (col(column) - mean) / stddev if stddev else lit(0.0)
        for column, (mean, stddev) in zip(CENTRE_COLUMNS, stats)
    }
    return materialize(log_metrics.withColumns(scaled_columns))


def _assign_clusters(points: DataFrame, centres: Centres, slots: int) -> DataFrame:
    """Add each point's nearest `cluster` and squared distance (`cost`) for every k.

    Ties go to the lowest cluster id. Centres are joined as a table rather than inlined as literals,
    so all iterations reuse the same generated code.
    """
    padding_centre = (math.inf,) * len(CENTRE_COLUMNS)
    rows = [
        (
            k,
            [
                x
                for cluster_id in range(1, slots + 1)
                for x in clusters.get(cluster_id, padding_centre)
            ],
        )
        for k, clusters in centres.items()
    ]
    centres_df = create_literal_table(
        points.sparkSession, rows, "k int, centres array<double>"
    )

    def squared_distance_sql(slot: int) -> str:
        diffs = [
            f"({column} - centres[{slot * len(CENTRE_COLUMNS) + i}])"
            for i, column in enumerate(CENTRE_COLUMNS)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return (
        points.withColumn("k", explode(lit(list(centres))))
        .join(broadcast(centres_df), "k")
        .withColumn(
            "costs",
            expr(f"array({', '.join(map(squared_distance_sql, range(slots)))})"),
        )
        .withColumn("cost", array_min("costs"))
        .withColumn("cluster", array_position("costs", col("cost")).cast("int"))
    )


def _summarise_clusters(
    assignments: DataFrame, *aggregates: Column
) -> ClusterSummaries:
    """Collect `mean`, `customers` and the given aggregates for each k and non-empty cluster."""
    mean = array(*map(avg, CENTRE_COLUMNS)).alias("mean")
    summary_df = assignments.groupBy("k", "cluster").agg(
        mean, count("*").alias("customers"), *aggregates
    )
    summaries: ClusterSummaries = {}
    for row in summary_df.collect():
        summaries.setdefault(row.k, {})[row.cluster] = row
    return summaries


def _get_cluster_means(clusters: Mapping[int, Row]) -> dict[int, Point]:
    return {cluster_id: tuple(row.mean) for cluster_id, row in clusters.items()}


def refine_segments(segmented: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Run k-means from the non-empty segments until assignments converge or `max_iterations`.

    Returns each customer's `segment`, final `cluster` and `distance` to its centre.
    """
    k, centres, checksums = len(SEGMENTS), {}, None
    membership_checksum = bit_xor(xxhash64("customer_id")).alias("members")
    with kept_in_memory(standardise_features(segmented)) as points:
        assignments = points.withColumns({"k": lit(k), "cluster": segment_order()})
        for _ in range(max_iterations):
            clusters = _summarise_clusters(assignments, membership_checksum).get(k, {})
            previous_checksums, checksums = checksums, {
                n: row.members for n, row in clusters.items()
            }
            if checksums == previous_checksums:
                break
            centres |= _get_cluster_means(clusters)
            assignments = _assign_clusters(points, {k: centres}, slots=k)
    return assignments.select(
        "customer_id", "segment", "cluster", sqrt("cost").alias("distance")
    )


def _initialise_centres(
    points: DataFrame, k_values: Sequence[int]
) -> dict[int, list[Point]]:
    """Initialise centres as the means of k RFM score buckets, or of the segments when k is 5.

    Iterations never increase the cost, so the k=5 result is at least as compact as the segments.
    """
    recency, frequency, monetary = map(col, CENTRE_COLUMNS)
    rfm_score = (1 + tanh((frequency + monetary - recency) / 3)) / 2
    k = col("k")
    bucket = least(floor(rfm_score * k), k - 1)
    initial_cluster = when(k == len(SEGMENTS), segment_order()).otherwise(bucket)
    assignments = points.withColumn("k", explode(lit(list(k_values)))).withColumn(
        "cluster", initial_cluster
    )
    return {
        k: list(_get_cluster_means(clusters).values())
        for k, clusters in _summarise_clusters(assignments).items()
    }


def _find_farthest_points(assignments: DataFrame) -> dict[int, Point]:
    farthest = F.max(array("cost", *CENTRE_COLUMNS))
    return {
        k: tuple(point)
        for k, (_, *point) in assignments.groupBy("k").agg(farthest).collect()
    }


def _run_kmeans(
    points: DataFrame, k_values: Sequence[int], tolerance: float
) -> Iterator[tuple]:
    """Run k-means for all `k_values` at once, yielding each k's clusters when it converges."""
    pending = _initialise_centres(points, k_values) if k_values else {}
    while pending:
        centres = {
            k: dict(
                enumerate(
                    sorted(k_centres, key=lambda point: point[::-1], reverse=True),
                    start=1,
                )
            )
            for k, k_centres in pending.items()
        }
        assignments = _assign_clusters(points, centres, slots=max(k_values))
        summaries = _summarise_clusters(assignments, F.sum("cost").alias("cost"))
        k_values_to_reseed = [
            k for k, clusters in summaries.items() if len(clusters) < k
        ]
        reseed_points = _find_farthest_points(assignments) if k_values_to_reseed else {}
        for k, clusters in summaries.items():
            means = _get_cluster_means(clusters)
            max_shift = max(
                math.dist(mean, centres[k][cluster_id])
                for cluster_id, mean in means.items()
            )
            if k in k_values_to_reseed:
                pending[k] = [*means.values(), reseed_points[k]]
            elif max_shift > tolerance:
                pending[k] = list(means.values())
            else:
                del pending[k]
                for cluster_id, row in clusters.items():
                    yield k, cluster_id, *centres[k][
                        cluster_id
                    ], row.customers, row.cost


def sweep_cluster_counts(
    segmented: DataFrame, k_values: Sequence[int] = range(2, 9), tolerance: float = 0.02
) -> DataFrame:
    """Cluster customers for each k in `k_values` that does not exceed the distinct point count.

    A run converges when no cluster is empty and every centre is within `tolerance` of its cluster
    mean. An empty cluster is reseeded at the point farthest from its nearest centre. Clusters are
    numbered by descending monetary value.
    """
    with kept_in_memory(standardise_features(segmented)) as points:
        distinct_count = points.select(*CENTRE_COLUMNS).distinct().count()
        clusters = sorted(
            _run_kmeans(points, [k for k in k_values if k <= distinct_count], tolerance)
        )
    centre_fields = ", ".join(f"{column} double" for column in CENTRE_COLUMNS)
    schema = f"k int, cluster int, {centre_fields}, customers long, cost double"
    return create_literal_table(segmented.sparkSession, clusters, schema)
