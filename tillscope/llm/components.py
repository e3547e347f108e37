"""Distributed connected components over an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from tillscope.llm.documents import estimate_num_partitions
from tillscope.operators.joins import lookup_join
from tillscope.sources.scratch import materialize


def connected_components(graph: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with the smallest node in its component as `root`.

    `graph` is a two-column edge list. Each iteration picks a node's smallest neighbor as its
    parent, connects the node to its grandparent, and rewires all other edges to their endpoints'
    parents (Liu and Tarjan, 2019). This converges to star graphs in a logarithmic number of
    iterations. Parents are computed by partial aggregation and joined with `lookup_join`, so the
    center of a large star does not become a hot key.
    """
    edges = materialize(
        graph.select(*_canonical_edge(*map(col, graph.columns))).filter("high > low")
    )
    num_partitions = estimate_num_partitions(edges, num_active := edges.count())
    edges = edges.coalesce(num_partitions)
    while num_active:
        parents = materialize(
            edges.groupBy("high").agg(F.min("low")).coalesce(num_partitions)
        )
        joined = lookup_join(edges, parents.toDF("high", "high_parent"), ["high"])
        joined = lookup_join(joined, parents.toDF("low", "low_parent"), ["low"], "left")
        is_parent_edge = col("low") == col("high_parent")
        rewired = joined.select(
            *_canonical_edge(
                when(is_parent_edge, col("high")).otherwise(col("high_parent")),
                coalesce("low_parent", "low"),
            ),
            (~is_parent_edge | isnotnull("low_parent")).alias("moved"),
        )
        deduped = (
            rewired.filter("high > low")
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        edges = materialize(deduped.coalesce(num_partitions))
        num_active = edges.filter("moved").count()
    roots = edges.select("low", "low").distinct()
    return (
        edges.select("high", "low")
        .union(roots)
        .toDF("node", "root")
        .coalesce(num_partitions)
    )


def _canonical_edge(src: Column, dst: Column) -> list[Column]:
    return [greatest(src, dst).alias("high"), least(src, dst).alias("low")]
