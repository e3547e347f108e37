"""Tests for distributed ranking, row numbering and skew-safe joins."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.support import assert_rows, get_physical_plan
from tillscope.operators import joins, ranking
from tillscope.sources.tables import create_literal_table


@pytest.fixture(scope="module")
def grouped_values():
    rng = random.Random(7)
    values = [
        rng.choice([1.0, 1.0, rng.gauss(0, 50), rng.random() / 1e9]) for _ in range(900)
    ]
    return [(rng.choice("aaaaabbc"), value) for value in values] + [("alone", -3.0)]


@pytest.mark.parametrize("ranges", [1, 3, 64])
def test_cumulative_counts_are_independent_of_partitioning(
    spark, settings, grouped_values, ranges
):
    settings("spark.sql.shuffle.partitions", ranges)
    rows = [
        *grouped_values,
        ("a", float("inf")),
        ("a", float("-inf")),
        ("a", None),
        ("a", None),
    ]
    group_sizes = Counter(group for group, _ in rows)
    expected = []
    for (group, value), count in Counter(rows).items():
        non_null_values = [
            other for key, other in rows if key == group and other is not None
        ]
        n_below = sum(value is None or other < value for other in non_null_values)
        expected.append((group, value, count, n_below, group_sizes[group]))
    df = create_literal_table(spark, rows, "group string, value double")
    assert_rows(ranking.cumulative_counts(df, ["group"]), expected)


def test_ranking_spreads_skewed_group_with_ties_across_partitions(spark, settings):
    settings("spark.sql.adaptive.enabled", False)
    df = spark.range(30_000).selectExpr(
        "id < 9 AS group", "if(id % 3 = 0, 5, id) AS value"
    )
    by_partition = ranking.cumulative_counts(df, ["group"]).groupBy(
        spark_partition_id()
    )
    sizes = [
        size
        for _, size, _ in by_partition.agg(F.count("*"), F.max("n_below")).collect()
    ]
    assert max(sizes) < sum(sizes) / 4


def test_quartiles_interpolate_linearly(spark, grouped_values):
    df = create_literal_table(spark, grouped_values, "group string, value double")
    result = (
        ranking.cumulative_counts(df, ["group"])
        .groupBy("group")
        .agg(*ranking.quartiles())
    )
    expected = [
        (
            group,
            *np.quantile(
                [v for key, v in grouped_values if key == group], [0.25, 0.5, 0.75]
            ),
        )
        for group in dict(grouped_values)
    ]
    assert_rows(result, expected)


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered = ranking.add_row_numbers(
        spark.range(1_000), [col("id") % 3, desc("id")], "number"
    )
    sorted_ids = sorted(range(1_000), key=lambda value: (value % 3, -value))
    assert_rows(
        numbered, [(value, number) for number, value in enumerate(sorted_ids, start=1)]
    )


def test_top_n_per_group(spark):
    df = spark.range(1_000).withColumn("group", col("id") > 1)
    top_n = ranking.top_n_per_group(df, ["group"], [desc("id")], 3, "id").drop("group")
    assert_rows(top_n, [(999, 1), (998, 2), (997, 3), (1, 1), (0, 2)])


@pytest.fixture(params=["broadcast", "shuffled"])
def join_mode(request, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    if request.param == "shuffled":
        settings(joins.BROADCAST_BYTES_SETTING, 0)
        settings(joins.ROWS_PER_TASK_SETTING, 100)
    return request.param


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join_and_avoids_skew(
    spark, settings, join_mode, how
):
    settings("spark.sql.adaptive.enabled", False)
    skewed_key = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 5 > 0 THEN id % 301 END AS key"
    facts = spark.range(20_000, numPartitions=64).selectExpr(skewed_key)
    lookup = spark.range(200).selectExpr("id AS key", "-id AS found")
    joined = joins.lookup_join(facts, lookup, ["key"], how)
    assert_rows(joined, facts.join(lookup, "key", how).collect())
    sizes = [size for _, size in joined.groupBy(spark_partition_id()).count().collect()]
    assert max(sizes) < sum(sizes) / 4


def test_anti_join_is_null_safe(spark, join_mode):
    schema = "text string, number double"
    nan = float("nan")
    incoming = create_literal_table(
        spark, [(None, 1.0), ("", 1.0), ("a", None), ("a", nan)], schema
    )
    existing = create_literal_table(
        spark, [(None, 1.0), (None, 1.0), ("a", 0.0), ("a", nan)], schema
    )
    assert_rows(
        joins.anti_join(incoming, existing, incoming.columns), [("", 1.0), ("a", None)]
    )


def test_anti_join_with_small_input_prefilters_existing_rows_before_shuffle(spark):
    existing = (
        spark.range(1_000, numPartitions=2).selectExpr("id % 10 AS id").distinct()
    )
    plan = get_physical_plan(joins.anti_join(spark.range(3), existing, ["id"]))
    assert (
        "LeftSemi" in plan and "hashpartitioning" not in plan.partition("LeftSemi")[2]
    )


def test_semi_join_does_not_duplicate_rows(spark, join_mode):
    keys = create_literal_table(spark, [(1,), (1,), (9,)], "id long")
    assert_rows(joins.semi_join(spark.range(3), keys), [(1,)])


def test_broadcast_check_counts_string_and_nested_binary_bytes(spark, settings):
    settings(joins.BROADCAST_BYTES_SETTING, 1_000)
    assert joins.fits_broadcast(spark.range(10))
    assert not joins.fits_broadcast(spark.range(100))
    assert not joins.fits_broadcast(
        spark.range(1).selectExpr("repeat('x', 1000) AS text")
    )
    nested_expr = (
        "array(named_struct('data', CAST(repeat('x', 1000) AS BINARY))) AS list"
    )
    assert not joins.fits_broadcast(spark.range(1).selectExpr(nested_expr))


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, join_mode):
    keys = spark.range(0, 100_000, 100).selectExpr("CAST(id AS INT)")
    candidate_ids = {
        row.id for row in joins.prefilter_by_keys(spark.range(100_000), keys).collect()
    }
    assert set(range(0, 100_000, 100)) <= candidate_ids and len(candidate_ids) < 1_300
