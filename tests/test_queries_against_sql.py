"""Check that every query has a scalable physical plan and matches its reference SQL, if any."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import assert_matches_sql, get_physical_plan
from tillscope.operators import joins
from tillscope.plans.catalog import QUERIES

# The exact Mann-Whitney p-value is the only Python UDF allowed; it runs on aggregated rows only.
CROSS_JOIN_OR_PYTHON_UDF = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython \[(?!p_value)"
)
SINGLE_PARTITION_WINDOW = re.compile(
    r"Window .*\n(.* Sort .*\n)?.* Exchange SinglePartition"
)


def get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def assert_plan_scales(df):
    plan = get_physical_plan(df)
    assert not CROSS_JOIN_OR_PYTHON_UDF.search(
        plan
    ) and not SINGLE_PARTITION_WINDOW.search(plan), plan


def with_plan_check(action, get_df=lambda df: df):
    def wrapper(instance, *args, **kwargs):
        assert_plan_scales(get_df(instance))
        return action(instance, *args, **kwargs)

    return wrapper


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Check the selected queries concurrently, since small inputs leave most cores idle.

    Also check the plan of every intermediate DataFrame that is checkpointed, collected or written.
    """

    def check_query(name):
        result = QUERIES[name](spark, data_dir)
        assert_plan_scales(result)
        if name in QUERIES_WITH_SQL:
            assert_matches_sql(result, data_dir, get_reference_sql(name))

    tests = [item for item in request.session.items if "outcomes" in item.fixturenames]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    checked_write = with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataFrame, "checkpoint", with_plan_check(DataFrame.checkpoint))
        patch.setattr(DataFrame, "collect", with_plan_check(DataFrame.collect))
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        return {name: pool.submit(check_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, name):
    outcomes[name].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_has_scalable_plan(outcomes, name):
    outcomes[name].result()


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []


@pytest.mark.parametrize("window", ["rank() OVER (ORDER BY -id)", "sum(id) OVER ()"])
def test_plan_check_rejects_single_partition_window(spark, window):
    with pytest.raises(AssertionError):
        assert_plan_scales(spark.range(9, numPartitions=2).selectExpr(window))


@pytest.mark.parametrize(
    "name",
    [
        "segments_within_country",
        "order_history_segments",
        "segment_revenue_cube",
        "reengagement_list",
        "cancellation_matching",
        "upsert_customer_metrics",
    ],
)
def test_query_matches_sql_with_broadcast_disabled(spark, awkward_dir, settings, name):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings(joins.BROADCAST_BYTES_SETTING, 0)
    settings(joins.ROWS_PER_TASK_SETTING, 3)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, get_reference_sql(name)
    )
