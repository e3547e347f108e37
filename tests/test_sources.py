"""Tests for predicate pushdown, column pruning and the location of scratch data."""

import re
import tempfile
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import get_physical_plan
from tillscope.operators.rfm import customer_totals
from tillscope.operators.sales import with_line_revenue
from tillscope.plans import inputs
from tillscope.schema import REQUIRED_COLUMNS
from tillscope.sources import filesystem
from tillscope.sources.scratch import CHECKPOINT_DIR_KEY, materialize, new_scratch_path


def test_cleaning_pushes_down_filters_and_shuffles_once(spark, small_dir, settings):
    settings("spark.sql.maxMetadataStringLength", 1_000)
    plan = get_physical_plan(inputs.purchases(spark, small_dir))
    pushed_filters = plan.partition("PushedFilters")[2]
    for predicate in (
        "StringStartsWith(invoice_no",
        "GreaterThan(quantity",
        "GreaterThan(unit_price",
    ):
        assert predicate in pushed_filters
    assert plan.count("Exchange") == 1


def test_customer_totals_reads_only_required_columns(spark, small_dir, settings):
    settings("spark.sql.maxMetadataStringLength", 1_000)
    plan = get_physical_plan(
        customer_totals(with_line_revenue(inputs.read_raw_lines(spark, small_dir)))
    )
    assert set(re.findall(r"(\w+):", plan.partition("ReadSchema:")[2])) == set(
        REQUIRED_COLUMNS
    )


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    materialized_df, scratch_path = materialize(spark.range(10)), new_scratch_path(
        spark, "result"
    )
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or tempfile.gettempdir()
    configured_dir, session_dir, scratch_path = (
        Path(filesystem.canonicalize_path(spark, path).removeprefix("file:"))
        for path in (
            configured_dir,
            spark.sparkContext.getCheckpointDir(),
            scratch_path,
        )
    )
    assert (
        session_dir.is_relative_to(configured_dir)
        and list(session_dir.glob("rdd-*"))
        and materialized_df.count() == 10
    )
    assert scratch_path.is_relative_to(session_dir) and not scratch_path.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(mock_spark, "result")
