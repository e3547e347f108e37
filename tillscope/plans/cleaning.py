"""Queries that clean the transactions and report cleaning metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs import cleaning as jobs
from tillscope.operators import cleaning
from tillscope.operators.stacking import union_with_label
from tillscope.plans import inputs
from tillscope.plans.inputs import query
from tillscope.sources.csv_lines import CsvLayout
from tillscope.sources.scratch import new_scratch_path
from tillscope.sources.tables import read_table
from tillscope.sources.transactions import LineFiles


def _measure_per_source(
    spark: SparkSession, data_dir: str, measure: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    sources = ("invoice_lines", "line_deliveries")
    return union_with_label(
        "source", {name: measure(read_table(spark, data_dir, name)) for name in sources}
    )


@query
def clean_working_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the working set of valid, deduplicated lines and read it back."""
    target = LineFiles(new_scratch_path(spark, "working_set"))
    return jobs.clean(spark, inputs.get_raw_files(data_dir), target).working


@query
def save_deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaning stages as gzipped CSV and read back the deduplicated stage."""
    output_dir = new_scratch_path(spark, "stages")
    layout = CsvLayout(compression="gzip")
    checked = LineFiles(f"{output_dir}/checked", layout)
    deduplicated = LineFiles(f"{output_dir}/deduplicated", layout)
    jobs.save_stages(spark, inputs.get_raw_files(data_dir), checked, deduplicated)
    return deduplicated.read(spark, "de-duplicated stage")


@query
def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per transaction column in the history and the delivery feed."""
    return _measure_per_source(spark, data_dir, cleaning.missing_counts)


@query
def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the history and the delivery feed."""
    return _measure_per_source(spark, data_dir, cleaning.duplicate_count)


@query
def invalid_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct rows that fail each validation rule, and the overlaps between rules."""
    return _measure_per_source(spark, data_dir, cleaning.invalid_rule_counts)


@query
def removed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid or duplicate lines dropped during cleaning, with the reason."""
    return cleaning.get_removed_lines(inputs.read_raw_lines(spark, data_dir))


@query
def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage."""
    return cleaning.build_cleaning_funnel(inputs.read_raw_lines(spark, data_dir))
