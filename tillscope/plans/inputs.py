"""Shared query inputs and the `query` decorator."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.money import cast_decimals_to_double
from tillscope.jobs.cleaning import WORKING_SET
from tillscope.operators import cleaning, rfm, segments
from tillscope.sources.scratch import new_scratch_path
from tillscope.sources.tables import read_table, get_table_path
from tillscope.sources.transactions import LineFiles

Query = Callable[[SparkSession, str], DataFrame]


def query(plan: Query) -> Query:
    """Mark a function as a named query and cast the decimal columns of its result to double."""

    @wraps(plan)
    def wrapper(spark: SparkSession, data_dir: str, **options) -> DataFrame:
        return cast_decimals_to_double(plan(spark, data_dir, **options))

    wrapper.is_query = True
    return wrapper


def get_raw_files(data_dir: str) -> LineFiles:
    """Return the source for the raw transaction history."""
    return LineFiles(get_table_path(data_dir, "invoice_lines"))


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transaction history."""
    return read_table(spark, data_dir, "invoice_lines")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated incremental feed that follows the history."""
    return read_table(spark, data_dir, "line_deliveries")


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV exports, one row per file."""
    return read_table(spark, data_dir, "export_files")


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned history without materialising it, for queries that read it once."""
    return cleaning.purchases(read_raw_lines(spark, data_dir))


def working_set(spark: SparkSession, data_dir: str) -> LineFiles:
    """Write the cleaned history and return its source, for jobs that need a stored working set."""
    target = LineFiles(new_scratch_path(spark, "working_set"))
    target.write(purchases(spark, data_dir))
    return target


def materialise_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the cleaned history as a table, for queries that read it several times."""
    return working_set(spark, data_dir).read(spark, WORKING_SET)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM metrics for each customer in the cleaned history."""
    return rfm.customer_metrics(purchases(spark, data_dir))


def segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM metrics, scores and segment for each customer in the cleaned history."""
    return segments.segment_customers(purchases(spark, data_dir))
