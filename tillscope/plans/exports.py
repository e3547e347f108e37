"""Queries that load and validate the CSV exports from the branch shops."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs.cleaning import load_exports
from tillscope.operators import export_gates, exports, integrity
from tillscope.plans.inputs import export_files, query
from tillscope.sources.scratch import new_scratch_path
from tillscope.sources.tables import read_table


@query
def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed lines from all valid exports. Invalid files are rejected in full and reported."""
    return load_exports(
        export_files(spark, data_dir), new_scratch_path(spark, "exports")
    )["lines"]


@query
def csv_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of each expected or received export, with any failure reason."""
    manifest = read_table(spark, data_dir, "export_manifest")
    return exports.get_load_status(export_files(spark, data_dir), manifest)


@query
def raw_file_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export's size and SHA-256 checksum against the manifest."""
    manifest = read_table(spark, data_dir, "export_manifest")
    return integrity.check_file_integrity(export_files(spark, data_dir), manifest)


@query
def export_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types from its values."""
    return export_gates.infer_column_types(export_files(spark, data_dir))


@query
def gate_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each export has exactly the expected columns and data types."""
    return export_gates.check_types(export_files(spark, data_dir))


@query
def gate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's columns, data types and records; outliers do not fail the check."""
    return export_gates.check_outliers(export_files(spark, data_dir))


@query
def gate_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each export is at invoice-line grain and has the expected schema."""
    return export_gates.check_grain(export_files(spark, data_dir))
