"""Write output tables with safeguards against overwriting raw data or unrelated files."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillscope.errors import UnsafeDestinationError
from tillscope.functions.money import cast_decimals_to_double
from tillscope.session import run_concurrently
from tillscope.sources import filesystem

# Matches the entries Spark creates for an unpartitioned table, including incomplete writes.
_TABLE_FILES_GLOB = "{part-*,.part-*,_SUCCESS,._SUCCESS.crc,_temporary}"


def require_no_raw_overlap(
    spark: SparkSession, raw_path: str, *destinations: str
) -> None:
    """Raise if any destination equals, is inside or contains the raw data folder.

    The raw data folder is `raw_path`, or its parent if `raw_path` is a file.
    """
    raw_folder = filesystem.canonicalize_path(spark, raw_path)
    if filesystem.is_file(spark, raw_path):
        raw_folder = raw_folder.rpartition("/")[0]
    for destination in destinations:
        target = filesystem.canonicalize_path(spark, destination)
        if f"{target}/".startswith(f"{raw_folder}/") or raw_folder.startswith(
            f"{target}/"
        ):
            raise UnsafeDestinationError(
                f"{destination} overlaps the raw folder {raw_folder}"
            )


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything other than a previously written table."""
    entry_count = filesystem.count_glob_matches(spark, f"{path}/*")
    table_entry_count = (
        filesystem.count_glob_matches(spark, f"{path}/{_TABLE_FILES_GLOB}")
        if entry_count
        else 0
    )
    if entry_count > table_entry_count or filesystem.is_file(spark, path):
        raise UnsafeDestinationError(
            f"{path} holds files that are not part of a stored table"
        )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and read it back."""
    spark = df.sparkSession
    require_safe_overwrite(spark, path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def publish_tables(
    spark: SparkSession, folder: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build tables concurrently and write each under its name, casting decimals to doubles."""

    def build_and_write(name: str) -> DataFrame:
        return overwrite_table(
            cast_decimals_to_double(builders[name]()), f"{folder}/{name}"
        )

    tables = run_concurrently(
        spark, *[partial(build_and_write, name) for name in builders]
    )
    return dict(zip(builders, tables, strict=True))
