"""Persist intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_app_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under the configured checkpoint root, creating if needed.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the application exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        parent_dir = (
            current_dir
            and filesystem.canonicalize_path(spark, current_dir).rpartition("/")[0]
        )
        if parent_dir != filesystem.canonicalize_path(spark, configured_dir):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        local_temp_dir = f"file:{tempfile.gettempdir()}"
        sc.setCheckpointDir(filesystem.make_temporary_folder(spark, local_temp_dir))
    return sc.getCheckpointDir()


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint `table` so that it is computed only once. The result survives executor loss."""
    _get_app_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def spool(table: DataFrame) -> DataFrame:
    """Materialise `table` as compressed Parquet, for tables as large as the input.

    This uses a fraction of the space of a checkpoint. Partitioning is not preserved, and the files
    remain until the application exits.
    """
    path = new_scratch_path(table.sparkSession, "spool")
    table.write.parquet(path, compression="zstd")
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def kept_in_memory(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a materialised table for an iterative algorithm and unpersist it on exit."""
    try:
        yield table.cache()
    finally:
        table.unpersist()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage that is deleted when the application exits."""
    return f"{filesystem.make_temporary_folder(spark, _get_app_checkpoint_dir(spark))}/{label}"
