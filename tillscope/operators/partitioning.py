"""Partitioning helpers for parallelising expensive per-row work."""

from pyspark.sql import DataFrame


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_partitions(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a stored table only if it has fewer partitions than the default parallelism.

    Spark sizes partitions by bytes, which is a poor measure of work when each row is a file to
    parse or will be exploded into hundreds of rows.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
