"""Read Parquet input tables and create small literal tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.errors import MissingInputError
from tillscope.sources import filesystem


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named Parquet table under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def require_path(spark: SparkSession, path: str, input_name: str) -> None:
    """Raise a `MissingInputError` naming the input if `path` does not exist."""
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"The {input_name} was not found at {path}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    path = get_table_path(data_dir, name)
    require_path(spark, path, f"table {name}")
    return spark.read.parquet(path)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reads start no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
