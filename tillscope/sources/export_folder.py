"""Read a folder of CSV exports into a DataFrame with one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index, xxhash64

from tillscope.sources import filesystem
from tillscope.sources.tables import create_literal_table, require_path


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_id`, `file_name` and `content` of each file directly under `folder`.

    The ID is a hash of the file name, so it is stable across runs.
    """
    require_path(spark, folder, "export folder")
    scanned_files = (
        spark.read.format("binaryFile").load(folder).select("path", "content")
    )
    empty_files = [
        (path, b"") for path in filesystem.list_zero_byte_files(spark, folder)
    ]
    file_name = substring_index("path", "/", -1)
    return scanned_files.union(
        create_literal_table(spark, empty_files, scanned_files.schema)
    ).select(
        xxhash64(file_name).alias("file_id"), file_name.alias("file_name"), "content"
    )
