"""Read and write transaction lines as Parquet or as CSV that round-trips losslessly."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillscope.errors import InvalidDataError, require_columns
from tillscope.schema import TRANSACTION_COLUMNS
from tillscope.sources.csv_lines import CsvLayout, read_csv_lines
from tillscope.sources.outputs import require_safe_overwrite
from tillscope.sources.tables import require_path

# Escape quotes by doubling rather than with a backslash, and keep leading and trailing whitespace.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Spark error classes raised for corrupt files.
_READ_ERRORS = ("FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER", "UNABLE_TO_INFER_SCHEMA")


@dataclass(frozen=True)
class LineFiles:
    """A file or folder of transaction lines: CSV if a `csv` layout is set, otherwise Parquet."""

    path: str
    csv: CsvLayout | None = None

    def read_as_stored(
        self, spark: SparkSession, input_name: str, strict: bool = False
    ) -> DataFrame:
        """Read all stored columns. `input_name` identifies the data in error messages.

        If `strict`, the eight transaction columns must be present and, for CSV, parseable.
        """
        require_path(spark, self.path, input_name)
        with explaining_read_errors(self.path):
            if self.csv:
                return read_csv_lines(spark, self.path, self.csv, strict)
            lines = spark.read.parquet(self.path)
        if strict:
            require_columns(lines, TRANSACTION_COLUMNS, input_name)
        return lines

    def read(self, spark: SparkSession, input_name: str) -> DataFrame:
        """Read the eight transaction columns, raising if the input or any column is missing."""
        return self.read_as_stored(spark, input_name, strict=True).select(
            *TRANSACTION_COLUMNS
        )

    def write(self, lines: DataFrame) -> None:
        """Write the eight transaction columns in order, overwriting any previous version."""
        require_safe_overwrite(lines.sparkSession, self.path)
        lines = lines.select(*TRANSACTION_COLUMNS)
        if not self.csv:
            lines.write.mode("overwrite").parquet(self.path)
            return
        writer = (
            lines.toDF(*self.csv.header).write.mode("overwrite").options(**CSV_DIALECT)
        )
        if self.csv.timestamp_format:
            writer = writer.option("timestampNTZFormat", self.csv.timestamp_format)
        writer.csv(
            self.path,
            header=True,
            encoding=self.csv.encoding,
            compression=self.csv.compression,
        )


@contextmanager
def explaining_read_errors(path: str) -> Iterator[None]:
    """Re-raise Spark errors caused by unreadable files as `InvalidDataError`."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if not any(error_class in str(error) for error_class in _READ_ERRORS):
            raise
        causes = [line for line in str(error).splitlines() if "Exception: " in line]
        details = " ".join(
            line.partition("Exception: ")[2] for line in causes[:2]
        ) or str(error)
        raise InvalidDataError(
            f"{path} could not be read or parsed: {details}"
        ) from error
