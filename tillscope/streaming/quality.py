"""Streaming data quality monitoring for the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit, to_date

from tillscope.functions import rules
from tillscope.incremental.batch_table import BatchTable
from tillscope.incremental.ledger import Ledger
from tillscope.operators.gates import all_equal
from tillscope.operators.stacking import sum_columns, union_all
from tillscope.streaming.base import StreamJob

_ISSUE_COLUMNS = ("missing_required", "invalid_rows", "duplicate_rows")
_COUNT_COLUMNS = ("row_count", *_ISSUE_COLUMNS)


class QualityMonitor(StreamJob):
    """Count incomplete, invalid and duplicate rows by arrival day. Expects rows in arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = Ledger(spark, f"{folder}/seen_rows")
        schema = ", ".join(["day date", *[f"{name} long" for name in _COUNT_COLUMNS]])
        self.days = BatchTable(spark, f"{folder}/daily_quality", schema, key=["day"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.seen.merge(batch_id, batch_df)
        # Count every row as a duplicate, then subtract one for each row that is new to the ledger.
        batch_counts = batch_df.groupBy(to_date("received_at").alias("day")).agg(
            count("*").alias("row_count"),
            count(rules.first_missing_field()).alias("missing_required"),
            count_if(rules.is_invalid()).alias("invalid_rows"),
            count("*").alias("duplicate_rows"),
        )
        duplicate_adjustments = self.seen.added(batch_id - 1, batch_id).select(
            to_date("first_received_at").alias("day"), lit(-1).alias("duplicate_rows")
        )
        previous_counts = self.days.read().join(batch_counts, "day", "left_semi")
        partial_counts = union_all(previous_counts, batch_counts, duplicate_adjustments)
        self.days.append(
            batch_id, partial_counts.groupBy("day").agg(*sum_columns(*_COUNT_COLUMNS))
        )

    def result(self) -> DataFrame:
        return self.days.read().withColumn("verified", all_equal(0, *_ISSUE_COLUMNS))
