"""Streaming jobs that clean incoming transaction lines and maintain running aggregates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from tillscope.functions import rules
from tillscope.functions.dates import duration_literal
from tillscope.incremental.batch_table import BatchTable
from tillscope.incremental.ledger import QUARANTINE_SCHEMA, Ledger, find_incomplete_rows
from tillscope.incremental.totals import CustomerTotals, DailyTotals, MonthlyTotals
from tillscope.operators import exports
from tillscope.schema import DELIVERY_SCHEMA, EXPORT_SCHEMA, TRANSACTION_COLUMNS
from tillscope.session import run_concurrently
from tillscope.sources.scratch import materialize
from tillscope.streaming.base import StreamJob


class CleanLines(StreamJob):
    """Deduplicate incoming purchases into a working set and quarantine incomplete rows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = Ledger(spark, f"{folder}/working_set")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(batch_id, find_incomplete_rows(batch_df)),
            lambda: self.ledger.merge(batch_id, batch_df.filter(rules.is_purchase())),
        )

    def result(self) -> DataFrame:
        return self.ledger.read().select(*TRANSACTION_COLUMNS)


class CustomerMetrics(StreamJob):
    """Upsert each customer's last purchase, invoice count and spend as their lines arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = Ledger(spark, f"{folder}/working_set")
        self.totals = CustomerTotals(self.ledger, f"{folder}/customers")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ledger.merge(batch_id, batch_df.filter(rules.is_purchase()))
        self.totals.catch_up()

    def result(self) -> DataFrame:
        return self.totals.customers().drop("change")


class DailyRevenue(StreamJob):
    """Aggregate revenue by day and country, routing late-arriving rows to a separate table.

    Lateness is based on each row's own arrival time. A watermark is unsuitable because a single
    future-dated row would advance it and cause on-time rows to be treated as late.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grace: timedelta = timedelta(days=7)
    ):
        super().__init__(spark, folder)
        self.grace = grace
        self.ledger = Ledger(spark, f"{folder}/counted_lines")
        self.totals = DailyTotals(self.ledger, f"{folder}/daily_revenue")
        self.late_rows = BatchTable(spark, f"{folder}/late_rows", DELIVERY_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = col("received_at") - col("invoice_date") > duration_literal(
            self.grace
        )
        run_concurrently(
            self.spark,
            lambda: self.late_rows.append(batch_id, batch_df.filter(is_late)),
            lambda: self.ledger.merge(
                batch_id, batch_df.filter(rules.is_purchase() & ~is_late)
            ),
        )
        self.totals.catch_up()

    def result(self) -> DataFrame:
        return self.totals.read().select(
            "day", "country", "line_count", "invoices", "revenue"
        )


class CsvIntake(StreamJob):
    """Ingest CSV exports into a cleaned working set, tracking monthly trends and rejected files."""

    schema = EXPORT_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = Ledger(spark, f"{folder}/working_set")
        self.totals = MonthlyTotals(self.ledger, f"{folder}/monthly_trends")
        self.refused = BatchTable(
            spark,
            f"{folder}/refused_files",
            "file_id long, file_name string, status string, message string",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_files = materialize(
            exports.validate_files(batch_df, require_complete=True)
        )
        lines = validated_files.select("received_at", inline("lines"))
        run_concurrently(
            self.spark,
            lambda: self.refused.append(
                batch_id, exports.refused_files(validated_files)
            ),
            lambda: self.ledger.merge(batch_id, lines.filter(rules.is_purchase())),
        )
        self.totals.catch_up()

    def result(self) -> DataFrame:
        return self.totals.read().select("month", "line_count", "invoices", "revenue")
