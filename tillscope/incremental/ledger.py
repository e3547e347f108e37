"""The deduplicated ledger of transaction lines, and quarantine logic for incomplete rows."""

from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    date_from_unix_date,
    isnull,
    lit,
    unix_date,
)
from pyspark.sql.types import StructType

from tillscope.functions import rules
from tillscope.functions.dates import moment_literal, year_month
from tillscope.incremental.batch_table import INITIAL_BATCH, NO_BATCH, BatchTable
from tillscope.operators.cleaning import count_line_occurrences
from tillscope.operators.code_book import DictionaryEncoder
from tillscope.operators.grouping import merge_duplicates
from tillscope.operators.joins import anti_join
from tillscope.schema import DELIVERY_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from tillscope.sources.scratch import materialize

LEDGER_SCHEMA = (
    StructType(list(TRANSACTION_SCHEMA))
    .add("first_received_at", "timestamp_ntz")
    .add("day", "date")
    .add("month", "string")
)
QUARANTINE_SCHEMA = (
    StructType(list(DELIVERY_SCHEMA)).add("reason", "string").add("copies", "long")
)

# Limits the size of the scan predicate. Above this limit, the closest date ranges are merged.
_MAX_DAY_RANGES = 32


def _with_date_columns(lines: DataFrame) -> DataFrame:
    month = coalesce(year_month(col("invoice_date")), lit("undated"))
    return lines.withColumns({"day": col("invoice_date").cast("date"), "month": month})


def prune_by_month(ledger_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter the ledger to the month partitions present in `lines`."""
    months = lines.agg(collect_set("month")).first()[0]
    return ledger_df.filter(col("month").isin(months))


def prune_by_day(ledger_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter the ledger to date ranges covering `lines`, using Parquet predicate pushdown."""
    months, days = lines.agg(
        collect_set("month"), collect_set(unix_date("day"))
    ).first()
    days = sorted(days)
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day > prev_day + 1
    ]
    largest_gaps = nlargest(_MAX_DAY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = sorted(chain(days[:1], days[-1:], *largest_gaps))
    dates = [date_from_unix_date(lit(bound)) for bound in bounds]
    predicates = [
        col("day").between(start, end) for start, end in zip(dates[::2], dates[1::2])
    ]
    return ledger_df.filter(
        col("month").isin(months) & reduce(or_, predicates, isnull("day"))
    )


def prune_by_invoice_range(ledger_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter the ledger to the invoice number ranges covered by `lines`.

    Ranges are bucketed by leading character, with at most 32 buckets. If each invoice series
    increases over time, Parquet statistics skip older data. The result is correct either way.
    """
    invoice_no = col("invoice_no")
    ranges = (
        lines.groupBy(F.ascii(invoice_no) % 32)
        .agg(F.min(invoice_no), F.max(invoice_no))
        .collect()
    )
    predicates = [invoice_no.between(lower, upper) for _, lower, upper in ranges]
    return ledger_df.filter(reduce(or_, predicates, lit(False)))


class Ledger(BatchTable):
    """Deduplicated transaction lines with their first arrival time (null for historical lines).

    A line may be resent at any time, so a watermark could never safely evict it from streaming
    state. New lines are deduplicated against the table instead. It is partitioned by month and
    clustered by day, which duplicates always share, so a batch reads only the days it affects.
    Within a day, lines are sorted by invoice number to enable data skipping on invoice lookups.
    """

    def __init__(self, spark: SparkSession, path: str):
        sort_columns = ["day", "invoice_no"]
        super().__init__(
            spark, path, LEDGER_SCHEMA, partition_by=["month"], sort_by=sort_columns
        )

    def seed(self, history: DataFrame) -> None:
        """Load already deduplicated `history` as the initial batch, if the ledger is uninitialized."""
        initial_lines = history.withColumn("first_received_at", moment_literal(None))
        self.append(INITIAL_BATCH, _with_date_columns(initial_lines))

    def merge(self, batch_id: int, deliveries: DataFrame) -> None:
        """Deduplicate the delivered lines and insert those not already in the ledger."""
        last_batch_id = self.last_batch()
        if batch_id <= last_batch_id:
            return
        received_at = col("received_at").alias("first_received_at")
        delivered_lines = deliveries.select(*TRANSACTION_COLUMNS, received_at)
        incoming = _with_date_columns(
            merge_duplicates(delivered_lines, "first_received_at", F.min)
        )
        if last_batch_id == NO_BATCH:
            self.append(batch_id, incoming)
            return
        incoming = materialize(incoming)
        existing = prune_by_day(self.read(), incoming)
        self.append(
            batch_id,
            anti_join(incoming, existing, TRANSACTION_COLUMNS),
            incoming.count(),
        )

    def lines(self) -> DataFrame:
        """Return all lines with the eight transaction columns and `first_received_at`."""
        return self.read().drop("day", "month")

    def _in_ranges(self, rows: DataFrame, num_partitions: int) -> DataFrame:
        """Range-partition rows, dictionary-encoding product strings for large batches.

        These strings dominate the row size, so encoding them reduces shuffle volume.
        """
        if num_partitions == 1:
            return super()._in_ranges(rows, num_partitions)
        encoder = DictionaryEncoder(
            rows.sample(1 / num_partitions, seed=0), ["stock_code", "description"]
        )
        partitioned = super()._in_ranges(encoder.encode(rows), num_partitions)
        return encoder.decode(partitioned).select(*rows.columns)


def find_incomplete_rows(deliveries: DataFrame) -> DataFrame:
    """Return rows missing a required field, with upload metadata, reason and occurrence count."""
    reason = concat(lit("missing "), rules.first_missing_field())
    incomplete = deliveries.withColumn("reason", reason).dropna(subset=["reason"])
    return count_line_occurrences(incomplete, ["upload_id", "received_at", "reason"])
