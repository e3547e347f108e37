"""Incrementally maintained ledger aggregates by customer, month or day."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillscope.functions.money import MONEY, line_revenue
from tillscope.incremental.batch_table import NO_BATCH, BatchTable
from tillscope.incremental.ledger import (
    Ledger,
    prune_by_day,
    prune_by_invoice_range,
    prune_by_month,
)
from tillscope.operators.joins import anti_join
from tillscope.operators.stacking import sum_columns, union_all
from tillscope.sources.scratch import materialize

_MEASURES_SCHEMA = (
    "line_count long, added_lines long, invoices long, "
    f"revenue {MONEY.simpleString()}, last_purchase timestamp_ntz"
)


class RunningTotals(BatchTable, ABC):
    """Line count, distinct invoice count, revenue and latest purchase per key, upserted by batch.

    `added_lines` counts lines from deliveries, excluding the initial load. Lines with a null key
    are dropped.
    """

    key_schema: str

    def __init__(self, ledger: Ledger, path: str):
        schema = f"{self.key_schema}, {_MEASURES_SCHEMA}"
        super().__init__(ledger.spark, path, schema, key=list(self.key_columns()))
        self.ledger = ledger

    @abstractmethod
    def key_columns(self) -> Mapping[str, Column]:
        """Return the grouping key expressions for ledger lines, by column name."""

    def near(self, ledger_df: DataFrame, new_lines: DataFrame) -> DataFrame:
        """Prune the ledger to rows that could share a key and invoice with `new_lines`."""
        return prune_by_invoice_range(ledger_df, new_lines)

    def catch_up(self, through: float = math.inf) -> None:
        """Apply unprocessed ledger batches up to `through`, upserting only the affected keys."""
        last_processed = self.last_batch()
        target_batch_id = min(self.ledger.last_batch(), through)
        if target_batch_id <= last_processed:
            return
        new_lines = self.ledger.added(last_processed, target_batch_id)
        deltas = (
            self._keyed(new_lines)
            .groupBy(*self.key, "invoice_no")
            .agg(
                count("*").alias("line_count"),
                count("first_received_at").alias("added_lines"),
                F.sum(line_revenue()).alias("revenue"),
                F.max("invoice_date").alias("last_purchase"),
            )
        )
        if last_processed == NO_BATCH:
            partial_totals = deltas.withColumn("invoices", lit(1))
        else:
            deltas = materialize(deltas)
            existing = self._keyed(
                self.near(self.ledger.read(through=last_processed), new_lines)
            )
            join_keys = [*self.key, "invoice_no"]
            new_invoices = anti_join(
                deltas.select(*join_keys), existing, join_keys, repeats=True
            )
            invoice_counts = new_invoices.withColumn("invoices", lit(1))
            partial_totals = union_all(self.read(among=deltas), deltas, invoice_counts)

        sums = sum_columns("line_count", "added_lines", "invoices", "revenue")
        last_purchase = F.max("last_purchase").alias("last_purchase")
        self.append(
            target_batch_id, partial_totals.groupBy(*self.key).agg(*sums, last_purchase)
        )

    def _keyed(self, lines: DataFrame) -> DataFrame:
        return lines.withColumns(dict(self.key_columns())).dropna(subset=self.key)


def _change_type(new_label: str, changed_label: str) -> Column:
    added_count = col("added_lines")
    label = when(added_count == col("line_count"), new_label).when(
        added_count > 0, changed_label
    )
    return label.otherwise("unchanged")


class CustomerTotals(RunningTotals):
    """The totals behind recency, frequency and monetary value."""

    key_schema = "customer_id long"

    def key_columns(self) -> Mapping[str, Column]:
        return {"customer_id": col("customer_id")}

    def customers(
        self, through: float = math.inf, among: DataFrame | None = None
    ) -> DataFrame:
        """Return customer totals, labelled as inserted, updated or unchanged by deliveries."""
        return self.read(through, among).select(
            "customer_id",
            "last_purchase",
            col("invoices").alias("frequency"),
            col("revenue").alias("monetary"),
            _change_type("inserted", "updated").alias("change"),
        )


class MonthlyTotals(RunningTotals):
    """Sales totals per month."""

    key_schema = "month string"

    def key_columns(self) -> Mapping[str, Column]:
        return {"month": col("month")}

    def near(self, ledger_df: DataFrame, new_lines: DataFrame) -> DataFrame:
        return prune_by_month(super().near(ledger_df, new_lines), new_lines)

    def months(self) -> DataFrame:
        """Return monthly totals, labelled as new, restated or unchanged since the initial load."""
        status = _change_type("new", "restated").alias("status")
        return self.read().select("month", "invoices", "revenue", "added_lines", status)


class DailyTotals(RunningTotals):
    """Sales totals per day and country."""

    key_schema = "day date, country string"

    def key_columns(self) -> Mapping[str, Column]:
        return {"day": col("day"), "country": col("country")}

    def near(self, ledger_df: DataFrame, new_lines: DataFrame) -> DataFrame:
        return prune_by_day(ledger_df, new_lines)
