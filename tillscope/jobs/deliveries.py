"""Jobs that incrementally update stored results from deliveries.

Every job can be interrupted and rerun against the same folder, with the same or new deliveries:
lines are deduplicated by content, and totals are derived from the ledger.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillscope.functions import rules
from tillscope.functions.money import MONEY
from tillscope.functions.scores import segment_order
from tillscope.incremental.arrivals import split_by_arrival_time
from tillscope.incremental.batch_table import INITIAL_BATCH, BatchTable
from tillscope.incremental.ledger import QUARANTINE_SCHEMA, Ledger, find_incomplete_rows
from tillscope.incremental.totals import CustomerTotals, MonthlyTotals, RunningTotals
from tillscope.operators.integrity import fingerprint
from tillscope.operators.joins import anti_join
from tillscope.operators.rfm import with_recency
from tillscope.operators.segments import score_and_segment
from tillscope.schema import DELIVERY_SCHEMA, METRICS
from tillscope.session import run_concurrently
from tillscope.sources.scratch import materialize
from tillscope.sources.tables import create_literal_table

_CHANGES_SCHEMA = (
    "customer_id long, old_segment string, new_segment string, movement string, "
    f"recency_days long, frequency long, monetary {MONEY.simpleString()}"
)


class DeliveryStore:
    """Tables updated incrementally from deliveries, stored under one folder."""

    def __init__(self, history: DataFrame, folder: str):
        """`history` is the initial working set; it is read only on the first run."""
        self.spark = history.sparkSession
        self.history = history
        self.ledger = Ledger(self.spark, f"{folder}/working_set")
        self.quarantine = BatchTable(
            self.spark, f"{folder}/quarantine", QUARANTINE_SCHEMA
        )
        self.customers = CustomerTotals(self.ledger, f"{folder}/customers")
        self.months = MonthlyTotals(self.ledger, f"{folder}/monthly_trends")
        self.segments = BatchTable(
            self.spark,
            f"{folder}/segments",
            "customer_id long, segment string",
            ["customer_id"],
        )
        self.changes = BatchTable(
            self.spark, f"{folder}/segment_changes", _CHANGES_SCHEMA
        )
        self.refreshes = BatchTable(
            self.spark, f"{folder}/refreshes", "fingerprint string, refresh long"
        )

    def merge_lines(self, deliveries: DataFrame, num_batches: int = 1) -> DataFrame:
        """Merge the deliveries into the working set and return it."""
        self._apply(deliveries, num_batches)
        return self.ledger.lines()

    def upsert_customers(
        self, deliveries: DataFrame, num_batches: int = 1
    ) -> DataFrame:
        """Merge the deliveries, upsert the affected customers and return all customers."""
        self._apply(deliveries, num_batches, [self.customers])
        return self.customers.customers()

    def restate_months(self, deliveries: DataFrame, num_batches: int = 1) -> DataFrame:
        """Merge the deliveries, upsert the months with new lines and return all months."""
        self._apply(deliveries, num_batches, [self.months])
        return self.months.months()

    def refresh_segments(
        self, deliveries: DataFrame, num_batches: int = 1
    ) -> DataFrame:
        """Merge the deliveries, rescore all customers and return those whose segment changed.

        A refresh is identified by the fingerprint of its deliveries. Rerunning it returns its
        stored changes, while different deliveries that add no new lines produce no changes.
        """
        refresh_id, _ = run_concurrently(
            self.spark,
            lambda: self._number_of(deliveries),
            lambda: self._apply(deliveries, num_batches, [self.customers]),
        )
        if not self.changes.has(refresh_id):
            _, current_segments = run_concurrently(
                self.spark,
                self._update_segments,
                lambda: score_and_segment(with_recency(self.customers.customers())),
            )
            self.changes.append(
                refresh_id,
                _detect_segment_changes(self.segments.read(), current_segments),
            )
        self._update_segments()
        return self.changes.added(refresh_id - 1, refresh_id)

    def _number_of(self, deliveries: DataFrame) -> int:
        content_hash = (
            fingerprint(deliveries.select(*DELIVERY_SCHEMA.names)).first().fingerprint
        )
        if (
            existing := self.refreshes.read()
            .filter(col("fingerprint") == content_hash)
            .first()
        ):
            return existing.refresh
        refresh_id = max(self.refreshes.last_batch(), INITIAL_BATCH) + 1
        entry = create_literal_table(
            self.spark, [(content_hash, refresh_id)], self.refreshes.schema
        )
        self.refreshes.append(refresh_id, entry)
        return refresh_id

    def _update_segments(self) -> None:
        """Seed the segment table from the initial load if needed, then apply pending changes."""
        if not self.segments.has(INITIAL_BATCH):
            initial_metrics = with_recency(
                self.customers.customers(through=INITIAL_BATCH)
            )
            self.segments.append(INITIAL_BATCH, score_and_segment(initial_metrics))
        for refresh_id in range(
            self.segments.last_batch() + 1, self.changes.last_batch() + 1
        ):
            changes = self.changes.added(refresh_id - 1, refresh_id)
            self.segments.append(
                refresh_id, changes.withColumnRenamed("new_segment", "segment")
            )

    def _apply(
        self,
        deliveries: DataFrame,
        num_batches: int,
        downstream_totals: Sequence[RunningTotals] = (),
    ) -> None:
        def merge_deliveries() -> None:
            self.ledger.seed(self.history)
            for totals in downstream_totals:
                totals.catch_up(through=INITIAL_BATCH)
            for batch in split_by_arrival_time(deliveries, num_batches):
                self.ledger.merge(
                    self.ledger.last_batch() + 1, batch.filter(rules.is_purchase())
                )
                for totals in downstream_totals:
                    totals.catch_up()

        def quarantine_incomplete_rows() -> None:
            incomplete = materialize(find_incomplete_rows(deliveries))
            new_rows = anti_join(
                incomplete, self.quarantine.read(), DELIVERY_SCHEMA.names
            )
            self.quarantine.append(self.quarantine.last_batch() + 1, new_rows)

        run_concurrently(self.spark, merge_deliveries, quarantine_incomplete_rows)


def _detect_segment_changes(
    previous_segments: DataFrame, current_segments: DataFrame
) -> DataFrame:
    old_segment = col("old_segment")
    new_segment = col("new_segment")
    movement = (
        when(old_segment.isNull(), "new")
        .when(segment_order("new_segment") < segment_order("old_segment"), "up")
        .otherwise("down")
    )
    return (
        current_segments.withColumnRenamed("segment", "new_segment")
        .join(
            previous_segments.withColumnRenamed("segment", "old_segment"),
            "customer_id",
            "left",
        )
        .filter(~old_segment.eqNullSafe(new_segment))
        .select(
            "customer_id",
            old_segment,
            new_segment,
            movement.alias("movement"),
            *METRICS,
        )
    )
