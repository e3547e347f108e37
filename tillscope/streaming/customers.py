"""Streaming customer segmentation and win-back alerts, initialised from the last full analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillscope.functions import rules
from tillscope.functions.dates import elapsed_days, moment_literal
from tillscope.functions.money import MONEY
from tillscope.incremental.batch_table import INITIAL_BATCH, BatchTable
from tillscope.incremental.ledger import Ledger
from tillscope.incremental.totals import CustomerTotals
from tillscope.operators.joins import semi_join
from tillscope.operators.rfm import get_latest_purchase_time, with_recency
from tillscope.operators.scoring import apply_scale, fit_scale
from tillscope.operators.segments import assign_segments
from tillscope.schema import AT_RISK, LOST
from tillscope.sources.scratch import materialize
from tillscope.streaming.base import StreamJob

_LIVE_SCHEMA = (
    "customer_id long, scored_at timestamp_ntz, last_purchase timestamp_ntz, recency_days long, "
    f"frequency long, monetary {MONEY.simpleString()}, "
    "recency_score int, frequency_score int, monetary_score int, segment string"
)
_ALERT_SCHEMA = (
    "customer_id long, segment string, received_at timestamp_ntz, invoice_date timestamp_ntz, "
    "invoice_no string, days_away long"
)


class LiveSegments(StreamJob):
    """Update each customer's segment on purchase, using an RFM scale fitted on historical data.

    The scale is fixed, so each micro-batch scores only its own customers and needs no ranking.
    """

    def __init__(self, history: DataFrame, folder: str):
        """`history` is the working set of the last full run; it is read only on the first start."""
        super().__init__(history.sparkSession, folder)
        self.ledger = Ledger(self.spark, f"{folder}/working_set")
        self.totals = CustomerTotals(self.ledger, f"{folder}/customers")
        self.live = BatchTable(
            self.spark, f"{folder}/live_segments", _LIVE_SCHEMA, ["customer_id"]
        )
        self.ledger.seed(history)
        self.totals.catch_up()
        self.scale = fit_scale(
            with_recency(self.totals.customers(through=INITIAL_BATCH))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        purchases = batch_df.filter(rules.is_purchase())
        self.ledger.merge(batch_id, purchases)
        self.totals.catch_up()

        buyers = materialize(
            purchases.groupBy("customer_id").agg(
                F.max("received_at").alias("scored_at")
            )
        )
        scoring_times = (
            buyers.union(self.live.read(among=buyers).select(*buyers.columns))
            .groupBy("customer_id")
            .agg(F.max("scored_at").alias("scored_at"))
        )
        customers = scoring_times.join(
            self.totals.customers(among=buyers), "customer_id"
        ).withColumn(
            "recency_days", elapsed_days(col("last_purchase"), col("scored_at"))
        )
        self.live.append(batch_id, assign_segments(apply_scale(customers, self.scale)))

    def result(self) -> DataFrame:
        return self.live.read()


class WinbackAlerts(StreamJob):
    """Emit one alert per At-Risk or Lost customer who buys again. Expects rows in arrival order."""

    def __init__(self, customer_segments: DataFrame, folder: str):
        """`customer_segments` is the stored or materialised customer table of the last full run."""
        super().__init__(customer_segments.sparkSession, folder)
        self.reference_date = get_latest_purchase_time(customer_segments)
        self.watched = customer_segments.filter(col("segment").isin(AT_RISK, LOST))
        self.alerts = BatchTable(self.spark, f"{folder}/alerts", _ALERT_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_recent = col("invoice_date") > moment_literal(self.reference_date)
        first_purchases = materialize(
            batch_df.filter(rules.is_purchase() & is_recent)
            .groupBy("customer_id")
            .agg(
                F.min(struct("received_at", "invoice_date", "invoice_no")).alias(
                    "first"
                )
            )
            .select("customer_id", "first.*")
        )
        customer_ids = first_purchases.select("customer_id")
        alerts = (
            first_purchases.join(semi_join(self.watched, customer_ids), "customer_id")
            .join(
                semi_join(self.alerts.read(), customer_ids), "customer_id", "left_anti"
            )
            .withColumn(
                "days_away", elapsed_days(col("last_purchase"), col("invoice_date"))
            )
        )
        self.alerts.append(batch_id, alerts)

    def result(self) -> DataFrame:
        return self.alerts.read()
