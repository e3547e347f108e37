"""Jobs that write segment snapshots and merge them into an SCD Type 2 history table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, translate, xxhash64

from tillscope.functions.dates import moment_literal
from tillscope.functions.money import cast_decimals_to_double
from tillscope.incremental.batch_table import BatchTable
from tillscope.operators import snapshots
from tillscope.operators.joins import lookup_join
from tillscope.operators.review_calendar import build_review_calendar
from tillscope.sources import filesystem
from tillscope.sources.outputs import overwrite_table
from tillscope.sources.scratch import materialize

_HISTORY_SCHEMA = (
    "customer_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "segment string, is_current boolean"
)
_MERGED_DATES_SCHEMA = "reference_date timestamp_ntz, digest decimal(38,0)"


def store_snapshots(sales: DataFrame, calendar: DataFrame, path: str) -> DataFrame:
    """Overwrite only the snapshots for the dates in `calendar` and return the full table.

    `calendar` comes from `build_review_calendar`. The table has one partition per date, named
    after the timestamp's digits, e.g. `review=20240101120000`.
    """
    spark = sales.sparkSession
    date_col = col("reference_date")
    partition_col = translate(date_col.cast("string"), "-: ", "").alias("review")
    new_snapshots = cast_decimals_to_double(
        snapshots.build_segment_snapshots(sales, calendar)
    )
    partitioned = new_snapshots.select("*", partition_col)

    # Dynamic overwrite only replaces partitions that receive rows, so clear now-empty ones here.
    if filesystem.exists(spark, path):
        min_date = new_snapshots.agg(F.min(date_col)).first()[0] or datetime.max
        existing = spark.read.schema(partitioned.schema).parquet(path).select("review")
        stale = (
            calendar.filter(date_col < moment_literal(min_date))
            .select(partition_col)
            .intersect(existing)
        )
        for (partition_value,) in materialize(stale).toLocalIterator():
            overwrite_table(new_snapshots.limit(0), f"{path}/review={partition_value}")

    writer = partitioned.hint("rebalance", "review").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("review").parquet(
        path
    )
    return spark.read.schema(partitioned.schema).parquet(path).drop("review")


def merge_history(
    segment_snapshots: DataFrame, path: str, calendar: DataFrame | None = None
) -> DataFrame:
    """Merge snapshots into the history table and return it, as if it were built in date order.

    A digest of each merged date is stored alongside the history. Snapshots with an unchanged digest
    are skipped; otherwise the history is restated from the earliest new or corrected date. If the
    snapshots' `calendar` is provided, a date that no longer has customers also counts as corrected.
    """
    spark = segment_snapshots.sparkSession
    date_col = col("reference_date")
    history = BatchTable(
        spark, path, _HISTORY_SCHEMA, key=["customer_id", "valid_from"]
    )
    merged_dates = BatchTable(
        spark, f"{path}/merged_dates", _MERGED_DATES_SCHEMA, key=["reference_date"]
    )

    def read_history() -> DataFrame:
        return history.read().dropna(subset=["segment"])

    snapshots_df = materialize(
        segment_snapshots.select("customer_id", date_col, "segment")
    )
    digest = F.sum(xxhash64("customer_id", "segment").cast("decimal(28,0)")).alias(
        "digest"
    )
    digests = snapshots_df.groupBy(date_col).agg(digest)
    if calendar is not None:
        digests = digests.join(calendar.select(date_col), "reference_date", "full")
    changed_dates = materialize(digests.subtract(merged_dates.read()))
    if restate_from := changed_dates.agg(F.min(date_col)).first()[0]:
        snapshots_df = lookup_join(
            snapshots_df, changed_dates.select(date_col), ["reference_date"]
        )
        later_dates = (
            merged_dates.read().dropna().filter(date_col > moment_literal(restate_from))
        )
        unchanged_dates = later_dates.join(changed_dates, "reference_date", "left_anti")
        if not unchanged_dates.isEmpty():
            reconstructed = snapshots.history_to_snapshots(
                read_history(), build_review_calendar(unchanged_dates)
            )
            snapshots_df = snapshots_df.unionByName(reconstructed)
        history.append(
            history.last_batch() + 1,
            snapshots.restate_history(read_history(), snapshots_df, restate_from),
        )
        merged_dates.append(merged_dates.last_batch() + 1, changed_dates)
    return read_history()
