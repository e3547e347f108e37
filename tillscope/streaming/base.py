"""Base class for streaming jobs, handling startup, checkpoint recovery and backfills."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillscope.incremental.arrivals import split_by_arrival_time
from tillscope.incremental.batch_table import INITIAL_BATCH
from tillscope.schema import DELIVERY_SCHEMA
from tillscope.sources import filesystem
from tillscope.sources.scratch import materialize


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one folder.

    On restart, Spark retries the unfinished micro-batch with the same batch ID. Each table commits
    a batch ID only once, so rows are processed exactly once.
    """

    schema: StructType = DELIVERY_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the query on any streaming source with the job's schema."""
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        return writer.foreachBatch(
            lambda batch_df, batch_id: self.process(
                batch_df, INITIAL_BATCH + 1 + batch_id
            )
        ).start()

    def watch(self, landing: str, **options) -> DataFrame:
        """Read Parquet files from the landing folder as a stream, oldest first."""
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(landing)
        )

    def drain(self, landing: str, **options) -> DataFrame:
        """Process all files that have landed since the last run, then stop."""
        self.start(self.watch(landing, **options), availableNow=True).awaitTermination()
        return self.result()

    def replay(self, backlog: DataFrame, batches: int) -> DataFrame:
        """Backfill from an archived feed, landing it in batches in arrival order.

        Subsequent calls write only rows not yet in the landing folder, regardless of arrival time.
        """
        landing = f"{self.folder}/landing"
        if filesystem.exists(self.spark, landing):
            landed_rows = self.spark.read.schema(self.schema).parquet(landing)
            backlog = materialize(
                backlog.select(*self.schema.names).exceptAll(landed_rows)
            )
        for batch_df in split_by_arrival_time(backlog, batches):
            batch_df.select(*self.schema.names).write.mode("append").parquet(landing)
            self.start(self.watch(landing), availableNow=True).awaitTermination()
        return self.result()
