"""A Parquet table with idempotent, batch-based appends and upserts."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from tillscope.errors import InvalidDataError
from tillscope.operators.grouping import estimate_num_partitions
from tillscope.operators.joins import semi_join
from tillscope.sources import filesystem
from tillscope.sources.tables import create_literal_table

NO_BATCH = -1
# Batch ID of the initial load, which precedes the first delivery.
INITIAL_BATCH = 0
# Number of directories covering similarly sized batch ranges that are compacted into one.
FAN_IN = 8

BatchRange = tuple[int, int]


class BatchTable:
    """A Parquet table stored as directories covering contiguous `(after, through]` batch ranges.

    A directory is committed once Spark writes its `_SUCCESS` marker, so partial writes are never
    visible and rewriting a batch ID is a no-op. Appends also run tiered compaction on recent
    directories, so a read visits a logarithmic number of them and never lists the rest. With a
    `key`, each batch holds only changed rows and reads return the latest row per key. Files are
    clustered by `sort_by`, which defaults to the key. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        if filesystem.exists(spark, f"{path}/batches"):
            raise InvalidDataError(
                f"{path} has the layout of version 0.1; rebuild it elsewhere"
            )
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by or key)

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or `NO_BATCH` if there is none."""
        return _last_batch_id(self._chain())

    def has(self, batch_id: int) -> bool:
        """Return whether the table is already at or past `batch_id`."""
        return batch_id <= self.last_batch()

    def append(self, batch_id: int, rows: DataFrame, expected_rows: int = 0) -> None:
        """Write `rows` as the given batch, unless the table already has it.

        `expected_rows` is only used to choose the number of sort partitions.
        """
        batch_ranges = self._chain()
        if batch_id > _last_batch_id(batch_ranges):
            batch_ranges.append((_last_batch_id(batch_ranges), batch_id))
            self._write(
                batch_ranges[-1], self._laid_out(batch_ranges[-1], rows, expected_rows)
            )
        # Exclude the initial batch from tiered compaction, as it is much larger than later ones.
        delta_ranges = [
            batch_range
            for batch_range in batch_ranges
            if batch_range[1] > INITIAL_BATCH
        ]
        for i, (after, through) in enumerate(delta_ranges[: 1 - FAN_IN]):
            if (
                FAN_IN * (through - max(after, INITIAL_BATCH))
                <= _last_batch_id(delta_ranges) - after
            ):
                self._merge(delta_ranges[i:])
                break

    def read(
        self, through: float = math.inf, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch `through`, optionally filtered to the keys in `among`."""
        return self._current(self._chain(through), among)

    def added(self, after: int, through: int) -> DataFrame:
        """Return rows from batches `(after, through]`; keyed tables return the latest per key."""
        return self._current(
            self._chain(through, start=_last_batch_id(self._chain(after)))
        )

    def compact(self) -> None:
        """Compact all current rows into a single directory."""
        if len(batch_ranges := self._chain()) > 1:
            self._merge(batch_ranges)

    def _folder(self, after: int, through: int | str) -> str:
        return f"{self.path}/after={after}/batch={through}"

    def _chain(
        self, through: float = math.inf, start: int = NO_BATCH
    ) -> list[BatchRange]:
        """List committed batch ranges from `start` up to `through`, greedily taking the widest."""
        batch_ranges = []
        while start < through:
            markers = filesystem.list_glob_matches(
                self.spark, f"{self._folder(start, '*')}/_SUCCESS"
            )
            end_ids = [
                int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
            ]
            end = max((end for end in end_ids if end <= through), default=None)
            if end is None:
                break
            batch_ranges.append((start, end))
            start = end
        return batch_ranges

    def _current(
        self, batch_ranges: list[BatchRange], among: DataFrame | None = None
    ) -> DataFrame:
        if not batch_ranges:
            return create_literal_table(self.spark, [], self.schema)
        schema = StructType(list(self.schema)).add("after", "long").add("batch", "long")
        paths = [self._folder(*batch_range) for batch_range in batch_ranges]
        rows = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        if among is not None:
            rows = semi_join(rows, among.select(*self.key))
        if self.key and len(batch_ranges) > 1:
            values = struct(
                *[name for name in self.schema.names if name not in self.key]
            )
            latest = rows.groupBy(*self.key).agg(
                max_by(values, "batch").alias("latest")
            )
            rows = latest.select(*self.key, "latest.*")
        return rows.select(*self.schema.names)

    def _merge(self, batch_ranges: list[BatchRange]) -> None:
        rows = self._current(batch_ranges)
        merged_range = (batch_ranges[0][0], _last_batch_id(batch_ranges))
        self._write(
            merged_range,
            self._laid_out(
                merged_range, rows if self.sort_by else rows.hint("rebalance")
            ),
        )

    def _sort_tasks(
        self, batch_range: BatchRange, rows: DataFrame, expected_rows: int
    ) -> int:
        """Estimate the number of sort partitions.

        The initial batch uses its row count. Spark sizes later ones unless `expected_rows` is large.
        """
        return estimate_num_partitions(
            rows, rows.count() if batch_range[1] == INITIAL_BATCH else expected_rows
        )

    def _in_ranges(self, rows: DataFrame, num_partitions: int) -> DataFrame:
        # Salt with a row hash to spread skewed values across multiple files.
        keys = [*self.partition_by, *self.sort_by, F.hash(*rows.columns)]
        return rows.repartitionByRange(
            *([num_partitions, *keys] if num_partitions > 1 else keys)
        )

    def _laid_out(
        self, batch_range: BatchRange, rows: DataFrame, expected_rows: int = 0
    ) -> DataFrame:
        rows = rows.select(
            *[col(field.name).cast(field.dataType) for field in self.schema]
        )
        if not self.sort_by:
            return rows
        partitioned = self._in_ranges(
            rows, self._sort_tasks(batch_range, rows, expected_rows)
        )
        return partitioned.sortWithinPartitions(*self.partition_by, *self.sort_by)

    def _write(self, batch_range: BatchRange, rows: DataFrame) -> None:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(self.partition_by)
            .parquet(self._folder(*batch_range))
        )


def _last_batch_id(batch_ranges: list[BatchRange]) -> int:
    return batch_ranges[-1][1] if batch_ranges else NO_BATCH
