"""Log-structured tables with batch appends and tiered compaction."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.clock import utc_date
from linkloom.operators.frames import empty_frame
from linkloom.sources.files import is_complete, list_visible_names
from linkloom.sources.versions import Version, VersionedTable

MergeFunction = Callable[[DataFrame], DataFrame]

# The number of segments in one tier that are compacted into a single segment of the next tier.
SEGMENTS_PER_COMPACTION = 8


class SegmentedLog:
    """An append-only log stored as segments, each covering a range of batch IDs.

    Compaction is tiered, so both the segment count and the number of times a row is rewritten
    grow only logarithmically with the number of batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._files = VersionedTable(spark, path, schema)

    def holds(self, batch_id: int) -> bool:
        """Return whether this batch has already been appended."""
        return batch_id < self._files.next_number()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows``, projected to the log's schema, unless the batch is already committed."""
        num_batches = 1
        while (batch_id + 1) % (num_batches * SEGMENTS_PER_COMPACTION) == 0:
            num_batches *= SEGMENTS_PER_COMPACTION
        start_id = batch_id + 1 - num_batches
        existing_df = self._read(
            seg.path for seg in self.segments() if seg.number >= start_id
        )
        self._write(
            existing_df.union(rows.select(existing_df.columns)), batch_id, str(start_id)
        )

    def segments(self) -> list[Version]:
        """Return the active segments, newest first. Each covers batches ``tag`` to ``number``."""
        active_segments = []
        for attempt in self._files.attempts():
            is_compacted = active_segments and attempt.number >= int(
                active_segments[-1].tag
            )
            if not is_compacted and is_complete(self._spark, attempt.path):
                active_segments.append(attempt)
        return active_segments

    def read(self) -> DataFrame:
        """Read all rows in the log."""
        return self._read(segment.path for segment in self.segments())

    def _read(self, paths: Iterable[str]) -> DataFrame:
        if not (paths := list(paths)):
            return empty_frame(self._spark, self._files.schema)
        reader = self._spark.read.schema(self._files.schema)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _write(self, rows: DataFrame, batch_id: int, tag: str) -> None:
        self._files.write(rows, batch_id, tag)


class DatePartitionedLog(SegmentedLog):
    """A log whose segments are partitioned by the UTC date of the column named by ``time``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, time: str):
        super().__init__(spark, path, schema)
        self._day = utc_date(F.col(time)).alias("day")

    def days_of(self, rows: DataFrame) -> set[date]:
        """Return the distinct UTC dates in ``rows``."""
        return {row.day for row in rows.select(self._day).distinct().collect()}

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for ``days`` without listing the files in other partitions."""
        partition_names = {f"day={day.isoformat()}" for day in days}
        return self._read(
            f"{segment.path}/{name}"
            for segment in self.segments()
            for name in partition_names.intersection(
                list_visible_names(self._spark, segment.path)
            )
        )

    def _write(self, rows: DataFrame, batch_id: int, tag: str) -> None:
        rebalanced_df = rows.select("*", self._day).hint("rebalance", "day")
        self._files.write(rebalanced_df, batch_id, tag, partitionBy="day")


class MergeOnReadTable(SegmentedLog):
    """A table that appends changes to a log and merges them on read and during compaction.

    Args:
        spark: The Spark session.
        path: The table directory.
        schema: The schema of both the table and its changes.
        fold: Merges the changes from any consecutive batches into one row per key, preserving the
            schema. It must be associative: merging in stages must equal merging all at once.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, fold: MergeFunction
    ):
        super().__init__(spark, path, schema)
        self._fold = fold

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Append changes as ``batch_id`` (default: the next), unless it is already committed."""
        self.append(
            changes_df, self._files.next_number() if batch_id is None else batch_id
        )

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the merged rows. Filters on key columns are pushed down to the Parquet scan.

        ``predicate`` filters changes before they are merged. If it matches one change for a key,
        it must match every change needed to merge that key.
        """
        changes_df = super().read()
        return self._fold(
            changes_df if predicate is None else changes_df.filter(predicate)
        )

    def _write(self, rows: DataFrame, batch_id: int, tag: str) -> None:
        super()._write(self._fold(rows) if int(tag) < batch_id else rows, batch_id, tag)
