"""Base classes for streaming jobs: checkpointing, exactly-once writes and deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkloom.runtime import materialize, sql_settings
from linkloom.sources.logs import DatePartitionedLog, MergeFunction, MergeOnReadTable


class FileStreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one shared ``job_dir``.

    Writes are idempotent: tables record each committed batch id and skip batches that Spark
    replays. A new instance on the same directory resumes exactly where the last one stopped.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that produce the input to :meth:`update`."""
        return stream_df

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one materialized micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the streaming query. ``trigger`` is passed to Spark, e.g. ``processingTime=...``.

        ``partitions`` sets the shuffle partitions per batch and defaults to the session's setting.
        """
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": partitions} if partitions else {}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._take)
        )
        with sql_settings(self.spark, shuffle_conf):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame, partitions: int | None = None) -> None:
        """Process all currently available data, then stop."""
        query = self.start(stream_df, partitions, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self.update(materialize(batch_df), batch_id)

    def _table(
        self, name: str, schema: str, merge_fn: MergeFunction
    ) -> MergeOnReadTable:
        return MergeOnReadTable(self.spark, f"{self.folder}/{name}", schema, merge_fn)


class DeduplicatedEventJob(FileStreamJob):
    """A streaming job that processes each event once, however often or late it arrives.

    Processed events are stored in an on-disk ``history`` rather than the state store. A duplicate
    has the same timestamp as its original, so each batch is deduplicated against only its own
    date partitions.

    Args:
        spark: The Spark session.
        job_dir: The directory for the job's checkpoint and tables.
        schema: The columns of the prepared events to store in the history.
        key: The deduplication key columns.
        time: The event time column, used to partition the history by date.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        schema: str,
        key: Sequence[str] = ("event_id",),
        time: str = "event_time",
    ):
        super().__init__(spark, job_dir)
        self.history = DatePartitionedLog(spark, f"{job_dir}/history", schema, time)
        self._key = list(key)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # The history is written last, so any batch in it is committed to every other table.
        if self.history.holds(batch_id):
            return
        events = materialize(batch_df.distinct())
        seen_events = self.history.read_days(self.history.days_of(events))
        new_events = materialize(events.join(seen_events, self._key, "left_anti"))
        self.update(new_events, batch_id)
        self.history.append(new_events, batch_id)
