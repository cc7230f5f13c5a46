"""Streaming jobs that keep the link graph and its ranking up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.jobs.stores import FetchedGraph
from linkloom.operators.adjacency import (
    malformed,
    parse_link_lines,
    transitions,
    filter_well_formed,
)
from linkloom.operators.edits import EDIT_TYPE, edit, valid_events
from linkloom.operators.frames import union_all
from linkloom.operators.pagerank import rank_links
from linkloom.operators.report import top_pages
from linkloom.runtime import materialize
from linkloom.sources.logs import SegmentedLog
from linkloom.sources.versions import VersionedTable
from linkloom.streaming.base import DeduplicatedEventJob, FileStreamJob
from linkloom.streaming.tables import make_sum_merger


class LinkFileIngestJob(FileStreamJob):
    """Loads link files into ``adjacency``, quarantines malformed lines, counts links per page."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.adjacency = SegmentedLog(
            spark, f"{job_dir}/adjacency", "src bigint, dsts array<bigint>"
        )
        self.quarantine = SegmentedLog(
            spark, f"{job_dir}/quarantine", "line string, reason string"
        )
        self._fold = make_sum_merger("page_id")
        self._counts = self._table(
            "counts",
            "page_id bigint, source_lines bigint, out_links bigint,"
            " in_links bigint, in_weight double",
            self._fold,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_link_lines(stream_df)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_well_formed(batch_df)
        one = F.lit(1).cast("bigint")
        outgoing = valid_df.select("src", one, F.size("dsts")).toDF(
            "page_id", "source_lines", "out_links"
        )
        incoming = transitions(valid_df).select("dst", one, "weight")
        counts = union_all(
            [outgoing, incoming.toDF("page_id", "in_links", "in_weight")]
        ).fillna(0)
        self.adjacency.append(valid_df, batch_id)
        self.quarantine.append(malformed(batch_df), batch_id)
        self._counts.merge(self._fold(counts), batch_id)

    def result(self) -> DataFrame:
        """Return source line count, out-degree, in-degree and total incoming weight per page."""
        return self._counts.read()


class LinkStateJob(DeduplicatedEventJob):
    """Tracks whether each edited link is present. A late event never overwrites a newer one."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir, "event_id bigint, event_time timestamp")
        self._fold = make_sum_merger("src", "dst", last_edit=F.max)
        schema = f"src bigint, dst bigint, last_edit {EDIT_TYPE}, edits bigint"
        self._states = self._table("states", schema, self._fold)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return valid_events(stream_df).drop("logged_at", "editor_id")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.select(
            "src", "dst", edit().alias("last_edit"), F.lit(1).alias("edits")
        )
        self._states.merge(self._fold(changes), batch_id)

    def result(self) -> DataFrame:
        """Return each link's presence flag, latest event and number of ``edits``."""
        return self._states.read().select(
            "src",
            "dst",
            "last_edit.is_present",
            F.col("last_edit.event_id").alias("last_event_id"),
            F.col("last_edit.event_time").alias("last_event_time"),
            "edits",
        )


class RankRefreshJob(FileStreamJob):
    """Upserts refetched link lists into a graph and publishes its top pages after every batch."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        links: DataFrame,
        titles: DataFrame,
        count: int = 100,
    ):
        super().__init__(spark, job_dir)
        self._links = links
        self._titles = titles
        self._count = count
        self.graph = FetchedGraph(spark, f"{job_dir}/graph")
        schema = "place bigint, page_id bigint, title string, rank double"
        self.published = VersionedTable(spark, f"{job_dir}/top_pages", schema)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.graph.create(self._links)
        self.graph.upsert(batch_df, batch_id)
        ranks = rank_links(materialize(self.graph.links().drop("fetched_at")))
        self.published.write(top_pages(ranks, self._titles, self._count), batch_id)

    def result(self) -> DataFrame:
        """Return the latest fully published ranking: ``(place, page_id, title, rank)``."""
        return self.published.read()
