"""Streaming jobs that aggregate link edit counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.clock import DAY, to_micros, micros_between, utc_date
from linkloom.operators.edits import filter_add_events, valid_events
from linkloom.operators.frames import union_all
from linkloom.operators.skew import salted_join
from linkloom.operators.titles import keyword_pages
from linkloom.sources.logs import SegmentedLog
from linkloom.sources.tables import SCHEMAS
from linkloom.sources.versions import VersionedTable
from linkloom.streaming.base import DeduplicatedEventJob
from linkloom.streaming.tables import make_sum_merger


class DailyActivityJob(DeduplicatedEventJob):
    """Aggregates edits per UTC day. Events exceeding ``allowed_lateness`` go to ``late_events``."""

    def __init__(
        self, spark: SparkSession, job_dir: str, allowed_lateness: timedelta = DAY
    ):
        history_schema = "event_id bigint, event_time timestamp, event_day date, src bigint, late boolean"
        super().__init__(spark, job_dir, history_schema)
        self._patience = allowed_lateness
        self._fold = make_sum_merger("event_day")
        self.late_events = SegmentedLog(
            spark, f"{job_dir}/late_events", SCHEMAS["link_events"]
        )
        self._days = self._table(
            "days",
            "event_day date, adds bigint, removes bigint, net_links bigint,"
            " pages_edited bigint, late_events bigint",
            self._fold,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        event_time = F.col("event_time")
        is_late = micros_between(event_time, F.col("logged_at")) > to_micros(
            self._patience
        )
        return valid_events(stream_df).withColumns(
            {"event_day": utc_date(event_time), "late": is_late}
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = ~F.col("late")
        join_keys = ["event_day", "src"]
        adds = F.count_if(is_on_time & (F.col("edit_kind") == "add"))
        removes = F.count_if(is_on_time & (F.col("edit_kind") == "remove"))
        event_counts = batch_df.groupBy("event_day").agg(
            adds.alias("adds"),
            removes.alias("removes"),
            (adds - removes).alias("net_links"),
            F.count_if("late").alias("late_events"),
        )
        history_df = self.history.read_days(self.history.days_of(batch_df))
        seen_pages = history_df.filter(is_on_time).select(join_keys).distinct()
        batch_pages = batch_df.filter(is_on_time).select(join_keys).distinct()
        new_page_counts = (
            batch_pages.join(seen_pages, join_keys, "left_anti")
            .groupBy("event_day")
            .count()
        )
        deltas = union_all(
            [event_counts, new_page_counts.withColumnRenamed("count", "pages_edited")]
        ).fillna(0)
        self.late_events.append(batch_df.filter("late"), batch_id)
        self._days.merge(self._fold(deltas), batch_id)

    def result(self) -> DataFrame:
        """Return additions, removals, net links, pages edited and late events per ``event_day``."""
        return self._days.read()


class KeywordMonitorJob(DeduplicatedEventJob):
    """Tracks the targets of links added by pages whose titles contain one of ``keywords``.

    Titles are matched once, when the job first starts. Events from other pages are discarded.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, titles: DataFrame, keywords: DataFrame
    ):
        super().__init__(spark, job_dir, "event_id bigint, event_time timestamp")
        self._titles, self._keywords = titles, keywords
        self._watched = VersionedTable(
            spark, f"{job_dir}/watched", "keyword string, src bigint"
        )
        self._fold = make_sum_merger(
            "keyword", "dst", "src", first_time=F.min, last_time=F.max
        )
        self._links = self._table(
            "links",
            "keyword string, dst bigint, src bigint, adds bigint,"
            " first_time timestamp, last_time timestamp",
            self._fold,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if self._watched.latest() is None:
            matched_pages = keyword_pages(self._titles, self._keywords)
            self._watched.write(
                matched_pages.select("keyword", F.col("page_id").alias("src"))
            )
        return filter_add_events(stream_df).join(
            self._watched.read(), "src", "left_semi"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        link_stats = batch_df.groupBy("src", "dst").agg(
            F.count("*").alias("adds"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        self._links.merge(
            salted_join(link_stats, self._watched.read(), "src"), batch_id
        )

    def result(self) -> DataFrame:
        """Return additions, distinct sources and first/last event time per keyword and ``dst``."""
        by_target = self._links.read().groupBy("keyword", "dst")
        return by_target.agg(
            F.sum("adds").alias("adds"),
            F.count("*").alias("sources"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
