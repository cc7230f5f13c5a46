"""Streaming jobs that detect link spam.

A late event can invalidate an earlier result. Each job recomputes only the rows that a batch may
have affected, and reads only the history partitions needed to do so.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.clock import DAY, shift_timestamp, utc_date
from linkloom.operators import edits
from linkloom.operators.skew import salted_join
from linkloom.runtime import materialize
from linkloom.streaming.base import DeduplicatedEventJob
from linkloom.streaming.tables import UpsertTable, make_sum_merger

_EVENT_COLUMNS = "event_id bigint, event_time timestamp, src bigint, dst bigint"


def _min_time_literal(df: DataFrame, time_col: str) -> Column:
    """Return the minimum of ``time_col`` as a literal, so Parquet pushdown can skip older data."""
    min_micros = df.agg(F.unix_micros(F.min(time_col))).first()[0]
    return F.timestamp_micros(F.lit(min_micros).cast("bigint"))


def _explode_days(start: Column, end: Column) -> Column:
    """Explode the range from ``start`` to ``end`` into one row per UTC ``day``."""
    return F.explode(F.sequence(utc_date(start), utc_date(end))).alias("day")


def _expand_days(days: set[date], offsets: range) -> set[date]:
    return {day + offset * DAY for day in days for offset in offsets}


class LinkBombAlertJob(DeduplicatedEventJob):
    """Alerts on link bursts. ``rule_args`` configure :class:`linkloom.operators.edits.BurstRule`."""

    _SCHEMA = "dst bigint, hour_start timestamp, sources bigint, sources_before bigint"
    _SIGHTING = ("dst", "hour_start", "src")

    def __init__(
        self, spark: SparkSession, job_dir: str, titles: DataFrame, **rule_args: int
    ):
        history_schema = "dst bigint, hour_start timestamp, src bigint"
        super().__init__(
            spark, job_dir, history_schema, key=self._SIGHTING, time="hour_start"
        )
        self._titles = titles
        self._burst = edits.BurstRule(**rule_args)
        self._alerts = UpsertTable(
            spark, f"{job_dir}/alerts", self._SCHEMA, ["dst", "hour_start"]
        )
        self._hours = self._table(
            "hours", self._SCHEMA, make_sum_merger(*self._alerts.keys)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return edits.get_hourly_additions(stream_df).select(*self._SIGHTING)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = edits.count_hourly_sources(batch_df)
        self._hours.merge(deltas, batch_id)
        # Counts only increase, so an hour below the threshold never has an alert to retract.
        is_recent = F.col("hour_start") >= _min_time_literal(batch_df, "hour_start")
        candidate_hours = self._hours.read().filter(is_recent & self._burst.is_large())
        changed_hours = candidate_hours.join(deltas, self._alerts.keys, "left_semi")
        self._alerts.upsert(changed_hours, batch_id, deleted=~self._burst.is_sudden())

    def result(self) -> DataFrame:
        """Return the active alerts: ``(dst, hour_start, title, sources, sources_before)``."""
        titles = self._titles.select(F.col("page_id").alias("dst"), "title")
        alerts = self._alerts.read().join(titles, "dst", "left")
        return alerts.select("dst", "hour_start", "title", "sources", "sources_before")


class RevertedLinksJob(DeduplicatedEventJob):
    """Matches each link addition with its removal, if that occurs within the time ``window``."""

    _SCHEMA = "add_event_id bigint, remove_event_id bigint, src bigint, dst bigint, seconds_alive bigint"

    def __init__(
        self, spark: SparkSession, job_dir: str, window: timedelta = edits.REVERT_WINDOW
    ):
        super().__init__(spark, job_dir, f"{_EVENT_COLUMNS}, edit_kind string")
        self._within = window
        self._reverts = UpsertTable(
            spark, f"{job_dir}/reverts", self._SCHEMA, ["add_event_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return edits.valid_events(stream_df).drop("logged_at", "editor_id")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        window_days = math.ceil(self._within / DAY)
        join_keys = ["src", "dst"]
        add_days = _expand_days(self.history.days_of(batch_df), range(-window_days, 1))
        history_df = self.history.read_days(
            _expand_days(add_days, range(window_days + 1))
        )
        # Skip additions on other days: they are unaffected, and not all their removals were read.
        is_affected = utc_date(F.col("event_time")).isin(sorted(add_days))
        candidates = history_df.filter(is_affected | (F.col("edit_kind") == "remove"))
        prior_events = salted_join(
            candidates, batch_df.select(join_keys).distinct(), join_keys, "left_semi"
        )
        reverts = edits.find_reverted_links(
            batch_df.unionByName(prior_events), self._within
        )
        self._reverts.upsert(reverts, batch_id)

    def result(self) -> DataFrame:
        """Return one row per reverted addition, with its removal event and ``seconds_alive``."""
        return self._reverts.read()


class EditorSessionJob(DeduplicatedEventJob):
    """Sessionizes each editor's link additions. A late event may merge two sessions into one."""

    _SCHEMA = (
        "editor_id bigint, spree_start timestamp, spree_end timestamp,"
        " adds bigint, sources bigint, targets bigint"
    )

    def __init__(
        self, spark: SparkSession, job_dir: str, gap: timedelta = edits.SPREE_GAP
    ):
        super().__init__(spark, job_dir, f"{_EVENT_COLUMNS}, editor_id bigint")
        self._gap = gap
        keys = ["editor_id", "spree_start"]
        self._sprees = UpsertTable(spark, f"{job_dir}/sprees", self._SCHEMA, keys)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        adds_with_editor = edits.filter_add_events(stream_df).filter(
            F.col("editor_id").isNotNull()
        )
        return adds_with_editor.drop("logged_at", "edit_kind")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = self._sprees.keys
        affected_sessions = self._within_reach(batch_df)
        events = materialize(batch_df.unionByName(self._events_of(affected_sessions)))
        # An affected session that is missing after recomputation was merged into another one.
        sessions = edits.sessionize_additions(events, self._gap).join(
            affected_sessions.select(keys), keys, "full"
        )
        self._sprees.upsert(sessions, batch_id, deleted=F.col("adds").isNull())

    def result(self) -> DataFrame:
        """Return one row per session, including sessions that are still open."""
        return self._sprees.read()

    def _within_reach(self, batch_df: DataFrame) -> DataFrame:
        """Find stored sessions that an editor's new events on any day could extend or merge."""
        event_time = F.col("event_time")
        end = F.col("spree_end")
        editor_days = batch_df.groupBy("editor_id", utc_date(event_time).alias("day"))
        editor_days = editor_days.agg(
            F.min(event_time).alias("first"), F.max(event_time).alias("last")
        )
        recent_sessions = self._sprees.read(
            where=end
            >= shift_timestamp(_min_time_literal(batch_df, "event_time"), -self._gap)
        )
        lower_bound = shift_timestamp(F.col("spree_start"), -self._gap)
        upper_bound = shift_timestamp(end, self._gap)
        return materialize(
            editor_days.join(
                recent_sessions.select("*", _explode_days(lower_bound, upper_bound)),
                ["editor_id", "day"],
            )
            .filter((F.col("last") >= lower_bound) & (F.col("first") <= upper_bound))
            .select(*self._sprees.keys, end)
            .distinct()
        )

    def _events_of(self, sessions: DataFrame) -> DataFrame:
        event_time = F.col("event_time")
        start = F.col("spree_start")
        end = F.col("spree_end")
        session_days = sessions.select("*", _explode_days(start, end))
        days = [row.day for row in session_days.select("day").distinct().collect()]
        events = self.history.read_days(days)
        events_with_day = events.withColumn("day", utc_date(event_time))
        joined = salted_join(events_with_day, session_days, ["editor_id", "day"])
        return joined.filter(event_time.between(start, end)).select(events.columns)
