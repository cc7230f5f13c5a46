"""Analyze link edit events and refetched link lists, and apply them to a graph.

Events are ``(event_id, event_time, logged_at, src, dst, edit_kind, editor_id)`` and fetches are
``(fetch_id, src, dsts, fetched_at)``. Either may arrive late or duplicated; duplicates are exact
copies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    truncate_to_period,
    shift_timestamp,
    utc_month,
)
from linkloom.operators.adjacency import count_links, distinct_links, explode_adjacency
from linkloom.operators.frames import explode_records, alias_columns, union_all
from linkloom.operators.ordering import (
    top_n_per_group,
    add_group_row_numbers,
    add_previous_non_null,
)
from linkloom.operators.power import DAMPING
from linkloom.operators.skew import SkewProfile, salted_join
from linkloom.operators.variants import equal_split, rank_variants
from linkloom.runtime import materialize

SPREE_GAP = timedelta(minutes=30)
REVERT_WINDOW = DAY
EDIT_TYPE = "struct<event_time: timestamp, event_id: bigint, is_present: boolean>"


def event_rejection_reason() -> Column:
    """Return ``unresolved_target`` or ``unknown_kind`` for an invalid event, otherwise null."""
    is_known_kind = F.coalesce(F.col("edit_kind").isin("add", "remove"), F.lit(False))
    return F.when(F.col("dst").isNull(), "unresolved_target").when(
        ~is_known_kind, "unknown_kind"
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Return the events that add or remove a resolved link, without deduplicating them."""
    return events.filter(
        F.col("dst").isNotNull() & F.col("edit_kind").isin("add", "remove")
    )


def filter_add_events(events: DataFrame) -> DataFrame:
    """Return the valid events that add a link."""
    return valid_events(events).filter(F.col("edit_kind") == "add")


def edit() -> Column:
    """Return a valid event as an ``(event_time, event_id, is_present)`` struct.

    The maximum struct per link is its latest edit, which determines whether the link is present.
    """
    return F.struct(
        "event_time", "event_id", (F.col("edit_kind") == "add").alias("is_present")
    )


def merge_link_states(states: DataFrame) -> DataFrame:
    """Aggregate link states into one ``(src, dst, was_stored, last_edit)`` row per link."""
    return states.groupBy("src", "dst").agg(
        F.max("was_stored").alias("was_stored"), F.max("last_edit").alias("last_edit")
    )


def link_states_from_store(links: DataFrame) -> DataFrame:
    """Build the initial states of stored links, with no edits applied."""
    pairs = links.select("src", "dst").distinct()
    return pairs.withColumns(
        {"was_stored": F.lit(True), "last_edit": F.lit(None).cast(EDIT_TYPE)}
    )


def link_states_from_events(events: DataFrame) -> DataFrame:
    """Build link states from the valid ``events`` only."""
    states = valid_events(events).withColumns(
        {"was_stored": F.lit(False), "last_edit": edit()}
    )
    return merge_link_states(states)


def filter_present_links(states: DataFrame) -> DataFrame:
    """Return ``(src, dst, changed_at, is_new)`` for links whose merged state is present."""
    return states.filter(F.coalesce("last_edit.is_present", "was_stored")).select(
        "src",
        "dst",
        F.col("last_edit.event_time").alias("changed_at"),
        (~F.col("was_stored")).alias("is_new"),
    )


def links_after_events(links: DataFrame, events: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` present after applying each link's latest valid event."""
    edited_states = link_states_from_events(events)
    unedited_links = distinct_links(links).join(
        edited_states, ["src", "dst"], "left_anti"
    )
    return unedited_links.union(
        filter_present_links(edited_states).select("src", "dst")
    )


def compute_link_validity_periods(links: DataFrame, events: DataFrame) -> DataFrame:
    """Return each link's validity periods as ``(src, dst, period_no, valid_from, valid_to)``.

    ``valid_from`` is null for a stored link's first period, and ``valid_to`` is null for an open
    period. Adding a present link or removing an absent one is a no-op, so duplicate events have
    no effect.
    """
    link_keys = ["src", "dst"]
    link = F.struct("src", "dst").alias("link")
    valid_edits = valid_events(events)
    stored_links = links.select(link_keys).distinct()
    edited_links = valid_edits.select(link_keys).distinct()
    # A stored link's initial state has a null event time, so it sorts before all its events.
    initial_states = stored_links.join(edited_links, link_keys, "left_semi").select(
        link, F.lit(True).alias("is_present")
    )
    history = union_all(
        [valid_edits.select(link, F.inline(F.array(edit()))).distinct(), initial_states]
    )
    event_order = ["event_time", "event_id"]
    is_present = F.col("is_present")
    with_previous = add_previous_non_null(
        history, ["link", *event_order], F.struct("link", is_present), "before"
    )
    was_present = F.col("before.link").eqNullSafe(F.col("link")) & F.col(
        "before.is_present"
    )
    state_changes = materialize(
        with_previous.filter(is_present != was_present).drop("before")
    )
    periods = (
        add_group_row_numbers(state_changes, "link", event_order)
        .groupBy(
            "link.src", "link.dst", F.ceil(F.col("position") / 2).alias("period_no")
        )
        .agg(
            F.max(F.when(is_present, F.col("event_time"))).alias("valid_from"),
            F.max(F.when(~is_present, F.col("event_time"))).alias("valid_to"),
        )
    )
    unedited_links = stored_links.join(edited_links, link_keys, "left_anti").withColumn(
        "period_no", F.lit(1)
    )
    return union_all([periods, unedited_links])


@dataclass(frozen=True)
class BurstRule:
    """Thresholds for detecting a link bomb: a spike of links to one page within a UTC hour.

    A burst needs at least ``min_sources`` distinct sources, and at least ``growth`` times as many
    as in the previous hour.
    """

    min_sources: int = 10
    growth: int = 5

    def is_large(self) -> Column:
        """Check whether a row of :func:`count_hourly_sources` meets the ``min_sources`` threshold."""
        return F.col("sources") >= self.min_sources

    def is_sudden(self) -> Column:
        """Check whether a row of :func:`count_hourly_sources` meets the ``growth`` threshold."""
        return F.col("sources") >= self.growth * F.col("sources_before")


def get_hourly_additions(events: DataFrame) -> DataFrame:
    """Return the link additions, excluding self-links, with their UTC ``hour_start``."""
    additions = filter_add_events(events).filter(F.col("src") != F.col("dst"))
    return additions.withColumn(
        "hour_start", truncate_to_period(F.col("event_time"), HOUR)
    )


def count_hourly_sources(hourly_links: DataFrame) -> DataFrame:
    """Count each target's ``sources`` per hour, and ``sources_before`` for the previous hour.

    ``hourly_links`` must contain distinct ``(dst, hour_start, src)`` rows.
    """
    hour = F.col("hour_start")
    current_and_next_hour = explode_records(
        {"hour_start": hour, "sources": 1, "sources_before": 0},
        {"hour_start": shift_timestamp(hour, HOUR), "sources": 0, "sources_before": 1},
    )
    grouped = hourly_links.select("dst", current_and_next_hour).groupBy(
        "dst", "hour_start"
    )
    return grouped.agg(
        *[F.sum(name).alias(name) for name in ("sources", "sources_before")]
    )


def bomb_events(events: DataFrame, burst_rule: BurstRule = BurstRule()) -> DataFrame:
    """Return the distinct events that belong to a burst as defined by ``burst_rule``."""
    additions = get_hourly_additions(events)
    join_keys = ["dst", "hour_start"]
    hourly_counts = count_hourly_sources(additions.select(*join_keys, "src").distinct())
    bursts = hourly_counts.filter(burst_rule.is_large() & burst_rule.is_sudden())
    burst_events = SkewProfile.measure(additions, "dst").join(
        additions.distinct(), bursts, join_keys, "left_semi"
    )
    return burst_events.select(events.columns)


def get_event_months(events: DataFrame) -> DataFrame:
    """Return the distinct UTC ``month_start`` values of the valid events."""
    month = utc_month(F.col("event_time")).alias("month_start")
    return valid_events(events).select(month).distinct()


def compute_month_end_ranks(
    links: DataFrame, events: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute damped PageRank over the distinct links present at the end of each month.

    Returns ``(month_start, page_id, rank)``.
    """
    months_by_variant = {f"month_{n}": month for n, month in enumerate(months)}
    event_month = utc_month(F.col("event_time"))
    presence_aggs = {
        f"{name}_present": F.max(F.when(event_month <= month, edit()))["is_present"]
        for name, month in months_by_variant.items()
    }
    edited_states = (
        valid_events(events).groupBy("src", "dst").agg(*alias_columns(presence_aggs))
    )
    stored_states = link_states_from_store(links).drop("last_edit")
    presence_flags = {
        flag: F.coalesce(flag, "was_stored", F.lit(False)) for flag in presence_aggs
    }
    pairs = materialize(
        stored_states.join(edited_states, ["src", "dst"], "full").select(
            "src", "dst", F.lit(1).alias("link_count"), *alias_columns(presence_flags)
        )
    )
    skew = SkewProfile.measure(pairs, "src")
    edges, weights = equal_split(
        pairs, {name: F.col(f"{name}_present") for name in months_by_variant}, skew
    )
    records = [
        {"month_start": month, "rank": F.col(name)}
        for name, month in months_by_variant.items()
    ]
    ranks = rank_variants(edges, weights, DAMPING, skew).select(
        "page_id", explode_records(*records)
    )
    return ranks.dropna().select("month_start", "page_id", "rank")


def find_reverted_links(
    events: DataFrame, within: timedelta = REVERT_WINDOW
) -> DataFrame:
    """Pair each addition with the link's next removal, if it occurs ``within`` the given time.

    ``events`` must be valid and deduplicated. A link's history may span any number of partitions.
    """
    is_add = F.col("edit_kind") == "add"
    removal = F.when(~is_add, F.struct("src", "dst", "event_time", "event_id"))
    latest_first = ["src", "dst", F.desc("event_time"), F.desc("event_id")]
    history = events.select("event_id", "event_time", "src", "dst", "edit_kind")
    lifetime_micros = micros_between(F.col("event_time"), F.col("removal.event_time"))
    is_same_link = (F.col("removal.src") == F.col("src")) & (
        F.col("removal.dst") == F.col("dst")
    )
    return (
        add_previous_non_null(history, latest_first, removal, "removal")
        .filter(is_add & is_same_link & (lifetime_micros <= to_micros(within)))
        .select(
            F.col("event_id").alias("add_event_id"),
            F.col("removal.event_id").alias("remove_event_id"),
            "src",
            "dst",
            F.floor(lifetime_micros / to_micros(SECOND)).alias("seconds_alive"),
        )
    )


def sessionize_additions(additions: DataFrame, gap: timedelta = SPREE_GAP) -> DataFrame:
    """Group each editor's additions into sessions, split by inactivity longer than ``gap``.

    ``additions`` must be deduplicated and have a non-null editor. Events in the same time bucket
    of length ``gap`` always share a session, so only one row per bucket is sorted, however many
    events the editor has.
    """
    bucketed = additions.withColumn(
        "slot", truncate_to_period(F.col("event_time"), gap)
    )
    bucket_bounds = bucketed.groupBy("editor_id", "slot").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    editor_window = Window.partitionBy("editor_id").orderBy("slot")
    idle_micros = micros_between(F.lag("last").over(editor_window), F.col("first"))
    session_start = F.when(
        idle_micros.isNull() | (idle_micros > to_micros(gap)), F.col("first")
    )
    bucket_sessions = bucket_bounds.withColumn("opening", session_start).select(
        "editor_id", "slot", F.max("opening").over(editor_window).alias("spree_start")
    )
    return (
        salted_join(bucketed, bucket_sessions, ["editor_id", "slot"])
        .groupBy("editor_id", "spree_start")
        .agg(
            F.max("event_time").alias("spree_end"),
            F.count("*").alias("adds"),
            F.count_distinct("src").alias("sources"),
            F.count_distinct("dst").alias("targets"),
        )
    )


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return each page's latest successful fetch, by ``fetched_at`` and then ``fetch_id``."""
    successful = fetches.filter(F.col("dsts").isNotNull())
    latest_first = [F.desc("fetched_at"), F.desc("fetch_id")]
    return top_n_per_group(successful, ["src"], latest_first, 1).select(fetches.columns)


def upsert_fetched_links(
    link_counts: DataFrame, latest_fetches: DataFrame
) -> DataFrame:
    """Replace the links of refetched pages and return ``(src, dst, link_count, fetched_at)``."""
    unchanged_counts = salted_join(
        link_counts, latest_fetches.select("src"), "src", "left_anti"
    )
    fetched_links = explode_adjacency(
        latest_fetches.select("src", "dsts", "fetched_at")
    )
    fetched_counts = SkewProfile.measure(fetched_links, "src").grouped(
        fetched_links, "src", count_links
    )
    return union_all([unchanged_counts, fetched_counts]).select(
        "src", "dst", "link_count", "fetched_at"
    )
