"""Reconcile fetched link lists with the stored links and edit log as of each fetch time.

This is an interval join between each page's fetches and its links' validity periods. A naive join
would produce their Cartesian product per page. Instead, fetches are numbered by page and time so
that each period maps to a range of fetch numbers, making the cost proportional to the number of
links actually expected or observed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.adjacency import explode_adjacency
from linkloom.operators.edits import compute_link_validity_periods, valid_events
from linkloom.operators.frames import (
    explode_ranges,
    explode_records,
    alias_columns,
    union_all,
)
from linkloom.operators.ordering import add_row_numbers, add_previous_non_null
from linkloom.operators.skew import SkewProfile, salted_join
from linkloom.runtime import scratch_table


class FetchAudit:
    """Compare the expected and observed links of every successful fetch.

    An edit with the same timestamp as a fetch is treated as already applied. Each fetch is
    evaluated independently, and repeated deliveries are deduplicated. Failed fetches and
    unresolved entries are excluded.
    """

    def __init__(self, fetches: DataFrame, links: DataFrame, events: DataFrame):
        successful_fetches = fetches.filter(F.col("dsts").isNotNull()).distinct()
        self._fetches = add_row_numbers(
            successful_fetches, ["src", "fetched_at", "fetch_id"], "fetch_no"
        )
        fetched_pages = self._fetches.select("src").distinct()
        filtered_inputs = [
            scratch_table(
                SkewProfile.measure(df, "src").join(
                    df.distinct(), fetched_pages, "src"
                ),
                "fetched",
            )
            for df in (links, valid_events(events))
        ]
        periods = scratch_table(
            compute_link_validity_periods(*filtered_inputs), "periods"
        )
        flags = {
            name: F.count_if(name) > 0 for name in ("expected", "seen", "was_removed")
        }
        expected_and_observed = union_all(
            [
                _get_expected_links(self._fetches, periods),
                _get_observed_links(self._fetches, periods),
            ]
        )
        link_statuses = expected_and_observed.groupBy("fetch_no", "dst").agg(
            *alias_columns(flags)
        )
        self._verdicts = scratch_table(link_statuses, "verdicts")

    def discrepancies(self) -> DataFrame:
        """Return ``(fetch_id, src, dst, fetched_at, finding)`` per mismatched link.

        ``finding`` is either ``missing`` or ``unexpected``.
        """
        finding = (
            F.when(F.col("seen"), "unexpected").otherwise("missing").alias("finding")
        )
        mismatches = salted_join(
            self._verdicts.filter("seen != expected"), self._fetches, "fetch_no"
        )
        return mismatches.select("fetch_id", "src", "dst", "fetched_at", finding)

    def summary(self) -> DataFrame:
        """Count the ``confirmed``, ``missing`` and ``unexpected`` targets of each fetch.

        ``seen_after_removal`` counts unexpected targets that the log had removed by fetch time.
        """
        seen, expected = F.col("seen"), F.col("expected")
        counts = {
            "confirmed": F.count_if(seen & expected),
            "missing": F.count_if(~seen),
            "unexpected": F.count_if(~expected),
            "seen_after_removal": F.count_if(~expected & F.col("was_removed")),
        }
        totals = self._verdicts.groupBy("fetch_no").agg(*alias_columns(counts))
        fetches_with_totals = self._fetches.join(totals, "fetch_no", "left").fillna(
            0, list(counts)
        )
        return fetches_with_totals.select("fetch_id", "src", "fetched_at", *counts)


def _get_expected_links(fetches: DataFrame, periods: DataFrame) -> DataFrame:
    """Return ``(fetch_no, dst, expected)`` for every fetch within a link's validity period."""
    period_key = ["src", "dst", "period_no"]
    is_end = F.col("is_end")
    boundaries = explode_records(
        {"is_end": False, "never": False, "time": F.col("valid_from")},
        {
            "is_end": True,
            "never": F.col("valid_to").isNull(),
            "time": F.col("valid_to"),
        },
    )
    fetch_event_cols = {"never": F.lit(False), "time": F.col("fetched_at")}
    fetch_events = fetches.select("src", "fetch_no", *alias_columns(fetch_event_cols))
    # Nulls sort first, so a period start with no timestamp precedes all other events, and an edit
    # precedes a fetch with the same timestamp.
    sort_cols = ["src", "never", "time", "fetch_no", "dst"]
    timeline = union_all([periods.select(*period_key, boundaries), fetch_events])
    with_previous_fetch = add_previous_non_null(
        timeline, sort_cols, F.col("fetch_no"), "earlier"
    ).fillna({"earlier": 0})
    fetch_ranges = (
        with_previous_fetch.filter(is_end.isNotNull())
        .groupBy(period_key)
        .agg(F.min("earlier").alias("before"), F.max("earlier").alias("last"))
    )
    expected_links = explode_ranges(
        fetch_ranges, F.col("before") + 1, F.col("last"), "fetch_no"
    )
    return expected_links.select("fetch_no", "dst", F.lit(True).alias("expected"))


def _get_observed_links(fetches: DataFrame, periods: DataFrame) -> DataFrame:
    """Return ``(fetch_no, dst, seen, was_removed)`` for every resolved entry of a fetch."""
    closed_periods = periods.filter(F.col("valid_to").isNotNull())
    removals = closed_periods.groupBy("src", "dst").agg(
        F.min("valid_to").alias("removed_at")
    )
    observed_links = explode_adjacency(
        fetches.withColumn("dsts", F.array_distinct("dsts"))
    )
    flags = {
        "seen": F.lit(True),
        "was_removed": F.col("removed_at") <= F.col("fetched_at"),
    }
    with_removal_time = salted_join(observed_links, removals, ["src", "dst"], "left")
    return with_removal_time.select("fetch_no", "dst", *alias_columns(flags))
