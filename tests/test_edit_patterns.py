"""Tests for fetch audits, growth periods and editor rings. All edits and fetches are synthetic."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from linkloom.operators import frames
from linkloom.operators.audit import FetchAudit
from linkloom.operators.growth import detect_growth_periods
from linkloom.operators.rings import find_editor_rings
from linkloom.plans import spam
from linkloom.runtime import sql_settings
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    read_table_rows,
    collect_tuples,
)


def create_events_df(spark, edits):
    """Build link events from ``(time, src, dst, kind, editor)``, duplicating every fifth event."""
    events = [
        (event_id, time, time, *rest) for event_id, (time, *rest) in enumerate(edits)
    ]
    return create_df(spark, events + events[::5], "link_events")


def test_fetch_audit_matches_event_replay_with_hot_keys(spark, hot_keys, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_PIECE", 7)
    rng = random.Random(0)
    pages = [0] * 8 + list(range(1, 9))
    links = [(rng.choice(pages), rng.randrange(30)) for _ in range(80)]
    edits = [
        (at(hours=rng.randrange(24)), rng.choice(pages), rng.randrange(30), kind, None)
        for kind in rng.choices(["add", "remove", "touch"], k=600)
    ]
    fetches = [
        (
            n,
            rng.choice(pages),
            rng.choices([*range(32), None], k=n % 20),
            at(hours=n % 26 - 1),
        )
        for n in range(150)
    ] + [(150, 99, [1], at()), (151, 98, [], at())]
    summary, discrepancies = [], []
    for fetch_id, page, entries, fetch_time in fetches:
        present = {dst for src, dst in links if src == page}
        removed = set()
        for edit_time, src, dst, kind, _ in sorted(edits, key=lambda edit: edit[0]):
            if src == page and edit_time <= fetch_time and kind != "touch":
                removed |= present & {dst} if kind == "remove" else set()
                present = present | {dst} if kind == "add" else present - {dst}
        fetched = set(entries) - {None}
        groups = (
            fetched & present,
            present - fetched,
            fetched - present,
            fetched & removed - present,
        )
        summary.append((fetch_id, page, fetch_time, *map(len, groups)))
        for finding, targets in zip(("missing", "unexpected"), groups[1:]):
            discrepancies += [
                (fetch_id, page, dst, fetch_time, finding) for dst in targets
            ]
    fetches_df = create_df(
        spark, [*fetches, *fetches[:9], (152, 0, None, at())], "link_lists"
    )
    with sql_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        audit = FetchAudit(
            fetches_df,
            create_df(spark, links, "page_links"),
            create_events_df(spark, edits),
        )
    assert_same_rows(collect_tuples(audit.summary()), summary)
    assert_same_rows(collect_tuples(audit.discrepancies()), discrepancies)


def score(counts, penalty):
    return sum(counts) * math.log(max(sum(counts), 1) / len(counts)) - penalty


def iter_expected_periods(page, counts, boundaries, first_day=at()):
    previous_rate = math.inf
    for start, end in pairwise(boundaries):
        gains = sum(counts[start:end])
        days = [(first_day + (at(days=day) - at())).date() for day in (start, end - 1)]
        yield page, *days, gains, gains / (end - start) > previous_rate
        previous_rate = gains / (end - start)


def create_link_additions_df(spark, daily_counts):
    """Build "add" events that give each page its daily counts of new linking pages."""
    gains = [
        (page, day)
        for page, counts in daily_counts.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    edits = [
        (at(days=day), -1 - n, page, "add", None) for n, (page, day) in enumerate(gains)
    ]
    ignored = [(at(days=400), *edits[0][1:]), (at(days=-9), 1, 1, "add", None)]
    return create_events_df(
        spark, [*edits, *ignored, (at(days=-9), 1, 2, "remove", None)]
    )


@pytest.mark.parametrize("penalty", [1.0, 2 * math.log(2), 10.0])
def test_growth_periods_match_brute_force_segmentation_including_ties(spark, penalty):
    rng = random.Random(1)
    daily_counts = {
        page: rng.choices([0, 0, 0, 1, 1, 2, 4, 25], k=9) for page in range(200)
    }
    daily_counts |= {
        200 + n: [*daily_counts[n][:5], *daily_counts[n][3::-1]] for n in range(100)
    }
    segmentations = [
        (0, *inner, 9) for n in range(9) for inner in combinations(range(1, 9), n)
    ]
    expected = []
    for page, counts in daily_counts.items():
        totals = [
            sum(score(counts[a:b], penalty) for a, b in pairwise(bounds))
            for bounds in segmentations
        ]
        threshold = max(totals) - 1e-6
        best = next(
            bounds for bounds, total in zip(segmentations, totals) if total >= threshold
        )
        expected += iter_expected_periods(page, counts, best) if any(counts) else []
    assert_same_rows(
        collect_tuples(
            detect_growth_periods(
                create_link_additions_df(spark, daily_counts), penalty
            )
        ),
        expected,
    )


def test_gradual_link_bomb_is_detected_as_one_rising_period(spark):
    daily_counts = {1: [1, 0, 0] * 10 + [3] * 30 + [0, 0, 1] * 10, 2: [2, 4, 3] * 30}
    rising_df = detect_growth_periods(
        create_link_additions_df(spark, daily_counts)
    ).filter("rising")
    assert collect_tuples(rising_df) == [
        (1, at(days=30).date(), at(days=59).date(), 90, True)
    ]


def test_sample_growth_periods_match_dynamic_programming_over_all_days(
    spark, sample_dir
):
    first_added, gains = {}, defaultdict(Counter)
    for _, time, _, src, dst, kind, _ in read_table_rows(sample_dir, "link_events"):
        if kind == "add" and dst not in (None, src):
            first_added[src, dst] = min(time, first_added.get((src, dst), time))
    start = min(first_added.values())
    for (_, dst), time in first_added.items():
        gains[dst][(time.date() - start.date()).days] += 1
    num_days = max(map(max, gains.values())) + 1
    expected = []
    for page, daily in gains.items():
        counts, best = [daily[day] for day in range(num_days)], {
            num_days: (0.0, 0, [num_days])
        }
        for a in reversed(range(num_days)):
            best[a] = min(
                (
                    round(loss - score(counts[a:b], 10), 9),
                    num_periods + 1,
                    [a, *boundaries],
                )
                for b, (loss, num_periods, boundaries) in best.items()
            )
        expected += iter_expected_periods(page, counts, best[0][2], start)
    assert_same_rows(
        collect_tuples(spam.link_growth_periods(spark, sample_dir)), expected
    )


def test_editor_rings_match_brute_force_closed_itemsets_and_include_planted_ring(
    spark, hot_keys
):
    rng = random.Random(2)
    planted = frozenset(range(100, 116))
    baskets = {
        page: frozenset({0, *rng.sample(range(14), page % 5)}) for page in range(120)
    }
    baskets |= {page: planted | {page} for page in (500, 501, 502)}
    promotions = [(dst, editor) for dst, basket in baskets.items() for editor in basket]
    # Pages that many editors link to twice, and single links, do not count as promotions.
    promotions += [
        (dst, editor) for dst in (900, 901, 902) for editor in range(200, 230)
    ]
    edits = [
        (at(), src, dst, "add", editor)
        for dst, editor in promotions
        for src in (-1, -2)
    ]
    edits += [
        (at(), -1, dst, "add", editor) for dst in baskets for editor in (77, None)
    ]
    closed_itemsets = set()
    for basket in baskets.values():
        closed_itemsets |= {basket, *(basket & other for other in closed_itemsets)}
    targets_by_ring = {
        ring: [dst for dst in baskets if ring <= baskets[dst]]
        for ring in closed_itemsets
    }
    rings = {
        ring: dsts
        for ring, dsts in targets_by_ring.items()
        if len(ring) > 1 and len(dsts) >= 3
    }
    maximal = {ring for ring in rings if not any(ring < other for other in rings)}
    expected = [
        (sorted(ring), len(dsts), dsts[0], 2 * len(ring) * len(dsts), ring in maximal)
        for ring, dsts in rings.items()
    ]
    actual = collect_tuples(
        find_editor_rings(create_events_df(spark, edits), min_targets=3)
    )
    assert (
        sorted(actual) == sorted(expected)
        and (sorted(planted), 3, 500, 96, True) in actual
    )
