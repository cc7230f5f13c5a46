"""Change point detection on each page's rate of new in-links, used to find gradual link bombs.

New in-links (gains) are modeled as a Poisson process with a piecewise constant rate. Each page's
time series is segmented by optimal partitioning (Jackson et al., 2005), which maximizes the
log-likelihood minus a penalty per period. Events are first aggregated to one count per page and
day, so the input size stays bounded even for hot pages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.clock import utc_date
from linkloom.operators.edits import filter_add_events
from linkloom.runtime import materialize, register_pickle_by_value

# Segmentations that score within this tolerance of the best are treated as ties.
TIE_TOLERANCE = 1e-6

_PERIODS_SCHEMA = "array<struct<start: int, end: int, gains: bigint, rising: boolean>>"
_PERIODS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "gains": pa.int64(),
            "rising": pa.bool_(),
        }
    )
)

register_pickle_by_value(__name__)


def count_daily_gains(events: DataFrame) -> DataFrame:
    """Count first-time in-links per page and UTC day, excluding self-links: ``(dst, day, gains)``."""
    add_events = filter_add_events(events).filter(F.col("src") != F.col("dst"))
    first_adds = add_events.groupBy("src", "dst").agg(
        utc_date(F.min("event_time")).alias("day")
    )
    return first_adds.groupBy("dst", "day").agg(F.count("*").alias("gains"))


def detect_growth_periods(events: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Return ``(dst, first_day, last_day, gains, rising)`` per period for pages that gained links.

    All pages share one date range, from the first gain to the last. A period of ``d`` days with
    ``n`` gains scores ``n ln(n / d) - penalty``. Ties are broken by fewest periods, then earliest
    boundary. ``rising`` indicates whether the rate is higher than in the previous period.
    """
    if penalty <= TIE_TOLERANCE:
        raise ValueError(f"penalty must be positive, got {penalty}")
    daily_gains = materialize(
        count_daily_gains(events).withColumn("day", F.unix_date("day"))
    )
    min_day, max_day = daily_gains.agg(F.min("day"), F.max("day")).first()

    @F.arrow_udf(_PERIODS_SCHEMA)
    def segment_udf(days: pa.Array, gains: pa.Array) -> pa.Array:
        pages = (
            (d.values.to_numpy(), n.values.to_numpy()) for d, n in zip(days, gains)
        )
        segments = [
            list(_segment_periods(*page, range(min_day, max_day + 1), penalty))
            for page in pages
        ]
        return pa.array(segments, _PERIODS_ARROW_TYPE)

    time_series = F.sort_array(F.collect_list(F.struct("day", "gains"))).alias(
        "calendar"
    )
    periods = F.inline(segment_udf("calendar.day", "calendar.gains"))
    return (
        daily_gains.groupBy("dst")
        .agg(time_series)
        .select("dst", periods)
        .select(
            "dst",
            F.date_from_unix_date("start").alias("first_day"),
            F.date_from_unix_date(F.col("end") - 1).alias("last_day"),
            "gains",
            "rising",
        )
    )


def _segment_periods(
    days: np.ndarray, gains: np.ndarray, day_range: range, penalty: float
) -> Iterator[tuple[int, int, int, bool]]:
    # The score is convex over a run of days without gains, so only its ends are candidate boundaries.
    boundaries = np.unique([day_range.start, *days, *days + 1, day_range.stop])
    cum_gains = np.append(0, gains.cumsum())[np.searchsorted(days, boundaries)]
    max_improvement = _poisson_log_likelihood(gains, 1).sum() - _poisson_log_likelihood(
        cum_gains[-1], len(day_range)
    )
    is_constant_rate = max_improvement < penalty
    selected = (
        [0, len(boundaries) - 1]
        if is_constant_rate
        else _find_change_points(boundaries, cum_gains, penalty)
    )
    prev_gains, prev_days = 1, 0
    for start, end in pairwise(selected):
        n = int(cum_gains[end] - cum_gains[start])
        d = int(boundaries[end] - boundaries[start])
        yield int(boundaries[start]), int(
            boundaries[end]
        ), n, n * prev_days > prev_gains * d
        prev_gains, prev_days = n, d


def _poisson_log_likelihood(gains: np.ndarray, days: np.ndarray | int) -> np.ndarray:
    return gains * np.log(np.maximum(gains, 1) / days)


def _find_change_points(
    boundaries: np.ndarray, cum_gains: np.ndarray, penalty: float
) -> list[int]:
    """Return the indices of the optimal boundaries, given the cumulative gains before each candidate.

    Uses backward dynamic programming. For each boundary, it records the successors that score within
    ``TIE_TOLERANCE`` of the best, and the minimum score loss for each number of remaining periods.
    """
    last = len(boundaries) - 1
    best = np.zeros(last + 1)
    successors = {}
    losses = {last: {0: 0.0}}
    for i in reversed(range(last)):
        ends = slice(i + 1, None)
        scores = (
            _poisson_log_likelihood(
                cum_gains[ends] - cum_gains[i], boundaries[ends] - boundaries[i]
            )
            + best[ends]
        )
        best[i], gaps = scores.max() - penalty, scores.max() - scores
        successors[i], losses[i] = {
            i + 1 + n: gaps[n] for n in np.flatnonzero(gaps <= TIE_TOLERANCE)
        }, {}
        for end, loss in successors[i].items():
            for n_periods, suffix_loss in losses[end].items():
                losses[i][n_periods + 1] = min(
                    loss + suffix_loss, losses[i].get(n_periods + 1, math.inf)
                )
    selected, loss_budget = [0], TIE_TOLERANCE
    for remaining in reversed(
        range(min(n for n, loss in losses[0].items() if loss <= TIE_TOLERANCE))
    ):
        candidates = successors[selected[-1]]
        total_losses = {
            end: loss + losses[end].get(remaining, math.inf)
            for end, loss in candidates.items()
        }
        selected.append(
            min(
                total_losses, key=lambda end: (max(total_losses[end], loss_budget), end)
            )
        )
        loss_budget -= candidates[selected[-1]]
    return selected
