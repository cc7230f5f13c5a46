"""Link bombs: every page with a keyword in its title links to itself and to one target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.adjacency import (
    AddMode,
    add_links,
    build_link_transitions,
    transitions,
)
from linkloom.operators.frames import empty_frame
from linkloom.operators.ordering import add_rank_positions
from linkloom.operators.pagerank import UNDAMPED, pagerank_idealized
from linkloom.operators.power import DAMPING
from linkloom.operators.skew import SkewProfile
from linkloom.operators.titles import find_page_id, search_titles
from linkloom.operators.variants import equal_split, rank_variants, target_standing

# Default bomb keyword, and the pattern that must match the target's full title.
DEFAULT_KEYWORD = "surfing"
DEFAULT_TARGET_TITLE = "Rocky_Mountain_National_Park"

_IMPACT_SCHEMA = (
    "page_id bigint, page_role string, rank_before double, rank_after double,"
    " place_before bigint, place_after bigint"
)
_MODES_SCHEMA = "bomb_mode string, pages bigint, total_mass double, target_rank double, target_place bigint"


class TargetNotFoundError(ValueError):
    """Raised when no title matches a bomb's target pattern."""


def bomb_adjacency_columns(page_id: Column, target_id: Column) -> list[Column]:
    """Return the ``src`` and ``dsts`` columns that link a page to itself and to the target."""
    return [
        page_id.alias("src"),
        F.array(page_id, target_id.cast("bigint")).alias("dsts"),
    ]


def build_bomb_links(
    titles: DataFrame,
    keyword: str = DEFAULT_KEYWORD,
    target: str = DEFAULT_TARGET_TITLE,
    source_offset: int = 0,
) -> DataFrame:
    """Build the adjacency list ``s: s t`` for each keyword page s.

    The target t is the lowest page id whose title matches ``target``.
    ``source_offset=-1`` reproduces tools that use 0-based line numbers as the source ids.
    """
    target_id = find_page_id(titles, target)
    if target_id is None:
        raise TargetNotFoundError(f"no title matches the target pattern {target!r}")
    source_id = F.col("page_id") + source_offset
    return search_titles(titles, keyword).select(
        bomb_adjacency_columns(source_id, F.lit(target_id))
    )


def link_bomb(
    adjacency: DataFrame,
    titles: DataFrame,
    keyword: str = DEFAULT_KEYWORD,
    target: str = DEFAULT_TARGET_TITLE,
    mode: AddMode = "append",
    source_offset: int = 0,
    **options,
) -> DataFrame:
    """Inject the links from :func:`build_bomb_links` and rank the whole graph without damping.

    With ``append``, a keyword page distributes its full rank over both its original adjacency list
    and the new one, so total rank grows. With ``merge``, it has a single list and no rank is
    created. See :func:`~linkloom.operators.pagerank.rank_adjacency` for ``options``.
    """
    bomb = build_bomb_links(titles, keyword, target, source_offset)
    return rank_with_bomb(adjacency, bomb, mode, **options)


def rank_with_bomb(
    adjacency: DataFrame, bomb: DataFrame, mode: AddMode = "append", **options
) -> DataFrame:
    """Rank the graph as in :func:`link_bomb`, using precomputed bomb adjacency lists."""
    if mode not in ("append", "merge"):
        raise ValueError(f"mode must be 'append' or 'merge', not {mode!r}")
    return pagerank_idealized(
        add_links(adjacency, bomb), merge_lists=mode == "merge", **options
    )


def build_bomb_transitions(
    titles: DataFrame, keyword: str, target_id: int
) -> DataFrame:
    """Return a bomb's edges with ``link_count`` and their ``weight`` as separate lists."""
    bomb_lists = search_titles(titles, keyword).select(
        bomb_adjacency_columns(F.col("page_id"), F.lit(target_id))
    )
    return transitions(bomb_lists).withColumn("link_count", F.lit(1).cast("bigint"))


def _append_bomb_edges(
    links: DataFrame, bomb: DataFrame, skew: SkewProfile
) -> DataFrame:
    original_edges = build_link_transitions(links, skew).withColumn(
        "injected", F.lit(False)
    )
    return original_edges.unionByName(bomb.withColumn("injected", F.lit(True)))


def compute_bomb_impact(
    links: DataFrame,
    titles: DataFrame,
    keyword: str = DEFAULT_KEYWORD,
    target: str = DEFAULT_TARGET_TITLE,
) -> DataFrame:
    """Compute each page's undamped rank and position before and after appending a bomb.

    ``page_role`` is ``target``, ``keyword`` or ``other``. The result is empty if no title matches
    ``target``.
    """
    empty_df = empty_frame(links.sparkSession, _IMPACT_SCHEMA)
    target_id = find_page_id(titles, target)
    if target_id is None:
        return empty_df
    skew = SkewProfile.measure(links, "src")
    edges = _append_bomb_edges(
        links, build_bomb_transitions(titles, keyword, target_id), skew
    )
    weight = F.col("weight")
    weights = {"rank_before": F.when(~F.col("injected"), weight), "rank_after": weight}
    ranks = rank_variants(edges, weights, UNDAMPED, skew)
    for suffix in ("before", "after"):
        ranks = add_rank_positions(ranks, f"rank_{suffix}", f"place_{suffix}")
    keyword_pages = search_titles(titles, keyword).select(
        "page_id", F.lit("keyword").alias("page_role")
    )
    role = F.coalesce(
        F.when(F.col("page_id") == target_id, "target"), "page_role", F.lit("other")
    )
    labelled = ranks.join(keyword_pages, "page_id", "left").withColumn(
        "page_role", role
    )
    return labelled.select(empty_df.columns)


def compare_bomb_modes(
    links: DataFrame,
    titles: DataFrame,
    keyword: str = DEFAULT_KEYWORD,
    target: str = DEFAULT_TARGET_TITLE,
    damping: float = DAMPING,
) -> DataFrame:
    """Compare the target's damped rank and position with no bomb, an appended and a merged one.

    The result is empty if no title matches ``target``.
    """
    target_id = find_page_id(titles, target)
    if target_id is None:
        return empty_frame(links.sparkSession, _MODES_SCHEMA)
    skew = SkewProfile.measure(links, "src")
    edges = _append_bomb_edges(
        links, build_bomb_transitions(titles, keyword, target_id), skew
    )
    edges, weights = equal_split(edges, {"merge": F.lit(True)}, skew)
    weights |= {
        "none": F.when(~F.col("injected"), F.col("weight")),
        "append": F.col("weight"),
    }
    ranks = rank_variants(edges, weights, damping, skew)
    target_summary = target_standing(
        ranks, {mode: (mode, target_id) for mode in weights}
    )
    return target_summary.withColumnRenamed("label", "bomb_mode")
