"""Plans for simulating link bombs and for detecting and mitigating link spam."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import (
    bomb,
    campaigns,
    diagnostics,
    exposure,
    farms,
    focused,
    growth,
    rings,
)
from linkloom.operators.frames import empty_frame
from linkloom.operators.titles import attach_titles, find_page_id
from linkloom.sources.tables import DataFolder


def link_bomb_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dump with the default bomb merged into its adjacency lists, adding no rank mass."""
    data = DataFolder(spark, data_dir)
    titles = data.dump_titles()
    ranks = bomb.link_bomb(data.dump_adjacency(), titles, mode="merge")
    return attach_titles(ranks, titles).select("page_id", "title", "rank")


def bomb_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored page's rank and position before and after applying the default bomb."""
    data = DataFolder(spark, data_dir)
    return bomb.compute_bomb_impact(data.links(), data.titles())


def bomb_under_taxation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the default bomb's effect on damped PageRank in append and merge modes."""
    data = DataFolder(spark, data_dir)
    return bomb.compare_bomb_modes(data.links(), data.titles())


def resolve_campaign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each campaign's target page and count the pages that match its keyword."""
    data = DataFolder(spark, data_dir)
    resolved = campaigns.resolve_campaigns(data.table("campaigns"), data.titles())
    return resolved.drop("keyword", "target_pattern")


def campaign_bomb_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links each campaign would inject, with both actual and 0-based source ids."""
    data = DataFolder(spark, data_dir)
    return campaigns.campaign_links(
        data.table("campaigns"), data.titles(), source_offsets=(0, -1)
    )


def campaign_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each campaign independently and compare the rank gains of their targets."""
    data = DataFolder(spark, data_dir)
    return campaigns.sweep_campaigns(
        data.links(), data.titles(), data.table("campaigns")
    )


def smallest_bomb_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find small sets of source pages verified to put each campaign's target in the top ten.

    Sets are chosen both from all pages and from keyword pages only.
    """
    data = DataFolder(spark, data_dir)
    return exposure.smallest_bomb_plans(
        data.links(), data.titles(), data.table("campaigns")
    )


def find_link_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of pages that exist to boost a single target, without using labels."""
    return farms.find_link_farms(DataFolder(spark, data_dir).links())


def trust_and_spam_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TrustRank, seeded from pages reviewed as non-spam, and each page's spam mass."""
    data = DataFolder(spark, data_dir)
    return focused.trust_and_spam_mass(data.links(), data.table("page_reviews"))


def distrust_from_spam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate distrust from known spam along reversed links to prioritize pages for review."""
    data = DataFolder(spark, data_dir)
    return focused.distrust(data.links(), data.table("page_reviews"))


def target_rank_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the damped PageRank of the default bomb's target to its originating pages."""
    data = DataFolder(spark, data_dir)
    target_id = find_page_id(data.titles(), bomb.DEFAULT_TARGET_TITLE)
    if target_id is None:
        return empty_frame(spark, "page_id bigint, contribution double")
    return diagnostics.trace_rank_origins(data.links(), target_id)


def campaign_target_rank_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each campaign target's damped PageRank to its origins, before and after the bomb."""
    data = DataFolder(spark, data_dir)
    return campaigns.campaign_rank_origins(
        data.links(), data.titles(), data.table("campaigns")
    )


def rank_without_spam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's rank before and after dropping the out-links of known spam pages."""
    data = DataFolder(spark, data_dir)
    return focused.rank_without_spam(data.links(), data.table("page_reviews"))


def link_growth_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each page's in-link growth into steady periods; change points reveal slow bombs."""
    return growth.detect_growth_periods(
        DataFolder(spark, data_dir).table("link_events")
    )


def editor_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of editors who repeatedly add links to the same targets."""
    return rings.find_editor_rings(DataFolder(spark, data_dir).table("link_events"))
