"""Maintenance jobs that clean up or refresh a stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.jobs.stores import GraphStore
from linkloom.operators import editions, edits
from linkloom.operators.adjacency import (
    aggregate_hot_links,
    explode_adjacency,
    malformed,
    expand_link_counts,
    filter_well_formed,
)
from linkloom.operators.flows import find_minimum_cut
from linkloom.operators.frames import union_all
from linkloom.operators.ordering import add_rank_positions
from linkloom.operators.pagerank import rank_links
from linkloom.operators.skew import SkewProfile, join_endpoint_pages
from linkloom.operators.titles import attach_titles, find_title_collisions
from linkloom.operators.traversal import spread_minimum
from linkloom.runtime import save_table, scratch_table
from linkloom.sources.dump import read_parsed_lines, read_titles
from linkloom.sources.files import mark_complete, require_paths_absent


def import_dump(spark: SparkSession, links: str, titles: str, store: str) -> DataFrame:
    """Import a dump as a new version of a stored graph, preserving existing page ids.

    Malformed lines, and links with an endpoint missing from the dump, go to the version's
    quarantine table. Returns every retained, added and removed page with its link change counts.
    """
    graph_store = GraphStore(spark, store)
    old_titles, old_links = graph_store.read()
    pages = editions.assign_ids(read_titles(spark, titles), old_titles, old_links)
    pages = scratch_table(pages, "pages")
    parsed_lines = read_parsed_lines(spark, links)
    link_counts, dangling_links = editions.remap_link_ids(
        explode_adjacency(filter_well_formed(parsed_lines)), pages
    )
    graph_store.publish(
        titles=pages.filter(F.col("status") != "gone").select("page_id", "title"),
        links=expand_link_counts(link_counts),
        quarantine=union_all(
            [
                malformed(parsed_lines),
                dangling_links.withColumn("reason", F.lit("no_page")),
            ]
        ),
    )
    changes = editions.count_target_changes(old_links.dropna(), link_counts)
    return pages.join(changes, "page_id", "left").fillna(0, changes.columns)


def undo_link_bombs(
    links: DataFrame, events: DataFrame, titles: DataFrame, output: str
) -> DataFrame:
    """Replay the edit log without link-bomb events and report the effect on each target's rank.

    Writes the tables ``bomb_events``, ``links`` and ``ranks`` to the new directory ``output``.
    Returns one row per target, with its taxed rank and position in the edited and cleaned graphs.
    """
    require_paths_absent(links.sparkSession, output)
    bomb_events = save_table(edits.bomb_events(events), f"{output}/bomb_events")
    legitimate_events = events.join(bomb_events, "event_id", "left_anti")
    edited_links = scratch_table(edits.links_after_events(links, events), "edited")
    cleaned_links = save_table(
        edits.links_after_events(links, legitimate_events), f"{output}/links"
    )
    # The two graphs can differ only in links whose events were dropped.
    join_keys = ["src", "dst"]
    affected_links = (
        events.join(bomb_events, "event_id", "left_semi").select(join_keys).distinct()
    )
    affected_links = scratch_table(affected_links, "links")
    edited_subset, cleaned_subset = (
        graph.join(affected_links, join_keys, "left_semi")
        for graph in (edited_links, cleaned_links)
    )
    reverted_counts = (
        edited_subset.join(cleaned_subset, join_keys, "left_anti")
        .groupBy("dst")
        .count()
    )
    targets = (
        bomb_events.groupBy(F.col("dst").alias("page_id"))
        .agg(F.count("*").alias("bomb_events"))
        .join(reverted_counts.toDF("page_id", "links_undone"), "page_id", "left")
        .fillna(0)
    )
    rankings = {
        "edited": rank_links(edited_links),
        "cleaned": save_table(rank_links(cleaned_links), f"{output}/ranks"),
    }
    for name, ranks in rankings.items():
        rank_positions = add_rank_positions(ranks).toDF(
            "page_id", f"rank_{name}", f"place_{name}"
        )
        targets = targets.join(rank_positions, "page_id", "left")
    ranking_cols = [
        f"{metric}_{name}" for metric in ("rank", "place") for name in rankings
    ]
    return attach_titles(targets, titles).select(
        F.col("page_id").alias("target_id"),
        "title",
        "bomb_events",
        "links_undone",
        *ranking_cols,
    )


def remove_spam_min_cut(links: DataFrame, reviews: DataFrame, output: str) -> DataFrame:
    """Remove the fewest links needed to break every path from a trusted page to a spam page.

    Of all minimum cuts, picks the one that leaves the fewest pages able to reach spam. Writes the
    tables ``cut_links`` and ``links`` to the new directory ``output``, and marks it complete only
    after a reachability check on the written links finds no such path. Returns the cut links with
    their counts, ``src_trusted`` and ``dst_spam``. A null ``is_spam`` label counts as unreviewed.
    """
    spark = links.sparkSession
    require_paths_absent(spark, output)
    cut_links = find_minimum_cut(
        links, reviews.withColumnRenamed("is_spam", "is_sink")
    ).select(
        "src",
        "dst",
        "link_count",
        F.col("src_is_sink").isNotNull().alias("src_trusted"),
        F.col("dst_is_sink").isNotNull().alias("dst_spam"),
    )
    cut_links = save_table(cut_links, f"{output}/cut_links")
    skew = SkewProfile.measure(links, "src")
    remaining_counts = aggregate_hot_links(links, skew).join(
        cut_links, ["src", "dst"], "left_anti"
    )
    remaining_links = save_table(
        expand_link_counts(remaining_counts), f"{output}/links"
    )
    trusted_pages = reviews.filter("NOT is_spam").withColumn("label", F.lit(0))
    reachable_pages = spread_minimum(
        aggregate_hot_links(remaining_links.filter("src != dst"), skew), trusted_pages
    )
    if reachable_spam := reachable_pages.join(
        reviews.filter("is_spam"), "page_id"
    ).first():
        raise RuntimeError(
            f"a trusted page still reaches the spam page {reachable_spam.page_id}"
        )
    mark_complete(spark, output)
    return cut_links


def merge_duplicate_pages(spark: SparkSession, store: str) -> DataFrame:
    """Merge the pages of a stored graph that have the same normalized title.

    Each group keeps its most linked page, which inherits the links of the others, except links
    between group members. The store's new version also contains ``redirects (page_id, keep_id)``.
    Returns every remaining page with its ``pages_merged``, its ``in_links``, and its own taxed
    ``rank_before`` and ``rank_after``. The merge is idempotent.
    """
    graph_store = GraphStore(spark, store)
    titles, links = graph_store.read()
    links = links.dropna()
    duplicates = (
        find_title_collisions(titles, links)
        .filter("page_id != keep_id")
        .select("page_id", "keep_id")
    )
    redirects = scratch_table(duplicates, "redirects")
    endpoints = {
        endpoint: F.coalesce(f"{endpoint}_keep_id", endpoint)
        for endpoint in ("src", "dst")
    }
    skew = SkewProfile.measure(links, *endpoints)
    joined_links = join_endpoint_pages(
        aggregate_hot_links(links, skew), redirects, "left", skew
    )
    retained_links = joined_links.filter(
        (endpoints["src"] != endpoints["dst"]) | (F.col("src") == F.col("dst"))
    )
    merged_links = scratch_table(
        retained_links.withColumns(endpoints).select(*endpoints, "link_count"), "links"
    )
    retained_titles = titles.join(redirects, "page_id", "left_anti")
    graph_store.publish(
        retained_titles, expand_link_counts(merged_links), redirects=redirects
    )

    ranks_before, ranks_after = (rank_links(graph) for graph in (links, merged_links))
    pages = titles.join(ranks_before.toDF("page_id", "rank_before"), "page_id", "full")
    for metric_df in (
        redirects.groupBy("keep_id")
        .agg(F.count("*") + 1)
        .toDF("page_id", "pages_merged"),
        merged_links.groupBy("dst").sum("link_count").toDF("page_id", "in_links"),
        ranks_after.toDF("page_id", "rank_after"),
    ):
        pages = pages.join(metric_df, "page_id", "left")
    return (
        pages.join(redirects, "page_id", "left_anti")
        .fillna({"pages_merged": 1, "in_links": 0})
        .select(
            "page_id", "title", "pages_merged", "in_links", "rank_before", "rank_after"
        )
    )
