"""Compare and reconcile editions of a graph, which share titles but use different page ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.link_lines import format_link_line
from linkloom.functions.numbers import total
from linkloom.operators.adjacency import (
    count_links,
    endpoints,
    build_adjacency_chunks,
    explode_adjacency,
    with_out_degree,
    build_adjacency_lists,
)
from linkloom.operators.frames import union_all
from linkloom.operators.ordering import add_row_numbers, add_group_row_numbers
from linkloom.operators.skew import SkewProfile, join_endpoint_pages, with_group_totals
from linkloom.operators.titles import attach_titles
from linkloom.runtime import materialize, scratch_table

_MAX_PAGE_ID = 2**63 - 1


def _union_non_empty_titles(dump_titles: DataFrame, titles: DataFrame) -> DataFrame:
    """Return ``(page_id, title, in_dump)`` for pages of both editions with a non-empty title."""
    all_titles = union_all(
        edition.select("page_id", "title", F.lit(in_dump).alias("in_dump"))
        for edition, in_dump in ((dump_titles, True), (titles, False))
    )
    return all_titles.filter(F.col("title") != "")


def match_pages(dump_titles: DataFrame, titles: DataFrame) -> DataFrame:
    """Return each exact title's lowest id in the dump and in the store, with its match status."""
    in_dump = F.col("in_dump")
    dump_id = F.col("dump_id")
    page_id = F.col("page_id")
    matched = (
        _union_non_empty_titles(dump_titles, titles)
        .groupBy("title")
        .agg(
            F.min(F.when(in_dump, page_id)).alias("dump_id"),
            F.min(F.when(~in_dump, page_id)).alias("page_id"),
            (F.greatest(F.count_if(in_dump), F.count_if(~in_dump)) > 1).alias(
                "ambiguous"
            ),
        )
    )
    status = (
        F.when(page_id.isNull(), "new")
        .when(dump_id.isNull(), "gone")
        .when(dump_id == page_id, "same")
        .otherwise("renumbered")
    )
    return matched.select(
        "title", dump_id, page_id, status.alias("status"), "ambiguous"
    )


def diff_links(
    dump_links: DataFrame, dump_titles: DataFrame, links: DataFrame, titles: DataFrame
) -> DataFrame:
    """Return ``(src_title, dst_title, status)`` for links only in the dump or only in the store.

    Links are compared on a surrogate key per title, so only the differences are joined to the
    title strings.
    """
    pages = materialize(
        _union_non_empty_titles(dump_titles, titles).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    pages = materialize(
        with_group_totals(pages, "title", {"title_no": F.min("row_no")})
    )

    def map_to_title_keys(edition_links: DataFrame, in_dump: bool) -> DataFrame:
        title_keys = pages.filter(F.col("in_dump") == in_dump).select(
            "page_id", "title_no"
        )
        pairs = edition_links.select("src", "dst")
        keyed_links = join_endpoint_pages(
            pairs.distinct(), title_keys, skew=SkewProfile.measure(pairs, "src", "dst")
        )
        return keyed_links.select(
            "src_title_no", "dst_title_no", F.lit(in_dump).alias("in_dump")
        )

    status = F.when(F.min("in_dump"), "added").when(~F.max("in_dump"), "removed")
    differences = materialize(
        map_to_title_keys(dump_links, True)
        .union(map_to_title_keys(links, False))
        .groupBy(F.col("src_title_no").alias("src"), F.col("dst_title_no").alias("dst"))
        .agg(status.alias("status"))
        .dropna()
    )
    title_lookup = pages.filter(F.col("row_no") == F.col("title_no")).select(
        "title_no", "title"
    )
    titled_links = join_endpoint_pages(
        differences, title_lookup.toDF("page_id", "title")
    )
    return titled_links.select("src_title", "dst_title", "status")


def export_pages(links: DataFrame, titles: DataFrame) -> DataFrame:
    """Renumber the titled pages in title order and return ``(page_id, dump_id, title, line)``.

    ``line`` is the page's link line with the new ids, or null if it links to no titled page.
    """
    pages = add_row_numbers(
        titles.dropna(subset=["title"]), ["title", "page_id"], "dump_id"
    )
    id_mapping = pages.select("page_id", "dump_id")
    renumbered = join_endpoint_pages(
        count_links(links), id_mapping, skew=SkewProfile.measure(links, "src", "dst")
    )
    link_counts = renumbered.select("src_dump_id", "dst_dump_id", "link_count")
    details = pages.select(F.col("dump_id").alias("src"), "page_id", "title")
    adjacency_lists = build_adjacency_lists(
        materialize(link_counts.toDF("src", "dst", "link_count")), details=details
    )
    line = F.when(F.size("dsts") > 0, format_link_line(F.col("src"), F.col("dsts")))
    return adjacency_lists.select(
        "page_id", F.col("src").alias("dump_id"), "title", line.alias("line")
    )


def _get_valid_fetches(fetches: DataFrame) -> DataFrame:
    """Return the fetched lists with at least one resolved target, deduplicating repeated fetches."""
    fetched_lists = fetches.select(
        "fetch_id", "src", F.array_compact("dsts").alias("dsts")
    )
    return materialize(
        fetched_lists.filter(F.size("dsts") > 0).distinct().drop("fetch_id")
    )


def merge_link_lists(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Merge each page's stored links and all its fetched lists into one sorted adjacency list.

    Returns ``(src, dsts, out_degree, lists_merged)``.
    """
    fetched_lists = _get_valid_fetches(fetches)
    all_links = links.unionByName(explode_adjacency(fetched_lists))
    list_sources = links.select("src").distinct().union(fetched_lists.select("src"))
    list_counts = list_sources.groupBy("src").agg(F.count("*").alias("lists_merged"))
    merged = build_adjacency_lists(
        count_links(all_links), SkewProfile.measure(all_links, "src"), list_counts
    )
    return with_out_degree(merged).select("src", "dsts", "out_degree", "lists_merged")


def merge_link_chunks(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Merge like :func:`merge_link_lists`, but return chunks so that lists can be of any length.

    See :func:`~.adjacency.build_adjacency_chunks` for the output format.
    """
    all_links = links.unionByName(explode_adjacency(_get_valid_fetches(fetches)))
    return build_adjacency_chunks(
        count_links(all_links), SkewProfile.measure(all_links, "src")
    )


def reconcile_pages(
    dump_titles: DataFrame, titles: DataFrame, links: DataFrame
) -> DataFrame:
    """Match a dump's pages to the store and return ``(page_id, status, dump_id, title)``.

    The kth dump page with a given title is ``kept`` under that title's kth stored id. Unmatched
    dump pages are ``new`` and have no stored id. Unmatched stored ids are ``gone``.
    """
    in_dump = F.col("in_dump")
    page_id = F.col("page_id")
    keyed_pages = _union_non_empty_titles(dump_titles, titles).withColumn(
        "twins", F.struct("title", in_dump)
    )
    dump_pages = materialize(
        add_group_row_numbers(keyed_pages, "twins", [page_id])
        .groupBy("title", "position")
        .agg(
            F.min(F.when(in_dump, page_id)).alias("dump_id"),
            F.min(F.when(~in_dump, page_id)).alias("page_id"),
        )
        .dropna(subset=["dump_id"])
    )
    stored_ids = endpoints(links).union(titles.select(page_id)).dropna().distinct()
    matched_pages = dump_pages.filter(page_id.isNotNull())
    pages_by_status = {
        "kept": matched_pages,
        "new": dump_pages.filter(page_id.isNull()),
        "gone": attach_titles(
            stored_ids.join(matched_pages, "page_id", "left_anti"), titles
        ),
    }
    pages = union_all(
        df.withColumn("status", F.lit(status)) for status, df in pages_by_status.items()
    )
    return pages.select(page_id, "status", "dump_id", "title")


def assign_ids(
    dump_titles: DataFrame, titles: DataFrame, links: DataFrame
) -> DataFrame:
    """Run :func:`reconcile_pages` and give new pages sequential ids after the highest stored id."""
    pages = materialize(reconcile_pages(dump_titles, titles, links))
    page_id = F.col("page_id")
    max_stored_id = pages.agg(F.max(page_id)).first()[0] or 0
    new_pages = add_row_numbers(pages.filter(page_id.isNull()), ["dump_id"], "page_id")
    if max_stored_id + new_pages.count() > _MAX_PAGE_ID:
        raise OverflowError(
            f"the store's id {max_stored_id} leaves no room for the new pages"
        )
    return pages.filter(page_id.isNotNull()).union(
        new_pages.withColumn("page_id", page_id + max_stored_id)
    )


def remap_link_ids(
    dump_links: DataFrame, pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return link counts remapped to the ids from :func:`assign_ids`, and the unmatched links.

    A link is unmatched if either endpoint is not a known page; it keeps its dump ids.
    """
    id_mapping = pages.select("dump_id", "page_id").dropna().toDF("page_id", "id")
    skew = SkewProfile.measure(dump_links, "src", "dst")
    joined = scratch_table(
        join_endpoint_pages(count_links(dump_links), id_mapping, "left", skew), "links"
    )
    is_matched = F.col("src_id").isNotNull() & F.col("dst_id").isNotNull()
    output_columns = ["src", "dst", "link_count"]
    remapped = (
        joined.filter(is_matched)
        .select("src_id", "dst_id", "link_count")
        .toDF(*output_columns)
    )
    return remapped, joined.filter(~is_matched).select(output_columns)


def count_target_changes(old_links: DataFrame, new_link_counts: DataFrame) -> DataFrame:
    """Count the new ``out_links`` and the distinct targets gained and lost per source ``page_id``."""
    was_linked = F.col("was_linked")
    link_count = F.col("link_count")
    return (
        union_all([old_links.withColumn("was_linked", F.lit(True)), new_link_counts])
        .groupBy("src", "dst")
        .agg(
            F.max(was_linked).alias("was_linked"), F.sum(link_count).alias("link_count")
        )
        .groupBy(F.col("src").alias("page_id"))
        .agg(
            total(link_count).alias("out_links"),
            F.count_if(was_linked.isNull()).alias("targets_gained"),
            F.count_if(link_count.isNull()).alias("targets_lost"),
        )
    )
