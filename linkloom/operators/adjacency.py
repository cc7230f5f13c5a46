"""Parse, weight, count, merge and invert adjacency lists."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.link_lines import (
    parse_entries,
    parse_source_id,
    malformed_reason,
)
from linkloom.operators.frames import explode_ranges, explode_records, union_all
from linkloom.operators.ordering import add_group_row_numbers, add_running_totals
from linkloom.operators.skew import SkewProfile
from linkloom.runtime import materialize

Universe = Literal["endpoints", "sources"]
AddMode = Literal["append", "merge"]

ENTRIES_PER_CHUNK = 10_000


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``src`` and ``dsts``, adding a ``reason`` that is null for valid lines."""
    line = F.col("line")
    # A generator parses each line once, whereas a projection would be inlined into every filter.
    parsed = lines.select(
        "*",
        explode_records({"src": parse_source_id(line), "dsts": parse_entries(line)}),
    )
    return parsed.withColumn(
        "reason", malformed_reason(line, F.col("src"), F.col("dsts"))
    )


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed lines as adjacency rows."""
    return parsed.filter(F.col("reason").isNull()).drop("line", "reason")


def malformed(parsed: DataFrame) -> DataFrame:
    """Return the malformed rows, each with its ``line`` and ``reason``."""
    return parsed.filter(F.col("reason").isNotNull()).drop("src", "dsts")


def select_ranking_columns(adjacency: DataFrame) -> DataFrame:
    """Select only the adjacency columns needed for ranking."""
    return adjacency.select(
        "src", "dsts", *{"list_size"}.intersection(adjacency.columns)
    )


def _list_size(adjacency: DataFrame) -> Column:
    """Return the full length of a row's adjacency list, even if the row holds only one chunk."""
    array_size = F.size("dsts").cast("bigint")
    return (
        F.coalesce("list_size", array_size)
        if "list_size" in adjacency.columns
        else array_size
    )


def with_out_degree(adjacency: DataFrame) -> DataFrame:
    """Add ``out_degree``, the number of entries in each list, including duplicates."""
    return adjacency.withColumn("out_degree", _list_size(adjacency))


def explode_adjacency(adjacency: DataFrame) -> DataFrame:
    """Explode ``dsts`` into one link per non-null entry, preserving all other columns."""
    links = adjacency.withColumn("dst", F.explode("dsts")).drop("dsts")
    return links.filter(F.col("dst").isNotNull())


def transitions(adjacency: DataFrame) -> DataFrame:
    """Return one transition per list entry.

    Weights are normalized per list, not per source: a page with two lists distributes its full
    rank twice.
    """
    weight = F.try_divide(F.lit(1.0), _list_size(adjacency))
    weighted = adjacency.select("src", "dsts", weight.alias("weight"))
    return explode_adjacency(weighted).select("src", "dst", "weight")


def aggregate_transitions(weighted_links: DataFrame) -> DataFrame:
    """Sum transition weights per ``(src, dst)``, with the number of links in ``link_count``."""
    return weighted_links.groupBy("src", "dst").agg(
        F.count("*").alias("link_count"), F.sum("weight").alias("weight")
    )


def build_transitions_with_skew(adjacency: DataFrame) -> tuple[DataFrame, SkewProfile]:
    """Return :func:`transitions` and their ``src`` skew profile.

    Transitions are aggregated per ``(src, dst)`` if any source is a hot key.
    """
    edges = transitions(adjacency)
    skew = SkewProfile.measure(edges, "src")
    return (
        edges if skew.hot is None else aggregate_transitions(edges).drop("link_count")
    ), skew


def count_links(links: DataFrame) -> DataFrame:
    """Collapse duplicate rows into one with a ``link_count``, summing existing counts if present."""
    count = F.sum("link_count") if "link_count" in links.columns else F.count("*")
    return links.groupBy(*links.drop("link_count").columns).agg(
        count.alias("link_count")
    )


def aggregate_hot_links(links: DataFrame, skew: SkewProfile) -> DataFrame:
    """Add ``link_count`` to every row, aggregating duplicates only for hot source keys.

    Other keys have too few duplicates to overload a task, so they are not worth the shuffle.
    """
    regular_links, hot_links = skew.split(links, "src")
    if "link_count" not in links.columns:
        regular_links = regular_links.withColumn("link_count", F.lit(1).cast("bigint"))
    return (
        regular_links
        if hot_links is None
        else regular_links.unionByName(count_links(hot_links))
    )


def distinct_links(links: DataFrame) -> DataFrame:
    """Deduplicate ``(src, dst)`` pairs in tasks of bounded size. Scans ``links`` several times.

    Most links are distinct, so map-side aggregation would build a hash table of an entire input
    split.
    """
    key_cols = ["src", "dst"]
    skew = SkewProfile.measure(links, "src")
    pairs = aggregate_hot_links(links.select(key_cols), skew).select(key_cols)
    return pairs.repartition(skew.partitions, *key_cols).distinct()


def expand_link_counts(counted_links: DataFrame) -> DataFrame:
    """Invert :func:`count_links`, spreading the expansion of large counts across tasks."""
    count = F.col("link_count")
    duplicates = explode_ranges(counted_links, F.lit(2), count, "_copy").drop("_copy")
    return counted_links.unionByName(duplicates).drop("link_count")


def build_link_transitions(
    links: DataFrame, skew: SkewProfile | None = None
) -> DataFrame:
    """Build transitions, with ``link_count``, that split each page's rank evenly over its links."""
    skew = skew or SkewProfile.measure(links, "src")
    regular_links, hot_links = skew.split(links, "src")
    degree_agg = {"_degree": F.sum("link_count")}
    # One shuffle is reused for pair counts, degrees and, if no key is hot, later joins on src.
    regular_counts = count_links(regular_links.repartition(skew.partitions, "src"))
    counted_links = SkewProfile(skew.rows, skew.partitions).with_totals(
        regular_counts, "src", degree_agg
    )
    if hot_links is not None:
        counted_links = counted_links.unionByName(
            skew.with_totals(count_links(hot_links), "src", degree_agg)
        )
    return counted_links.withColumn(
        "weight", F.col("link_count") / F.col("_degree")
    ).drop("_degree")


def reverse_links(links: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` in every link."""
    return links.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return every link followed by its reverse."""
    src, dst = F.col("src"), F.col("dst")
    other_cols = [name for name in links.columns if name not in ("src", "dst")]
    return links.select(
        explode_records({"src": src, "dst": dst}, {"src": dst, "dst": src}), *other_cols
    )


def self_links(pages: DataFrame) -> DataFrame:
    """Return a link from each page to itself."""
    return pages.select(F.col("page_id").alias("src"), F.col("page_id").alias("dst"))


def to_simple_graph(links: DataFrame) -> DataFrame:
    """Remove self-links and duplicate links."""
    return links.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def to_undirected_edges(links: DataFrame) -> DataFrame:
    """Return distinct undirected edges with ``src < dst``, excluding self-links."""
    canonical_edges = links.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return to_simple_graph(canonical_edges)


def endpoints(links: DataFrame) -> DataFrame:
    """Return the distinct ``page_id`` values that appear as ``src`` or ``dst``."""
    return links.select(F.explode(F.array("src", "dst")).alias("page_id")).distinct()


def degrees(links: DataFrame) -> DataFrame:
    """Count rows per endpoint as ``(page_id, in_links, out_links)``. Scans ``links`` repeatedly."""
    link_endpoints = links.select(
        F.posexplode(F.array("src", "dst")).alias("incoming", "page_id")
    )
    degree_aggs = F.sum("incoming").alias("in_links"), F.sum(
        1 - F.col("incoming")
    ).alias("out_links")
    skew = SkewProfile.measure(links, "src", "dst")
    return skew.grouped(
        link_endpoints, "page_id", lambda df: df.groupBy("page_id").agg(*degree_aggs)
    )


def get_page_universe(
    adjacency: DataFrame, universe: Universe = "endpoints"
) -> DataFrame:
    """Return the pages that share the initial rank mass: all endpoints, or only list sources."""
    if universe == "endpoints":
        return endpoints(explode_adjacency(adjacency))
    if universe == "sources":
        return adjacency.select(F.col("src").alias("page_id")).distinct()
    raise ValueError(f"universe must be 'endpoints' or 'sources', not {universe!r}")


def count_pages(adjacency: DataFrame, universe: Universe = "endpoints") -> DataFrame:
    """Return one row with ``n_pages``, the exact row count of :func:`get_page_universe`."""
    return get_page_universe(adjacency, universe).agg(F.count("*").alias("n_pages"))


def build_adjacency_chunks(
    counted_links: DataFrame, skew: SkewProfile | None = None
) -> DataFrame:
    """Group counted links into sorted, bounded chunks: ``(src, chunk_no, dsts, link_counts)``.

    Sorting and chunking of a hot source's list are distributed across tasks.
    """
    chunk_no = F.ceil(F.col("position") / ENTRIES_PER_CHUNK).alias("chunk_no")
    pairs = F.sort_array(F.collect_list(F.struct("dst", "link_count")))
    chunks = add_group_row_numbers(counted_links, "src", ["dst"], skew).groupBy(
        "src", chunk_no
    )
    return chunks.agg(
        pairs["dst"].alias("dsts"), pairs["link_count"].alias("link_counts")
    )


def build_adjacency_lists(
    counted_links: DataFrame,
    skew: SkewProfile | None = None,
    details: DataFrame | None = None,
) -> DataFrame:
    """Concatenate :func:`build_adjacency_chunks` into one row per source, expanding duplicates.

    Use only for outputs that require one row per page; ranking never needs it. ``details`` can
    supply extra columns per ``src``, which avoids shuffling the assembled rows for a later join.
    A source that appears only in ``details`` gets an empty list.
    """
    detail_dfs = [] if details is None else [details]
    repeated_dsts = F.zip_with(
        "dsts", "link_counts", lambda dst, n: F.array_repeat(dst, n.cast("int"))
    )
    chunks = build_adjacency_chunks(counted_links, skew).select(
        "src",
        F.struct("chunk_no", F.flatten(repeated_dsts).alias("entries")).alias("run"),
    )
    entries = F.flatten(F.sort_array(F.collect_list("run"))["entries"]).alias("dsts")
    detail_aggs = [
        F.max(name).alias(name) for df in detail_dfs for name in df.drop("src").columns
    ]
    return union_all([chunks, *detail_dfs]).groupBy("src").agg(entries, *detail_aggs)


def merge_adjacency_lists(
    adjacency: DataFrame, chunk_size: int = ENTRIES_PER_CHUNK
) -> DataFrame:
    """Merge each source's lists into one sorted, chunked list: ``(src, dsts, chunk_no, list_size)``.

    Every chunk except a source's last has exactly ``chunk_size`` entries, including duplicates, so
    no row or task holds an entire long list. Ranking uses ``list_size`` to weight the chunks as a
    single list.
    """
    if chunk_size < 1:
        raise ValueError(f"a chunk needs room for an entry, not {chunk_size}")
    links = explode_adjacency(adjacency.select("src", "dsts"))
    skew = SkewProfile.measure(links, "src")
    runs = materialize(
        add_running_totals(count_links(links), "src", ["dst"], "link_count", skew)
    )
    run_start = F.col("earlier")
    run_end = F.col("earlier") + F.col("link_count")
    first_chunk = F.floor(run_start / chunk_size) + 1
    last_chunk = F.ceil(run_end / chunk_size)
    overflow = explode_ranges(runs, first_chunk + 1, last_chunk, "chunk_no")
    chunk_end = F.col("chunk_no") * chunk_size
    repeat_count = (
        F.least(run_end, chunk_end) - F.greatest(run_start, chunk_end - chunk_size)
    ).cast("int")
    entries = F.sort_array(
        F.flatten(F.collect_list(F.array_repeat("dst", repeat_count)))
    )
    return (
        runs.withColumn("chunk_no", first_chunk)
        .unionByName(overflow)
        .groupBy("src", "chunk_no", F.col("group_total").alias("list_size"))
        .agg(entries.alias("dsts"))
        .select("src", "dsts", "chunk_no", "list_size")
    )


def add_links(
    adjacency: DataFrame,
    extra: DataFrame,
    mode: AddMode = "append",
    chunk_size: int = ENTRIES_PER_CHUNK,
) -> DataFrame:
    """Combine two adjacency tables, either of which may already be chunked.

    ``append`` leaves every list unchanged, so a source with two lists distributes its rank twice.
    ``merge`` produces one list per source, chunked by :func:`merge_adjacency_lists`.
    """
    if mode not in ("append", "merge"):
        raise ValueError(f"mode must be 'append' or 'merge', not {mode!r}")
    combined = union_all(
        [select_ranking_columns(adjacency), select_ranking_columns(extra)]
    )
    return combined if mode == "append" else merge_adjacency_lists(combined, chunk_size)


def build_backlink_index(links: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """Return each page's distinct sources in sorted chunks: ``(dst, chunk_no, srcs, total_srcs)``.

    No row or task holds an entire long list.
    """
    pairs = links.select("src", "dst").distinct()
    return (
        add_group_row_numbers(pairs, "dst", ["src"], SkewProfile.measure(links, "dst"))
        .groupBy("dst", F.ceil(F.col("position") / chunk_size).alias("chunk_no"))
        .agg(
            F.sort_array(F.collect_list("src")).alias("srcs"),
            F.max("group_size").alias("total_srcs"),
        )
    )
