"""Operators for searching, joining and validating page titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.titles import (
    find_keywords,
    is_full_match,
    classify_pattern,
    title_key,
)
from linkloom.operators.frames import empty_frame, union_all
from linkloom.operators.skew import with_group_totals
from linkloom.runtime import materialize, iter_parameter_batches

# Maximum number of keywords or patterns evaluated in one scan of the titles.
PREDICATES_PER_SCAN = 64


def search_titles(titles: DataFrame, keyword: str) -> DataFrame:
    """Return the pages whose title contains ``keyword`` as a case-sensitive literal substring."""
    return titles.filter(F.col("title").contains(keyword))


def resolve_title(titles: DataFrame, pattern: str) -> DataFrame:
    """Return the page with the lowest id, if any, whose title fully matches the Java regex."""
    pattern_kind_df = titles.sparkSession.range(1, numPartitions=1).select(
        classify_pattern(F.lit(pattern))
    )
    matches = titles.filter(
        is_full_match(F.col("title"), pattern, pattern_kind_df.first()[0])
    )
    return matches.orderBy("page_id").limit(1)


def find_page_id(titles: DataFrame, pattern: str) -> int | None:
    """Return the id of the page found by :func:`resolve_title`, or None."""
    page = resolve_title(titles, pattern).first()
    return None if page is None else page.page_id


def attach_titles(pages: DataFrame, titles: DataFrame) -> DataFrame:
    """Left join each page's ``title``, which is null for untitled pages."""
    return pages.join(titles.select("page_id", "title"), "page_id", "left")


def relabel_titles(pages: DataFrame, substring: str, replacement: str) -> DataFrame:
    """Replace the whole title where it contains ``substring``, and flag it in ``relabelled``."""
    is_match = F.coalesce(F.col("title").contains(substring), F.lit(False))
    return pages.withColumns(
        {
            "title": F.when(is_match, replacement).otherwise(F.col("title")),
            "relabelled": is_match,
        }
    )


def keyword_pages(titles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return ``(keyword, page_id, title)`` for each distinct keyword and title containing it."""
    matches = [
        empty_frame(titles.sparkSession, "keyword string, page_id bigint, title string")
    ]
    for batch in iter_parameter_batches(
        keywords.select("keyword").distinct(), PREDICATES_PER_SCAN
    ):
        matched_keywords = find_keywords(F.col("title"), [row.keyword for row in batch])
        matches.append(
            titles.select(
                F.explode(matched_keywords).alias("keyword"), "page_id", "title"
            )
        )
    return union_all(matches)


def match_title_patterns(titles: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return ``(target_pattern, page_id, title)`` for each distinct pattern and matching title.

    Patterns are Java regexes that must match the whole title. Invalid patterns match nothing.
    """
    distinct_patterns = patterns.select("target_pattern").distinct()
    classified = distinct_patterns.withColumn(
        "kind", classify_pattern(F.col("target_pattern"))
    )
    schema = "target_pattern string, page_id bigint, title string"
    matches = [empty_frame(titles.sparkSession, schema)]
    for batch in iter_parameter_batches(classified, PREDICATES_PER_SCAN):
        match_exprs = [
            F.when(is_full_match(F.col("title"), pattern, kind), pattern)
            for pattern, kind in batch
        ]
        matched_pattern = F.explode(F.array_compact(F.array(*match_exprs))).alias(
            "target_pattern"
        )
        matches.append(titles.select(matched_pattern, "page_id", "title"))
    return union_all(matches)


def find_title_collisions(titles: DataFrame, links: DataFrame) -> DataFrame:
    """Return pages whose titles differ only in case, whitespace or Unicode normalization form.

    ``keep_id`` is the page in each group with the highest in-degree; ties go to the lowest id.
    """
    in_degrees = links.groupBy(F.col("dst").alias("page_id")).agg(
        F.count("*").alias("in_links")
    )
    keyed_titles = titles.select(
        "page_id", "title", title_key(F.col("title")).alias("title_key")
    )
    pages = materialize(
        keyed_titles.join(in_degrees, "page_id", "left").fillna({"in_links": 0})
    )
    pages = pages.filter(F.col("title_key") != "")
    aggregates = {
        "group_size": F.count("*"),
        "best": F.min(F.struct(-F.col("in_links"), "page_id")),
    }
    return (
        with_group_totals(pages, "title_key", aggregates)
        .filter(F.col("group_size") > 1)
        .withColumn("keep_id", F.col("best.page_id"))
        .select("page_id", "title", "title_key", "group_size", "in_links", "keep_id")
    )
