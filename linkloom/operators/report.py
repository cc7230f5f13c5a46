"""Format rankings as report lines and parse report lines back into rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import plain_decimal
from linkloom.functions.report_lines import MISSING_TITLE, line_score, line_title
from linkloom.operators.ordering import (
    rank_sort_order,
    top_n_per_group,
    add_row_numbers,
    add_rank_positions,
    add_previous_non_null,
)
from linkloom.operators.titles import attach_titles, keyword_pages
from linkloom.runtime import materialize


def sort_ranking(ranking: DataFrame) -> DataFrame:
    """Sort by descending exact rank, then ``page_id``, and add the row number as ``place``."""
    return add_row_numbers(ranking, [F.desc("rank"), "page_id"], "place")


def format_ranks(ranking: DataFrame) -> DataFrame:
    """Add ``rank_text``, the rank formatted for reports."""
    return ranking.withColumn("rank_text", plain_decimal(F.col("rank")))


def top_pages(ranks: DataFrame, titles: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` highest-ranked pages as ``(place, page_id, title, rank)``."""
    top_ranks = ranks.select("page_id", "rank").orderBy(*rank_sort_order()).limit(count)
    numbered = materialize(top_n_per_group(top_ranks, [], rank_sort_order(), count))
    # Broadcast the top pages to look up their titles in one scan, without shuffling all titles.
    top_titles = titles.join(F.broadcast(numbered), "page_id", "left_semi")
    with_titles = attach_titles(numbered, F.broadcast(top_titles))
    return with_titles.select("place", "page_id", "title", "rank")


def ranked_search(
    ranks: DataFrame, titles: DataFrame, keywords: DataFrame, count: int = 10
) -> DataFrame:
    """Return, per ``keyword``, the top pages whose title contains it and its total ``hits``."""
    hits = keyword_pages(titles, keywords).join(ranks, "page_id")
    hit_counts = hits.groupBy("keyword").agg(F.count("*").alias("hits"))
    top_hits = top_n_per_group(hits, ["keyword"], rank_sort_order(), count).join(
        hit_counts, "keyword"
    )
    return top_hits.select("keyword", "place", "page_id", "title", "rank", "hits")


def parse_report(lines: DataFrame) -> DataFrame:
    """Parse ``(place, line)`` into ``(place, title, score)``; the score is null if malformed."""
    line = F.col("line")
    title = F.nullif(line_title(line), F.lit(MISSING_TITLE))
    return lines.select("place", title.alias("title"), line_score(line).alias("score"))


def audit_report(report: DataFrame) -> DataFrame:
    """Add ``status`` to a parsed report: ``malformed``, ``out_of_order`` or ``ok``.

    A line is out of order if its score exceeds that of the previous well-formed line.
    """
    score = F.col("score")
    status = (
        F.when(score.isNull(), "malformed")
        .when(score > F.col("previous"), "out_of_order")
        .otherwise("ok")
    )
    with_previous = add_previous_non_null(report, ["place"], score, "previous")
    return with_previous.withColumn("status", status).drop("previous")


def compare_ranks_to_report(
    ranks: DataFrame, titles: DataFrame, report: DataFrame
) -> DataFrame:
    """Compare each title's best position in a parsed report with its best position in ``ranks``."""

    def get_best_positions(df: DataFrame, output_col: str) -> DataFrame:
        valid_rows = df.filter(~F.col("title").isin("", MISSING_TITLE))
        return valid_rows.groupBy("title").agg(F.min("place").alias(output_col))

    current_ranking = attach_titles(add_rank_positions(ranks), titles)
    return (
        get_best_positions(report, "old_place")
        .join(get_best_positions(current_ranking, "new_place"), "title", "full")
        .withColumn("places_gained", F.col("old_place") - F.col("new_place"))
    )
