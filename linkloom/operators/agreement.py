"""Compute rank correlations between page measures without enumerating pairs of pages."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.numbers import is_finite, significance_key
from linkloom.operators.adjacency import degrees
from linkloom.operators.frames import explode_records, union_all
from linkloom.operators.ordering import add_row_numbers
from linkloom.operators.pagerank import IDEALIZED_AND_TAXED, rank_links
from linkloom.operators.skew import with_group_totals
from linkloom.runtime import materialize, scaled_shuffle_partitions, task_count


def ranking_agreement(links: DataFrame, scores: DataFrame) -> DataFrame:
    """Correlate idealized PageRank, taxed PageRank, in-degree and finite external scores.

    See :func:`compute_rank_correlations` for the output schema.
    """
    pages = rank_links(links, IDEALIZED_AND_TAXED).join(degrees(links), "page_id")
    measures = pages.join(scores, "page_id", "left").select(
        "page_id",
        significance_key(F.col("idealized_rank")).alias("idealized"),
        significance_key(F.col("taxed_rank")).alias("taxed"),
        "in_links",
        F.when(is_finite(F.col("score")), F.col("score")).alias("outside"),
    )
    return compute_rank_correlations(materialize(measures))


def compute_rank_correlations(measures: DataFrame) -> DataFrame:
    """Compute exact pairwise rank correlations of the numeric columns other than ``page_id``.

    Returns ``(measure_a, measure_b, pages, spearman, kendall)`` over the pages that have both
    values. Ties get their average rank, and ``kendall`` is tau-b. Both coefficients are null if
    either measure is constant.
    """
    measure_pairs = list(
        enumerate(combinations(sorted(measures.drop("page_id").columns), 2))
    )
    with scaled_shuffle_partitions(
        measures.sparkSession, measures.count() * len(measure_pairs)
    ):
        return materialize(_compute_correlations(measures, measure_pairs))


def _compute_correlations(
    measures: DataFrame, measure_pairs: list[tuple[int, tuple[str, str]]]
) -> DataFrame:
    records = [
        {"pair": pair_id, "x": F.col(a) + 0.0, "y": F.col(b) + 0.0}
        for pair_id, (a, b) in measure_pairs
    ]
    points = measures.select("page_id", explode_records(*records)).dropna()
    # With this tie-breaking, two pages are discordant if and only if their x and y orders differ.
    points = add_row_numbers(points, ["pair", "x", "y", "page_id"], "x_place")
    points = add_row_numbers(points, ["pair", "y", "x_place"], "y_place")

    pair_labels = [
        {"pair": pair_id, "measure_a": a, "measure_b": b}
        for pair_id, (a, b) in measure_pairs
    ]
    summary = measures.sparkSession.range(1, numPartitions=1).select(
        explode_records(*pair_labels)
    )
    tie_counts = [
        _count_tied_pairs(points, *axes) for axes in (["x"], ["y"], ["x", "y"])
    ]
    for stats in (
        _compute_spearman(points),
        _count_discordant_pairs(points),
        *tie_counts,
    ):
        summary = summary.join(stats, "pair", "left")
    total_pairs = F.col("pages") * (F.col("pages") - 1.0) / 2
    untied_x = total_pairs - F.col("tied_x")
    untied_y = total_pairs - F.col("tied_y")
    net_concordant = (
        untied_x - F.col("tied_y") + F.col("tied_xy") - 2 * F.col("discordant")
    )
    kendall = F.try_divide(net_concordant, F.sqrt(untied_x * untied_y)).alias("kendall")
    result = summary.select("measure_a", "measure_b", "pages", "spearman", kendall)
    return result.fillna({"pages": 0})


def _compute_spearman(points: DataFrame) -> DataFrame:
    for axis in "xy":
        with_tie_key = points.withColumn("tie", F.struct("pair", axis))
        mean_ranks = with_group_totals(
            with_tie_key, "tie", {f"{axis}_mean": F.avg(f"{axis}_place")}
        )
        points = materialize(mean_ranks.drop("tie"))
    stddev_product = F.sqrt(F.var_pop("x_mean") * F.var_pop("y_mean"))
    spearman = F.try_divide(F.covar_pop("x_mean", "y_mean"), stddev_product)
    return points.groupBy("pair").agg(
        F.count("*").alias("pages"), spearman.alias("spearman")
    )


def _count_tied_pairs(points: DataFrame, *axes: str) -> DataFrame:
    tied_pairs = F.sum(F.col("count") * (F.col("count") - 1.0) / 2).alias(
        f"tied_{''.join(axes)}"
    )
    return points.groupBy("pair", *axes).count().groupBy("pair").agg(tied_pairs)


def _count_discordant_pairs(points: DataFrame) -> DataFrame:
    """Count discordant pairs on a grid formed by splitting both rankings into task-sized buckets.

    Pairs in the same grid column are counted locally, as are the remaining pairs in the same grid
    row. All other pairs are derived from the per-cell point counts.
    """

    def count_inversions(bucket: pa.Table) -> pa.Table:
        """Count inversions: per bit, highest first, the ones before a zero with the same prefix."""
        sorted_bucket = bucket.sort_by(
            [("first", "ascending"), ("second", "ascending")]
        )
        values = np.unique(sorted_bucket["second"].to_numpy(), return_inverse=True)[1]
        inversion_count = 0.0
        for bit in reversed(range(int(values.max()).bit_length())):
            prefix = values >> (bit + 1)
            bits = values >> bit & 1
            ones_before = np.cumsum(bits) - bits
            inversion_count += (
                ones_before - ones_before[np.searchsorted(prefix, prefix)]
            )[bits == 0].sum()
            values = values[np.argsort(values >> bit, kind="stable")]
        return pa.table({"pair": bucket["pair"][:1], "discordant": [inversion_count]})

    num_points = points.count()
    num_buckets = task_count(points.sparkSession, num_points)
    bucket_size = max(1, math.ceil(num_points / num_buckets))
    grid_column, grid_row = (
        F.ceil(F.col(f"{axis}_place") / bucket_size).cast("int") for axis in "xy"
    )
    bucketed = points.withColumns({"column": grid_column, "row": grid_row})
    within_bucket_counts = [
        bucketed.select(
            "pair",
            bucket_col,
            F.col(sort_col).alias("first"),
            F.col("y_place").alias("second"),
        )
        .repartitionById(num_buckets, bucket_col)
        .groupBy("pair", bucket_col)
        .applyInArrow(count_inversions, "pair int, discordant double")
        for bucket_col, sort_col in (("column", "x_place"), ("row", "column"))
    ]
    cell_counts = bucketed.groupBy("pair", "column", "row").count()
    all_grid_rows = F.explode(F.sequence(F.lit(1), F.lit(num_buckets))).alias("row")
    grid = cell_counts.select("pair", "column").distinct().select("*", all_grid_rows)
    preceding_frame = (Window.unboundedPreceding, -1)
    above_window = (
        Window.partitionBy("pair", "column")
        .orderBy(F.desc("row"))
        .rowsBetween(*preceding_frame)
    )
    left_window = (
        Window.partitionBy("pair", "row")
        .orderBy("column")
        .rowsBetween(*preceding_frame)
    )
    cross_bucket_counts = (
        grid.join(cell_counts, ["pair", "column", "row"], "left")
        .withColumn("above", F.sum(F.col("count").cast("double")).over(above_window))
        .select(
            "pair",
            (F.col("count") * F.sum("above").over(left_window)).alias("discordant"),
        )
    )
    return (
        union_all([*within_bucket_counts, cross_bucket_counts])
        .groupBy("pair")
        .agg(F.sum("discordant").alias("discordant"))
    )
