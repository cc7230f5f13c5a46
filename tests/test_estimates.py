"""Tests that approximate results stay within their documented error bounds."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.operators import sketches
from tests import brute_force
from tests.support import collect_by_key, collect_tuples


def test_linking_page_estimates_are_accurate_and_ignore_order_and_duplicates(spark):
    magnitude = F.floor(F.log2(F.col("src") + 0.5))
    links = spark.range(2, 2**17).toDF("src").withColumn("dst", magnitude)
    actual = collect_by_key(sketches.linking_pages(links))
    assert actual == {n: (2**n, pytest.approx(2**n, rel=0.04)) for n in range(1, 17)}
    doubled = collect_by_key(
        sketches.linking_pages(links.union(links).repartition(5, "src"))
    )
    assert doubled == {
        dst: (2 * count, pages) for dst, (count, pages) in actual.items()
    }


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    total = 400_000
    heavy_counts = {-1: 120_000, -2: 400, -3: 199}
    links = spark.range(total - sum(heavy_counts.values())).select(
        F.col("id").alias("dst")
    )
    for dst, count in heavy_counts.items():
        links = links.union(spark.range(count).select(F.lit(dst)))
    actual = collect_by_key(sketches.find_heavy_hitter_targets(links.repartition(12)))
    assert actual.keys() == {-1, -2}
    for dst, (count, share, total_links) in actual.items():
        assert abs(count - heavy_counts[dst]) <= 0.00025 * total
        assert (share, total_links) == (count / total, total)


def assert_personalized_pagerank(actual_df, links, start_pages, damping=0.85):
    scores = {row[:2]: row[2] for row in collect_tuples(actual_df)}
    assert {start for start, page in scores if start == page} == set(start_pages)
    for start in start_pages:
        for page, score in brute_force.compute_leaky_pagerank(
            links, damping, steps=100, home=start
        ).items():
            if (start, page) in scores or score >= 0.04:
                assert scores[start, page] == pytest.approx(score, abs=0.02)
