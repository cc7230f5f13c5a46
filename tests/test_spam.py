"""Tests for link spam planning and detection. All link farms and link bombs are synthetic."""

import random

import pytest
from linkloom.operators.farms import find_link_farms
from linkloom.plans import spam
from tests import brute_force
from tests.support import (
    collect_by_key,
    create_df,
    read_links,
    read_table_rows,
    collect_tuples,
)


def test_rank_contributions_sum_to_target_rank(spark, awkward_dir):
    links = read_links(awkward_dir)
    contributions = collect_by_key(spam.target_rank_origins(spark, awkward_dir))
    assert sum(contributions.values()) == pytest.approx(
        brute_force.compute_leaky_pagerank(links)[5]
    )
    assert contributions[65] == pytest.approx(
        brute_force.compute_leaky_pagerank(links, home=65)[5] / len(contributions)
    )


def test_detects_link_farm_without_flagging_popular_index(spark, hot_keys):
    organic_links = [
        (page, dst % 60) for page in range(1, 60) for dst in (0, page + 1, page + 7)
    ]
    index_links = [link for page in range(300, 305) for link in ((0, page), (page, 0))]
    farm_links = [(page, dst) for page in range(101, 108) for dst in (100, 5, 6, 7)]
    farm_links += [(100, page) for page in range(101, 106)] + [
        (20, 100),
        (101, 101),
        (101, 100),
    ]
    directory_links = [(999, page) for page in range(400)]
    farms_df = find_link_farms(
        create_df(
            spark,
            organic_links + index_links + farm_links + directory_links,
            "page_links",
        )
    )
    assert collect_tuples(farms_df.select("target_id", "farm_size").distinct()) == [
        (100, 8)
    ]
    assert collect_by_key(farms_df.select("page_id", "role")) == {
        100: "target",
        **dict.fromkeys(range(101, 106), "captive"),
        **dict.fromkeys((106, 107), "accomplice"),
    }


def test_detected_farms_agree_with_held_out_labels(spark, sample_dir):
    farm_members = {
        row[1] for row in collect_tuples(spam.find_link_farms(spark, sample_dir))
    }
    labels = read_table_rows(sample_dir, "page_reviews")
    spam_pages = {page for page, is_spam in labels if is_spam}
    non_spam_pages = {page for page, is_spam in labels if is_spam is False}
    assert len(farm_members & spam_pages) >= 0.7 * len(spam_pages)
    assert len(farm_members & non_spam_pages) <= 0.03 * len(non_spam_pages)
