"""Tests that evaluate models on held-out data with independently computed metrics."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from linkloom.learning import spam, suggestions
from linkloom.sources.tables import DataFolder
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    read_links,
    collect_tuples,
)


def quality(df, column):
    (value,) = df.schema[column].metadata.values()
    return value


def test_single_class_labels_produce_neutral_spam_scores(spark, awkward_dir, hot_keys):
    features = spam.build_spam_features(DataFolder(spark, awkward_dir).links())
    model = spam.train_spam_model(
        features, create_df(spark, [(1, True), (2, None)], "page_reviews")
    )
    scores = collect_by_key(spam.score_pages(model, features))
    assert scores == dict.fromkeys(
        brute_force.get_page_ids(read_links(awkward_dir)), 0.5
    )


def test_clustering_handles_fewer_pages_than_clusters(spark):
    links = create_df(
        spark, [*combinations(range(3), 2), *combinations(range(5, 8), 2)], "page_links"
    )
    clusters = collect_by_key(suggestions.cluster_pages(links))
    assert {clusters[page] for page in range(3)}.isdisjoint(
        clusters[page] for page in range(5, 8)
    )


def test_link_suggestions_match_brute_force_top_k(spark, awkward_dir, hot_keys):
    links = read_links(awkward_dir)
    edges = {(a, b) for a, b in links if a != b}
    pages = brute_force.get_page_ids(links)
    reciprocation_rate = sum((b, a) in edges for a, b in edges) / 2 / len(edges)
    in_degrees = Counter(b for _, b in edges)
    cluster_target_counts = Counter((a % 2, b) for a, b in edges)
    cluster_link_counts = Counter(a % 2 for a, _ in edges)

    def score_link(page, candidate):
        reciprocal_score = 1 / in_degrees[page] if (candidate, page) in edges else 0
        cluster_share = (
            cluster_target_counts[page % 2, candidate] / cluster_link_counts[page % 2]
        )
        return (
            1 - reciprocation_rate
        ) * cluster_share + reciprocation_rate * reciprocal_score

    expected = []
    for page in pages:
        candidates = [
            other for other in pages if other != page and (page, other) not in edges
        ]
        ranked = sorted(
            (-score_link(page, other), other)
            for other in candidates
            if score_link(page, other)
        )
        for position, (negated_score, other) in enumerate(ranked[:3], 1):
            expected.append((page, other, position, -negated_score))
    clusters_df = create_df(
        spark, [(page, page % 2) for page in pages], "page_id bigint, group bigint"
    )
    actual_df = suggestions.suggest_links(
        create_df(spark, links, "page_links"), clusters_df, count=3
    )
    assert_same_rows(collect_tuples(actual_df), expected)
