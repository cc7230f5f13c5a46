"""Tests for source mixing: water-filling allocation and sampling to the word targets."""

import random
from collections import Counter

import pytest

from linkloom.llm import queries
from linkloom.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    allocate_word_targets,
    mix_sources,
    plan_mix,
)
from tests.llm import brute_force
from tests.llm.support import records, read_corpus_table
from tests.support import collect_by_key, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["😀", None, "b", "", "B", "￿", "b"]
    weights_df = assign_cyclic_weights(
        create_df(spark, zip(sources), "source string"), (3, 1, 2)
    )
    assert collect_by_key(weights_df) == {
        "": 3,
        "B": 1,
        "b": 2,
        "￿": 3,
        "😀": 1,
        None: 2,
    }


@pytest.mark.parametrize("volume", [0.2, 1.5, 1.98, 3.0])
def test_redistributes_excess_until_no_source_exceeds_cap(spark, volume):
    sizes = {source: 3**source - 1 for source in range(9)}
    weights = {source: 1.0 + source % 3 for source in sizes}
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    sources_df = create_df(
        spark, rows, "source bigint, source_size bigint, weight double"
    )
    targets = collect_by_key(
        allocate_word_targets(sources_df, MixConfig(volume)).select("source", "target")
    )
    assert targets == pytest.approx(
        brute_force.water_filling(sizes, weights, volume, 2)
    )


def test_sample_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 900 + ["small"] * 25 + [None] * 60 + ["unlisted"] * 5
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1.2)), name)
        for n, name in enumerate(sources)
    ]
    documents_df = create_df(
        spark,
        [*rows, rows[0], (None, "w w", "hot"), (-1, None, "hot")],
        DOCUMENTS_SCHEMA,
    )
    weights_df = create_df(
        spark, [("hot", 40.0), ("small", 1.0), (None, 1.0)], WEIGHTS_SCHEMA
    )
    plan = records(plan_mix(documents_df, weights_df))
    assert plan == records(plan_mix(documents_df.repartition(5), weights_df))
    assert plan != records(plan_mix(documents_df, weights_df, MixConfig(seed=1)))
    sampled_words, copies = Counter(), Counter()
    for row in plan:
        epochs = row["target"] / row["source_size"]
        assert abs(row["copies"] - epochs) < 1 if row["size"] else row["copies"] == 0
        sampled_words[row["source"]] += row["taken"]
        copies[row["doc_id"]] += row["copies"]
    assert len(plan) == len(rows) + 3 and sampled_words["unlisted"] == 0
    assert sampled_words == pytest.approx(
        {row["source"]: row["target"] for row in plan}, rel=0.02
    )
    assert (
        Counter(row["doc_id"] for row in records(mix_sources(documents_df, weights_df)))
        == copies
    )


def test_query_matches_brute_force(spark, sample_dir):
    documents = read_corpus_table(sample_dir, "documents")
    sizes = Counter()
    sampled_words = Counter()
    for document in documents:
        sizes[document["source"]] += len(brute_force.words_of(document["text"]))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = brute_force.water_filling(sizes, weights, 1.5, 2)
    rows = records(queries.source_mixing(spark, sample_dir))
    for row, document in zip(rows, documents, strict=True):
        source, size = document["source"], len(brute_force.words_of(document["text"]))
        assert (row["size"], row["source_size"]) == (size, sizes[source])
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] in (0, size, 2 * size)
        sampled_words[source] += row["taken"]
    assert sampled_words == pytest.approx(targets, rel=0.1)
