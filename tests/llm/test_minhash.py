"""Tests for HyperMinHash sketches and near-duplicate document grouping."""

import random

import numpy as np
import pytest

from linkloom.llm import hyperminhash, minhash, queries
from linkloom.llm.bucket_search import BucketSearch
from linkloom.llm.minhash import drop_similar_documents, group_similar_documents
from tests.llm import brute_force
from tests.llm.support import (
    generate_text,
    records,
    read_corpus_table,
    create_documents_df,
)
from tests.support import collect_by_key, create_df, collect_tuples


def random_sets(seed, count, size):
    return np.random.default_rng(seed).integers(
        1 << 64, size=(count, size), dtype=np.uint64
    )


def build_sketches(*parts):
    """Concatenate the parts into sets and return their sketch registers and sizes."""
    sets = np.sort(np.hstack(parts))
    return hyperminhash.compress(list(sets)), np.full(len(sets), sets.shape[1])


def estimate_similarities(left, right):
    return hyperminhash.estimate_jaccard(left[0], right[0], left[1], right[1])[0]


def generate_near_duplicates(template, count, n_edits, seed=0):
    rng, words = random.Random(seed), template.split()
    for n in range(count):
        edit_positions = set(rng.sample(range(len(words)), n_edits))
        yield " ".join(
            f"v{seed}x{n}" if i in edit_positions else w for i, w in enumerate(words)
        )


@pytest.fixture
def pair_counts(monkeypatch):
    """Record the number of candidate pairs compared in each round of the bucket search."""
    counts, find_pairs = [], BucketSearch._pairs

    def find_and_count_pairs(*args):
        counts.append((pairs_df := find_pairs(*args)).count())
        return pairs_df

    monkeypatch.setattr(BucketSearch, "_pairs", find_and_count_pairs)
    return counts


def assert_groups_match_brute_force(spark, texts, width=4, percent=80):
    sets = {n: brute_force.shingles(text, width) for n, text in enumerate(texts)}
    components = brute_force.jaccard_components(sets, percent)
    groups_df = group_similar_documents(
        create_documents_df(spark, texts), width, percent
    )
    assert collect_by_key(groups_df.drop("component_size")) == {
        n: (len(sets[n]), components[n]) for n in sets
    }
    return components


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    [hashes] = np.sort(random_sets(0, 1, 300))
    [registers] = hyperminhash.compress([hashes]).tolist()
    expected = {}
    for value in hashes.tolist():
        bits = f"{value:064b}"
        leading_zeros = bits[8:].index("1")
        expected.setdefault(
            int(bits[:8], 2),
            leading_zeros << 10 | int(bits[9 + leading_zeros :][:10], 2),
        )
    densified_flag = hyperminhash.DENSIFIED_FLAG
    assert {
        i: value for i, value in enumerate(registers) if value < densified_flag
    } == expected
    assert {value % densified_flag for value in registers} == set(expected.values())


@pytest.mark.parametrize("own", [2, 20, 500])
def test_estimates_are_unbiased_and_bands_find_pairs_at_threshold(own):
    shared = random_sets(1, 500, 8 * own)
    left, right = (
        build_sketches(shared, random_sets(seed, 500, own)) for seed in (2, 3)
    )
    assert estimate_similarities(left, right).mean() == pytest.approx(0.8, abs=0.005)
    band_size = hyperminhash.choose_band_size(0.8)
    register_matches = (left[0] == right[0])[:, : 256 // band_size * band_size].reshape(
        500, -1, band_size
    )
    assert register_matches.all(axis=2).any(axis=1).all()


def test_collision_correction_removes_bias_for_disjoint_sets():
    left = build_sketches(random_sets(4, 6000, 1000))
    right = build_sketches(random_sets(5, 6000, 1000))
    uncorrected = (
        (left[0] == right[0]) & (left[0] < hyperminhash.DENSIFIED_FLAG)
    ).mean()
    assert abs(estimate_similarities(left, right).mean()) < 0.2 * uncorrected


def test_handles_edge_case_texts_transitive_matches_and_exact_threshold(spark):
    words = generate_text(1, 400).split()
    long_text = generate_text(2, 30_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\x0b",
        "ÉA b",
        "éa B",
        "a b c d",
        "a b c d " * 9000,
    ]
    texts += ["a b c d a b c", " ".join(words[:103]), " ".join(words[:83])]
    texts += [
        " ".join(words[110:213]),
        " ".join(words[110:192]),
        long_text,
        long_text.replace(" ", " x ", 9),
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(220, 300, 10)]
    components = assert_groups_match_brute_force(spark, texts)
    assert [components[n] for n in (0, 1, 2, 4, 6, 9, 11, 13, 23)] == [
        0,
        1,
        2,
        3,
        6,
        8,
        10,
        13,
        16,
    ]


def test_groups_near_duplicates_with_few_comparisons_per_document(spark, pair_counts):
    texts = list(generate_near_duplicates(generate_text(3, 200), 1500, 1))
    rows = records(group_similar_documents(create_documents_df(spark, texts), 4))
    assert {(row["component_id"], row["component_size"]) for row in rows} == {(0, 1500)}
    assert sum(pair_counts) < 8 * len(texts)


def test_hot_buckets_from_shared_passage_cause_no_pair_explosion_or_missed_matches(
    spark, pair_counts, hot_keys
):
    texts = [
        f"{generate_text(4, 120)} {generate_text(100 + n, 25)}" for n in range(800)
    ]
    texts += [f"{text} and one more line" for text in texts[::40]]
    components = assert_groups_match_brute_force(spark, texts)
    assert len(set(components.values())) == 800 and sum(pair_counts) < 8 * len(texts)


def test_groups_near_similarity_threshold_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "MAX_BAND", 4)
    texts = [
        text
        for n_edits in (2, 3, 5)
        for text in generate_near_duplicates(generate_text(5, 90), 60, n_edits, n_edits)
    ]
    components = assert_groups_match_brute_force(spark, texts, width=3, percent=75)
    assert 20 < len(set(components.values())) < 160


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    first = generate_text(6, 60)
    second = generate_text(7, 60)
    rows = [
        (7, first),
        (3, first.upper()),
        (3, first.upper()),
        (None, first),
        (None, second),
    ]
    rows = [(*row, "mine") for row in [*rows, (8, ""), (9, None)]]
    deduplicated_df = drop_similar_documents(
        create_df(spark, rows, "doc_id bigint, text string, size string")
    )
    expected = [(3, first.upper()), (8, ""), (9, None), (None, second)]
    assert sorted(collect_tuples(deduplicated_df), key=str) == [
        (*row, "mine") for row in expected
    ]


def test_query_matches_brute_force(spark, sample_dir):
    documents = read_corpus_table(sample_dir, "documents")
    sets = {row["doc_id"]: brute_force.shingles(row["text"]) for row in documents}
    components = brute_force.jaccard_components(sets)
    actual = collect_by_key(
        queries.minhash_near_dedup(spark, sample_dir).drop("component_size")
    )
    assert actual == {
        n: (len(sets[n]), components[n], components[n] == n) for n in sets
    }
