"""Test SimHash fingerprints, pivot search and the resulting connected components."""

import random

import numpy as np

from linkloom.llm import queries
from linkloom.llm.components import find_component_roots
from linkloom.llm.pivot_search import find_spanning_links
from linkloom.llm.pivot_table import PivotTable
from linkloom.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm import brute_force
from tests.llm.support import (
    generate_text,
    records,
    read_corpus_table,
    create_documents_df,
)
from tests.support import collect_by_key, create_df, collect_tuples


def flip_bits(value: int, positions) -> int:
    """Return ``value`` with the bits at ``positions`` inverted, as a signed 64-bit integer."""
    return ((value ^ sum(1 << bit for bit in positions)) + 2**63) % 2**64 - 2**63


def test_fingerprints_and_components_match_brute_force(spark):
    long_text = generate_text(1, 3000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\x0b",
        "ÉA b",
        "éa B",
        "a b c d",
        "a b c d e",
        long_text,
    ]
    texts += [long_text.replace(" ", " x ", num_edits) for num_edits in (1, 5, 40)] + [
        "a b c d " * 20_000
    ]
    rows = records(group_near_duplicates(create_documents_df(spark, texts)))
    expected = dict(enumerate(map(brute_force.simhash, texts)))
    assert {row["doc_id"]: row["fingerprint"] % 2**64 for row in rows} == expected
    components = brute_force.hamming_components(expected, 4)
    assert {row["doc_id"]: row["component_id"] for row in rows} == components
    assert [row["component_size"] for row in rows[:7]] == [3, 3, 3, 2, 2, 1, 1]
    assert components[10] == 9


def test_splitting_oversized_cells_preserves_connectivity(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(40)]
    fingerprints = {
        flip_bits(centres[0], rng.sample(range(0, 64, 2), 5)) for _ in range(500)
    }
    for centre in centres:
        fingerprints |= {
            flip_bits(centre, rng.sample(range(64), distance))
            for distance in (0, 4, 4, 5, 5)
        }
    fingerprints_df = create_df(spark, zip(fingerprints), "fingerprint bigint")
    roots = collect_by_key(
        find_component_roots(find_spanning_links(fingerprints_df, max_cell=100))
    )
    expected = brute_force.hamming_components(dict(zip(fingerprints, fingerprints)), 4)
    assert {value: roots.get(value, value) for value in fingerprints} == expected


def test_link_count_is_linear_in_dense_cluster_size(spark):
    fingerprints = {
        flip_bits(0, {low, high}) for low in range(40) for high in range(40)
    }
    links_df = find_spanning_links(
        create_df(spark, zip(fingerprints), "fingerprint bigint")
    )
    assert len(fingerprints) - 1 <= links_df.count() < 5 * len(fingerprints)


def generate_similar_fingerprints(size):
    """Generate distinct fingerprints that simulate copies of a template with a few words changed."""
    rng = np.random.default_rng(4)
    bit_weights = rng.normal(0, 17, 64) + rng.normal(0, 6, (size, 64))
    return np.unique(np.packbits(bit_weights > 0).view(np.uint64))


def compute_components(fingerprints):
    table = PivotTable(
        fingerprints, np.random.default_rng(0).integers(1 << 64, size=32, dtype="u8"), 4
    )
    table.connect(np.arange(len(fingerprints)), np.zeros(len(fingerprints)))
    return table


def test_components_of_similar_fingerprints_match_brute_force():
    fingerprints = generate_similar_fingerprints(2500)
    expected = brute_force.hamming_components(dict(enumerate(fingerprints.tolist())), 4)
    assert (
        dict(enumerate(compute_components(fingerprints).roots)) == expected
        and len(set(expected.values())) > 50
    )


def test_lookups_and_links_scale_linearly_with_template_variants(spark):
    small = generate_similar_fingerprints(5_000)
    large = generate_similar_fingerprints(60_000)
    assert compute_components(large).lookups / len(large) < 2 * compute_components(
        small
    ).lookups / len(small)
    fingerprints_df = create_df(
        spark, zip(large.view(np.int64).tolist()), "fingerprint bigint"
    )
    assert find_spanning_links(fingerprints_df).count() < 5 * len(large)


def test_long_shuffled_chain_forms_single_component(spark):
    nodes = random.Random(3).sample(range(60), 60)
    links_df = create_df(spark, zip(nodes, nodes[1:]), "low bigint, high bigint")
    assert collect_by_key(find_component_roots(links_df)) == dict.fromkeys(
        range(1, 60), 0
    )


def test_deduplication_keeps_one_row_per_group(spark):
    first_text = generate_text(4, 60)
    second_text = generate_text(5, 60)
    rows = [
        (7, first_text),
        (3, first_text.upper()),
        (3, first_text.upper()),
        (None, first_text),
        (None, second_text),
    ]
    rows += [(8, ""), (9, None)]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows, "doc_id bigint, text string")
    )
    assert sorted(collect_tuples(deduplicated_df), key=str) == [
        (3, first_text.upper()),
        (8, ""),
        (None, second_text),
    ]


def test_query_matches_brute_force(spark, sample_dir):
    documents = read_corpus_table(sample_dir, "documents")
    expected = {row["doc_id"]: brute_force.simhash(row["text"]) for row in documents}
    components = brute_force.hamming_components(expected, 4)
    actual = collect_by_key(
        queries.simhash_near_dedup(spark, sample_dir).drop("component_size")
    )
    assert actual == {
        doc_id: (f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in expected.items()
    }
