"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import random

import pytest

from linkloom.llm import bloom, queries
from linkloom.llm.decontamination import drop_contaminated, report_contamination
from tests.llm import brute_force
from tests.llm.support import (
    SCHEMAS,
    generate_text,
    records,
    read_corpus_table,
    create_documents_df,
)
from tests.support import create_df


def assert_matches_brute_force(spark, texts, items, window=10, gram=5):
    benchmark_df = create_df(spark, items, SCHEMAS["benchmark"])
    rows = records(
        report_contamination(
            create_documents_df(spark, texts), benchmark_df, window, gram
        )
    )
    for row, (n_words, hit_positions, ids) in zip(
        rows, brute_force.leaks(texts, items, window), strict=True
    ):
        covered = {
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        }
        assert (row["n_words"], row["n_hit"], covered) == (
            n_words,
            len(hit_positions),
            hit_positions,
        )
        assert row["item_ids"] == sorted(ids)
    return rows


@pytest.mark.parametrize("window, gram", [(10, 5), (6, 2)])
def test_handles_small_vocabulary_with_hash_ties_and_short_items(
    spark, hot_keys, window, gram
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("aab", k=rng.randint(0, 40))) for _ in range(80)]
    items = [(n, " ".join(rng.choices("aab", k=n))) for n in range(3, 19)]
    items += [(1, "Q"), (2, "r-s")]
    assert_matches_brute_force(spark, [*texts, "q", "r s"], items, window, gram)


def test_handles_case_punctuation_and_edge_case_items(spark, monkeypatch):
    monkeypatch.setattr(bloom, "SLOTS", 1)
    item = generate_text(1, 400)
    words = item.split()
    texts = [
        f"{generate_text(2, 30)} {'_[`'.join(words[5:15]).upper()} {generate_text(3, 30)}",
        " ".join(words[5:14]),
        "ÉTÉ à Paris",
        "été à PARIS 😀",
        f"{generate_text(4, 60_000)} {item}",
        "",
        None,
        "no name",
    ]
    items = [
        (1, item),
        (1, item),
        (2, "été à Paris"),
        (3, None),
        (4, "?!"),
        (None, "no name"),
    ]
    rows = assert_matches_brute_force(spark, texts, items)
    assert [row["n_hit"] for row in rows] == [10, 0, 0, 3, 400, 0, 0, 2]


def test_drops_only_contaminated_rows(spark):
    texts = [f"Quoted: {generate_text(1, 12)}", generate_text(2, 12), None]
    benchmark_df = create_df(spark, [(0, generate_text(1, 12))], SCHEMAS["benchmark"])
    clean_rows = records(
        drop_contaminated(create_documents_df(spark, texts), benchmark_df)
    )
    assert [row["text"] for row in clean_rows] == texts[1:]


def test_query_matches_brute_force(spark, sample_dir):
    texts = [row["text"] for row in read_corpus_table(sample_dir, "documents")]
    items = [
        (row["item_id"], row["text"])
        for row in read_corpus_table(sample_dir, "benchmark")
    ]
    expected = [
        [
            n_words,
            len(hit_positions),
            len(ids),
            brute_force.sha256(sorted(map(str, ids))),
            bool(hit_positions),
        ]
        for n_words, hit_positions, ids in brute_force.leaks(texts, items)
    ]
    rows = records(queries.decontamination(spark, sample_dir))
    assert [list(row.values())[1:] for row in rows] == expected
    assert any(row["contaminated"] for row in rows)
