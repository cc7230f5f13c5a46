"""Tests for deduplicating repeated runs of lines."""

import random

import pytest

from linkloom.llm import bloom, queries
from linkloom.llm.line_dedup import (
    RunThreshold,
    drop_repeated_runs,
    remove_repeated_runs,
)
from tests.llm import brute_force
from tests.llm.support import (
    generate_text,
    records,
    read_corpus_table,
    create_documents_df,
)
from tests.support import create_df, collect_tuples


@pytest.mark.parametrize("lines, words", [(3, 50), (5, 7), (1, 1)])
def test_winnowing_matches_brute_force(spark, lines, words):
    rng = random.Random(lines)
    line_pool = ["a", "b b", " b b\t", "c c c", "d", "", " ", generate_text(0, 48)]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(0, 14))) for _ in range(120)
    ] + [None]
    rows = records(
        remove_repeated_runs(
            create_documents_df(spark, texts), RunThreshold(lines, words)
        )
    )
    assert [row["text"] for row in rows] == brute_force.remove_duplicate_line_runs(
        texts, lines, words
    )


def test_match_extends_in_both_directions_and_reports_origin_doc(spark):
    run = "\n".join(f"line {n}" for n in range(12))
    texts = [
        f"first\n{run}",
        f"x\ny\n{run}\nz",
        "line 3\nline 4\nshort runs stay",
        "m\n" * 5000,
    ]
    rows = records(remove_repeated_runs(create_documents_df(spark, texts)))
    assert [row["text"] for row in rows] == [texts[0], "x\ny\nz", texts[2], "m\n"]
    assert rows[1]["removed_runs"] == [{"start": 2, "end": 14}]
    assert [row["origin_doc_ids"] for row in rows] == [[], [0], [], [3]]
    assert [row["n_removed_lines"] for row in rows] == [0, 12, 0, 4999]


def test_drops_only_documents_emptied_by_deduplication(spark):
    run = "a\nb\nc"
    rows = [
        (None, run),
        (None, run),
        (1, f"{run}\n "),
        (2, f"{run}\nd"),
        (3, ""),
        (4, None),
    ]
    deduplicated_df = drop_repeated_runs(
        create_df(spark, rows, "doc_id bigint, text string")
    )
    assert sorted(collect_tuples(deduplicated_df), key=str) == [
        (2, "d"),
        (3, ""),
        (4, None),
        (None, run),
        (None, run),
    ]


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(bloom, "SLOTS", 1)
    texts = [f"own {n}" + "\na\nb\nc" * (n % 2) for n in range(300)] + [None]
    rows = records(remove_repeated_runs(create_documents_df(spark, texts)))
    assert [row["text"] for row in rows] == brute_force.remove_duplicate_line_runs(
        texts, 3, 50
    )


def test_query_matches_brute_force(spark, sample_dir):
    texts = [row["text"] for row in read_corpus_table(sample_dir, "documents")]
    actual = [row["text"] for row in records(queries.line_dedup(spark, sample_dir))]
    assert actual == brute_force.remove_duplicate_line_runs(texts, 3, 50) != texts
