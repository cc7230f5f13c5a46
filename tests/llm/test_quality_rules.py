"""Test line filtering rules and text metrics. All low-quality lines are synthetic."""

import random

import pytest

from linkloom.llm import queries
from linkloom.llm.quality_rules import (
    RULE_NAMES,
    LineRules,
    clean_lines,
    with_text_metrics,
)
from tests.llm import brute_force
from tests.llm.support import (
    generate_text,
    records,
    read_corpus_table,
    create_documents_df,
)
from tests.support import get_physical_operators

EXPECTED_VERDICTS = {
    "Home | Products | Prices | Contact.": "navigation",
    "News » World » Europe": "navigation",
    "Skip to main content": "navigation",
    "© 2020 Example. All rights reserved.": "boilerplate",
    "We use cookies to improve this site.": "boilerplate",
    "buy buy buy buy buy now. now. now. now.": "boilerplate",
    "a heading without an end": "punctuation",
    "WIN!! BIG!! PRIZES!! TODAY!!": "punctuation",
    "cheap*** pills$$$ here.": "punctuation",
    "The pipe | is one character among many here.": None,
    'They said "it works." Then they left': None,
    "これは文です。": None,
    "Нажмите клавишу Home, чтобы вернуться.": None,
    "请点击 Share 按钮。": None,
    "« Home »": "navigation",
    " \t": None,
}


def test_each_rule_removes_matching_lines(spark):
    body = generate_text(0, 40)
    rows = records(
        clean_lines(
            create_documents_df(
                spark, [f"{line}\n{body}" for line in EXPECTED_VERDICTS]
            )
        )
    )
    for row, (line, rule) in zip(rows, EXPECTED_VERDICTS.items()):
        assert [name for name in RULE_NAMES if row[f"n_{name}_lines"]] == [rule] * bool(
            rule
        ), line
        assert row["clean_text"] == (body if rule else row["text"])
        assert row["accepted"]


def test_menu_labels_and_notices_are_configurable(spark):
    documents_df = create_documents_df(spark, ["ГЛАВНАЯ.\nHome.\nAll rights reserved."])
    [row] = records(
        clean_lines(documents_df, LineRules(menu_labels=("главная",), notices=()))
    )
    assert row["clean_text"] == "Home.\nAll rights reserved."


def test_cleaning_matches_brute_force_on_mixed_lines(spark):
    rng = random.Random(0)
    fragments = [
        *EXPECTED_VERDICTS,
        *[generate_text(n, 4 * n) for n in range(1, 9)],
        *["\n"] * 20,
    ]
    texts = [" ".join(rng.choices(fragments, k=1 + n % 12)) for n in range(400)]
    for row in records(clean_lines(create_documents_df(spark, texts))):
        assert (row["clean_text"], row["accepted"]) == brute_force.cleaned(row["text"])


def test_rejects_documents_when_removed_fraction_exceeds_threshold(spark):
    texts = ["Fine.\nheads", "Fine.\nheader", "Fine.\n\n\n", "", " \n ", None]
    rows = records(clean_lines(create_documents_df(spark, texts)))
    assert [row["lost_share"] for row in rows] == pytest.approx(
        [0.5, 6 / 11, 0, 1, 1, 1]
    )
    assert [row["accepted"] for row in rows] == [True, False, True, False, False, False]


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "é😀\t", "#<\r\n", "\n", "x y\x0b", "\x85\x1c "]
    texts = ["".join(rng.choices(fragments[: 2 + n % 7], k=n * 3)) for n in range(60)]
    texts += [None, "w " * 7, "w " * 8, "w " * 9, generate_text(2, 50_000) * 2]
    for row in records(with_text_metrics(create_documents_df(spark, texts))):
        expected = brute_force.compute_text_stats(row["text"])
        assert {name: row[name] for name in expected} == expected


def test_query_keeps_high_quality_documents_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    result_df = queries.quality_rules(spark, sample_dir)
    assert not [
        name
        for name in get_physical_operators(result_df)
        if "Python" in name or "Adaptive" in name
    ]
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_corpus_table(sample_dir, "labels")
    }
    for row, document in zip(
        records(result_df), read_corpus_table(sample_dir, "documents"), strict=True
    ):
        stats = brute_force.compute_text_stats(document["text"])
        base_failed = (
            stats["n_words"] < 20
            or 100 * stats["n_repeat_words"] > 30 * stats["n_words"]
        )
        assert stats.items() <= row.items() and row["base_failed"] == base_failed
        assert row["kept"] == (
            not base_failed and brute_force.cleaned(document["text"])[1]
        )
        if base_failed or row["doc_id"] in quality_by_id:
            assert row["kept"] == (
                not base_failed and quality_by_id[row["doc_id"]] == 1
            )
