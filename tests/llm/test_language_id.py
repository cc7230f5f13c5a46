"""Tests for language identification, using three synthetic languages."""

import re

import pytest
import zstandard

from linkloom.llm import queries
from linkloom.llm.language_id import identify_languages, train_dictionaries
from tests.llm import brute_force
from tests.llm.support import (
    SYLLABLES,
    generate_text,
    records,
    read_corpus_table,
    create_documents_df,
    write_corpus,
)
from tests.support import create_df


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_text(n, 150, lang), lang) for lang in SYLLABLES for n in range(30)
    ]
    edge_case_rows = [
        (generate_text(99, 20), "north"),
        (None, "void"),
        ("12 34", "digits"),
        ("text", None),
    ]
    return create_df(spark, [*rows, *edge_case_rows], "text string, lang string")


@pytest.fixture(scope="module")
def dictionaries(training):
    return train_dictionaries(training, passages=100)


def test_dictionaries_are_bounded_and_deterministic(training, dictionaries):
    assert list(dictionaries) == ["north", "east", "south"]
    assert all(
        5_000 < len(content.decode()) <= 100 * 201 for content in dictionaries.values()
    )
    assert (
        train_dictionaries(training.union(training).repartition(3), passages=100)
        == dictionaries
    )
    capped_dictionaries = train_dictionaries(training, total_passages=30)
    assert all(
        0 < len(capped_dictionaries[lang].decode()) <= 10 * 201 for lang in dictionaries
    )


def test_scales_to_600_languages(spark):
    rows = [(generate_text(n, 30), f"language {n}") for n in range(600)]
    documents_df = create_df(spark, rows, "text string, lang string").coalesce(1)
    predictions_df = identify_languages(documents_df, train_dictionaries(documents_df))
    assert predictions_df.filter("best_language = lang").count() == 600


def test_predictions_match_per_text_compression(spark, dictionaries):
    def compressed_size(text, content):
        normalized = f" {re.sub(r'[.][ .]*', ' ', text.lower())} ".encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=5)
        compress = zstandard.ZstdCompressor(
            5, dictionary, write_content_size=False
        ).compress
        offsets = range(0, len(normalized), 2048)
        return sum(len(compress(normalized[i : i + 2048] + bytes(64))) for i in offsets)

    texts = [
        f"{generate_text(n, 1 + n * n, 'north')} {generate_text(n, 1 + 20 * n, 'south')}"
        for n in range(40)
    ]
    rows = records(identify_languages(create_documents_df(spark, texts), dictionaries))
    for row in rows:
        sizes = {
            lang: compressed_size(row["text"], content)
            for lang, content in dictionaries.items()
        }
        best, second, _ = sorted(sizes, key=sizes.get)
        margin = 1 - sizes[best] / sizes[second]
        confidence = 1 / sum(2.0 ** (sizes[best] - size) for size in sizes.values())
        expected = ("und" if margin < 0.02 else best, best, margin, confidence)
        assert tuple(row.values())[2:] == pytest.approx(expected)
    assert {row["language"] for row in rows} == {"north", "south", "und"}


def test_prediction_uses_full_text(spark, dictionaries):
    cases = {generate_text(100, 15, lang): lang for lang in SYLLABLES}
    cases[generate_text(101, 30, "east").upper().replace(" ", "!! ")] = "east"
    cases[
        f"{generate_text(102, 5_000, 'north')} {generate_text(103, 50_000, 'south')}"
    ] = "south"
    for row in records(
        identify_languages(create_documents_df(spark, cases), dictionaries)
    ):
        assert row["language"] == row["best_language"] == cases[row["text"]]
        assert 0.9 < row["confidence"] <= 1


def test_identifies_language_of_two_word_texts(spark, dictionaries):
    cases = {
        generate_text(200 + n, 2, lang): lang for lang in SYLLABLES for n in range(50)
    }
    rows = records(identify_languages(create_documents_df(spark, cases), dictionaries))
    assert sum(
        row["best_language"] == cases[row["text"]] for row in rows
    ) >= 0.95 * len(cases)


def test_language_is_undetermined_without_letters_or_dictionaries(spark, dictionaries):
    documents_df = create_documents_df(spark, [None, "", " ", "12 + 3 😀"])
    rows = records(identify_languages(documents_df, dictionaries))
    rows += records(
        identify_languages(create_documents_df(spark, ["No dictionary."]), {})
    )
    assert {tuple(row.values())[2:] for row in rows} == {("und", "und", 0.0, 0.0)}


def test_rejects_low_margin_and_breaks_ties_by_dictionary_order(spark, dictionaries):
    identical_dictionaries = dict.fromkeys(["second", "first"], dictionaries["north"])
    [row] = records(
        identify_languages(
            create_documents_df(spark, [generate_text(104, 80)]), identical_dictionaries
        )
    )
    assert tuple(row.values())[2:] == ("und", "second", 0.0, 0.5)


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    documents = [
        (
            n,
            generate_text(n, 40),
            "secret" if brute_force.is_held_out(n) else "north",
            "s",
            0,
        )
        for n in range(30)
    ]
    rows = records(
        queries.language_id(spark, write_corpus(tmp_path, {"documents": documents}))
    )
    assert {row["lang_pred"] for row in rows} == {"north"}


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    rows = zip(
        records(queries.language_id(spark, sample_dir)),
        read_corpus_table(sample_dir, "documents"),
    )
    is_correct = [
        row["lang_pred"] == document["lang"]
        for row, document in rows
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0
