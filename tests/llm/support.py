"""Test helpers for synthetic text and corpus tables."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

SYLLABLES = {
    "north": "th er on ing st an wh ed ly ble".split(),
    "south": "ción os ar ñe que ado mi ll ez ja".split(),
    "east": "жи ка ло ны ст ру ве до мя щё".split(),
}


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    """Generate one line of synthetic sentences. Different seeds share no long run of words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    sentences = [" ".join(words[start : start + 9]) for start in range(0, n_words, 9)]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id bigint, text string")


def write_corpus(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def records(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect the rows as dictionaries sorted by ``key``, nulls first."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is not None, row[key])
    )


def read_corpus_table(data_dir: str, name: str) -> list[dict]:
    """Read a corpus table as dictionaries sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()
