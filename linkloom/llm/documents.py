"""Shared helpers for document operators: tokenization, join keys, folds and result columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Spark regexes, \S matches any character except these six.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"\S+"

NUM_FOLDS = 5


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize ``text`` into an array of all matches of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of ``pattern`` in ``text``."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def document_key() -> Column:
    """Return ``doc``, a compact non-null join key that distinguishes texts sharing an id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")


def is_held_out() -> Column:
    """Return whether a row is in the holdout fold: one fifth of all ids, plus null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(True)
    )


def packed(documents: DataFrame, *columns: Column) -> DataFrame:
    """Select ``doc``, ``columns`` and the input ``row``, nested as a struct to avoid name clashes."""
    return documents.select(document_key(), *columns, F.struct("*").alias("row"))


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten a :func:`packed` ``row`` struct, replacing or appending the ``results`` columns."""
    row = F.col("row")
    for name, result in results.items():
        row = row.withField(name, F.col(name))
    result_cols = [result.alias(name) for name, result in results.items()]
    return rows.select("row", *result_cols).select(row.alias("row")).select("row.*")


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once per row and add each of its fields as a column."""
    temp_col = "_" * (1 + max(map(len, rows.columns)))
    computed = rows.withColumn(temp_col, struct_col)
    field_names = computed.schema[temp_col].dataType.names
    return computed.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)
