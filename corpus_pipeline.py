"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight them.

Every stage takes ``(spark, docs, sf_dir)``. Its result is checkpointed as Parquet under
``spark.checkpoint.dir`` and read back, so executor loss never recomputes an earlier stage.

Stages process the full text, pass through extra columns regardless of name, and return empty output
for empty input. A null id is treated like any other id. Duplicate rows are handled identically
until the near-duplicate stage keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm import production
from linkloom.llm.decontamination import drop_contaminated
from linkloom.llm.line_dedup import drop_repeated_runs
from linkloom.llm.mixing import assign_cyclic_weights, mix_sources
from linkloom.llm.quality_classifier import drop_low_quality
from linkloom.llm.simhash import drop_near_duplicates
from linkloom.runtime import scratch_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, none are dropped.

    Null, empty and blank texts are all scored as zero-word texts and filtered on that score.
    """
    return drop_low_quality(
        docs, production.fit_corpus_quality_model(docs, sf_dir), production.MIN_QUALITY
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of long line runs, and documents made up almost entirely of them.

    ``n_chars`` is recomputed; it is null for a null text.
    """
    deduped_docs = drop_repeated_runs(
        docs, production.RUN_THRESHOLD, production.MIN_JACCARD_PERCENT
    )
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Zero-word texts form one cluster."""
    return drop_near_duplicates(
        docs, production.SHINGLE_WORDS, production.MAX_HAMMING_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts never match."""
    benchmark = production.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, production.CONTAMINATION_WINDOW_WORDS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, returning one row per copy with its ``epoch``.

    A null source is assigned its weight last, and zero-word documents are excluded. If the input
    already has an ``epoch`` column, underscores are appended to the new name until it is unique.
    """
    epoch_col = "epoch"
    existing_cols = {name.lower() for name in docs.columns}
    while epoch_col in existing_cols:
        epoch_col += "_"
    weights = assign_cyclic_weights(docs, production.WEIGHT_CYCLE)
    return mix_sources(docs, weights, production.MIX_CONFIG, epoch_col)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a corpus directory."""
    docs = production.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name)
    return docs
