"""Inputs and settings shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.llm.boosting import Forest
from linkloom.llm.documents import is_held_out
from linkloom.llm.line_dedup import RunThreshold
from linkloom.llm.mixing import MixConfig
from linkloom.llm.quality_classifier import train_quality_model

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_QUALITY = 0.3
RUN_THRESHOLD = RunThreshold(lines=3, words=50)
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIN_JACCARD_PERCENT = 80
CONTAMINATION_WINDOW_WORDS = 10
WEIGHT_CYCLE = (3, 1, 2)
MIX_CONFIG = MixConfig(volume=1.5, max_epochs=2.0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_corpus_quality_model(documents: DataFrame, data_dir: str) -> Forest:
    """Train a quality model on the corpus labels, excluding the held-out set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_quality_model(documents, labels.filter(~is_held_out()))
