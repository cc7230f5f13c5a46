"""Train a text quality classifier on labelled documents, and score a corpus with it."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.boosting import BoostingParams, Forest, fit_forest
from linkloom.llm.documents import text_or_empty
from linkloom.runtime import scratch_table

_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "lower_share": string.ascii_lowercase.encode(),
    "digit_share": string.digits.encode(),
    "non_ascii_share": bytes(range(128, 256)),
    "stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "separator_share": b"|/\\",
    "symbol_share": b"#*$%&<>{}[]=~^@_",
}
_BYTE_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), list(chars)) for chars in _BYTE_CLASSES.values()]
)

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "log_words",
    "bytes_per_word",
    "log_words_per_line",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "finished_line_share",
)


def extract_document_features(text: Column) -> Column:
    """Return the feature vector of a full, non-null text, in :data:`FEATURE_NAMES` order."""

    @F.arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(_compute_feature_matrix(texts)), pa.list_(pa.float64()))

    return features_udf(text.cast("binary"))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a forest to ``labels``, which has ``doc_id`` and a ``quality`` of 0 or 1.

    At most ``max_training_rows`` labelled documents are sampled by hash, featurised and collected
    to the driver. Labels that are null, have a null id or match no document are ignored, and
    multiple labels for one document are averaged. With no labels, the model always predicts 0.5.
    """
    sample_hash = F.xxhash64(F.lit(boosting.seed), "doc_id")
    labelled = scratch_table(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id"),
        "labels",
    )
    # Pre-filter with a loose threshold so partitions don't each send their lowest hashes to one task.
    is_candidate = (
        sample_hash / 2.0**64 + 0.5
    ) * labelled.count() < 2 * max_training_rows + 20
    sample = labelled.filter(is_candidate).orderBy(sample_hash).limit(max_training_rows)
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(scratch_table(sample, "sample")), "doc_id")
        .select(
            "doc_id",
            "label",
            extract_document_features(text_or_empty()).alias("statistics"),
        )
        .distinct()
        .orderBy(sample_hash, "statistics")
        .limit(max_training_rows)
        .toArrow()
    )
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    return fit_forest(
        features.reshape(-1, len(FEATURE_NAMES)), examples["label"].to_numpy(), boosting
    )


def score_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Add ``score``, the probability that a text is high quality, computed from the full text only.

    Null texts are scored as empty, and identical texts get the same score regardless of id. Empty
    input gives empty output. Other columns pass through, but an existing ``score`` is overwritten.
    """
    return documents.withColumn("score", _predict_quality(model))


def drop_low_quality(
    documents: DataFrame, model: Forest, min_score: float
) -> DataFrame:
    """Return, unchanged, the rows whose :func:`score_quality` score is at least ``min_score``."""
    return documents.filter(_predict_quality(model) >= min_score)


def _predict_quality(model: Forest) -> Column:
    @F.arrow_udf("double")
    def quality_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_compute_feature_matrix(texts)))

    return quality_udf(text_or_empty().cast("binary"))


def _compute_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([_compute_features(text.as_py()) for text in texts]).reshape(
        -1, len(FEATURE_NAMES)
    )


def _compute_features(text: bytes) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(FEATURE_NAMES)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    # Encode each word as the index of its first occurrence.
    vocabulary: dict[bytes, int] = {}
    ids = np.fromiter(
        map(vocabulary.setdefault, words, range(len(words))), np.int64, len(words)
    )
    trigrams = np.sort((ids[:-2] * len(ids) + ids[1:-1]) * len(ids) + ids[2:])
    return [
        *_BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text),
        np.log1p(len(words)),
        len(text) / len(words),
        np.log1p(len(words) / len(lines)),
        len(vocabulary) / len(words),
        np.bincount(ids).max() / len(words),
        np.count_nonzero(ids[1:] == ids[:-1]) / len(words),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / len(lines),
    ]
