"""Link spam classifier based on the local graph structure around each page."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import deterministic_sum
from linkloom.learning.quality import UNLIMITED, area_under_curve
from linkloom.operators.adjacency import to_simple_graph
from linkloom.operators.frames import alias_columns
from linkloom.operators.profile import link_counts
from linkloom.operators.skew import SkewProfile, prefix_page_columns
from linkloom.runtime import materialize, scratch_table

_DEFAULT_SPAM_SCORE = 0.5

# Added to a page's in-degree so that a few weak in-neighbors do not look like a link farm.
_SHARE_SMOOTHING = 5


def build_spam_features(links: DataFrame) -> DataFrame:
    """Build numeric features per ``page_id``. Labels are not used, which prevents label leakage.

    A page is ``weak`` if it has at most one in-neighbor, and ``captive`` if it also links back to
    it. The features describe the page, its in-neighbors, and the in-neighbors of its link targets.
    """
    edges = scratch_table(to_simple_graph(links), "edges")
    skew = SkewProfile.measure(edges, "src", "dst")
    degrees = materialize(link_counts(links))
    in_degree = F.col("in_pages")
    out_degree = F.col("out_pages")
    mutual_degree = F.col("mutual_pages")
    is_captive = (in_degree == 1) & (mutual_degree == 1)
    page_flags = degrees.select(
        "page_id", (in_degree <= 1).alias("weak"), is_captive.alias("captive")
    )
    support_aggs = {
        f"{flag}_support": F.count_if(f"src_{flag}") / (F.count("*") + _SHARE_SMOOTHING)
        for flag in ("weak", "captive")
    }
    support_features = materialize(
        skew.join(edges, prefix_page_columns(page_flags, "src"), "src")
        .groupBy(F.col("dst").alias("page_id"))
        .agg(*alias_columns(support_aggs))
    )
    target_aggs = {}
    for support_col in support_aggs:
        target_aggs[f"max_target_{support_col}"] = F.max(f"dst_{support_col}")
        target_aggs[f"mean_target_{support_col}"] = deterministic_sum(
            F.col(f"dst_{support_col}"), 20
        ) / F.count("*")
    target_features = (
        skew.join(edges, prefix_page_columns(support_features, "dst"), "dst")
        .groupBy(F.col("src").alias("page_id"))
        .agg(*alias_columns(target_aggs))
    )
    degree_exprs = {
        "log_sources": F.log1p(in_degree),
        "log_targets": F.log1p(out_degree),
        "returned_share": mutual_degree / (in_degree + 1),
        "answered_share": mutual_degree / (out_degree + 1),
        "repeat_share": (F.col("out_links") - out_degree) / (F.col("out_links") + 1),
        "is_orphan": (in_degree == 0).cast("double"),
        "is_captive": is_captive.cast("double"),
    }
    features = degrees.select("page_id", *alias_columns(degree_exprs)).join(
        support_features, "page_id", "left"
    )
    return materialize(features.join(target_features, "page_id", "left").fillna(0.0))


def train_spam_model(
    features: DataFrame, labels: DataFrame, tolerance: float = 1e-5
) -> PipelineModel:
    """Fit a logistic regression on ``(page_id, is_spam)`` labels until it converges to ``tolerance``.

    Unless both classes are present, no classifier is fitted and every page gets the same score.
    """
    training_df = features.join(labels.dropna(subset=["is_spam"]), "page_id")
    training_df = materialize(
        training_df.withColumn("label", F.col("is_spam").cast("double"))
    )
    stages = [
        VectorAssembler(
            inputCols=features.drop("page_id").columns, outputCol="features"
        )
    ]
    if training_df.select("label").distinct().count() == 2:
        stages.append(
            LogisticRegression(regParam=0.01, maxIter=UNLIMITED, tol=tolerance)
        )
    return Pipeline(stages=stages).fit(training_df)


def score_pages(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each page's estimated probability of being link spam as ``(page_id, spam_score)``."""
    predictions = model.transform(features)
    if "probability" not in predictions.columns:
        return predictions.select(
            "page_id", F.lit(_DEFAULT_SPAM_SCORE).alias("spam_score")
        )
    probability = vector_to_array(F.col("probability"))[1]
    return predictions.select("page_id", F.round(probability, 6).alias("spam_score"))


def compute_spam_auc(scores: DataFrame, labels: DataFrame) -> float | None:
    """Compute ROC AUC: the probability that a spam page scores higher than a non-spam page."""
    labeled_scores = scores.join(labels.dropna(subset=["is_spam"]), "page_id")
    return area_under_curve(labeled_scores, "spam_score", "is_spam")
