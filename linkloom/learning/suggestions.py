"""Link prediction: recommend the links that each page is likely to add.

The model is a mixture of two mechanisms. A page either reciprocates an incoming link or links to a
target that is popular among similar pages. Similar pages are found by clustering page vectors.
The top suggestions under this model are exact: each cluster's targets are ranked, so a page only
needs enough extra candidates to make up for those excluded as self-links or existing links.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.learning.quality import UNLIMITED
from linkloom.learning.vectors import page_vectors
from linkloom.operators.adjacency import (
    degrees,
    endpoints,
    reverse_links,
    to_simple_graph,
)
from linkloom.operators.edits import filter_add_events
from linkloom.operators.ordering import top_n_per_group, add_group_row_numbers
from linkloom.operators.skew import (
    SkewProfile,
    join_endpoint_pages,
    salted_join,
    prefix_page_columns,
)
from linkloom.runtime import materialize, scratch_table

_LINK_KEYS = ["src", "dst"]
_VECTORS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8


def cluster_pages(
    links: DataFrame, num_clusters: int = 12, seed: int = 0, tolerance: float = 0.01
) -> DataFrame:
    """Return ``(page_id, group)`` for every endpoint, using k-means on unit page vectors.

    The number of clusters is capped by ``num_clusters`` and by the number of distinct vectors.
    Training converges when no centroid moves by more than ``tolerance``.
    """
    pages = materialize(endpoints(links))
    page_count = pages.count()
    # K-means samples initial centroids by position, so partitioning must depend only on the data.
    num_partitions = max(
        _MIN_PARTITIONS, math.ceil(page_count / _VECTORS_PER_PARTITION)
    )
    vectors = page_vectors(links, pages, seed=seed).repartition(
        num_partitions, "page_id"
    )
    features = materialize(vectors.sortWithinPartitions("page_id")).select(
        "page_id", array_to_vector(F.col("embedding")).alias("features")
    )
    # Spark's KMeans requires k >= 2, so handle the trivial single-cluster case here.
    if (
        num_clusters := min(
            num_clusters, features.select("features").distinct().count()
        )
    ) < 2:
        return pages.withColumn("group", F.lit(0))
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        tol=tolerance,
        maxIter=UNLIMITED,
        predictionCol="group",
    )
    return materialize(
        kmeans.fit(features).transform(features).select("page_id", "group")
    )


def suggest_links(links: DataFrame, clusters: DataFrame, count: int = 10) -> DataFrame:
    """Return each page's top ``count`` new links as ``(src, dst, place, score)``.

    ``clusters`` is the output of :func:`cluster_pages`. The score is the model's probability that
    this is the next link the page adds.
    """
    edges = scratch_table(to_simple_graph(links), "edges")
    skew = SkewProfile.measure(edges, "src", "dst")
    assignments = clusters.toDF("src", "group")
    ranked_targets = _rank_cluster_targets(skew.join(edges, assignments, "src"))

    # The page itself and each existing link can exclude one target, so look up an extra rank each.
    base_lookups = assignments.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.lit(count + 1)))
    )
    extra_lookups = skew.join(
        add_group_row_numbers(edges, "src", ["dst"], skew), assignments, "src"
    ).select("src", "group", (F.col("position") + count + 1).alias("position"))
    lookup_key = F.struct("group", "position").alias("slot")
    lookups = scratch_table(
        base_lookups.unionByName(extra_lookups).select("src", lookup_key), "looks"
    )
    cluster_candidates = salted_join(
        lookups, ranked_targets.select(lookup_key, "dst", "share"), "slot"
    ).drop("slot")
    # Materialize the candidates to release the lookup shuffle files before the scoring shuffles.
    cluster_candidates = scratch_table(cluster_candidates, "candidates")

    missing_backlinks = scratch_table(
        reverse_links(edges).join(edges, _LINK_KEYS, "left_anti"), "edges"
    )
    edge_count = edges.count()
    reciprocation_rate = (
        (edge_count - missing_backlinks.count()) / 2 / max(edge_count, 1)
    )
    source_degrees = assignments.join(prefix_page_columns(degrees(edges), "src"), "src")
    reciprocal_candidates = (
        skew.join(missing_backlinks, source_degrees, "src")
        .transform(skew.join, ranked_targets, ["dst", "group"], "left")
        .select(*_LINK_KEYS, "share", (1 / F.col("src_in_links")).alias("attention"))
    )
    score = (1 - reciprocation_rate) * F.max("share") + reciprocation_rate * F.max(
        "attention"
    )
    scored = (
        cluster_candidates.unionByName(reciprocal_candidates, allowMissingColumns=True)
        .fillna(0.0, ["share", "attention"])
        .filter(F.col("src") != F.col("dst"))
        .groupBy(*_LINK_KEYS)
        .agg(score.alias("score"))
        .join(edges, _LINK_KEYS, "left_anti")
    )
    top_links = top_n_per_group(scored, ["src"], [F.desc("score"), "dst"], count)
    return top_links.select(*_LINK_KEYS, F.col("place").cast("int"), "score")


def _rank_cluster_targets(clustered_links: DataFrame) -> DataFrame:
    """Rank each cluster's targets by descending link count as ``(group, dst, position, share)``."""
    counts = materialize(clustered_links.groupBy("group", "dst").count())
    totals = counts.groupBy("group").agg(F.sum("count").alias("total"))
    ranked = add_group_row_numbers(counts, "group", [F.desc("count"), "dst"])
    share = (F.col("count") / F.col("total")).alias("share")
    with_totals = SkewProfile.measure(counts, "group").join(ranked, totals, "group")
    return materialize(with_totals.select("group", "dst", "position", share))


def get_future_links(links: DataFrame, events: DataFrame) -> DataFrame:
    """Return distinct added ``(src, dst)`` between known pages, except self- and existing links."""
    added = materialize(
        to_simple_graph(filter_add_events(events)).join(
            links.distinct(), _LINK_KEYS, "left_anti"
        )
    )
    return join_endpoint_pages(added, endpoints(links), "left_semi").select(*_LINK_KEYS)


def evaluate_suggestions(
    suggestions: DataFrame, future_links: DataFrame
) -> tuple[DataFrame, float | None]:
    """Return the suggestions labelled with ``came_true``, and their recall of ``future_links``."""
    future_links = materialize(future_links.withColumn("came_true", F.lit(True)))
    labelled = materialize(
        suggestions.join(future_links, _LINK_KEYS, "left").fillna({"came_true": False})
    )
    future_count = future_links.count()
    return labelled, (
        labelled.filter("came_true").count() / future_count if future_count else None
    )
