"""Connected components for the shallow, star-shaped graphs formed by duplicate documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.documents import packed, unpack_rows
from linkloom.operators.frames import empty_frame
from linkloom.operators.skew import SkewProfile, salted_join
from linkloom.runtime import scratch_table


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node of the edges ``(low, high)``.

    A component's root is its smallest node. Each pass points nodes at their smallest neighbour,
    compresses paths and keeps only the edges between trees. The number of trees at least halves
    every two passes.
    """
    levels = []
    while not (links := scratch_table(_normalize_edges(links), "links")).isEmpty():
        parents = links.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("root")
        )
        levels.append(_compress_paths(scratch_table(parents, "hooks")))
        links = _follow(_follow(links, "high", levels[-1]), "low", levels[-1])
    roots = (
        levels.pop()
        if levels
        else empty_frame(links.sparkSession, "node bigint, root bigint")
    )
    for level in reversed(levels):
        resolved = _follow(level, "root", roots).drop("moved")
        roots = scratch_table(roots.unionByName(resolved), "roots")
    return roots


def duplicate_group_aggregates() -> tuple[Column, Column]:
    """Return aggregates for exact duplicates: canonical document (``senior``), count (``rows``)."""
    sort_key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc")
    return F.min(sort_key).alias("senior"), F.count("*").alias("rows")


def with_components(
    df: DataFrame, duplicate_groups: DataFrame, roots: DataFrame, key: str
) -> DataFrame:
    """Add each ``doc``'s canonical document (``keeper``) and ``component_size``.

    ``duplicate_groups`` has one row per group of exact duplicates, with the join key ``key``, its
    ``node`` id in ``roots``, and the columns from :func:`duplicate_group_aggregates`.
    """
    root = F.coalesce("root", "node").alias("root")
    group_roots = duplicate_groups.join(roots, "node", "left").select(
        key, root, "senior", "rows"
    )
    group_roots = scratch_table(group_roots, "rooted")
    components = group_roots.groupBy("root").agg(
        F.min("senior")["doc"].alias("keeper"),
        F.sum("rows").alias("component_size"),
        F.count("*").alias("classes"),
    )
    components = scratch_table(
        components.filter(F.col("component_size") > 1), "components"
    )
    group_components = SkewProfile.from_loads(components, "root", "classes").join(
        group_roots, components, "root"
    )
    skew = SkewProfile.from_loads(duplicate_groups, key, "rows")
    return skew.join(df, group_components, key, "left").select(
        *df.columns,
        F.coalesce("keeper", "doc").alias("keeper"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def deduplicate_by_component(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Return one unchanged row of ``documents`` per ``keeper`` from :func:`with_components`."""
    canonical_docs = scratch_table(
        members.filter("doc = keeper").select("keeper").distinct(), "keepers"
    )
    # The window below reuses this join's partitioning, so the text is shuffled only once.
    canonical_rows = packed(documents).join(
        canonical_docs.hint("shuffle_hash"), F.col("doc") == F.col("keeper")
    )
    tie_breaker = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    row_number = F.row_number().over(Window.partitionBy("keeper").orderBy(tie_breaker))
    return unpack_rows(
        canonical_rows.withColumn("place", row_number).filter(F.col("place") == 1)
    )


def _normalize_edges(links: DataFrame) -> DataFrame:
    endpoints = F.least("low", "high").alias("low"), F.greatest("low", "high").alias(
        "high"
    )
    return links.filter(F.col("low") != F.col("high")).select(*endpoints).distinct()


def _follow(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if any, and flag those rows as ``moved``."""
    parent_lookup = parents.select("node", "root").toDF(column, "onward")
    joined = salted_join(df, parent_lookup, column, "left")
    updates = {
        column: F.coalesce("onward", column),
        "moved": F.col("onward").isNotNull(),
    }
    return joined.withColumns(updates).drop("onward")


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node at its root by pointer jumping, which doubles the distance in each step."""
    while True:
        jumped = scratch_table(_follow(parents, "root", parents), "hooks")
        if jumped.filter("moved").isEmpty():
            return parents
        parents = jumped.drop("moved")
