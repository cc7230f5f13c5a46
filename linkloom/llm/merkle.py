"""Build a Merkle manifest of a corpus: a root hash and an inclusion proof for every document.

Each source has a tree over its documents, and a top-level tree combines their roots. The lowest
levels of a tree are partitioned into superblocks of bounded size, so a large source is spread over
many tasks. Only superblock roots are used to build the upper levels, and only their sibling paths
are propagated back down. Each superblock's leaves are then cogrouped with its outer path, and a
single function reduces the leaves, concatenates local and outer siblings into proofs, and
recomputes the root from each proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import index_range
from linkloom.operators.frames import union_all
from linkloom.operators.ordering import add_row_numbers
from linkloom.operators.skew import SkewProfile
from linkloom.runtime import scratch_table, get_shuffle_partitions

# The fields hashed into each leaf, in order.
RECORD_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE_COLUMNS = {
    "tree": "long",
    "position": "long",
    "width": "long",
    "digest": "string",
}
_PROOF_COLUMNS = {
    **dict.fromkeys(["doc_id", "source", "leaf", "subroot", "folded_root"], "string"),
    **dict.fromkeys(["before", "after"], "array<string>"),
}


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout.

    ``fanout`` is the maximum number of children per node. ``local_levels`` sets the superblock size
    and does not affect any digest.
    """

    fanout: int = 16
    local_levels: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.local_levels < 1:
            raise ValueError("need a fanout of at least 2 and at least one local level")

    @property
    def superblock(self) -> int:
        """Maximum number of leaves in a superblock."""
        return self.fanout**self.local_levels

    def reduce(self, leaves: list[str], tree_leaf_count: int) -> list[list[str]]:
        """Build a superblock's levels bottom-up. The full tree's size determines their number."""
        levels = [leaves]
        while len(levels) <= self.local_levels and tree_leaf_count > self.fanout ** (
            len(levels) - 1
        ):
            starts = range(0, len(levels[-1]), self.fanout)
            levels.append(
                [
                    _sha256_hex(*levels[-1][start : start + self.fanout])
                    for start in starts
                ]
            )
        return levels


def document_record() -> Column:
    """Return the :data:`RECORD_FIELDS` of a row as a struct."""
    return F.struct(*RECORD_FIELDS)


def leaf_digest(record: Column) -> Column:
    """Return the SHA-256 of a record's fields, each encoded as ``<bytes>:<value>`` (null: ``-``)."""
    values = [record[name].cast("string") for name in RECORD_FIELDS]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*[F.coalesce(field, F.lit("-")) for field in length_prefixed]), 256
    )


def compute_root_from_proof(leaf: Column, before: Column, after: Column) -> Column:
    """Recompute the root from a leaf and its proof, to verify single rows without the corpus."""
    steps = F.arrays_zip(before.alias("before"), after.alias("after"))
    return F.aggregate(
        steps,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def build_inclusion_proofs(
    documents: DataFrame,
    presented_record: Column | None = None,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Build the manifest of ``documents`` and verify each row's ``presented_record`` against it.

    Returns each row's ``doc_id``, ``source``, ``leaf``, its source's ``subroot`` and the ``root``.
    The proof consists of ``before`` and ``after``: the concatenated digests of the left and right
    siblings at each level. ``folded_root`` is the root recomputed from the proof and the presented
    record, which defaults to the row's own. ``verified`` is true if it matches ``root``.

    Leaves are sorted by ``doc_id`` and subroots by the bytes of ``source``, ascending with nulls
    first. Each group of up to ``fanout`` consecutive nodes is hashed into a parent until one node
    remains. Ties on ``doc_id`` are broken by digest, and duplicate rows are separate leaves. Null
    and empty texts hash differently, and long texts are not truncated. Other columns are ignored,
    and empty input gives empty output.
    """
    record = document_record()
    leaves = _build_indexed_leaves(
        documents, record if presented_record is None else presented_record, shape
    )

    def compute_superblock_roots(leaves_pdf: pd.DataFrame) -> pd.DataFrame:
        nodes = [
            (
                first_row.tree,
                first_row.position,
                -(-first_row.leaves // shape.superblock),
                levels[-1][0],
            )
            for (first_row, *_), levels in _iter_superblocks(leaves_pdf, shape)
        ]
        return pd.DataFrame(nodes, columns=list(_NODE_COLUMNS))

    def assemble_proofs(
        leaves_pdf: pd.DataFrame, outer_paths_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return pd.DataFrame(
            _iter_proofs(leaves_pdf, outer_paths_pdf, shape),
            columns=list(_PROOF_COLUMNS),
        )

    digests = leaves.select("tree", "position", "leaves", "place", "leaf")
    roots = _group_by_superblock(digests, shape).applyInPandas(
        compute_superblock_roots, _to_ddl_schema(_NODE_COLUMNS)
    )
    outer_paths, root = _build_superblock_proofs(
        scratch_table(roots, "nodes"), shape.fanout
    )
    cogrouped = _group_by_superblock(leaves, shape).cogroup(
        _group_by_superblock(outer_paths, shape)
    )
    return cogrouped.applyInPandas(
        assemble_proofs, _to_ddl_schema(_PROOF_COLUMNS)
    ).select(
        F.col("doc_id").cast(documents.schema["doc_id"].dataType),
        "source",
        "leaf",
        "subroot",
        root.alias("root"),
        "before",
        "after",
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )


def _to_ddl_schema(columns: dict[str, str]) -> str:
    return ", ".join(map(" ".join, columns.items()))


def _sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _build_indexed_leaves(
    documents: DataFrame, presented_record: Column, shape: TreeShape
) -> DataFrame:
    """Return each leaf with its global row number (``place``) and superblock index (``position``).

    ``position`` is relative to the leaf's tree. ``tree`` identifies that tree by the row number of
    its first leaf, and ``leaves`` is its leaf count.
    """
    hashed = documents.select(
        "source",
        "doc_id",
        leaf_digest(document_record()).alias("leaf"),
        leaf_digest(presented_record).alias("presented"),
        # Add a tiebreaker, since range partitioning cannot split identical rows.
        F.monotonically_increasing_id().alias("copy"),
    )
    numbered = add_row_numbers(scratch_table(hashed, "leaves"), hashed.columns, "place")
    numbered = numbered.withColumn("origin", F.struct("source"))
    tree_aggregates = F.min("place").alias("tree"), F.count("*").alias("leaves")
    trees = scratch_table(numbered.groupBy("origin").agg(*tree_aggregates), "trees")
    joined = SkewProfile.from_loads(trees, "origin", "leaves").join(
        numbered, trees, "origin"
    )
    position = F.floor((F.col("place") - F.col("tree")) / shape.superblock)
    # Cast to string, since pandas converts integer columns that contain nulls to floats.
    doc_id_str = F.col("doc_id").cast("string")
    return joined.withColumns({"position": position, "doc_id": doc_id_str}).drop(
        "origin", "copy"
    )


def _group_by_superblock(df: DataFrame, shape: TreeShape):
    """Group rows by superblock, batching small adjacent ones to under twice the superblock size."""
    batch = F.floor(F.col("tree") / shape.superblock) + F.col("position")
    batched = df.withColumn("batch", batch)
    # Set the partition count explicitly: proofs are far larger than leaves, so tasks must not be
    # sized by their input.
    return batched.repartition(
        get_shuffle_partitions(df.sparkSession), "batch"
    ).groupBy("batch")


def _iter_superblocks(
    leaves_pdf: pd.DataFrame, shape: TreeShape
) -> Iterator[tuple[list, list[list[str]]]]:
    """Yield the sorted rows and the tree levels of each superblock."""
    sorted_rows = leaves_pdf.sort_values("place").itertuples(index=False)
    for _, group in groupby(sorted_rows, attrgetter("tree", "position")):
        rows = list(group)
        yield rows, shape.reduce([row.leaf for row in rows], rows[0].leaves)


def _iter_proofs(
    leaves_pdf: pd.DataFrame, outer_paths_pdf: pd.DataFrame, shape: TreeShape
) -> Iterator[tuple]:
    paths = {
        (path.tree, path.position): path
        for path in outer_paths_pdf.itertuples(index=False)
    }
    for rows, levels in _iter_superblocks(leaves_pdf, shape):
        path = paths[rows[0].tree, rows[0].position]
        for index, row in enumerate(rows):
            before, after = [], []
            for nodes in levels[:-1]:
                start = index - index % shape.fanout
                before.append("".join(nodes[start:index]))
                after.append("".join(nodes[index + 1 : start + shape.fanout]))
                index //= shape.fanout
            before.extend(path.before)
            after.extend(path.after)
            digest = row.presented
            for left, right in zip(before, after):
                digest = _sha256_hex(left, digest, right)
            yield row.doc_id, row.source, row.leaf, path.subroot, digest, before, after


def _build_superblock_proofs(
    superblocks: DataFrame, fanout: int
) -> tuple[DataFrame, Column]:
    """Return each superblock's ``subroot`` and sibling path, and the root as a literal column."""
    lower_levels = _build_tree_levels(superblocks, fanout)
    tree_roots = union_all(
        level.where("width = 1").select("tree", "digest") for level in lower_levels
    )
    subroots = add_row_numbers(tree_roots, ["tree"], "place").withColumn(
        "position", F.col("place") - 1
    )
    top_tree_columns = {"tree": F.lit(0), "width": F.lit(subroots.count())}
    upper_levels = _build_tree_levels(subroots.withColumns(top_tree_columns), fanout)
    root = upper_levels[-1].first()
    empty_path = dict.fromkeys(["before", "after"], F.array().cast("array<string>"))
    upper_paths = _propagate_proof_paths(
        upper_levels, upper_levels[-1].select("tree").withColumns(empty_path), fanout
    )
    sources = subroots.join(upper_paths.drop("tree"), "position")
    subroot_paths = sources.select(
        "tree", F.col("digest").alias("subroot"), "before", "after"
    )
    paths = _propagate_proof_paths(
        lower_levels, scratch_table(subroot_paths, "paths"), fanout
    )
    return scratch_table(paths, "paths"), F.lit(root and root.digest).cast("string")


def _build_tree_levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Build the levels of all trees from ``nodes`` up. ``width`` is a tree's node count per level."""
    levels = [nodes]
    children = F.sort_array(F.collect_list(F.struct("position", "digest")))["digest"]
    position = F.floor(F.col("position") / fanout).alias("position")
    width = F.ceil(F.col("width") / fanout).alias("width")
    while not (non_root_nodes := levels[-1].where("width > 1")).isEmpty():
        sibling_groups = non_root_nodes.groupBy("tree", position, width).agg(
            children.alias("children")
        )
        parents = sibling_groups.withColumn(
            "digest", F.sha2(F.array_join("children", ""), 256)
        )
        levels.append(scratch_table(parents, "nodes"))
    return levels


def _propagate_proof_paths(
    levels: list[DataFrame], root_paths: DataFrame, fanout: int
) -> DataFrame:
    """Extend each tree's path in ``root_paths`` down to its lowest nodes. Joins are one-to-one."""
    child_index, paths = F.col("child"), []
    siblings = {
        "before": F.slice("children", 1, child_index),
        "after": F.slice("children", child_index + 2, fanout),
    }
    path_updates = {
        side: F.array_prepend(side, F.array_join(digests, ""))
        for side, digests in siblings.items()
    }
    for level in reversed(levels):
        paths.append(
            level.where("width = 1").select("tree", "position").join(root_paths, "tree")
        )
        if level is not levels[0]:
            paths = [
                union_all(paths)
                .join(
                    level.select("tree", "position", "children"), ["tree", "position"]
                )
                .withColumn("child", F.explode(index_range(F.size("children"))))
                .withColumns(
                    {
                        **path_updates,
                        "position": F.col("position") * fanout + child_index,
                    }
                )
                .drop("children", "child")
            ]
    return union_all(paths)
