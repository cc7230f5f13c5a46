"""Tests for Merkle manifests. The tampered documents are synthetic."""

from pyspark.sql import functions as F

from linkloom.llm import queries
from linkloom.llm.merkle import (
    TreeShape,
    document_record,
    compute_root_from_proof,
    leaf_digest,
    build_inclusion_proofs,
)
from linkloom.runtime import scratch_table
from tests.llm import brute_force
from tests.llm.support import SCHEMAS, records, read_corpus_table
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    collect_tuples,
)


def generate_corpus(sizes):
    """Generate the given number of documents per source, with ids interleaved across sources."""
    return [
        (1000 * n + source_index - 3, f"Text {n} é", "north", source, n)
        for source_index, (source, size) in enumerate(sizes.items())
        for n in range(size)
    ]


def assert_matches_brute_force(spark, rows, shape):
    originals = create_arrow_table(rows, SCHEMAS["documents"]).to_pylist()
    tampered = [
        row | {"lang": "forged"} if row["n_chars"] == 2 else row for row in originals
    ]
    tampered_lang = F.when(F.col("n_chars") == 2, "forged").otherwise(F.col("lang"))
    documents_df = create_df(spark, rows, SCHEMAS["documents"]).repartition(3)
    proofs_df = build_inclusion_proofs(
        documents_df, document_record().withField("lang", tampered_lang), shape
    )
    actual = [
        (
            doc_id,
            *digests,
            brute_force.hex_digest(*map(str.__add__, before, after)),
            *verification,
        )
        for doc_id, _, *digests, before, after, computed_root, verified in collect_tuples(
            proofs_df
        )
        for verification in [(computed_root, verified)]
    ]
    assert_same_rows(actual, brute_force.manifest(originals, tampered, shape.fanout))


def test_handles_all_tree_heights_around_superblock_boundaries(spark):
    sizes = {f"source {size}": size for size in (1, 2, 3, 4, 8, 9, 10, 27, 28, 82, 250)}
    edge_case_sources = {None: 5, "": 1, "Z": 2, "￮": 1, "😀": 1}
    assert_matches_brute_force(
        spark,
        generate_corpus(sizes | edge_case_sources),
        TreeShape(fanout=3, local_levels=2),
    )


def test_handles_skewed_source_one_leaf_past_superblock_boundary(spark):
    sizes = {"hot": 2 * 4096 + 1} | {f"host {n}": 1 + n % 2 for n in range(300)}
    assert_matches_brute_force(spark, generate_corpus(sizes), TreeShape())


def test_handles_nulls_ties_duplicates_and_extreme_values(spark):
    rows = [
        (None,) * 5,
        (None, "", "", None, 0),
        (2**63 - 1, "x" * 500_000, None, None, -1),
    ]
    rows += [(5, "Same.", "a", "s", 2)] * 3 + [
        (5, "Other.", "a", "s", 1),
        (6, "-", "-", "s", None),
    ]
    assert_matches_brute_force(spark, rows, TreeShape(fanout=2, local_levels=1))


def test_single_document_leaf_equals_root(spark):
    [row] = records(
        build_inclusion_proofs(
            create_df(spark, generate_corpus({"only": 1}), SCHEMAS["documents"])
        )
    )
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"]
    assert (row["before"], row["after"], row["verified"]) == ([], [], True)


def test_stored_proofs_detect_tampered_document(spark):
    documents_df = create_df(
        spark, generate_corpus({"a": 40, "b": 3}), SCHEMAS["documents"]
    )
    manifest_df = scratch_table(
        build_inclusion_proofs(documents_df).drop("source"), "manifest"
    )
    tampered_text = F.when(F.col("doc_id") == 997, "Changed.").otherwise(F.col("text"))
    tampered_df = documents_df.withColumn("text", tampered_text).join(
        manifest_df, "doc_id"
    )
    computed_root = compute_root_from_proof(
        leaf_digest(document_record()), F.col("before"), F.col("after")
    )
    assert collect_tuples(
        tampered_df.filter(computed_root != F.col("root")).select("doc_id")
    ) == [(997,)]


def test_query_matches_brute_force(spark, sample_dir):
    documents = read_corpus_table(sample_dir, "documents")
    actual = collect_tuples(queries.dataset_manifest(spark, sample_dir))
    assert_same_rows(actual, brute_force.manifest(documents, documents))
