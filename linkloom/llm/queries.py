"""Queries that run each operator with production settings on a full table of a corpus directory.

The directory contains ``documents``, ``pages``, ``benchmark``, ``labels`` and ``conversations`` as
``<name>.parquet``. Every query takes ``(spark, data_dir)`` and returns one row per document, page
or conversation.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm import production
from linkloom.llm.conversation_repair import COUNT_COLUMNS, repair_conversations
from linkloom.llm.credential_formats import generate_synthetic_tokens
from linkloom.llm.decontamination import report_contamination
from linkloom.llm.documents import is_held_out
from linkloom.llm.html_extraction import extract_main_text
from linkloom.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_dictionaries,
)
from linkloom.llm.line_dedup import remove_repeated_runs
from linkloom.llm.merkle import build_inclusion_proofs
from linkloom.llm.minhash import group_similar_documents
from linkloom.llm.mixing import assign_cyclic_weights, plan_mix
from linkloom.llm.production import read_table
from linkloom.llm.quality_classifier import score_quality
from linkloom.llm.quality_rules import RULE_NAMES, clean_lines, with_text_metrics
from linkloom.llm.secret_scan import (
    INFERRED_KIND,
    SECRET_PATTERNS,
    extract_labelled_tokens,
    learn_formats,
    scan_secrets,
)
from linkloom.llm.simhash import group_near_duplicates
from linkloom.llm.warc import normalise_archives, read_index, read_records
from linkloom.llm.warc_writer import write_archives
from linkloom.runtime import new_scratch_path


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents as ``kept`` if they are long enough, not repetitive, and pass line cleaning."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    word_count = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > production.MAX_REPEAT_PERCENT * word_count
    )
    base_failed = (word_count < production.MIN_WORDS) | is_repetitive
    return clean_lines(with_text_metrics(documents)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("accepted")).alias("kept"),
        "lost_share",
        *[f"n_{rule}_lines" for rule in RULE_NAMES],
        F.length("clean_text").cast("long").alias("clean_chars"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that appear in an earlier document, and report the removed runs."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_runs(documents, production.RUN_THRESHOLD)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(
        documents, production.SHINGLE_WORDS, production.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document, using formats learned from the corpus's regex matches.

    ``spans`` lists every span as ``kind:start:end``. ``base_sha256`` hashes only the spans from the
    fixed patterns. Those cover the full regex match, so an assignment's span starts at the keyword.
    """
    kinds = F.lit([*[kind for kind, _, _ in SECRET_PATTERNS], INFERRED_KIND])

    def to_full_match(span: Column) -> Column:
        return F.struct(
            (span["start"] - span["lead"]).alias("start"),
            F.array_position(kinds, span["kind"]).alias("kind_no"),
            span["kind"].alias("kind"),
            span["end"].alias("end"),
        )

    def format_spans(spans: Column) -> Column:
        matches = F.sort_array(F.transform(spans, to_full_match))
        entries = F.transform(
            matches, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    documents = read_table(spark, data_dir, "documents")
    model = learn_formats(
        extract_labelled_tokens(documents), generate_synthetic_tokens()
    )
    pattern_spans = F.filter("secrets", lambda span: span["kind"] != INFERRED_KIND)
    return scan_secrets(documents, model).select(
        "doc_id",
        *[count_spans(kind) for kind, _, _ in SECRET_PATTERNS],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(INFERRED_KIND),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, normalise the archives, and read each record back through the index."""
    stream_path = new_scratch_path(spark, "warc-streams")
    seekable_path = new_scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), stream_path)
    normalise_archives(spark, stream_path, seekable_path)
    records = read_records(read_index(spark, seekable_path), payloads=False)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    documents = read_table(spark, data_dir, "documents")
    weights = assign_cyclic_weights(documents, production.WEIGHT_CYCLE)
    plan = plan_mix(documents, weights, production.MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document with a quality model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(
        documents, production.fit_corpus_quality_model(documents, data_dir)
    )
    predicted = (
        (F.col("score") >= production.MIN_QUALITY).cast("int").alias("predicted")
    )
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language. ``rejected`` marks ambiguous predictions."""
    documents = read_table(spark, data_dir, "documents")
    dictionaries = train_dictionaries(documents.filter(~is_held_out()))
    return identify_languages(documents, dictionaries).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("best_language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "margin",
        (F.col("language") == UNDETERMINED).alias("rejected"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matched item ids."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return report_contamination(
        documents, benchmark, production.CONTAMINATION_WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MinHash near-duplicate group and whether the document is kept."""
    documents = read_table(spark, data_dir, "documents")
    groups = group_similar_documents(
        documents, production.SHINGLE_WORDS, production.MIN_JACCARD_PERCENT
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_kept, "component_size"
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's entry in the corpus Merkle manifest, with a digest of its proof."""
    return build_manifest_report(read_table(spark, data_dir, "documents"))


def build_manifest_report(
    documents: DataFrame, presented: Column | None = None
) -> DataFrame:
    """Run :func:`build_inclusion_proofs` and reduce each proof to the SHA-256 of its siblings."""
    siblings = F.array_join(
        F.zip_with("before", "after", lambda a, b: F.concat(a, b)), ""
    )
    proof_digest = F.sha2(siblings, 256).alias("proof_sha256")
    proofs = build_inclusion_proofs(documents, presented)
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def conversation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's errors, minimum-cost repair, and a digest of the repaired text."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).report()


def build_repair_report(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Report repairs for each ``conv_id`` in ``expected``. Ids without turns get an empty report."""
    report = repair_conversations(turns).report().withColumnRenamed("conv_id", "found")
    expected_ids = expected.select("conv_id").distinct()
    defaults = {
        **dict.fromkeys(COUNT_COLUMNS, 0),
        "audit": "",
        "repaired_sha256": sha256().hexdigest(),
    }
    joined = expected_ids.join(
        report, F.col("conv_id").eqNullSafe(F.col("found")), "left"
    )
    return joined.drop("found").fillna(defaults)


QUERIES = {
    query.__name__: query
    for query in (
        quality_rules,
        line_dedup,
        html_extraction,
        simhash_near_dedup,
        secret_scan,
        warc_round_trip,
        source_mixing,
        quality_classifier,
        language_id,
        decontamination,
        minhash_near_dedup,
        dataset_manifest,
        conversation_repair,
    )
}
