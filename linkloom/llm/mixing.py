"""Mix sources to target weights using water-filling, with a cap on the epochs per source."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import array_sum, index_range, let
from linkloom.llm.documents import (
    WORD_PATTERN,
    count_matches,
    document_key,
    packed,
    unpack_rows,
    text_or_empty,
)
from linkloom.operators.ordering import add_row_numbers
from linkloom.operators.skew import SkewProfile
from linkloom.runtime import scratch_table

# Each source is hashed into buckets of about this many documents, which are sampled independently.
DOCUMENTS_PER_BUCKET = 128


@dataclass(frozen=True)
class MixConfig:
    """Target ``volume`` times the corpus word count, with at most ``max_epochs`` per source."""

    volume: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs <= 0:
            raise ValueError(
                "volume must not be negative, and max_epochs must be positive"
            )


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin in code point order, nulls last."""
    sources = documents.select(
        F.col("source").isNull().alias("unnamed"), "source"
    ).distinct()
    numbered = add_row_numbers(sources, ["unnamed", "source"], "place")
    weight_index = F.pmod(F.col("place") - 1, F.lit(len(weight_cycle))).cast("int")
    return numbered.select(
        "source", F.lit(list(map(float, weight_cycle)))[weight_index].alias("weight")
    )


def allocate_word_targets(
    sources: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add a ``target`` word count to a materialized table of ``source_size`` and ``weight``.

    Sources above their cap are clamped and the excess is redistributed to the others by weight,
    until none exceeds its cap. Each iteration runs one aggregation. If the caps sum to less than the
    requested volume, every source with a positive weight gets its cap.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_epochs)
    level = 0.0
    while True:
        is_below_cap = weight * level < cap
        target_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size") * float(config.volume),
            F.sum(F.when(is_below_cap, 0.0).otherwise(cap)),
            F.sum(F.when(is_below_cap, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (target_words - capped_words) / uncapped_weight) <= level
        ):
            return sources.withColumn("target", F.least(weight * level, cap))
        level = next_level


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of copies of each row in the mix. ``documents`` must have a ``source``.

    Returns ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target`` (for the
    source), ``copies`` and ``taken`` (words across all copies). Every document gets one copy per
    full epoch of its source, and a seeded sample gets an extra copy for the fractional epoch. The
    sample is independent of row order and partitioning. Documents are never split, so each bucket of
    a source can miss its share of the target by less than the size of its longest document, which
    is noticeable for very small sources.

    A null source is treated as a separate source. Sources with a missing, null or negative weight
    are excluded, and multiple weights for the same source are summed. Documents without words get
    no copies. Duplicate rows each count towards the size and get the same number of copies. Long
    texts are not truncated, null ids are treated like any other, other columns are ignored, and
    empty input gives empty output.
    """
    plan = _build_mix_plan(documents, weights, config)
    return plan.select("*", F.explode(index_range(F.col("rows")))).select(
        "doc.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    epoch_col: str = "epoch",
) -> DataFrame:
    """Replicate rows according to :func:`plan_mix`, numbering copies from 0 in ``epoch_col``."""
    copies = _build_mix_plan(documents, weights, config).select(
        "doc", "origin", "copies"
    )
    nonzero_copies = scratch_table(copies.filter(F.col("copies") > 0), "copies")
    rows = packed(documents, _null_safe_source_key()).join(
        nonzero_copies.hint("shuffle_hash"), ["doc", "origin"]
    )
    replicated = rows.select(
        "row", F.explode(index_range(F.col("copies"))).alias("epoch")
    )
    return unpack_rows(replicated, **{epoch_col: F.col("epoch")})


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to use as a null-safe join key."""
    return F.struct("source").alias("origin")


def _build_mix_plan(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one plan row per ``doc`` and ``origin``, with its duplicate count in ``rows``."""
    size = count_matches(text_or_empty(), WORD_PATTERN).alias("size")
    grouped_docs = documents.select(
        document_key(), _null_safe_source_key(), size
    ).groupBy("doc", "origin", "size")
    doc_sizes = scratch_table(grouped_docs.agg(F.count("*").alias("rows")), "sizes")
    words = F.col("size") * F.col("rows")
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum(words).alias("source_size"), F.count("*").alias("documents"))
        .join(
            weights.groupBy(_null_safe_source_key()).agg(
                F.sum("weight").alias("weight")
            ),
            "origin",
            "left",
        )
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    targets = allocate_word_targets(scratch_table(sources, "sources"), config)

    sample_key = F.xxhash64(F.lit(config.seed), "doc")
    bucket_id = F.pmod(
        F.xxhash64(sample_key), F.ceil(F.col("documents") / DOCUMENTS_PER_BUCKET)
    )
    member = F.struct(
        sample_key.alias("draw"), "doc", "size", "rows", words.alias("words")
    )
    buckets = (
        SkewProfile.from_loads(targets, "origin", "documents")
        .join(doc_sizes, targets, "origin")
        .groupBy("origin", "source_size", "target", bucket_id.alias("lot"))
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
    )
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    flagged_members = F.zip_with(
        "members",
        _sample_fractional_epoch(F.col("members.words"), epochs - F.floor(epochs)),
        lambda member, is_sampled: member.withField("extra", is_sampled.cast("long")),
    )
    copies = F.when(F.col("size") > 0, F.floor(epochs) + F.col("extra")).otherwise(0)
    members = buckets.select(
        "origin", "source_size", "target", F.inline(flagged_members)
    )
    return members.withColumn("copies", copies)


def _sample_fractional_epoch(sizes: Column, fraction: Column) -> Column:
    """Flag whole documents in a shuffled bucket that total about ``fraction`` of its words.

    First-fit packing of the included documents undershoots the quota, while packing the excluded
    documents overshoots it. The closer result is used. Bernoulli sampling would miss the quota
    badly when a source has a few very long documents.
    """

    def select_closer_fit(packings: Column) -> Column:
        included, excluded = packings[0], packings[1]
        complement = F.transform(excluded["flags"], lambda flag: ~flag)
        return F.when(included["gap"] <= excluded["gap"], included["flags"]).otherwise(
            complement
        )

    quotas = F.array(array_sum(sizes) * fraction, array_sum(sizes) * (1 - fraction))
    return let(
        F.transform(quotas, lambda quota: _first_fit(sizes, quota)), select_closer_fit
    )


def _first_fit(sizes: Column, quota: Column) -> Column:
    """Greedily pack ``sizes`` into ``quota``, returning selection ``flags`` and the unused ``gap``."""

    def make_state(gap: Column, flags: Column) -> Column:
        return F.struct(gap.alias("gap"), flags.alias("flags"))

    def add_if_fits(acc: Column, size: Column) -> Column:
        fits = size <= acc["gap"]
        gap = acc["gap"] - F.when(fits, size).otherwise(0)
        return make_state(gap, F.array_append(acc["flags"], fits))

    return F.aggregate(
        sizes, make_state(quota, F.array().cast("array<boolean>")), add_if_fits
    )
