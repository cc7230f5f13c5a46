"""Building blocks for exact set similarity joins that avoid an all-pairs comparison.

Sets are stored as ``members``, one distinct ``(owner, item)`` row per element, so that no set has
to fit in a single row. Equal sets are grouped into an equivalence class and compared once. Items
are ordered by increasing frequency, which lets callers exclude frequent items from candidate
generation (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.ordering import add_group_row_numbers
from linkloom.operators.skew import SkewProfile, many_to_many_join, with_group_totals
from linkloom.runtime import materialize


def group_equal_sets(members: DataFrame) -> DataFrame:
    """Return ``(owner, size, class_id)``, where ``class_id`` is the lowest owner of an equal set.

    Sets are compared by their size and a 128-bit fingerprint.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2)]
    fingerprint = F.concat_ws(":", F.count("*"), *hashes).alias("fingerprint")
    sets = materialize(
        members.groupBy("owner").agg(F.count("*").alias("size"), fingerprint)
    )
    classes = with_group_totals(sets, "fingerprint", {"class_id": F.min("owner")})
    return materialize(classes.select("owner", "size", "class_id"))


def get_class_items(
    members: DataFrame, classes: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Return ``(owner, item, size, rest)`` for the representative set of each class.

    ``rest`` is the suffix length: the item itself plus all more frequent items of its set. It is an
    upper bound on the overlap of two sets whose rarest common item is this one.
    """
    representatives = classes.filter(F.col("owner") == F.col("class_id")).select(
        "owner"
    )
    item_counts = members.groupBy("item").agg(F.count("*").alias("owners"))
    representative_items = skew.join(
        skew.join(members, item_counts, "item"), representatives, "owner", "left_semi"
    )
    numbered = add_group_row_numbers(
        representative_items, "owner", [F.desc("owners"), "item"], skew
    )
    size = F.col("group_size").alias("size")
    suffix_length = F.col("position").alias("rest")
    return materialize(numbered.select("owner", "item", size, suffix_length))


def join_on_shared_item(smaller_sets: DataFrame, larger_sets: DataFrame) -> DataFrame:
    """Join two subsets of :func:`get_class_items` on ``item``, with ``a`` no larger than ``b``.

    Sets of equal size are ordered by id, and self-pairs are included.
    """
    joined = many_to_many_join(
        smaller_sets.toDF("a", "item", "a_size", "a_rest"),
        larger_sets.toDF("b", "item", "b_size", "b_rest"),
        "item",
    )
    a_size, b_size = F.col("a_size"), F.col("b_size")
    return joined.filter(
        (a_size < b_size) | ((a_size == b_size) & (F.col("a") <= F.col("b")))
    )


def count_shared_items(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add the intersection size, ``shared``, to distinct ``pairs`` and drop the disjoint ones.

    Each pair is expanded to the items of ``a``, which should be the smaller set.
    """
    items = members.select("owner", "item")
    pair_items = many_to_many_join(materialize(pairs), items.toDF("a", "item"), "a")
    shared_items = pair_items.join(items.toDF("b", "item"), ["b", "item"], "left_semi")
    return shared_items.groupBy(*pairs.columns).agg(F.count("*").alias("shared"))
