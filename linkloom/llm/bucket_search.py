"""Find connected components of similar sets within buckets, without enumerating all pairs.

Each round selects a larger batch of members as leaders and compares them with the pending members
of other components. A bucket is resolved once all its members are connected. Any number of near
duplicates is therefore resolved by their first leader, and no edge between components is missed.

Members are rows ``(bucket, node, size, rest)``, where ``size`` is the set's cardinality and
``rest`` is an upper bound on its overlap with any set that must be matched through this bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.functions.numbers import deterministic_uniform
from linkloom.llm.bloom import with_bloom_match
from linkloom.llm.components import find_component_roots
from linkloom.operators.frames import empty_frame, alias_columns
from linkloom.runtime import scratch_table, get_shuffle_partitions

MEMBER_COLUMNS = ("bucket", "node", "size", "rest")

# The number of leaders grows by roughly this factor each round.
LEADER_GROWTH_FACTOR = 32

_MEMBERS_PER_SHARD = 128


def is_similar(overlap: Column, total_size: Column, min_percent: int) -> Column:
    """Test the Jaccard threshold in integer arithmetic. ``total_size`` is the sum of both sizes."""
    return 100 * overlap.cast("long") >= min_percent * (total_size - overlap)


def drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop members of single-member buckets and add the bucket size as ``occupants``.

    Most buckets are singletons, so a Bloom filter prunes them before the join.
    """
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    candidates = (
        with_bloom_match(members, shared_buckets, F.col("bucket"))
        .filter("maybe")
        .drop("maybe")
    )
    return _with_bucket_summary(
        scratch_table(candidates, "members"), F.col("occupants") > 1
    )


def _with_bucket_summary(
    members: DataFrame, condition: Column, **aggregates: Column
) -> DataFrame:
    """Keep members of buckets matching ``condition``, adding ``occupants`` and ``aggregates``.

    The join is salted to avoid hot keys: each summary is replicated to the salts its members use.
    """
    num_salts = F.lit(get_shuffle_partitions(members.sparkSession))
    salted = members.withColumn("salt", F.pmod(F.xxhash64("node"), num_salts))
    agg_exprs = alias_columns(
        {"occupants": F.count("*"), "salt": F.collect_set("salt"), **aggregates}
    )
    summaries = salted.groupBy("bucket").agg(*agg_exprs).filter(condition)
    replicated = summaries.withColumn("salt", F.explode("salt")).hint("shuffle_hash")
    return salted.join(replicated, ["bucket", "salt"]).drop("salt")


class BucketSearch:
    """Iteratively builds ``roots``, in the format returned by :func:`find_component_roots`.

    ``verify_pairs`` filters materialized candidate pairs ``(src, dst)`` to the similar ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        verify_pairs: Callable[[DataFrame], DataFrame],
        min_percent: int,
    ):
        self.roots = empty_frame(spark, "node bigint, root bigint")
        self._confirm = verify_pairs
        self._min_percent = min_percent

    def undecided(self, members: DataFrame) -> DataFrame:
        """Materialize members that may still gain an edge, with columns for :meth:`take_turn`."""
        size, max_overlap = F.col("size"), F.col("rest")
        with_roots = members.select(*MEMBER_COLUMNS).join(self.roots, "node", "left")
        # The smaller set of any similar pair passes this test, so only those need to be leaders.
        derived_columns = {
            "root": F.coalesce("root", "node"),
            "leads": self._fits(max_overlap, size),
        }
        leader_priority = F.struct(
            (-max_overlap / size).alias("own_share"), size, "node"
        )
        summarised = _with_bucket_summary(
            with_roots.withColumns(derived_columns),
            F.col("is_mixed"),
            is_mixed=F.min("root") < F.max("root"),
            smallest=F.min(F.when(F.col("leads"), size)),
            first_leader=F.min(F.when(F.col("leads"), leader_priority))["node"],
            # Sample one member by hash. If a component dominates the bucket, it is likely picked.
            major=F.min_by("root", F.xxhash64("bucket", "node")),
        )
        return scratch_table(
            summarised.filter(self._fits(max_overlap, F.col("smallest"))), "members"
        )

    def take_turn(self, pending: DataFrame, num_leaders: int = 0) -> DataFrame:
        """Run one round and return the members that are still pending.

        Each bucket uses its first leader plus a sample of about ``num_leaders`` more.
        """
        is_sampled = deterministic_uniform("node") * F.col("occupants") < num_leaders
        is_leader = F.col("leads") & (
            is_sampled | (F.col("node") == F.col("first_leader"))
        )
        pairs = self._pairs(pending.withColumn("is_due", is_leader))
        links = scratch_table(self._confirm(pairs).select("src", "dst"), "links")
        if not links.isEmpty():
            self.roots = find_component_roots(
                links.union(self.roots).toDF("low", "high")
            )
        return self.undecided(pending.filter(~is_leader))

    def finish(self, pending: DataFrame) -> None:
        """Run rounds with exponentially more leaders until no members are pending."""
        num_leaders = 1
        while not pending.isEmpty():
            pending = self.take_turn(
                pending, num_leaders := num_leaders * LEADER_GROWTH_FACTOR
            )

    def rarest_items(self, sets: DataFrame) -> DataFrame:
        """Bucket ``(node, size, items)`` by prefix filtering, so every similar pair shares a bucket.

        A pair is matched on its rarest shared item, and can overlap only on that and more frequent
        ones. Most items, especially frequent ones, therefore need no bucket (Bayardo et al., 2007).
        """
        entries = drop_singleton_buckets(
            sets.select("node", "size", F.explode("items").alias("bucket"))
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("occupants"), "bucket"
        )
        ranked = entries.withColumn(
            "rest", F.row_number().over(frequency_window).cast("long")
        )
        members = ranked.filter(self._fits(F.col("rest"), F.col("rest"))).select(
            *MEMBER_COLUMNS
        )
        return scratch_table(members, "members")

    def _fits(self, overlap: Column, other_size: Column) -> Column:
        return is_similar(overlap, F.col("size") + other_size, self._min_percent)

    def _pairs(self, members: DataFrame) -> DataFrame:
        """Generate candidate pairs of this round's leaders and other members.

        The join key excludes pairs that lie within a bucket's ``major`` component.
        """
        in_major = F.col("root") == F.col("major")
        num_shards = F.ceil(F.col("occupants") / _MEMBERS_PER_SHARD)
        sides = F.when(in_major, F.lit([False])).otherwise(F.lit([False, True]))
        join_keys = ["bucket", "shard", "side"]
        leaders = (
            members.filter("is_due")
            .withColumn("shard", F.explode(F.sequence(F.lit(0), num_shards - 1)))
            .withColumn("side", F.explode(sides))
            .select(
                *join_keys, F.struct("node", "size", "rest", "root").alias("leader")
            )
        )
        key_columns = {
            "shard": F.pmod(F.xxhash64("node"), num_shards),
            "side": in_major,
        }
        joined = members.withColumns(key_columns).join(
            leaders.hint("shuffle_hash"), join_keys
        )
        is_new = F.expr("leader.root != root AND (NOT is_due OR leader.node < node)")
        can_link = self._fits(F.least("leader.rest", "rest"), F.col("leader.size"))
        pairs = (
            joined.filter(is_new & can_link)
            .select("leader.node", "node")
            .toDF("src", "dst")
        )
        return scratch_table(pairs.distinct(), "pairs")
