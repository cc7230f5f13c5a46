"""Skew-aware joins and group aggregations for data in which a few keys hold most of the rows.

Link graphs always have such hot keys. Adaptive query execution splits them only when both sides of
a join come directly from a shuffle, which is not the case for an aggregated or cached side, so this
module detects hot keys up front and salts only those.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.frames import alias_columns
from linkloom.runtime import (
    materialize,
    needs_more_partitions,
    scratch_table,
    get_shuffle_partitions,
    task_count,
)

SHARD = "_shard"

# A key is hot if its row count exceeds both this multiple of the average task size and the minimum.
HOT_TASK_LOAD = 1.0
MIN_HOT_ROWS = 64_000

_SHARDS_PER_TASK = 8
_PROBES_AT_THRESHOLD = 200


def _hot_key_threshold(rows: float, partitions: int) -> float:
    """Return the hot-key row threshold, which at most ``partitions / HOT_TASK_LOAD`` keys exceed."""
    return max(MIN_HOT_ROWS, HOT_TASK_LOAD * rows / partitions)


def _shard_count(share: Column, partitions: int) -> Column:
    """Return the number of shards for a key with this ``share`` of all rows.

    Shards are kept small enough for hash partitioning to distribute them evenly.
    """
    return F.ceil(share * partitions * _SHARDS_PER_TASK).alias("_shards")


def _deterministic_row_hash(rows: DataFrame) -> Column:
    """Return a row hash that is stable across task retries, so no rows are lost or duplicated.

    Floating-point columns are excluded because their last digits can depend on summation order.
    """
    non_float_cols = [
        name
        for name, dtype in rows.dtypes
        if "double" not in dtype and "float" not in dtype
    ]
    return F.xxhash64(*non_float_cols)


@dataclass(frozen=True)
class SkewProfile:
    """The key distribution of a table, reusable for any subset of its rows.

    ``hot`` lists the hot keys with their shard counts, and is None if there are none. Its size is
    bounded by the number of tasks regardless of the data, so it can be broadcast.
    """

    rows: int
    partitions: int
    hot: DataFrame | None = None

    @classmethod
    def measure(cls, rows: DataFrame, *columns: str) -> SkewProfile:
        """Detect hot keys in ``columns``. Scans ``rows`` twice, so it should be cheap to compute.

        Key counts are estimated from a sample. They affect only partitioning, never results.
        """
        spark = rows.sparkSession
        total = rows.count()
        partitions = task_count(spark, total)
        threshold = _hot_key_threshold(total, partitions)
        if total <= threshold:
            return cls(total, partitions)
        fraction = min(1.0, _PROBES_AT_THRESHOLD / threshold)
        estimated_count = F.col("count") / fraction
        hot_keys = (
            rows.select(*columns)
            .sample(fraction=fraction, seed=0)
            .select(F.explode(F.array(*columns)).alias("_key"))
            .groupBy("_key")
            .count()
            .filter(F.col("_key").isNotNull() & (estimated_count > threshold))
            .select("_key", _shard_count(estimated_count / total, partitions))
            .toArrow()
        )
        return cls(
            total,
            partitions,
            spark.createDataFrame(hot_keys) if hot_keys.num_rows else None,
        )

    @classmethod
    def from_loads(cls, loads: DataFrame, key: str, load_col: str) -> SkewProfile:
        """Build a profile from a materialized table of each ``key``'s exact load, in any unit.

        No shard gets over an eighth of an average shuffle partition's load, so fewer than eight
        keys per partition are hot.
        """
        total = loads.agg(F.sum(load_col)).first()[0]
        if not total:
            return cls(0, 1)
        partitions = get_shuffle_partitions(loads.sparkSession)
        num_shards = _shard_count(F.col(load_col) / total, partitions)
        hot_keys = loads.select(F.col(key).alias("_key"), num_shards).filter(
            F.col("_shards") > 1
        )
        return cls(total, partitions, hot_keys)

    @classmethod
    def from_work(cls, loads: DataFrame, key: str, row_count_col: str) -> SkewProfile:
        """Like :meth:`measure`, from a materialized table of how many rows each key generates."""
        total = loads.agg(F.sum(row_count_col)).first()[0] or 0
        partitions = task_count(loads.sparkSession, total)
        hot_keys = (
            loads.filter(F.col(row_count_col) > _hot_key_threshold(total, partitions))
            .select(
                F.col(key).alias("_key"),
                _shard_count(F.col(row_count_col) / total, partitions),
            )
            .toArrow()
        )
        hot_keys_df = (
            loads.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None
        )
        return cls(total, partitions, hot_keys_df)

    @property
    def shard_columns(self) -> list[str]:
        """The salt columns that :meth:`scatter` and :meth:`replicate` add to the join key."""
        return [] if self.hot is None else [SHARD]

    def hot_shares(self, key: str) -> DataFrame:
        """Return each hot ``key`` with its approximate ``share`` of the rows. Requires hot keys."""
        share = F.col("_shards") / (self.partitions * _SHARDS_PER_TASK)
        return self.hot.select("_key", share).toDF(key, "share")

    def scatter(self, rows: DataFrame, key: str) -> DataFrame:
        """Salt each row by assigning it to one shard of its key.

        Duplicate rows get the same shard, so aggregate them into counts first.
        """
        if self.hot is None:
            return rows
        shard = F.pmod(_deterministic_row_hash(rows), F.col("_shards"))
        return self._with_shard_count(rows, key).select(
            *rows.columns, shard.alias(SHARD)
        )

    def replicate(self, lookup: DataFrame, key: str) -> DataFrame:
        """Replicate each row to every shard of its key."""
        if self.hot is None:
            return lookup
        shard = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
        return self._with_shard_count(lookup, key).select(
            *lookup.columns, shard.alias(SHARD)
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join. ``on`` must start with the profiled key."""
        keys = [on] if isinstance(on, str) else list(on)
        salted = self.scatter(rows, keys[0])
        replicated = self.replicate(lookup, keys[0])
        spark = rows.sparkSession
        if needs_more_partitions(
            spark, self.rows
        ) and self.partitions != get_shuffle_partitions(spark):
            # Spark co-partitions the other side to match, or skips its shuffle for a small lookup.
            replicated = replicated.repartition(
                self.partitions, *keys, *self.shard_columns
            )
        return salted.join(replicated, keys + self.shard_columns, how).drop(SHARD)

    def grouped(
        self, rows: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Run ``aggregate`` with bounded task sizes. It must group by at least the profiled ``key``.

        Only hot keys are pre-aggregated before the shuffle, since doing so for the other keys would
        build a hash table over an entire input split.
        """
        if not needs_more_partitions(rows.sparkSession, self.rows):
            return aggregate(rows)
        regular_rows, hot_rows = self.split(rows, key)
        aggregated = aggregate(regular_rows.repartition(self.partitions, key))
        return (
            aggregated
            if hot_rows is None
            else aggregated.unionByName(aggregate(hot_rows))
        )

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
        """Split ``rows`` into regular-key rows and hot-key rows (None if no key is hot)."""
        if self.hot is None:
            return rows, None
        hot_keys = F.broadcast(self.hot.select(F.col("_key").alias(key)))
        return rows.join(hot_keys, key, "left_anti"), rows.join(
            hot_keys, key, "left_semi"
        )

    def with_totals(
        self, rows: DataFrame, key: str, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add ``aggregates`` to every row, computed over all rows with the same key."""
        if self.hot is None:
            window = Window.partitionBy(key)
            return rows.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )
        return self.join(rows, rows.groupBy(key).agg(*alias_columns(aggregates)), key)

    def _with_shard_count(self, rows: DataFrame, key: str) -> DataFrame:
        shard_counts = F.broadcast(self.hot.withColumnRenamed("_key", key))
        return rows.join(shard_counts, key, "left").fillna({"_shards": 1})


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join after salting the values of the first ``on`` column that are hot in ``rows``."""
    key = on if isinstance(on, str) else on[0]
    return SkewProfile.measure(rows, key).join(rows, lookup, on, how)


def salted_join_by_counts(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`salted_join`, but using exact key counts that are not collected to the driver.

    The query plan is the same at every input size.
    """
    key = on if isinstance(on, str) else on[0]
    key_counts = scratch_table(
        rows.groupBy(key).agg(F.count("*").alias("_rows")), "loads"
    )
    return SkewProfile.from_loads(key_counts, key, "_rows").join(rows, lookup, on, how)


def with_group_totals(
    rows: DataFrame, key: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates to every row, as a window over ``key`` would, but safe for hot keys."""
    return SkewProfile.measure(rows, key).with_totals(rows, key, aggregates)


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that repeats on both sides, balancing tasks by output size.

    For a key that would overload a task, the larger side is salted and the smaller one replicated.
    Both inputs are scanned twice.
    """
    spark = left.sparkSession
    cost = (
        F.col("_left").cast("double") * F.col("_right")
        + F.col("_left")
        + F.col("_right")
    )
    key_counts = materialize(
        left.select(key, F.lit(True).alias("_is_left"))
        .union(right.select(key, F.lit(False)))
        .groupBy(key)
        .agg(
            F.count_if("_is_left").alias("_left"),
            F.count_if(~F.col("_is_left")).alias("_right"),
        )
    )
    total_cost = key_counts.agg(F.sum(cost)).first()[0] or 1
    partitions = task_count(spark, total_cost)
    threshold = _hot_key_threshold(total_cost, partitions)
    hot_keys = key_counts.filter(cost > threshold).select(
        key,
        _shard_count(cost / total_cost, partitions),
        (F.col("_left") >= F.col("_right")).alias("_divide_left"),
    )

    def assign_shards(df: DataFrame, should_salt: Column) -> DataFrame:
        num_shards = F.coalesce("_shards", F.lit(1))
        hashed_shard = F.array(F.pmod(_deterministic_row_hash(df), num_shards))
        shard = F.explode(
            F.when(should_salt, hashed_shard).otherwise(
                F.sequence(F.lit(0), num_shards - 1)
            )
        )
        sharded = df.join(F.broadcast(hot_keys), key, "left").select(
            *df.columns, shard.alias(SHARD)
        )
        # Repartition explicitly, or Spark would size the tasks by input rather than by output.
        return sharded.repartition(partitions, key, SHARD)

    salt_left = F.col("_divide_left")
    return (
        assign_shards(left, salt_left)
        .join(assign_shards(right, ~salt_left), [key, SHARD])
        .drop(SHARD)
    )


def prefix_page_columns(pages: DataFrame, end: str) -> DataFrame:
    """Rename page columns for a join on a link endpoint, e.g. ``page_id, x`` to ``src, src_x``."""
    return pages.toDF(
        *[end if name == "page_id" else f"{end}_{name}" for name in pages.columns]
    )


def join_endpoint_pages(
    links: DataFrame,
    pages: DataFrame,
    how: str = "inner",
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Join page columns onto both endpoints of each link, prefixed ``src_`` and ``dst_``."""
    skew = skew or SkewProfile.measure(links, "src", "dst")
    for end in ("src", "dst"):
        links = skew.join(links, prefix_page_columns(pages, end), end, how)
    return links
