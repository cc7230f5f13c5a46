"""A cached, partitioned edge table for iterative message-passing algorithms."""

from __future__ import annotations

import copy
from collections.abc import Sequence
from contextlib import AbstractContextManager, ExitStack
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.adjacency import (
    build_link_transitions,
    build_transitions_with_skew,
)
from linkloom.operators.skew import SkewProfile
from linkloom.runtime import RollingCheckpointer, materialize, sql_settings

# Above this many edges per task, the destination keys overflow the default fast aggregation hash map.
_EDGES_FOR_LARGE_TABLE = 150_000

# Limits both the query plan size and the recomputation needed after losing an executor.
STEPS_PER_CHECKPOINT = 9

# Shuffle files are retained until a job ends, so wide messages get fewer steps per job. A small
# graph may exceed this budget of values per edge, up to the per-job total below.
_NUMBERS_PER_EDGE = 18
_NUMBERS_OF_SMALL_JOB = 10_000_000


def fixed_partitioning(
    spark: SparkSession, skew: SkewProfile
) -> AbstractContextManager[None]:
    """Return a context manager that runs each action as one job with ``skew.partitions`` partitions."""
    settings = {
        "spark.sql.shuffle.partitions": skew.partitions,
        # The partitioning is fixed. Replanning after every shuffle only adds overhead, and coalesced
        # partitions would no longer be co-partitioned with the cached edges.
        "spark.sql.adaptive.enabled": False,
        # Size estimates are unreliable after a few steps, so they must not trigger a broadcast join.
        "spark.sql.autoBroadcastJoinThreshold": -1,
        # Lets all steps share the same generated classes, so the JVM compiles them only once.
        "spark.sql.codegen.useIdInClassName": False,
        "spark.sql.constraintPropagation.enabled": False,
    }
    if skew.rows / skew.partitions > _EDGES_FOR_LARGE_TABLE:
        settings["spark.sql.codegen.aggregate.fastHashMap.capacityBit"] = 20
    return sql_settings(spark, settings)


class LinkGraph:
    """Cached edges ``(src, dst, ...)``, partitioned by source with hot keys sharded across tasks.

    The edges are shuffled once. Each step then joins page values to them without moving the edges
    and shuffles only partially aggregated messages. Use as a context manager to release the cache
    and any other ``resources``; results of :meth:`checkpoint` remain valid after exit.

    Args:
        edges: The edge table. It is scanned to detect hot source keys unless ``skew`` is given.
        skew: The skew profile on ``src`` of the edges, or of a table they are derived from.
        scope: Columns that divide the table into independent graphs, all processed together.
    """

    def __init__(
        self,
        edges: DataFrame,
        skew: SkewProfile | None = None,
        scope: Sequence[str] = (),
    ):
        self.skew = skew or SkewProfile.measure(edges, "src")
        self.scope = list(scope)
        self.keys = [*scope, "page_id"]
        self._edge_keys = self.keys + self.skew.shard_columns
        self._receiver = [*map(F.col, scope), F.col("dst").alias("page_id")]
        self._open()
        sharded_edges = self.skew.scatter(
            edges.withColumnRenamed("src", "page_id"), "page_id"
        )
        # Sorting by destination makes each page's messages contiguous, which speeds up aggregation.
        self._edges = self._cache(sharded_edges, self._edge_keys, order="dst")

    @classmethod
    def of_links(cls, links: DataFrame) -> LinkGraph:
        """Build a graph in which each page's rank is split equally across its outgoing links."""
        skew = SkewProfile.measure(links, "src")
        return cls(build_link_transitions(links, skew), skew)

    @classmethod
    def of_lists(cls, adjacency: DataFrame) -> LinkGraph:
        """Build a graph in which each adjacency list splits its source's full rank equally."""
        return cls(*build_transitions_with_skew(adjacency))

    def __enter__(self) -> LinkGraph:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.resources.close()

    @property
    def edges(self) -> DataFrame:
        """The cached edges."""
        return self._edges.withColumnRenamed("page_id", "src").drop(
            *self.skew.shard_columns
        )

    @cached_property
    def pages(self) -> DataFrame:
        """All distinct endpoints, with ``has_links`` marking those that have an outgoing edge."""
        endpoints = self._edges.select(
            *self.scope, F.posexplode(F.array("page_id", "dst")).alias("end", "page_id")
        )
        pages = endpoints.groupBy(*self.keys).agg(
            (F.min("end") == 0).alias("has_links")
        )
        return self._cache(pages, self.keys)

    def with_source_values(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Join per-page values to the edges on their source, which is returned as ``page_id``."""
        replicated_values = self.skew.replicate(values, "page_id")
        return self._edges.join(
            replicated_values.hint("shuffle_hash"), self._edge_keys, how
        )

    def gather(
        self, values: DataFrame, *aggregates: Column, how: str = "inner"
    ) -> DataFrame:
        """Join source ``values`` to the edges and aggregate by destination page."""
        return (
            self.with_source_values(values, how)
            .groupBy(*self._receiver)
            .agg(*aggregates)
        )

    def gather_repeatedly(
        self,
        values: DataFrame,
        steps: int,
        aggregates: Sequence[Column],
        how: str = "inner",
    ) -> DataFrame:
        """Apply :meth:`gather` ``steps`` times, checkpointing periodically to bound disk usage.

        Materialize the result with :meth:`checkpoint` before the next call.
        """
        budget_per_edge = max(
            _NUMBERS_PER_EDGE, _NUMBERS_OF_SMALL_JOB // max(self.skew.rows, 1)
        )
        steps_per_job = max(
            1, min(STEPS_PER_CHECKPOINT, budget_per_edge // len(aggregates))
        )
        for step in range(steps):
            if step and step % steps_per_job == 0:
                with fixed_partitioning(values.sparkSession, self.skew):
                    values = self._relay.keep(values)
            values = self.gather(values, *aggregates, how=how)
        return values

    def with_pages(self, pages: DataFrame) -> LinkGraph:
        """Return a graph over ``pages`` whose edges also include their source page's columns.

        The new graph has its own cache, built without shuffling the edges, so it needs its own
        ``with`` block.
        """
        graph = copy.copy(self)
        graph._open()
        graph.pages = graph._cache(pages, self.keys)
        graph._edges = graph._cache(
            self.with_source_values(graph.pages), self._edge_keys
        )
        return graph

    def checkpoint(self, state: DataFrame) -> DataFrame:
        """Materialize ``state`` in a single job, preserving its partitioning."""
        with fixed_partitioning(state.sparkSession, self.skew):
            return materialize(state)

    def _open(self) -> None:
        self.resources, self._relay = ExitStack(), RollingCheckpointer()
        self.resources.callback(self._relay.clear)

    def _cache(
        self, rows: DataFrame, keys: Sequence[str], order: str | None = None
    ) -> DataFrame:
        partitioned = rows.repartition(self.skew.partitions, *keys)
        with fixed_partitioning(rows.sparkSession, self.skew):
            cached = (
                partitioned.sortWithinPartitions(order) if order else partitioned
            ).persist()
        self.resources.callback(cached.unpersist)
        return cached
