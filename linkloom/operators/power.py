"""Power iteration, shared by all ranking algorithms in the library.

Multiple vectors are updated together as columns of one table, so comparing damping factors, topics
or graph versions takes one pass over the edges per step instead of one per vector. Each step is a
join and an aggregation or, on a large graph, a tiled matrix-vector product.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from types import SimpleNamespace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.adjacency import aggregate_hot_links, transitions
from linkloom.operators.frames import alias_columns
from linkloom.operators.graph import LinkGraph
from linkloom.operators.tiles import (
    ColumnArrays,
    Superstep,
    TiledGraph,
    get_edge_column,
    gather_source_values,
    reduce_sum_messages,
    build_sum_messages,
    should_use_tiles,
)
from linkloom.runtime import register_pickle_by_value

# Default iteration count and damping factor (the probability of following a link).
STEPS = 25
DAMPING = 0.85

# Maximum vectors per pass. More would widen the shuffled rows and slow down the generated code.
VECTORS_PER_PASS = 12

# A graph that is already cached as rows is additionally tiled only for at most this many vectors.
_MIN_VECTORS_FOR_TILING = 2

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Recurrence:
    """The update rule ``value = base + damping * sum(weight * source's value)``, starting at ``start``.

    ``start`` and ``base`` may reference ``page_id`` and columns passed to :meth:`LinkGraph.with_pages`.
    ``weight`` may also reference edge columns; an edge with a null weight contributes nothing.
    ``senders`` is an optional predicate on pages; only matching pages propagate their value.
    """

    start: Column
    base: Column
    damping: float = 1.0
    weight: Column | str = "weight"
    senders: Column | None = None


def random_surfer_recurrence(
    teleport_dist: Column,
    damping: float = DAMPING,
    teleport: bool = True,
    weight: Column | str = "weight",
) -> Recurrence:
    """Build the recurrence for a random surfer who follows a link with probability ``damping``.

    ``teleport_dist`` is the initial distribution and, with ``teleport``, also the restart
    distribution. Rank that reaches a dead end is not redistributed.
    """
    if not 0 <= damping <= 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    restart_prob = 1 - damping if teleport else 0.0
    return Recurrence(
        start=teleport_dist,
        base=teleport_dist * restart_prob,
        damping=damping,
        weight=weight,
    )


def uniform_distribution(pages: int, condition: Column | None = None) -> Column:
    """Return ``1 / pages`` for every page, or only where ``condition`` holds and 0 elsewhere."""
    probability = F.lit(1 / max(pages, 1))
    return (
        probability
        if condition is None
        else F.when(condition, probability).otherwise(0.0)
    )


class RankGraph(LinkGraph):
    """A graph ranked by its ``weight`` column. Large graphs are tiled directly from their links.

    The tiles then provide the page set and are reused for every ranking. The edges are counted,
    sorted and cached as rows only if a join needs them or a source is a hot key.
    """

    tiles: TiledGraph | None = None

    @classmethod
    def of_links(cls, links: DataFrame) -> RankGraph:
        """Build a graph in which each page's rank is split equally across its outgoing links."""
        graph = super().of_links(links)
        link_counts = aggregate_hot_links(links, graph.skew)
        graph._pack(link_counts.withColumn("weight", F.col("link_count")), split=True)
        return graph

    @classmethod
    def of_lists(cls, adjacency: DataFrame) -> RankGraph:
        """Build a graph in which each adjacency list splits its source's full rank equally."""
        graph = super().of_lists(adjacency)
        graph._pack(transitions(adjacency), split=False)
        return graph

    def _pack(self, edges: DataFrame, split: bool) -> None:
        if not should_use_tiles(edges, self.skew.rows):
            return
        if self.skew.hot is not None:
            edges, split = self.edges, False
        tiles = TiledGraph(
            edges.select("src", "dst", "weight"), skew=self.skew, split=split
        )
        self.tiles = self.resources.enter_context(tiles)
        self.pages = self.checkpoint(
            tiles.endpoints()
            .drop("in_weight")
            .repartition(self.skew.partitions, "page_id")
        )


class PowerIteration:
    """Iterates a set of named recurrences over a graph.

    Value tables contain the columns of ``pages``, which defaults to ``graph.pages``, plus one column
    per recurrence.
    """

    def __init__(
        self,
        graph: LinkGraph,
        models: Mapping[str, Recurrence],
        pages: DataFrame | None = None,
    ):
        self.graph = graph
        self.pages = graph.pages if pages is None else pages
        self._models, self._weights = dict(models), []
        self._start = []
        self._value = []
        self._surplus = []
        self._next_surplus = []
        for name, model in models.items():
            weight = (
                F.col(model.weight) if isinstance(model.weight, str) else model.weight
            )
            weight = weight if model.senders is None else F.when(model.senders, weight)
            value = model.base + F.coalesce(name, F.lit(0.0))
            self._weights.append(F.coalesce(weight.cast("double"), F.lit(0.0)))
            self._start.append(model.start.alias(name))
            self._value.append(value.alias(name))
            # Encode zero surplus as null, as a step's output does, so all steps generate the same code.
            self._surplus.append(
                F.nullif(F.col(name) - model.base, F.lit(0.0)).alias(name)
            )
            self._next_surplus.append(
                (model.damping * F.sum(value * weight)).alias(name)
            )

    def start(self) -> DataFrame:
        """Return the initial values."""
        return self.pages.select("*", *self._start)

    def advance(self, values: DataFrame, steps: int) -> DataFrame:
        """Run ``steps`` iterations from ``values`` and return the materialized result.

        Only each page's surplus (``value - base``) is kept between steps, and the base is added back
        per edge. Each step therefore needs one join and one shuffle, even for pages with no inflow.
        """
        if steps < 0:
            raise ValueError(f"steps must not be negative, got {steps}")
        graph = self.graph
        if steps == 0:
            return graph.checkpoint(values)
        surplus = values.select(*graph.keys, *self._surplus)
        if self._packed:
            return self._advance_in_tiles(self._with_base(surplus), steps)
        surplus = graph.gather_repeatedly(
            surplus, steps, self._next_surplus, how="left"
        )
        return graph.checkpoint(self._with_base(surplus))

    def run(self, steps: int = STEPS) -> DataFrame:
        """Run ``steps`` iterations from the initial values."""
        if steps > 0 and self._packed:
            return self._advance_in_tiles(self.start(), steps)
        return self.advance(self.start(), steps)

    def _with_base(self, surplus: DataFrame) -> DataFrame:
        joined = self.pages.join(surplus.hint("shuffle_hash"), self.graph.keys, "left")
        return joined.select(*self.pages.columns, *self._value)

    def _advance_in_tiles(self, initial_values: DataFrame, steps: int) -> DataFrame:
        values = iterate_on_tiles(*self._packed, initial_values, steps)
        joined = self.pages.join(values.hint("shuffle_hash"), "page_id", "left")
        filled_cols = {
            name: F.coalesce(name, model.base) for name, model in self._models.items()
        }
        return self.graph.checkpoint(
            joined.select(*self.pages.columns, *alias_columns(filled_cols))
        )

    @cached_property
    def _packed(self) -> tuple[TiledGraph, Mapping[str, Recurrence]] | None:
        """The tiled graph and models that reference its weight columns, or None to use joins."""
        graph, models = self.graph, self._models
        uses_default_weight = all(
            isinstance(m.weight, str) and m.weight == "weight" for m in models.values()
        )
        if uses_default_weight and isinstance(graph, RankGraph) and graph.tiles:
            return graph.tiles, models
        can_tile = len(models) <= _MIN_VECTORS_FOR_TILING and not graph.scope
        if not (can_tile and should_use_tiles(graph.edges, graph.skew.rows)):
            return None
        weights = {
            f"weight_{name}": weight for name, weight in zip(models, self._weights)
        }
        edges = graph.edges.withColumn("page_id", F.col("src"))
        tiles = graph.resources.enter_context(
            TiledGraph(edges.select("src", "dst", *alias_columns(weights)))
        )
        return tiles, {
            name: replace(m, weight=f"weight_{name}") for name, m in models.items()
        }


def run_power_iteration(
    graph: LinkGraph,
    pages: DataFrame,
    models: Mapping[str, Recurrence],
    steps: int = STEPS,
) -> DataFrame:
    """Run recurrences that reference the columns of ``pages``. Other pages contribute nothing."""
    with graph.with_pages(pages) as enriched_graph:
        return PowerIteration(enriched_graph, models).run(steps)


def iterate_on_tiles(
    tiles: TiledGraph, models: Mapping[str, Recurrence], values: DataFrame, steps: int
) -> DataFrame:
    """Run ``steps`` iterations from ``values``. Each model's weight must name a column of ``tiles``.

    Returns ``page_id`` and one column per model, valid until the next unload of the tiles. Pages
    missing from ``values`` contribute nothing.
    """
    # Use internal aliases to avoid collisions with the tiles' own column names.
    names_by_alias = {f"v{i}": name for i, name in enumerate(models)}

    def build_initial_state(aliases: list[str]) -> DataFrame:
        columns = {}
        for alias in aliases:
            model = models[names_by_alias[alias]]
            is_sender = F.lit(True) if model.senders is None else model.senders
            columns[alias] = F.col(names_by_alias[alias]).cast("double")
            columns[f"{alias}_base"] = model.base.cast("double")
            columns[f"{alias}_sends"] = is_sender.eqNullSafe(True)
        return values.select("page_id", *alias_columns(columns))

    def build_step(aliases: list[str]) -> Superstep:
        return _build_matvec_step(
            {alias: models[names_by_alias[alias]] for alias in aliases}
        )

    return tiles.advance_vectors(
        list(names_by_alias), build_initial_state, build_step, steps
    ).toDF("page_id", *models)


def _build_matvec_step(models: Mapping[str, Recurrence]) -> Superstep:
    """Build a matrix-vector superstep. The state needs ``_base`` and ``_sends`` columns per vector."""
    dampings = {name: model.damping for name, model in models.items()}
    weight_cols = {name: model.weight for name, model in models.items()}

    def send(tile: SimpleNamespace, state: ColumnArrays) -> list[np.ndarray]:
        weights = {
            column: get_edge_column(tile, column)
            for column in set(weight_cols.values())
        }
        contributions = (
            gather_source_values(
                tile, np.where(state[f"{name}_sends"], state[name], 0.0)
            )
            * weights[column]
            for name, column in weight_cols.items()
        )
        return build_sum_messages(tile, contributions)

    def receive(
        tile: SimpleNamespace, state: ColumnArrays, messages: list[np.ndarray]
    ) -> ColumnArrays:
        # Collapse constant columns to a single element to shrink the state passed to the next step.
        state = {
            name: array[:1] if (array == array[:1]).all() else array
            for name, array in state.items()
        }
        for name, inflow in zip(dampings, reduce_sum_messages(tile, messages)):
            state[name] = state[f"{name}_base"] + dampings[name] * inflow
        return state

    return Superstep(send, receive)
