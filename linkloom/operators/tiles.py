"""Block sparse matrix representation of a large graph, for iterative algorithms.

Pages are hash-partitioned into blocks. A block's outgoing edges are packed into arrays once, as one
tile, or as several if the block contains a hot source. Each step then cogroups the cached tiles
with the previous step's messages. Sender and receiver agree on the page order up front, so the
shuffle carries only values, and no task has to hash or sort one row per edge again.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.operators.frames import union_all
from linkloom.operators.graph import STEPS_PER_CHECKPOINT, fixed_partitioning
from linkloom.operators.skew import SkewProfile
from linkloom.runtime import (
    RollingCheckpointer,
    register_pickle_by_value,
    sql_settings,
    task_count,
)

# Below this edge count, one join per step is cheaper than building tiles.
MIN_EDGES = 1_000_000

# Larger tiles would pre-aggregate more before the shuffle, but exceed Python worker memory.
EDGES_PER_TILE = 2_000_000

# Exchanging messages for more vectors at once would also exceed worker memory.
VECTORS_PER_EXCHANGE = 4

# Edges are partitioned into tiles in chunks of this many bytes, regardless of input split size.
_BYTES_PER_DEAL = 16_000_000

# Row count already bounds batches of narrow rows. Any lower limit adds a size check per row.
_UNWEIGHED_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1}

_PARCEL = "tile int, content binary"
_MAIL = "tile int, sender int, content binary"
_EXCERPT = "block bigint, content binary"
_OWN_STATE = -1

ColumnArrays = dict[str, np.ndarray]

# Maps (tile, state, incoming messages) to (next state, outgoing messages).
MessageHandler = Callable[[SimpleNamespace, Any, list], tuple[Any, Iterable]]

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Superstep:
    """One round of message passing. Both functions run on executors and take the tile first.

    A tile holds the columns of its block's ``pages``, and its edges grouped by source page, with
    run lengths in ``degrees``. An edge's ``kind`` indexes ``kinds``, the distinct rows of edge
    attributes. Its ``slot`` indexes the tile's distinct targets, which ``borders`` splits by block.
    ``inboxes`` maps the slots of each sending tile to local page indices.

    Attributes:
        send: Builds one message per block from the state of this block's pages.
        receive: Computes the next state from that state and the messages from all tiles.
            Does not read edges.
    """

    send: Callable[[SimpleNamespace, ColumnArrays], Iterable[Any]]
    receive: Callable[[SimpleNamespace, ColumnArrays, list], ColumnArrays]


def should_use_tiles(edges: DataFrame, rows: int) -> bool:
    """Return whether the estimated ``rows`` justify tiling and both endpoint columns are bigint."""
    return rows >= MIN_EDGES and {"bigint"} == {
        t for _, t in edges.select("src", "dst").dtypes
    }


class TiledGraph:
    """A graph with its edges packed into tiles. States are valid until the ``with`` block exits.

    Args:
        edges: ``src``, ``dst`` and numeric attribute columns. Null attributes become NaN.
        pages: All source pages and any other participating pages, with non-null numeric
            columns. By default, pages are inferred from the edge endpoints.
        skew: The distribution of edges over ``src``. If given, the edges are scanned only once,
            and each block is a single tile unless there are hot sources.
        split: Normalize each attribute by its per-source sum. Requires that no source is hot.
    """

    def __init__(
        self,
        edges: DataFrame,
        pages: DataFrame | None = None,
        skew: SkewProfile | None = None,
        split: bool = False,
    ):
        if split and (skew is None or skew.hot is not None):
            raise ValueError(
                "a tile can split only the weights of sources that it holds whole"
            )
        self._spark = spark = edges.sparkSession
        self._details = edges.drop("src", "dst").columns
        rows = edges.count() if skew is None else skew.rows
        parallelism = min(
            task_count(spark, rows), spark.sparkContext.defaultParallelism
        )
        self._blocks = max(parallelism, math.ceil(rows / EDGES_PER_TILE))
        self._firsts = tile_offsets = list(
            accumulate(self._shares(edges, rows, skew), initial=0)
        )
        self._layout = SkewProfile(rows, tile_offsets[-1])
        self._relays: list[RollingCheckpointer] = []
        self._unloaded = self.relay()

        first_tile, end_tile = self._tile_range(self._block("src"))
        hash_cols = [
            name for name, dtype in edges.dtypes if dtype not in ("double", "float")
        ]
        tile = (
            first_tile + F.pmod(F.xxhash64(*hash_cols), end_tile - first_tile)
        ).cast("int")
        tiled_edges = edges.withColumns({"tile": tile, "block": self._block("dst")})
        if infer_pages := pages is None:
            tile_pages = spark.range(tile_offsets[-1], numPartitions=1).selectExpr(
                "int(id) AS tile"
            )
        else:
            tile_pages = self._copies(pages, self._block("page_id"))
        edge_batches = tiled_edges.mapInArrow(_pack_edge_batches, _PARCEL)
        edge_schema = tiled_edges.drop("tile").schema
        cogrouped = self._by_tile(tile_pages).cogroup(self._by_tile(edge_batches))
        packed = cogrouped.applyInArrow(
            lambda key, page_rows, batch_rows: _pack(
                key,
                page_rows,
                _unpack_edge_batches(batch_rows, edge_schema),
                tile_offsets,
                split,
            ),
            _MAIL,
        )
        checkpointer = self.relay()
        with fixed_partitioning(spark, self._layout), sql_settings(
            spark, _UNWEIGHED_BATCHES
        ):
            packed = self._by_tile(checkpointer.keep(packed))
            routed = packed.applyInArrow(
                lambda message_rows: _build_routing_table(message_rows, infer_pages),
                _MAIL,
            )
            partitioned = routed.repartitionById(tile_offsets[-1], "tile")
            self._tiles = checkpointer.keep(
                partitioned.sortWithinPartitions("tile")
            ).persist()

    def __enter__(self) -> TiledGraph:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.unpersist()

    def unpersist(self) -> None:
        """Release the cached tiles and all of their checkpointed states."""
        self._tiles.unpersist()
        while self._relays:
            self._relays.pop().clear()

    def relay(self) -> RollingCheckpointer:
        """Create a checkpointer for a loop's latest state, released along with the tiles."""
        self._relays.append(RollingCheckpointer())
        return self._relays[-1]

    def store(self, rows: DataFrame, checkpointer: RollingCheckpointer) -> DataFrame:
        """Materialize ``rows`` in one job, replacing the previous checkpoint."""
        with fixed_partitioning(self._spark, self._layout):
            return checkpointer.keep(rows)

    def endpoints(self) -> DataFrame:
        """Return the inferred pages: ``page_id``, ``has_links`` and ``in_<name>`` flags.

        Each flag is true if any of the page's edges has a value for that attribute.
        """
        names = ["has_links", *[f"in_{name}" for name in self._details]]
        tile_offsets = self._firsts
        rows = self._tiles.groupBy("tile").applyInArrow(
            lambda tile_rows: _export_state(
                tile_rows, tile_rows.slice(0, 0), names, tile_offsets
            ),
            _build_page_schema(names, "boolean"),
        )
        return self.store(rows, self.relay())

    def load(self, values: DataFrame) -> DataFrame:
        """Build a state from the columns of ``values``, filling missing pages with zeros."""
        replicated = self._by_tile(self._copies(values, self._block("page_id")))
        cogrouped = self._tiles.groupBy("tile").cogroup(replicated)
        return cogrouped.applyInArrow(
            lambda tile_rows, rows: _load_state(tile_rows, rows), _MAIL
        )

    def advance(
        self,
        state: DataFrame,
        step: Superstep,
        steps: int,
        checkpointer: RollingCheckpointer,
        per_job: int = STEPS_PER_CHECKPOINT,
    ) -> DataFrame:
        """Run ``steps`` supersteps and return the new state, replacing the previous checkpoint."""
        for completed in range(0, steps, per_job):
            for _ in range(min(per_job, steps - completed)):
                state = self.exchange(
                    state, _make_step_handler(step.receive, step.send)
                )
            state = self.store(
                self.exchange(state, _make_step_handler(step.receive, None)),
                checkpointer,
            )
        return state

    def advance_vectors(
        self,
        names: list[str],
        start: Callable[[list[str]], DataFrame],
        make_step: Callable[[list[str]], Superstep],
        steps: int,
        max_per_job: int = STEPS_PER_CHECKPOINT,
    ) -> DataFrame:
        """Run ``steps`` supersteps on independent vectors and return them as :meth:`unload` does.

        Vectors are processed in small groups, calling ``start`` and ``make_step`` with each group's
        ``names``, so neither task memory nor shuffle data on disk grows with the number of vectors.
        """
        checkpointers, states = [], []
        for offset in range(0, len(names), VECTORS_PER_EXCHANGE):
            group = names[offset : offset + VECTORS_PER_EXCHANGE]
            per_job = min(max_per_job, math.ceil(STEPS_PER_CHECKPOINT / len(group)))
            checkpointers.append(checkpointer := self.relay())
            states.append(
                self.advance(
                    self.load(start(group)),
                    make_step(group),
                    steps,
                    checkpointer,
                    per_job,
                )
            )
        rows = self.unload(union_all(states), names, "double")
        for checkpointer in checkpointers:
            checkpointer.clear()
        return rows

    def unload(self, state: DataFrame, names: Sequence[str], kind: str) -> DataFrame:
        """Return ``page_id`` and the named arrays of ``state`` as columns of type ``kind``.

        The result is valid until the next call.
        """
        grouped_state = self._by_tile(state.where(F.col("sender") == _OWN_STATE))
        cogrouped = self._tiles.groupBy("tile").cogroup(grouped_state)
        tile_offsets = self._firsts
        schema = _build_page_schema(names, kind)
        rows = cogrouped.applyInArrow(
            lambda tile_rows, state_rows: _export_state(
                tile_rows, state_rows, names, tile_offsets
            ),
            schema,
        )
        return self.store(rows, self._unloaded)

    def exchange(
        self, messages: DataFrame, handler: MessageHandler, reverse: bool = False
    ) -> DataFrame:
        """Run ``handler`` on every tile, given a state or the output of a previous exchange.

        The handler sends one message per block. Tiles with inferred pages can also send in
        ``reverse``, one message per inbox; every tile then receives one message from each block.
        """
        tile_offsets = self._firsts
        cogrouped = self._tiles.groupBy("tile").cogroup(self._by_tile(messages))
        return cogrouped.applyInArrow(
            lambda tile_rows, message_rows: _run_handler(
                tile_rows, message_rows, handler, reverse, tile_offsets
            ),
            _MAIL,
        )

    def excerpt(self, state: DataFrame, name: str) -> DataFrame:
        """Extract entry ``name`` from a checkpointed ``state``, omitting blocks where it is empty."""
        tile_offsets = self._firsts
        state_df = state.where(F.col("sender") == _OWN_STATE)
        return state_df.mapInArrow(
            lambda batches: _extract_state_entries(batches, name, tile_offsets),
            _EXCERPT,
        )

    def total(self, state: DataFrame, name: str) -> float:
        """Sum the scalar entry ``name`` over all blocks of a checkpointed ``state``."""
        partial_sums = self.excerpt(state, name).collect()
        return math.fsum(pickle.loads(row.content)[name] for row in partial_sums)

    def deliver(self, messages: DataFrame, entries: DataFrame) -> DataFrame:
        """Append :meth:`excerpt` output from any graph with the same blocks as the last message."""
        replicated = self._copies(entries, F.col("block"))
        return messages.union(
            replicated.select("tile", F.lit(self._firsts[-1]), "content")
        )

    def _shares(
        self, edges: DataFrame, rows: int, skew: SkewProfile | None
    ) -> list[int]:
        """Return the number of tiles for each block."""
        if skew is None:
            base_tiles, shares_df = 0, edges.groupBy(self._block("src")).agg(
                F.count("*") / max(rows, 1)
            )
        elif skew.hot is None:
            return [1] * self._blocks
        else:
            base_tiles, shares_df = 1, skew.hot_shares("src").groupBy(
                self._block("src")
            ).sum("share")
        # Safe to collect: one row per block.
        shares = dict(shares_df.collect())
        num_blocks = self._blocks
        return [
            max(1, base_tiles + round(shares.get(n, 0) * num_blocks))
            for n in range(num_blocks)
        ]

    def _block(self, page_col: str) -> Column:
        return F.pmod(F.xxhash64(page_col), F.lit(self._blocks)).cast("int")

    def _tile_range(self, block: Column) -> tuple[Column, Column]:
        # Spark constant-folds this literal into an array; a list would cost one JVM call per block.
        tile_offsets = F.split(F.lit(",".join(map(str, self._firsts))), ",").cast(
            "array<int>"
        )
        return tile_offsets[block], tile_offsets[block + 1]

    def _copies(self, rows: DataFrame, block: Column) -> DataFrame:
        first_tile, end_tile = self._tile_range(block)
        return rows.withColumn("tile", F.explode(F.sequence(first_tile, end_tile - 1)))

    def _by_tile(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(self._firsts[-1], "tile").groupBy("tile")


def gather_source_values(tile: SimpleNamespace, values: np.ndarray) -> np.ndarray:
    """Return the source page's value for each edge."""
    return values.repeat(tile.degrees)


def get_edge_column(tile: SimpleNamespace, name: str) -> np.ndarray:
    """Return an edge attribute column, with nulls replaced by zero."""
    return np.nan_to_num(tile.kinds[name]).take(tile.kind)


def downcast_unsigned(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest lossless dtype, if they fit in 32 bits."""
    max_value = counts.max(initial=0)
    return (
        counts.astype(np.min_scalar_type(int(max_value)))
        if max_value < 2**32
        else counts
    )


def dictionary_encode(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each row's index into them."""
    encoded = pa.array(column).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def build_sum_messages(
    tile: SimpleNamespace, edge_values: Iterable[np.ndarray]
) -> list[np.ndarray]:
    """Sum ``edge_values`` (one array per vector) by target and return one message per block."""
    sums = [np.bincount(tile.slot, values, tile.borders[-1]) for values in edge_values]
    return [
        np.stack([row[start:end] for row in sums])
        for start, end in pairwise(tile.borders)
    ]


def reduce_sum_messages(
    tile: SimpleNamespace, messages: list[np.ndarray]
) -> list[np.ndarray]:
    """Reduce all tiles' :func:`build_sum_messages` output to per-page totals for each vector."""
    size = len(tile.pages["page_id"])
    target_indices = np.concatenate(tile.inboxes, dtype=np.intp)
    partial_sums = np.concatenate(messages, axis=1)
    return [
        np.bincount(target_indices, row, size)[:size].astype(float)
        for row in partial_sums
    ]


def _build_page_schema(names: Sequence[str], kind: str) -> str:
    return ", ".join(["page_id bigint", *[f"`{name}` {kind}" for name in names]])


def _to_arrays(rows: pa.Table, *exclude: str) -> ColumnArrays:
    return {
        name: rows[name].to_numpy() for name in rows.column_names if name not in exclude
    }


def _to_page_arrays(rows: pa.Table) -> ColumnArrays:
    _, order = np.unique(rows["page_id"].to_numpy(), return_index=True)
    return {name: column[order] for name, column in _to_arrays(rows, "tile").items()}


def _find_positions(ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    """Return each id's index in ``lookup_ids``, or ``len(lookup_ids)`` if it is missing."""
    return (
        pc.index_in(pa.array(ids), pa.array(lookup_ids))
        .fill_null(len(lookup_ids))
        .to_numpy()
    )


def _sorted_unique(ids: np.ndarray) -> np.ndarray:
    return np.sort(pc.unique(pa.array(ids)).to_numpy())


def _encode_edge_attributes(
    details: pa.Table, sources: np.ndarray, split: bool
) -> tuple[ColumnArrays, np.ndarray]:
    """Dictionary-encode ``details``, returning its distinct rows and each edge's index into them.

    Graph variants agree on most edges, so any number of them costs one small code per edge.
    """

    def get_values(name: str) -> np.ndarray:
        values = details[name].to_numpy()
        return (
            values / np.bincount(sources, np.fmax(values, 0))[sources]
            if split
            else values
        )

    codes = np.zeros(len(sources), np.int64)
    representatives = np.arange(min(len(sources), 1))
    dictionary = {}
    for name in details.column_names:
        values = get_values(name)
        if not np.array_equal(values[representatives][codes], values, equal_nan=True):
            code_pairs, codes = dictionary_encode(
                codes << 32 | dictionary_encode(values)[1]
            )
            representatives = np.empty(len(code_pairs), np.intp)
            representatives[codes] = np.arange(len(codes))
            dictionary = {
                attr: entries[code_pairs >> 32] for attr, entries in dictionary.items()
            }
        dictionary[name] = values[representatives]
    return dictionary, downcast_unsigned(codes)


def _compute_endpoint_flags(
    tile: SimpleNamespace, endpoint_indices: np.ndarray, size: int, are_sources: bool
) -> ColumnArrays:
    """Compute a tile's partial :meth:`TiledGraph.endpoints` flags from one endpoint per edge."""
    flags = {"has_links": np.full(size, are_sources)}
    for name, values in tile.kinds.items():
        flags[f"in_{name}"] = np.zeros(size, bool)
        flags[f"in_{name}"][endpoint_indices[~np.isnan(values).take(tile.kind)]] = True
    return flags


def _serialize_messages(
    tile_id: int, state: Any, messages: Iterable = (), tile_offsets: Sequence[int] = ()
) -> pa.Table:
    """Serialize a tile's ``state`` addressed to itself, and each message to its block's tiles."""
    receivers = [tile_id]
    payloads = [pickle.dumps(state, pickle.HIGHEST_PROTOCOL)]
    for message, (first_tile, end_tile) in zip(messages, pairwise(tile_offsets)):
        receivers += range(first_tile, end_tile)
        payloads += [pickle.dumps(message, pickle.HIGHEST_PROTOCOL)] * (
            end_tile - first_tile
        )
    senders = [_OWN_STATE] + [tile_id] * (len(receivers) - 1)
    return pa.table(
        {
            "tile": pa.array(receivers, pa.int32()),
            "sender": pa.array(senders, pa.int32()),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_messages(message_rows: pa.Table) -> list:
    """Deserialize payloads in sender order, own state first, so shuffle order never affects sums."""
    order = np.argsort(message_rows["sender"].to_numpy())
    return [
        pickle.loads(message_rows["content"][int(row)].as_buffer()) for row in order
    ]


def _pack_edge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each chunk of edges into one row per tile, to avoid a per-edge shuffle and sort."""
    batches = iter(batches)
    for first_batch in batches:
        buffered = [first_batch]
        num_bytes = first_batch.nbytes
        while (
            num_bytes < _BYTES_PER_DEAL and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            num_bytes += batch.nbytes
        edges = pa.Table.from_batches(buffered).combine_chunks()
        edge_tiles = edges["tile"].to_numpy()
        order, counts = np.argsort(
            downcast_unsigned(edge_tiles), kind="stable"
        ), np.bincount(edge_tiles)
        tile_ids, starts = np.flatnonzero(counts), counts.cumsum() - counts
        for sorted_batch in edges.drop_columns("tile").take(order).to_batches():
            payloads = [
                sorted_batch.slice(starts[n], counts[n]).serialize().to_pybytes()
                for n in tile_ids
            ]
            yield pa.record_batch(
                {
                    "tile": pa.array(tile_ids, pa.int32()),
                    "content": pa.array(payloads, pa.binary()),
                }
            )


def _unpack_edge_batches(batch_rows: pa.Table, columns: StructType) -> pa.Table:
    schema = to_arrow_schema(columns)
    batches = [
        pa.ipc.read_record_batch(payload.as_buffer(), schema)
        for payload in batch_rows["content"]
    ]
    return pa.Table.from_batches(batches, schema)


def _pack(
    key: tuple, pages: pa.Table, edges: pa.Table, tile_offsets: list[int], split: bool
) -> pa.Table:
    """Build a tile and send each block its targets there, followed by any inferred sources."""
    tile_id = key[0].as_py()
    src_ids = edges["src"].to_numpy()
    infer_pages = "page_id" not in pages.column_names
    local_pages = (
        {"page_id": _sorted_unique(src_ids)} if infer_pages else _to_page_arrays(pages)
    )
    targets, target_indices = np.unique(edges["dst"].to_numpy(), return_inverse=True)
    blocks, slots = np.empty((2, len(targets)), np.int32)
    blocks[target_indices] = edges["block"].to_numpy()
    order = np.argsort(downcast_unsigned(blocks), kind="stable")
    slots[order] = np.arange(len(targets))
    sources = _find_positions(src_ids, local_pages["page_id"])
    size = len(local_pages["page_id"])
    source_order = np.argsort(sources)
    dictionary, codes = _encode_edge_attributes(
        edges.drop_columns(["src", "dst", "block"]), sources, split
    )
    tile = SimpleNamespace(
        pages=local_pages,
        kinds=dictionary,
        kind=codes[source_order],
        degrees=np.bincount(sources, minlength=size).astype(np.int32),
        slot=slots[target_indices][source_order],
        borders=np.searchsorted(blocks[order], np.arange(len(tile_offsets))),
    )
    target_pages = {"page_id": targets[order]}
    if infer_pages:
        target_pages |= _compute_endpoint_flags(tile, tile.slot, len(targets), False)
    messages = [
        [{name: column[start:end] for name, column in target_pages.items()}]
        for start, end in pairwise(tile.borders)
    ]
    if infer_pages:
        local_block = np.searchsorted(tile_offsets, tile_id, "right") - 1
        messages[local_block].append(
            local_pages
            | _compute_endpoint_flags(tile, sources[source_order], size, True)
        )
    return _serialize_messages(tile_id, tile, messages, tile_offsets)


def _build_routing_table(message_rows: pa.Table, infer_pages: bool) -> pa.Table:
    """Add ``inboxes`` to a tile. A block with no pages has no tile, so its messages are dropped."""
    if pc.min(message_rows["sender"]).as_py() != _OWN_STATE:
        return message_rows.slice(0, 0)
    tile, *messages = _deserialize_messages(message_rows)
    if infer_pages:
        _expand_tile_pages(
            tile, [endpoints for message in messages for endpoints in message]
        )
    targets = [message[0]["page_id"] for message in messages]
    positions = _find_positions(np.concatenate(targets), tile.pages["page_id"])
    tile.inboxes = np.split(positions, np.cumsum(list(map(len, targets)))[:-1])
    return _serialize_messages(message_rows["tile"][0].as_py(), tile)


def _expand_tile_pages(
    tile: SimpleNamespace, inferred_pages: list[ColumnArrays]
) -> None:
    """Expand a tile's pages from its own sources to all pages inferred for its block."""
    endpoints = {
        name: np.concatenate([part[name] for part in inferred_pages])
        for name in inferred_pages[0]
    }
    ids = _sorted_unique(endpoints["page_id"])
    positions = _find_positions(endpoints.pop("page_id"), ids)
    degrees = np.zeros(len(ids), np.int32)
    degrees[np.searchsorted(ids, tile.pages["page_id"])] = tile.degrees
    flags = {
        name: np.bincount(positions[flag], minlength=len(ids)) > 0
        for name, flag in endpoints.items()
    }
    tile.pages, tile.degrees = {"page_id": ids, **flags}, degrees


def _load_state(tile_rows: pa.Table, rows: pa.Table) -> pa.Table:
    if not tile_rows.num_rows:
        return tile_rows
    [tile], columns = _deserialize_messages(tile_rows), _to_arrays(rows, "tile")
    positions = _find_positions(tile.pages["page_id"], columns.pop("page_id"))
    state = {
        name: np.pad(column, (0, 1))[positions] for name, column in columns.items()
    }
    return _serialize_messages(tile_rows["tile"][0].as_py(), state)


def _make_step_handler(receive: Callable, send: Callable | None) -> MessageHandler:
    def handle_messages(
        tile: SimpleNamespace, state: ColumnArrays, messages: list
    ) -> tuple[ColumnArrays, Iterable]:
        if messages:
            state = receive(tile, state, messages)
            messages.clear()
        if send is None:
            return state, ()
        tile.slot = tile.slot.astype(np.intp)
        return state, send(tile, state)

    return handle_messages


def _run_handler(
    tile_rows: pa.Table,
    message_rows: pa.Table,
    handler: MessageHandler,
    reverse: bool,
    tile_offsets: Sequence[int],
) -> pa.Table:
    if not tile_rows.num_rows:
        return message_rows.slice(0, 0)
    tile_id, [tile], (state, *messages) = (
        tile_rows["tile"][0].as_py(),
        _deserialize_messages(tile_rows),
        _deserialize_messages(message_rows),
    )
    state, messages = handler(tile, state, messages)
    if reverse:
        tile_offsets = range(tile_offsets[-1] + 1) if tile_id in tile_offsets else ()
    return _serialize_messages(tile_id, state, messages, tile_offsets)


def _extract_state_entries(
    batches: Iterable[pa.RecordBatch], name: str, tile_offsets: list[int]
) -> Iterable:
    for batch in batches:
        for tile_id, content in zip(batch["tile"].to_pylist(), batch["content"]):
            if tile_id in tile_offsets and (
                entry := pickle.loads(content.as_buffer())[name]
            ):
                payload = pickle.dumps({name: entry}, pickle.HIGHEST_PROTOCOL)
                yield pa.record_batch(
                    {"block": [tile_offsets.index(tile_id)], "content": [payload]}
                )


def _export_state(
    tile_rows: pa.Table,
    state_rows: pa.Table,
    names: Sequence[str],
    tile_offsets: list[int],
) -> pa.Table:
    """Return one row per page. A block's tiles hold identical state, so only the first emits rows."""
    [tile] = _deserialize_messages(tile_rows)
    columns = {
        name: column
        for part in (tile.pages, *_deserialize_messages(state_rows))
        for name, column in part.items()
    }
    rows = pa.table({name: columns[name] for name in ("page_id", *names)})
    return rows if tile_rows["tile"][0].as_py() in tile_offsets else rows.slice(0, 0)
