"""Detect faults in chat conversations and repair their structure at minimum edit cost.

Conversations are split into segments of bounded length, and most fit in one. Segment signatures are
deduplicated before solving and sorted by suffix, so that each task holds whole branches of the
:mod:`suffix graph <linkloom.llm.suffix_graph>`. Segments of a long conversation are also solved in
parallel, after a backward pass over small cost matrices gives each the cost of the remaining turns.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.llm.arrays import let
from linkloom.llm.documents import WHITESPACE_CHARS, WORD_PATTERN
from linkloom.llm.suffix_graph import (
    ASKED,
    FORCED_DELETE_SYMBOL,
    START,
    STATES,
    SuffixGraph,
    compute_cost_matrix,
)
from linkloom.operators.ordering import add_group_row_numbers
from linkloom.operators.skew import SkewProfile, with_group_totals
from linkloom.runtime import scratch_table

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_ROWS_PER_BATCH = 64
_EDIT_PATHS_SCHEMA = "ways array<struct<cost: long, audit: string, state: int>>"


@dataclass(frozen=True)
class RepairedConversations:
    """The result of :func:`repair_conversations`, stored as repaired ``segments``."""

    segments: DataFrame

    def turns(self) -> DataFrame:
        """Return ``(conv_id, turn, role, text, edit, original_turn)``, renumbered from 0.

        ``edit`` is the code of the operation that produced the turn. Inserted turns have a null
        ``original_turn``.
        """
        exploded = F.posexplode("repaired").alias("place", "entry")
        rows = scratch_table(
            self.segments.select("conversation", "segment", exploded), "turns"
        )
        numbered = add_group_row_numbers(rows, "conversation", ["segment", "place"])
        turn = (F.col("position") - 1).alias("turn")
        return numbered.select("conversation.conv_id", turn, "entry.*")

    def report(self) -> DataFrame:
        """Return the :data:`COUNT_COLUMNS`, ``audit`` and ``repaired_sha256`` per ``conv_id``.

        ``gaps`` counts skipped turn numbers, and ``illegal`` counts invalid role transitions
        between adjacent turns. The digest covers the repaired ``role:text`` lines. Hashing is
        sequential, so one task streams all segments of a conversation in small batches.
        """
        lines = F.transform(
            "repaired", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
        )
        text = F.array_join(lines, "\n").cast("binary").alias("text")
        parts = self.segments.select(
            "conversation", "segment", "is_whole", *COUNT_COLUMNS, "audit", text
        )
        digest = F.sha2("text", 256).alias("repaired_sha256")
        single_segment = parts.where("is_whole").select(
            "conversation", *COUNT_COLUMNS, "audit", digest
        )
        multi_segment = _scan_conversations(
            parts.where("NOT is_whole"),
            F.asc("segment"),
            _aggregate_segments,
            single_segment.schema,
        )
        return single_segment.union(multi_segment).select(
            "conversation.conv_id", *single_segment.columns[1:]
        )


def repair_conversations(
    turns: DataFrame, segment_turns: int = 512
) -> RepairedConversations:
    """Repair rows ``(conv_id, turn, role, text)``. ``segment_turns`` does not affect the result.

    A turn gets the first fault that applies: *blank* if it has no words, *duplicate* if its role
    and text appeared earlier, or *truncated* unless it ends in ``.``, ``!`` or ``?``. Roles are
    identified by their first character. Keeping a turn (``K``) costs 0, relabelling it as user or
    assistant (``R``) 2, deleting it (``D``) 3, and inserting an empty turn (``I``) 2. Blank and
    duplicate turns must be deleted, and retaining a truncated turn costs 1 extra. Ties between
    minimum-cost repairs go to the lexicographically smallest sequence of edit codes.

    Turns are ordered by number (nulls first), then role and text, so a repeated row is a duplicate.
    A null role or text is treated as a single space, and null ids form one conversation. Texts are
    compared in full regardless of length. Other columns are ignored, and empty input gives no rows.
    """
    if segment_turns < 1:
        raise ValueError("a segment needs at least one turn")
    segments = scratch_table(
        _build_segments(_with_turn_context(turns), segment_turns), "segments"
    )
    single_segment = segments.where("is_whole")
    multi_segment = segments.where("NOT is_whole")
    keyed_segments = single_segment.withColumns(
        {"problem": _subproblem_key(F.lit("")), "entry": F.lit(START)}
    )
    if multi_segment.isEmpty():
        plans = _solve(keyed_segments)
    else:
        subproblems = scratch_table(
            _build_segment_subproblems(multi_segment), "problems"
        )
        plans = _solve(
            keyed_segments.select("problem").union(subproblems.select("problem"))
        )
        entry_states = scratch_table(
            _with_entry_states(_join_repair_plans(subproblems, plans)), "entries"
        )
        keyed_segments = keyed_segments.unionByName(
            multi_segment.join(entry_states, ["conversation", "segment"])
        )
    with_plans = _join_repair_plans(keyed_segments, plans).withColumn(
        "way", F.col("ways")[F.col("entry")]
    )
    output_columns = [
        "conversation",
        "segment",
        "is_whole",
        *COUNT_COLUMNS[:-1],
        "way.cost",
        "way.audit",
    ]
    return RepairedConversations(
        with_plans.select(*output_columns, _apply_turn_edits().alias("repaired"))
    )


def _with_turn_context(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, ``previous`` turn and position of ``first`` occurrence."""
    role, text = (F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    rows = turns.select(F.struct("conv_id").alias("conversation"), "turn", role, text)
    regular_rows, hot_rows = (skew := SkewProfile.measure(rows, "conversation")).split(
        rows, "conversation"
    )
    sort_keys = ["turn", "role", "text"]
    dedup_keys = ["conversation", "role", "text"]
    turn_window = Window.partitionBy("conversation").orderBy(*sort_keys)
    full_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    turn_summary = F.struct("turn", F.substring("role", 1, 1).alias("initial"))
    context_columns = {
        "position": F.row_number().over(turn_window).cast("long"),
        "group_size": F.count("*").over(full_window),
        "previous": F.lag(turn_summary).over(turn_window),
    }
    first_position = F.min("position")
    windowed = regular_rows.withColumns(context_columns)
    windowed = windowed.withColumn(
        "first", first_position.over(Window.partitionBy(*dedup_keys))
    )
    if hot_rows is None:
        return windowed
    # Conversations too long for one window partition are range-sorted and get context from joins.
    dedup_hash = F.sha2(F.to_json(F.struct(*dedup_keys)), 256)
    numbered = add_group_row_numbers(
        hot_rows, "conversation", sort_keys, skew
    ).withColumn("said", dedup_hash)
    numbered = scratch_table(numbered, "turns")
    next_position = (F.col("position") + 1).alias("position")
    previous_turns = numbered.select(
        "conversation", next_position, turn_summary.alias("previous")
    )
    with_first_position = with_group_totals(
        numbered, "said", {"first": first_position}
    ).drop("said")
    return windowed.unionByName(
        with_first_position.join(previous_turns, ["conversation", "position"], "left")
    )


def _build_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Return one row per ``segment`` with its fault counts, ``signature`` and ``turns``."""
    text = F.col("text")
    fault = F.col("fault")
    role_initial = F.substring("role", 1, 1)
    fault_type = (
        F.when(~text.rlike(WORD_PATTERN), "blank")
        .when(F.col("position") > F.col("first"), "duplicate")
        .when(
            ~F.right(F.rtrim(text, F.lit(WHITESPACE_CHARS)), F.lit(1)).isin(*".!?"),
            "truncated",
        )
    )
    role_code = F.when(role_initial.isin(*"sua"), role_initial).otherwise("x")
    symbol = F.when(fault.isNull(), role_code).when(
        fault == "truncated", F.upper(role_code)
    )
    turn_struct = F.struct(
        "position",
        symbol.otherwise(FORCED_DELETE_SYMBOL).alias("symbol"),
        "turn",
        "role",
        "text",
    )
    gap_size = F.greatest(
        F.col("turn").cast("long") - F.col("previous.turn") - 1, F.lit(0)
    )
    is_valid_transition = F.concat("previous.initial", role_initial).isin(
        "su", "ua", "au"
    )
    segment = F.ceil(F.col("position") / segment_turns).alias("segment")
    return (
        turns.withColumn("fault", fault_type)
        .groupBy(
            "conversation",
            segment,
            (F.col("group_size") <= segment_turns).alias("is_whole"),
        )
        .agg(
            F.sum(gap_size).alias("gaps"),
            *[F.count_if(fault == name).alias(name) for name in FAULT_TYPES],
            F.count_if(~is_valid_transition).alias("illegal"),
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
        )
        .withColumn("signature", F.array_join("turns.symbol", ""))
    )


def _subproblem_key(suffix_costs: Column) -> Column:
    """Build the key that determines a repair: ``suffix_costs``, then the reversed signature."""
    return F.concat(suffix_costs, F.lit("|"), F.reverse("signature"))


def _solve(keyed_segments: DataFrame) -> DataFrame:
    """Return each distinct ``problem``, its ``count`` and best edits per entry state (``ways``)."""
    subproblems = scratch_table(keyed_segments.groupBy("problem").count(), "problems")
    schema = StructType([*subproblems.schema, *StructType.fromDDL(_EDIT_PATHS_SCHEMA)])
    paths_field = to_arrow_schema(schema).field("ways")

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, graph_suffix_costs = SuffixGraph(), ""
        for batch in batches:
            edit_paths = []
            for key in batch["problem"].to_pylist():
                suffix_costs, reversed_signature = key.split("|")
                if suffix_costs != graph_suffix_costs:
                    graph = SuffixGraph(list(map(int, suffix_costs.split())) or None)
                    graph_suffix_costs = suffix_costs
                edit_paths.append(graph.repairs(reversed_signature))
            yield batch.append_column(
                paths_field, pa.array(edit_paths, paths_field.type)
            )

    return scratch_table(
        subproblems.orderBy("problem").mapInArrow(solve_partition, schema), "plans"
    )


def _join_repair_plans(keyed_segments: DataFrame, plans: DataFrame) -> DataFrame:
    return SkewProfile.from_loads(plans, "problem", "count").join(
        keyed_segments, plans.drop("count"), "problem"
    )


def _build_segment_subproblems(parts: DataFrame) -> DataFrame:
    """Return ``(conversation, segment, problem)`` for multi-segment conversations."""

    @F.arrow_udf("array<double>")
    def compute_cost_matrices(signatures: pa.Array) -> pa.Array:
        costs = [
            compute_cost_matrix(signature).ravel()
            for signature in signatures.to_pylist()
        ]
        return pa.array(costs, pa.list_(pa.float64()))

    def add_suffix_costs(reversed_segments: Iterator[dict]) -> Iterator[dict]:
        costs, suffix_costs = (
            np.array([path.cost for path in SuffixGraph().repairs("")]),
            "",
        )
        for segment in reversed_segments:
            yield segment | {"ahead": suffix_costs}
            costs = (np.reshape(segment["matrix"], (len(STATES), -1)) + costs).min(
                axis=1
            )
            # Only relative costs matter, so subtract the minimum to let more segments share a key.
            suffix_costs = " ".join(str(int(cost)) for cost in costs - costs.min())

    keys = ["conversation", "segment"]
    cost_matrices = parts.select(
        *keys, compute_cost_matrices("signature").alias("matrix")
    )
    schema = parts.select(*keys, F.lit("").alias("ahead")).schema
    with_suffix_costs = _scan_conversations(
        cost_matrices, F.desc("segment"), add_suffix_costs, schema
    )
    return parts.join(with_suffix_costs, keys).select(
        *keys, _subproblem_key(F.col("ahead")).alias("problem")
    )


def _with_entry_states(segment_plans: DataFrame) -> DataFrame:
    """Add each segment's ``entry`` state, which is the exit state of the previous segment."""

    def propagate_states(parts: Iterator[dict]) -> Iterator[dict]:
        state = START
        for part in parts:
            yield part | {"entry": state}
            state = part["exits"][state]

    keys = ["conversation", "segment", "problem"]
    exit_states = segment_plans.select(*keys, F.col("ways.state").alias("exits"))
    schema = exit_states.select(*keys, F.lit(START).alias("entry")).schema
    return _scan_conversations(exit_states, F.asc("segment"), propagate_states, schema)


def _apply_turn_edits() -> Column:
    """Apply a segment's selected edit path (``way``) to its ``turns``."""

    def expand_edits(edits: Column, source_index: Column) -> Column:
        non_deletes = F.regexp_extract_all(edits, F.lit("[^D]"), 0)
        return F.transform(
            non_deletes,
            lambda edit: F.struct(edit.alias("edit"), source_index.alias("at")),
        )

    def build_turns(steps: Column) -> Column:
        def build_turn(step: Column, index: Column) -> Column:
            edit = step["edit"]
            original = F.when(step["edit"] != "I", F.get("turns", step["at"]))
            # Roles alternate, so count back from the last turn, whose role the exit state gives.
            is_user = ((F.size(steps) - index) % 2 == 1) == (
                F.col("way.state") == ASKED
            )
            role = (
                F.when(edit == "K", original["role"])
                .when(is_user, "user")
                .otherwise("assistant")
            )
            text = F.coalesce(original["text"], F.lit(""))
            fields = {
                "role": role,
                "text": text,
                "edit": edit,
                "original_turn": original["turn"],
            }
            return F.struct(*[value.alias(name) for name, value in fields.items()])

        return F.transform(steps, build_turn)

    edits_per_turn = F.regexp_extract_all("way.audit", F.lit("I*[^I]|I+"), 0)
    return let(F.flatten(F.transform(edits_per_turn, expand_edits)), build_turns)


def _aggregate_segments(parts: Iterator[dict]) -> Iterator[dict]:
    counts = Counter()
    audit = []
    digest = hashlib.sha256()
    separator = b""
    for part in parts:
        counts.update({name: part[name] for name in COUNT_COLUMNS})
        audit.append(part["audit"])
        if part["text"]:
            digest.update(separator + part["text"])
            separator = b"\n"
    yield {
        **part,
        **counts,
        "audit": "".join(audit),
        "repaired_sha256": digest.hexdigest(),
    }


def _scan_conversations(
    parts: DataFrame,
    order: Column,
    scan: Callable[[Iterator[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Stream each conversation's ``parts`` in ``order`` through ``scan``, in small batches."""
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        results = (
            row
            for _, group in groupby(rows, itemgetter("conversation"))
            for row in scan(group)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    partitioned = parts.repartition("conversation").sortWithinPartitions(
        "conversation", order
    )
    return partitioned.mapInArrow(scan_partition, schema)
