"""Tests for conversation repair. All chat turns and their defects are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import pytest

from linkloom.llm import queries
from linkloom.llm.conversation_repair import repair_conversations
from linkloom.llm.suffix_graph import START, SuffixGraph
from tests.llm import brute_force
from tests.llm.support import SCHEMAS, read_corpus_table
from tests.support import collect_by_key, create_df, collect_tuples

ROLES = ["user", "assistant"] * 4 + ["system", "agent", "User", "tool", "", None]


def generate_conversation(seed, conv_id, length):
    rng = random.Random(seed)
    texts = ["", " \t", None, "Again.", "Again. ", "Why? \n", "No end "]
    for turn in range(length):
        role = ROLES[turn % 2] if rng.random() < 0.5 else rng.choice(ROLES)
        text = rng.choice([f"Line {turn}."] * 3 + [f"Line {turn}", rng.choice(texts)])
        yield conv_id, rng.choice([2 * turn] * 8 + [turn, None]), role, text


def expected_repairs(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, *turn in rows:
        turns_by_conv[conv_id].append(turn)
    return {
        conv_id: brute_force.repair_conversation(turns)
        for conv_id, turns in turns_by_conv.items()
    }


def brute_force_min_repair(signature):
    """Find the cheapest repair, trying every edit per turn and up to two insertions per position."""
    edit_options = [("", "I", "II"), "DKR"] * len(signature) + [("", "I", "II")]
    valid_repairs = []
    for edit_script in map("".join, product(*edit_options)):
        symbols, initials, cost = iter(signature), "", 0
        for edit in edit_script:
            symbol = "new" if edit == "I" else next(symbols)
            expected_role = "a" if initials.endswith("u") else "u"
            if edit != "D":
                initials += (
                    symbol.lower() if edit == "K" or symbol == "-" else expected_role
                )
            cost += {"D": 3, "K": 0}.get(edit, 2) + (symbol.isupper() and edit != "D")
        if re.fullmatch("(s?(ua)+)?", initials):
            valid_repairs.append((cost, edit_script))
    return min(valid_repairs)


def test_suffix_graph_matches_exhaustive_search():
    graph = SuffixGraph()
    signatures = [
        "".join(symbols) for n in range(4) for symbols in product("suaxA-", repeat=n)
    ]
    for reversed_signature in sorted(signatures):
        assert graph.repairs(reversed_signature)[START][:2] == brute_force_min_repair(
            reversed_signature[::-1]
        )


def test_each_shared_suffix_is_solved_once():
    rng, graph = random.Random(0), SuffixGraph()
    signatures = [
        "".join(rng.choices("uaU-", k=n % 6)) + "ua" * (n % 40) for n in range(2000)
    ]
    for reversed_signature in sorted(signature[::-1] for signature in signatures):
        graph.repairs(reversed_signature)
    suffixes = {
        signature[i:] for signature in signatures for i in range(len(signature))
    }
    assert graph.nodes_solved == len(suffixes) < sum(map(len, signatures)) / 20


@pytest.mark.parametrize("segment_turns", [3, 512])
def test_repairs_match_brute_force_for_any_segment_size(spark, hot_keys, segment_turns):
    rows = [
        row
        for n in range(200)
        for row in generate_conversation(n, n or None, 1 + n % 9)
    ]
    rows += [
        *generate_conversation(1000, 1000, 500),
        *[(1000, 7, "user", "Again.")] * 40,
    ]
    rows += [(2000, 0, "user", "x" * 500_000 + suffix) for suffix in ("a.", "b.", "b.")]
    expected = expected_repairs(rows)
    repaired = repair_conversations(
        create_df(spark, rows, SCHEMAS["conversations"]), segment_turns
    )
    assert collect_by_key(repaired.report()) == {
        key: report for key, (report, _) in expected.items()
    }
    expected_turns = {
        (key, n): turn
        for key, (_, turns) in expected.items()
        for n, turn in enumerate(turns)
    }
    assert {
        row[:2]: row[2:4] for row in collect_tuples(repaired.turns())
    } == expected_turns


def test_repaired_turns_record_edit_and_source_turn(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        *[(1, 1, "user", "Hi")] * 2,
        (1, 2, "tool", "Hello."),
    ]
    rows += [(1, 5, "user", "So?"), (1, 6, "assistant", "No."), (1, 7, "user", "Why?")]
    repaired = repair_conversations(create_df(spark, rows, SCHEMAS["conversations"]))
    assert collect_by_key(repaired.report())[1][:7] == (2, 0, 1, 1, 3, 8, "KKDRKKKI")
    assert sorted(collect_tuples(repaired.turns())) == [
        (1, 0, "system", "Be brief.", "K", 0),
        (1, 1, "user", "Hi", "K", 1),
        (1, 2, "assistant", "Hello.", "R", 2),
        (1, 3, "user", "So?", "K", 5),
        (1, 4, "assistant", "No.", "K", 6),
        (1, 5, "user", "Why?", "K", 7),
        (1, 6, "assistant", "", "I", None),
    ]


def test_expected_conversation_without_turns_is_reported_as_empty(spark):
    rows = [*generate_conversation(1, 1, 4), *generate_conversation(2, None, 4)]
    conv_ids_df = create_df(spark, [(1,), (1,), (2,), (None,)], "conv_id bigint")
    actual = collect_by_key(
        queries.build_repair_report(
            create_df(spark, rows, SCHEMAS["conversations"]), conv_ids_df
        )
    )
    expected = {key: report for key, (report, _) in expected_repairs(rows).items()}
    assert actual == expected | {2: (0, 0, 0, 0, 0, 0, "", brute_force.hex_digest(""))}


def test_query_matches_brute_force(spark, sample_dir):
    expected = expected_repairs(
        row.values() for row in read_corpus_table(sample_dir, "conversations")
    )
    actual = collect_by_key(queries.conversation_repair(spark, sample_dir))
    assert actual == {key: report for key, (report, _) in expected.items()}
