"""Compute minimum-cost repairs for many conversations, reusing results for shared suffixes.

A well-formed conversation is either empty or an optional system turn followed by one or more
user/assistant pairs. Its repair depends only on its *signature*, which has one symbol per turn:
the role's initial (``s``, ``u`` or ``a``, or ``x`` for any other role), uppercased if the turn is
truncated, or ``-`` if the turn must be deleted. Signatures with a common suffix share nodes in a
directed acyclic word graph (DAWG). Dynamic programming solves each node once per grammar state,
using the solution of its successor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

FORCED_DELETE_SYMBOL = "-"

# K = keep, R = reassign role, D = delete, I = insert empty turn.
# Retaining a truncated turn adds TRUNCATION_COST.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

START, INTRODUCED, ASKED, ANSWERED = STATES = range(4)

_TRANSITIONS = {
    (START, "s"): INTRODUCED,
    (START, "u"): ASKED,
    (INTRODUCED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}

# Indexed by state: the next state after the expected role, and the edits that end a conversation.
_STATE_AFTER_EXPECTED_ROLE = (ASKED, ASKED, ANSWERED, ASKED)
_CLOSING_EDITS = ("", "II", "I", "")


class EditPath(NamedTuple):
    """An edit sequence ending in ``state``. Sorts by ``cost``, then by edit codes (``audit``)."""

    cost: int
    audit: str
    state: int


def _steps(symbol: str, state: int) -> Iterator[EditPath]:
    """Yield the edit paths that consume one turn.

    At most two insertions precede the turn, because a third would only revisit a state.
    """
    for insertions in ("", "I", "II"):
        next_states = {"D": state}
        if symbol != FORCED_DELETE_SYMBOL:
            next_states |= {
                "K": _TRANSITIONS.get((state, symbol.lower())),
                "R": _STATE_AFTER_EXPECTED_ROLE[state],
            }
        for edit, next_state in next_states.items():
            if next_state is not None:
                edits = insertions + edit
                penalty = TRUNCATION_COST * (symbol.isupper() and edit != "D")
                yield EditPath(
                    sum(map(EDIT_COSTS.get, edits)) + penalty, edits, next_state
                )
        state = _STATE_AFTER_EXPECTED_ROLE[state]


_EDIT_STEPS = {
    symbol: [list(_steps(symbol, state)) for state in STATES] for symbol in "suaxSUAX-"
}


class SuffixGraph:
    """A suffix graph of signatures with the same continuation, built from the last turn backward.

    For each state, a node stores its cost-to-go, its own edits, and the state in which to enter
    the next node. When reversed signatures arrive in ascending order, those that share a node are
    adjacent, so each node is solved once with only one path in memory (Daciuk et al., 2000).

    Args:
        ahead: Cost of the subsequent turns, indexed by state. None if the conversation ends here.
    """

    def __init__(self, ahead: Sequence[int] | None = None):
        closing_paths = [
            EditPath(EDIT_COSTS["I"] * len(edits), edits, ANSWERED)
            for edits in _CLOSING_EDITS
        ]
        self._ahead = ahead
        self._path = [
            (
                [EditPath(ahead[state], "", state) for state in STATES]
                if ahead
                else closing_paths
            )
        ]
        self._latest = ""
        self.nodes_solved = 0

    def repairs(self, reversed_signature: str) -> list[EditPath]:
        """Return the minimum-cost edit path from each start state, given a reversed signature."""
        prefix_length = len(commonprefix([self._latest, reversed_signature]))
        del self._path[prefix_length + 1 :]
        for symbol in reversed_signature[prefix_length:]:
            self._path.append(self._solve(symbol, self._path[-1]))
        self._latest = reversed_signature
        return [self._follow(state) for state in STATES]

    def _solve(self, symbol: str, next_node: list[EditPath]) -> list[EditPath]:
        self.nodes_solved += 1
        return [
            EditPath(
                *min(
                    (cost + next_node[state].cost, edits, state)
                    for cost, edits, state in steps
                )
            )
            for steps in _EDIT_STEPS[symbol]
        ]

    def _follow(self, state: int) -> EditPath:
        cost = self._path[-1][state].cost
        edit_sequence = []
        for node in reversed(self._path):
            _, edits, state = node[state]
            edit_sequence.append(edits)
        return EditPath(
            cost - (self._ahead[state] if self._ahead else 0),
            "".join(edit_sequence),
            state,
        )


def compute_cost_matrix(signature: str) -> np.ndarray:
    """Return the minimum state-to-state costs of a non-empty signature; infinite if unreachable."""

    def get_min_cost(steps: list[EditPath], end_state: int) -> float:
        return min(
            (step.cost for step in steps if step.state == end_state), default=math.inf
        )

    symbol_costs = {
        symbol: np.array(
            [
                [get_min_cost(steps, end_state) for end_state in STATES]
                for steps in _EDIT_STEPS[symbol]
            ]
        )
        for symbol in set(signature)
    }
    return reduce(
        lambda a, b: (a[:, :, None] + b).min(axis=1), map(symbol_costs.get, signature)
    )
