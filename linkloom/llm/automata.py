"""Probabilistic automata inferred from examples by state merging (Carrasco and Oncina, 1994)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

# End-of-sequence marker.
END_SYMBOL = ""


@dataclass(frozen=True)
class Automaton:
    """Per-state transitions from symbol to ``(log probability, next state)``. Starts in state 0."""

    states: list[dict[str, tuple[float, int]]]

    def log_likelihood(
        self, symbols: Iterable[str], unseen_log_prob: float = -math.inf
    ) -> float:
        """Return the sequence's log-likelihood. A missing transition adds ``unseen_log_prob``."""
        total, state = 0.0, 0
        for symbol in (*symbols, END_SYMBOL):
            log_prob, state = self.states[state].get(symbol, (unseen_log_prob, state))
            total += log_prob
        return total


@dataclass(eq=False)
class _State:
    counts: Counter[str] = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)


def infer_automaton(
    examples: Iterable[Sequence[str]], significance: float = 0.01
) -> Automaton:
    """Build the prefix tree of ``examples`` and merge statistically compatible states.

    The most frequent frontier state is processed first. It is merged into the first retained state
    that passes a Hoeffding test at ``significance``, or is retained if none does. The most recently
    retained states are tried first, so a rare branch merges with nearby states, not the root.
    """
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    state_ids = {_build_prefix_tree(examples): 0}
    while frontier := [
        (parent, symbol)
        for parent in state_ids
        for symbol, child in parent.children.items()
        if child not in state_ids
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        state = parent.children[symbol]
        merge_target = next(
            (
                other
                for other in reversed(state_ids)
                if _are_states_compatible(other, state, hoeffding_factor)
            ),
            None,
        )
        if merge_target is None:
            state_ids[state] = len(state_ids)
        else:
            parent.children[symbol] = merge_target
            _fold(merge_target, state)
    return Automaton([_build_transitions(state, state_ids) for state in state_ids])


def _build_transitions(
    state: _State, state_ids: dict[_State, int]
) -> dict[str, tuple[float, int]]:
    total = state.counts.total()
    return {
        symbol: (math.log(count / total), state_ids[state.children.get(symbol, state)])
        for symbol, count in state.counts.items()
    }


def _build_prefix_tree(examples: Iterable[Sequence[str]]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]
        state.counts[END_SYMBOL] += 1
    return root


def _are_states_compatible(
    merge_target: _State, subtree: _State, hoeffding_factor: float
) -> bool:
    """Check that symbol frequencies match within the Hoeffding bound along every shared path."""
    pairs = [(merge_target, subtree)]
    for left, right in pairs:
        left_total = left.counts.total()
        right_total = right.counts.total()
        tolerance = hoeffding_factor * (left_total**-0.5 + right_total**-0.5)
        if tolerance >= 1:
            continue
        for symbol in left.counts | right.counts:
            difference = (
                left.counts[symbol] / left_total - right.counts[symbol] / right_total
            )
            if abs(difference) > tolerance:
                return False
            if symbol in left.children and symbol in right.children:
                pairs.append((left.children[symbol], right.children[symbol]))
    return True


def _fold(merge_target: _State, subtree: _State) -> None:
    pairs = [(merge_target, subtree)]
    for target, source in pairs:
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if symbol in target.children:
                pairs.append((target.children[symbol], child))
            else:
                target.children[symbol] = child
