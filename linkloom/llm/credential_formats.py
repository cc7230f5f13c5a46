"""Credential format detection, using one learned probabilistic automaton per credential kind."""

from __future__ import annotations

import math
import random
import string
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from linkloom.llm.automata import END_SYMBOL, Automaton, infer_automaton

# Label for negative examples, i.e. values that are not credentials.
NON_SECRET_KIND = "ordinary"

# A byte that never occurs in UTF-8. It terminates every text, and no candidate can span it.
SEPARATOR_BYTE = b"\xff"

_BASE62 = string.ascii_letters + string.digits

# Publicly documented token formats: prefix, alphabet and length of the random part.
KNOWN_TOKEN_FORMATS = {
    "aws_session_key": ("ASIA", string.ascii_uppercase + "234567", 16),
    "github_token": ("ghp_", _BASE62, 36),
    "gitlab_token": ("glpat-", _BASE62 + "_-", 20),
    "google_api_key": ("AIza", _BASE62 + "_-", 35),
    "npm_token": ("npm_", _BASE62, 36),
    "stripe_key": ("sk_live_", _BASE62, 24),
    "upper_hex": ("", "0123456789ABCDEF", 40),
}

# Automata operate on character classes, since no sample covers every character in every state.
_CHAR_CLASSES = (
    "0123456789",
    "abcdef",
    "ABCDEF",
    "ghijklmnopqrstuvwxyz",
    "GHIJKLMNOPQRSTUVWXYZ",
)
_BYTE_TO_SYMBOL = [
    next((chars for chars in _CHAR_CLASSES if chr(byte) in chars), chr(byte))
    for byte in range(255)
]

# Defines word boundaries: a candidate cannot be directly preceded or followed by these bytes.
_IS_WORD_BYTE = np.isin(np.arange(256), list(f"{_BASE62}_+-".encode()))

# Log probability that background models assign to a symbol never observed in a given state.
_UNSEEN_LOG_PROB = math.log(1e-3)

# How far a credential may score below the least likely training example, in nats per character.
_TOLERANCE = 0.25

# Negative examples with at least these log odds are treated as unlabeled credentials.
_SUSPICIOUS_ODDS_THRESHOLD = 4.0


def _to_symbols(value: bytes) -> list[str]:
    return [_BYTE_TO_SYMBOL[byte] for byte in value]


class _TransitionTables(NamedTuple):
    """An automaton as arrays indexed by state and byte, for vectorized scoring of candidates."""

    step: np.ndarray
    onward: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, automaton: Automaton, unseen: float = -math.inf) -> _TransitionTables:
        states = enumerate(automaton.states)
        symbols = (*_BYTE_TO_SYMBOL, END_SYMBOL)
        transitions = [
            [state.get(symbol, (unseen, i)) for symbol in symbols]
            for i, state in states
        ]
        log_probs, next_states = np.moveaxis(np.array(transitions), 2, 0).copy()
        end_log_probs, log_probs[:, SEPARATOR_BYTE[0]] = (
            log_probs[:, -1].copy(),
            -math.inf,
        )
        return cls(log_probs, next_states.astype(np.intp), end_log_probs)

    def run(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each length from 0, the active candidates' indices and their log likelihoods."""
        active = np.arange(len(starts))
        state = np.zeros_like(active)
        total = np.zeros(len(active))
        length = 0
        while len(active):
            yield length, active, total + self.end[state]
            flat_idx = state << 8 | data[starts[active] + length]
            total = total + self.step.take(flat_idx)
            length = length + 1
            viable = np.flatnonzero(
                (total > -math.inf) & (length <= max_lengths[active])
            )
            active = active[viable]
            total = total[viable]
            state = self.onward.take(flat_idx[viable])

    def score(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log likelihood of each span."""
        scores = np.full(len(starts), -math.inf)
        lengths = ends - starts
        for length, active, likelihood in self.run(data, starts, lengths):
            scores[active] = np.where(lengths[active] == length, likelihood, -math.inf)
        return scores


def _build_background_automaton() -> Automaton:
    """Build a prior for non-secret text: same-case or digit runs split by single punctuation."""
    punct, lower, upper, digit = groups = range(4)
    symbol_probs = {
        punct: dict.fromkeys("-_./+=:@", 1 / 8),
        lower: {chars: len(chars) / 26 for chars in _CHAR_CLASSES if chars.islower()},
        upper: {chars: len(chars) / 26 for chars in _CHAR_CLASSES if chars.isupper()},
        digit: {string.digits: 1.0},
    }
    states = []
    for prev_group in groups:
        weights = {group: 0.3 if prev_group == punct else 0.005 for group in groups}
        weights |= {prev_group: 0.8, punct: 0.05} | (
            {lower: 0.5} if prev_group == upper else {}
        )
        scale = 0.9 / sum(weights.values())
        transitions = {
            symbol: (math.log(scale * weights[group] * prob), group)
            for group in groups
            for symbol, prob in symbol_probs[group].items()
        }
        states.append(transitions | {END_SYMBOL: (math.log(0.1), prev_group)})
    return Automaton(states)


@dataclass(frozen=True)
class CredentialFormat:
    """A literal ``prefix``, an automaton for the rest, and constraints learned from examples."""

    kind: str
    prefix: str
    lengths: range
    min_variety: int
    body: Automaton
    min_likelihood_per_byte: float

    @classmethod
    def infer(cls, kind: str, examples: Sequence[str]) -> CredentialFormat:
        """Infer a format from one or more example values."""
        prefix = commonprefix(examples)
        values = [example.encode() for example in examples]
        bodies = [_to_symbols(value[len(prefix.encode()) :]) for value in values]
        body = infer_automaton(bodies)
        lengths = list(map(len, values))
        min_score = min(
            body.log_likelihood(symbols) / size
            for symbols, size in zip(bodies, lengths)
        )
        min_distinct = min(len(set(value)) for value in values) * 2 // 3
        length_range = range(min(lengths), max(lengths) + 1)
        return cls(
            kind, prefix, length_range, min_distinct, body, min_score - _TOLERANCE
        )


class CredentialMatch(NamedTuple):
    """A matched byte range ``[start, end)`` and its log odds against non-secret text."""

    start: int
    end: int
    format: str
    log_odds: float


class FormatModel:
    """Scores candidates by comparing credential formats with background models of non-secret text.

    If ``unseen`` is finite, formats accept symbols absent from their examples with that log
    probability.
    """

    def __init__(
        self,
        formats: list[CredentialFormat],
        *background: Automaton,
        unseen: float = -math.inf,
    ):
        self.formats = formats
        self._bodies = [_TransitionTables.of(fmt.body, unseen) for fmt in formats]
        self._tolerance = unseen if math.isfinite(unseen) else 0.0
        self._rivals = [
            _TransitionTables.of(automaton, _UNSEEN_LOG_PROB)
            for automaton in (_build_background_automaton(), *background)
        ]

    @classmethod
    def infer(cls, examples: Mapping[str, Iterable[str]]) -> FormatModel:
        """Train on values grouped by kind, using :data:`NON_SECRET_KIND` as the negative class.

        Negative examples that nearly match a format are excluded. Otherwise, the more often a
        format leaked without a label, the more it would look like non-secret text.
        """
        by_kind = {
            kind: sorted(set(values) - {""})
            for kind, values in sorted(examples.items())
        }
        tokens = [
            token.encode() + SEPARATOR_BYTE
            for token in by_kind.pop(NON_SECRET_KIND, [])
        ]
        formats = [CredentialFormat.infer(*item) for item in by_kind.items() if item[1]]
        matches = cls(formats, unseen=_UNSEEN_LOG_PROB).find(
            b"".join(tokens), _SUSPICIOUS_ODDS_THRESHOLD
        )
        ends = np.cumsum(list(map(len, tokens)))
        excluded = set(np.searchsorted(ends, [match.end for match in matches]))
        negatives = [
            _to_symbols(token[:-1])
            for i, token in enumerate(tokens)
            if i not in excluded
        ]
        return cls(formats, infer_automaton(negatives))

    def find(self, text: bytes, min_log_odds: float) -> list[CredentialMatch]:
        """Find credentials between word boundaries. ``text`` must end in :data:`SEPARATOR_BYTE`.

        Matches may overlap. They are sorted by start, then by descending length and log odds.
        """
        data, matches = np.frombuffer(text, np.uint8), []
        is_non_word = ~_IS_WORD_BYTE[data]
        is_char_start = data >> 6 != 2
        is_boundary = is_non_word & is_char_start
        starts = np.flatnonzero(np.roll(is_non_word, 1) & is_char_start)
        first_bytes = data[starts]
        for fmt, body in zip(self.formats, self._bodies):
            prefix = fmt.prefix.encode()
            can_start = (
                first_bytes == prefix[0]
                if prefix
                else (body.step[0] > -math.inf)[first_bytes]
            )
            begin, end, likelihood = self._fitting(
                fmt, body, data, starts[can_start], is_boundary
            )
            # Non-secret text must match the exact prefix characters, not just their classes.
            prefix_bonus = sum(math.log(len(symbol)) for symbol in _to_symbols(prefix))
            background = np.max(
                [tables.score(data, begin, end) for tables in self._rivals], axis=0
            )
            log_odds = likelihood + prefix_bonus - background
            for i in np.flatnonzero(log_odds >= min_log_odds):
                if len(set(text[begin[i] : end[i]])) >= fmt.min_variety:
                    matches.append(
                        CredentialMatch(
                            int(begin[i]), int(end[i]), fmt.kind, log_odds[i]
                        )
                    )
        return sorted(
            matches, key=lambda match: (match.start, -match.end, -match.log_odds)
        )

    def best_format(self, value: str) -> tuple[str | None, float]:
        """Return the most likely kind of ``value`` and its log odds, or ``(None, -inf)``."""
        full_span = (0, len(text := value.encode()))
        matches = [
            match[2:]
            for match in self.find(text + SEPARATOR_BYTE, -math.inf)
            if match[:2] == full_span
        ]
        return matches[0] if matches else (None, -math.inf)

    def _fitting(
        self,
        fmt: CredentialFormat,
        body: _TransitionTables,
        data: np.ndarray,
        starts: np.ndarray,
        is_boundary: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Return the starts, ends and log likelihoods of the spans that a format accepts."""
        for offset, byte in enumerate(prefix := fmt.prefix.encode()):
            starts = starts[data[starts + offset] == byte]
        max_lengths = np.broadcast_to(fmt.lengths[-1] - len(prefix), len(starts))
        spans = [(starts[:0], starts[:0], np.empty(0))]
        for body_length, active, likelihood in body.run(
            data, starts + len(prefix), max_lengths
        ):
            if (length := len(prefix) + body_length) in fmt.lengths:
                min_likelihood = fmt.min_likelihood_per_byte * length
                ends = starts[active] + length
                accepted = is_boundary[ends] & (
                    likelihood >= min_likelihood + self._tolerance
                )
                spans.append(
                    (ends[accepted] - length, ends[accepted], likelihood[accepted])
                )
        return map(np.concatenate, zip(*spans))


def generate_synthetic_tokens(
    per_kind: int = 200, seed: int = 0
) -> dict[str, list[str]]:
    """Generate random :data:`KNOWN_TOKEN_FORMATS` tokens to train formats a corpus never labels."""
    rng = random.Random(seed)
    return {
        kind: [
            prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(per_kind)
        ]
        for kind, (prefix, alphabet, length) in KNOWN_TOKEN_FORMATS.items()
    }
