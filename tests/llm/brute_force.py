"""Slow, straightforward reference implementations of the corpus operators."""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby, pairwise

import xxhash

from linkloom.llm.quality_rules import MENU_LABEL_PATTERNS, BOILERPLATE_PATTERNS


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def sha256(entries: Iterable[str]) -> str:
    return hashlib.sha256(",".join(entries).encode()).hexdigest()


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def compute_text_stats(text: str | None) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {
        pos + i
        for pos, window in enumerate(windows)
        if counts[window] > 1
        for i in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def cleaned(text: str | None) -> tuple[str, bool]:
    """Return the lines that pass the default rules and whether they are at least half the text."""

    def is_valid_line(line: str) -> bool:
        n_words = len(words_of(line))
        normalized = re.sub(r"^[\W_]+|[\W_]+$", "", line.lower())
        n_separators = len(re.findall("[|¦]| [>»›·•/] ", line))
        boilerplate = re.search("|".join(BOILERPLATE_PATTERNS), line.lower())
        boilerplate = boilerplate or re.fullmatch(
            "|".join(MENU_LABEL_PATTERNS), normalized
        )
        run_lengths = [
            len(list(run)) for word, run in groupby(line.split(" ")) if word.strip()
        ]
        n_repeated = sum(length // 4 * 4 for length in run_lengths)
        n_symbol_runs = len(re.findall("[!?#*$%&<>=~^]{2,}", line))
        tokens = [
            word[:-1] if word[-1] in "\"'”’»)]" else word for word in words_of(line)
        ]
        has_sentence_end = any(
            token.endswith(tuple(".!?…؟।")) for token in tokens
        ) or set(line) & set("。！？")
        is_noisy = (
            n_separators > max(0.15 * n_words, 1)
            or n_repeated > 0.4 * n_words
            or n_symbol_runs > 0.3 * n_words
        )
        return not n_words or (
            has_sentence_end and not is_noisy and not (boilerplate and n_words <= 30)
        )

    lines = (text or "").split("\n")
    valid_lines = list(filter(is_valid_line, lines))
    chars_before, chars_after = (
        sum(map(len, filter(words_of, group))) for group in (lines, valid_lines)
    )
    return "\n".join(valid_lines), 2 * chars_after >= chars_before > 0


def remove_duplicate_line_runs(
    texts: Sequence[str | None], min_lines: int, min_words: int
) -> list[str | None]:
    """Remove duplicate line runs by comparing runs of every length with all that start earlier."""
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        non_blank = [
            (n, line.strip(" \t\v\f\r"))
            for n, line in enumerate(lines)
            if words_of(line)
        ]
        removed = set()
        for start in range(len(non_blank)):
            run, n_words = (), 0
            for line_no, line in non_blank[start:]:
                run = (*run, line)
                n_words = n_words + len(words_of(line))
                if run in seen and (len(run) >= min_lines or n_words >= min_words):
                    removed.update(range(non_blank[start][0], line_no + 1))
                seen.add(run)
        remaining_lines = [
            line for line_no, line in enumerate(lines) if line_no not in removed
        ]
        results.append(None if text is None else "\n".join(remaining_lines))
    return results


def simhash(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def hamming_components(
    fingerprints: Mapping[int, int], max_distance: int
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, comparing all pairs."""
    component = {}
    for root in sorted(fingerprints):
        queue = [root] if component.setdefault(root, root) == root else []
        for member in queue:
            for other, fingerprint in fingerprints.items():
                distance = ((fingerprint ^ fingerprints[member]) % 2**64).bit_count()
                if other not in component and distance <= max_distance:
                    component[other] = root
                    queue.append(other)
    return component


def find_secrets_by_pattern(text: str | None) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [entry for _, _, entry in sorted(spans)]


def leaks(
    texts: Iterable[str | None],
    items: Iterable[tuple[int, str | None]],
    window: int = 10,
) -> list[tuple[int, set[int], set[int]]]:
    """Return each text's word count, matched word positions and matching benchmark item ids."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - window + 1, 1) if tokens else 0):
            ids_by_ngram[tokens[start : start + window]].add(item_id)
    lengths, results = set(map(len, ids_by_ngram)), []
    for document in map(tokenize, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(document) - length + 1):
                if ids := ids_by_ngram.get(document[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        results.append((len(document), hit_positions, matched_ids - {None}))
    return results


def water_filling(
    sizes: Mapping, weights: Mapping, volume: float, max_epochs: float
) -> dict:
    clamped = {}
    while unclamped := [source for source in sizes if source not in clamped]:
        remaining_budget = volume * sum(sizes.values()) - sum(clamped.values())
        total_weight = sum(weights[source] for source in unclamped)
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in unclamped
        }
        over_cap = [
            source
            for source in unclamped
            if targets[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return clamped | targets
        clamped |= {source: max_epochs * sizes[source] for source in over_cap}
    return clamped


def shingles(text: str | None, width: int = 4) -> set[tuple[str, ...]]:
    words = words_of(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def jaccard_components(sets: Mapping[int, set], percent: int = 80) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, comparing all pairs."""
    component = {}
    for root in sorted(sets):
        queue = [root] if component.setdefault(root, root) == root else []
        for member in queue:
            for other in sets.keys() - component.keys():
                intersection = len(sets[member] & sets[other])
                union = len(sets[member]) + len(sets[other]) - intersection
                if intersection and 100 * intersection >= percent * union:
                    component[other] = root
                    queue.append(other)
    return component


def hex_digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def merkle_leaf(document: Mapping) -> str:
    values = [
        document[name] for name in ("doc_id", "source", "lang", "n_chars", "text")
    ]
    return hex_digest(
        *["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    )


def manifest(
    documents: Sequence[Mapping],
    documents_to_verify: Sequence[Mapping],
    fanout: int = 16,
) -> list:
    """Return (id, leaf, subroot, root, proof digest, recomputed root, verified) per document."""

    def build_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
        proofs, span = [[] for _ in nodes], 1
        while len(nodes) > 1:
            chunks = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
            for leaf, proof in enumerate(proofs):
                parent, offset = divmod(leaf // span, fanout)
                proof.append(
                    (
                        "".join(chunks[parent][:offset]),
                        "".join(chunks[parent][offset + 1 :]),
                    )
                )
            nodes, span = [hex_digest(*chunk) for chunk in chunks], span * fanout
        return nodes[0], proofs

    by_source = defaultdict(list)
    for document, candidate in zip(documents, documents_to_verify):
        doc_id, source = document["doc_id"], document["source"]
        entry = (
            doc_id is not None,
            doc_id,
            merkle_leaf(document),
            merkle_leaf(candidate),
        )
        by_source[source is not None, (source or "").encode()].append(entry)
    groups = [sorted(by_source[source]) for source in sorted(by_source)]
    subtrees = [build_tree([entry[2] for entry in group]) for group in groups]
    (root, subroot_proofs), rows = build_tree([subroot for subroot, _ in subtrees]), []
    for group, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        for (_, doc_id, leaf, node), proof in zip(group, proofs):
            for left, right in proof + subroot_proof:
                node = hex_digest(left, node, right)
            proof_digest = hex_digest(
                *[left + right for left, right in proof + subroot_proof]
            )
            rows.append((doc_id, leaf, subroot, root, proof_digest, node, node == root))
    return rows


def repair_conversation(rows: Iterable[tuple]) -> tuple[tuple, list[tuple[str, str]]]:
    """Repair ``(turn, role, text)`` rows by best-first edit search; return the report and turns."""
    filled_rows = [
        (turn, *[" " if value is None else value for value in rest])
        for turn, *rest in rows
    ]
    sorted_rows = sorted(filled_rows, key=lambda row: (row[0] is not None, row))
    messages = [row[1:] for row in sorted_rows]
    defects = []
    seen = set()
    for role, text in messages:
        last_char = "".join(words_of(text))[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        defects.append(next((name for name in checks if checks[name]), None))
        seen.add((role, text))
    queue, visited = [(0, "", 0, "", [])], set()
    while True:
        cost, edit_script, pos, initials, turns = heapq.heappop(queue)
        if pos == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            break
        if re.fullmatch("s?(ua)*u?", initials) and (pos, initials[-1:]) not in visited:
            visited.add((pos, initials[-1:]))
            options = [(2, "I", [(role, "")]) for role in ("user", "assistant")]
            if pos < len(messages):
                options.append((3, "D", []))
                if defects[pos] in (None, "truncated"):
                    penalty, text = bool(defects[pos]), messages[pos][1]
                    options.append((penalty, "K", [messages[pos]]))
                    options += [
                        (2 + penalty, "R", [(role, text)])
                        for role in ("user", "assistant")
                    ]
            for edit_cost, edit, new_turns in options:
                next_initials = initials + "".join(
                    role[:1] or "?" for role, _ in new_turns
                )
                next_state = (
                    cost + edit_cost,
                    edit_script + edit,
                    pos + (edit != "I"),
                    next_initials,
                    turns + new_turns,
                )
                heapq.heappush(queue, next_state)
    turn_numbers = {turn for turn, _, _ in sorted_rows} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
    )
    defect_counts = [
        defects.count(name) for name in ("blank", "duplicate", "truncated")
    ]
    digest = hex_digest("\n".join(map(":".join, turns)))
    return (
        n_gaps,
        *defect_counts,
        n_invalid_transitions,
        cost,
        edit_script,
        digest,
    ), turns
