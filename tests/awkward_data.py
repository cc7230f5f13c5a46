"""Synthetic edge-case test tables. The malformed lines and unusual values are intentional."""

from __future__ import annotations

import math
import random

from tests.support import at

MAX_ID = 2**63 - 1

TITLES = [
    "Main_Page",
    "Surfing",
    "Windsurfing",
    "Rocky_Mountain_National_Park_(film)",
    "Rocky_Mountain_National_Park",
    "Kite_surfing",
    "",
    "Rocky_Mountain_National_Park",
    "Café_Noir",
    "cafe\u0301  noir ",
    "_CAFÉ_NOIR",
    "Cafe_Noir",
    "Ash,_Kent_(draft)",
    "null",
    " ",
    "100%_surfing_(river)",
    "\U0001d519_'quoted\"\\",
    "\uffee_last_in_UTF-16_only",
    "Twin",
    "Twin",
    "Twin",
    "twin",
    "Line\u2028separator",
]

MALFORMED_LINES = [
    "",
    " \t",
    "7",
    "5:",
    "5: :3",
    ": 1",
    "x: 1",
    "1.0: 2",
    "1: 2  3",
    "1: 2\t3",
    "1: 2 -",
    "1: 9223372036854775808",
    "1: \u0663",
]


def build_edge_case_links() -> list[tuple[int, int | None]]:
    """Build a bow-tie graph with hot keys, duplicate links, rank sinks and isolated components."""
    rng = random.Random(1)
    core = [(page, page % 20 + 1) for page in range(1, 21)]
    core += [(rng.randint(1, 20), rng.randint(1, 20)) for _ in range(25)]
    skewed = [(1, page) for page in range(2, 36)] + [(page, 2) for page in range(3, 21)]
    skewed += [(1, 4)] * 12
    near_duplicates = [
        (page, target) for page in (40, 41, 42) for target in (2, 3, 5, 7, 9, 11)
    ]
    near_duplicates += [(43, target) for target in (2, 3, 5, 7, 9)]
    sinks = [(20, 50), (50, 51), (51, 52), (50, 52)]
    sinks += [(3, 53), (53, 53), (4, 54), (54, 55), (55, 54)]
    periphery = [
        (40, 60),
        (60, 52),
        (41, 61),
        (62, 51),
        (63, 61),
        (64, 65),
        (65, 64),
        (65, 40),
    ]
    disconnected = [(70, 71), (71, 72), (72, 70), (73, 73), (-5, MAX_ID)]
    return (
        core
        + skewed
        + near_duplicates
        + sinks
        + periphery
        + disconnected
        + [(6, None), (99, None)]
    )


def _events() -> list[tuple]:
    rng = random.Random(2)
    edits = []
    for _ in range(120):
        minute = rng.choice([0, 30, 59, 60]) * 1440 + 15 * rng.randint(-8, 110)
        rare_link = (rng.randint(1, 8), rng.randint(80, 83))
        link = rng.choice([(1, 4), (1, 4), (3, 2), (73, 73), rare_link])
        edit_kind = rng.choice(["add", "add", "add", "remove", "remove", "ADD", None])
        delay, editor_id = rng.choice([0, 0, 1440, 1441, 90_000]), rng.choice(
            [1, 1, 2, None]
        )
        edits.append((minute, delay, *link, edit_kind, editor_id))
    # Two bursts. Events from the previous hour arrive months late and invalidate the second.
    edits += [
        (600, 0, page, target, "add", 3) for page in range(10, 22) for target in (5, 6)
    ]
    edits += [(599, 150_000, page, 6, "add", 3) for page in (1, 2, 3)]
    edits += [(5, 0, 2, None, "add", 1)]
    events = [
        (event_id, at(minutes=minute), at(minutes=minute + delay), *rest)
        for event_id, (minute, delay, *rest) in enumerate(edits)
    ]
    return events + events[::7]


def _distribute_across_files(lines: list[str]) -> list[tuple]:
    """Spread lines across files whose names sort differently by bytes than by length or case."""
    file_names = ["B-10", "B-9", "a", "a b"]
    rows = [
        (file_names[n * len(file_names) // len(lines)], 7 * n, line)
        for n, line in enumerate(lines)
    ]
    return rows[::-1]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    link_lines = [
        "1: " + " ".join(map(str, range(2, 30))),
        *["1: 4 4"] * 6,
        "2: 1 3",
        "3: 1 2 3",
    ]
    link_lines += ["3: 5", "4: 1 5 6", " 005 :\t+1 -3 : x", "9: 10 19 20", "19: 9 21"]
    link_lines += [f"-3: {MAX_ID}", "40: 2"]
    report_lines = [
        "(Twin,0.5)",
        "(a,b),0.25)",
        "(cut off,0.2",
        "",
        "(null,0.3)",
        "(,0.3)",
    ]
    report_lines += ["(Surfing,1e-3)", "(Main_Page,0)", " (x,1)", "(Twin,007)"]
    report_lines += ["(Line separator,0.1)", "(y,1.)"]
    scores = [0.25, 0.25, 1.0, 0.0, 2e-22, 7e-21, None, -1.0, math.inf, math.nan]
    scores += [1234567.5, 0.1, 0.3]
    fetches = [
        (1, 1, [2, 2, None, 90], at(days=5)),
        (2, 3, [], at(days=9)),
        (3, 1, None, at(days=20)),
        (4, 4, [1], at(days=3)),
        (4, 4, [1], at(days=3)),
        (5, 4, [4, 2], at(days=3)),
        (6, 91, [None], at(days=1)),
        (7, 92, [1, 1], at(days=2)),
        (8, 3, [7], at(days=1)),
    ]
    titles = list(enumerate(TITLES, 1)) + [
        (30, None),
        (52, "Sink"),
        (200, "Unlinked_surfing"),
    ]
    return {
        "link_lines": [
            (3 * n, line) for n, line in enumerate(link_lines + MALFORMED_LINES)
        ],
        "title_lines": _distribute_across_files(TITLES[:3] + ["New_page"] + TITLES[3:]),
        "report_lines": _distribute_across_files(report_lines),
        "page_links": build_edge_case_links(),
        "page_titles": titles,
        "link_lists": fetches,
        "link_events": _events(),
        "page_scores": [*enumerate(scores, 1), (30, 0.5), (500, 0.5)],
        "page_topics": [(n, "ab"[n % 2]) for n in range(1, 16)]
        + [(1, "a"), (1, "a"), (2, None), (52, "A"), (500, "unlinked")],
        "page_reviews": [
            (1, False),
            (2, None),
            (7, False),
            (40, True),
            (3, True),
            (500, False),
        ],
        "campaigns": [
            (1, "surfing", "Rocky_Mountain_National_Park"),
            (2, "surfing", "Sink|Twin"),
            (3, "%_", "Unlinked_.*"),
            (4, "absent", "Main_Page"),
            (-5, "(river", "Main"),
        ],
    }
