"""Pure-Python reference implementations of the built-in queries.

Each public method of :class:`ReferenceQueries` is named after a query and yields its expected rows.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product

import numpy as np
import pandas as pd

from tests.brute_force import (
    reverse_links,
    get_page_ids,
    places,
    find_strong_components,
    build_adjacency,
)
from tests.support import read_table_rows

KEYWORD = "surfing"
TARGET = "Rocky_Mountain_National_Park"


def grouped(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def to_adjacency_lists(links) -> list:
    return list(grouped(links).items())


def to_edge_list(lists) -> list:
    return [(src, dst) for src, dsts in lists for dst in dsts]


def history(lists, damping=0.85, pages=None, home=None) -> list[dict]:
    """Return the initial ranks and the ranks after each of 25 PageRank iterations.

    Each adjacency list distributes its source's full rank evenly across its entries.
    """
    pages = get_page_ids(to_edge_list(lists)) if pages is None else sorted(pages)
    page_index = {page: index for index, page in enumerate(pages)}
    edges = [
        (page_index[src], page_index[dst], len(dsts))
        for src, dsts in lists
        for dst in dsts
    ]
    src, dst, out_degree = np.array(edges, int).reshape(-1, 3).T
    teleport_mask = np.array([home is None or page in home for page in pages])
    states = [teleport_mask / max(teleport_mask.sum(), 1)]
    for _ in range(25):
        inflow = np.bincount(dst, states[-1][src] / out_degree, len(pages))
        states.append((1 - damping) * states[0] + damping * inflow)
    return [dict(zip(pages, state.tolist())) for state in states]


def rank(lists, *arguments, **options) -> dict:
    return history(lists, *arguments, **options)[-1]


def parse_link_line(line: str):
    fields = [field.strip("".join(map(chr, range(33)))) for field in line.split(":")]
    tokens = [fields[0], *fields[1].split(" ")] if len(fields) > 1 else [""]
    if all(
        re.fullmatch("[+-]?[0-9]+", n) and -(2**63) <= int(n) < 2**63 for n in tokens
    ):
        return int(tokens[0]), list(map(int, tokens[1:]))
    return None


def parse_report_line(line: str):
    match = re.fullmatch(r"\((.*),([0-9]+(\.[0-9]+)?)\)", line, re.DOTALL)
    return (
        (None if match[1] == "null" else match[1], float(match[2]))
        if match
        else (None, None)
    )


def apply_link_events(links, events) -> set:
    active_links = set(links)
    for _, _, _, src, dst, action, _ in events:
        (active_links.add if action == "add" else active_links.discard)((src, dst))
    return active_links


class ReferenceQueries:
    def __init__(self, data_dir: str):
        def read_rows(name):
            return read_table_rows(data_dir, name)

        self._raw_links = read_rows("page_links")
        self._fetches = read_rows("link_lists")
        self._links = [link for link in self._raw_links if None not in link]
        self._lists, self._pages = to_adjacency_lists(self._links), get_page_ids(
            self._links
        )
        self._out, self._in = (
            Counter(link[end] for link in self._links) for end in (0, 1)
        )
        self._titles = dict(read_rows("page_titles"))
        self._scores = dict(read_rows("page_scores"))
        self._verdicts = dict(read_rows("page_reviews"))
        self._campaigns = read_rows("campaigns")
        self._keywords = {keyword for _, keyword, _ in self._campaigns}
        self._topics = build_adjacency(
            tag for tag in read_rows("page_topics") if tag[1] is not None
        )
        self._parsed = [parse_link_line(line) for _, line in read_rows("link_lines")]
        self._dump = list(filter(None, self._parsed))
        self._dump_titles = {
            n: row[2] for n, row in enumerate(sorted(read_rows("title_lines")), 1)
        }
        self._report = [row[2] for row in sorted(read_rows("report_lines"))]
        valid_events = {
            e
            for e in read_rows("link_events")
            if e[4] is not None and e[5] in ("add", "remove")
        }
        self._events = sorted(valid_events, key=lambda event: (event[1], event[0]))
        self._taxed, self._idealized = rank(self._lists), rank(self._lists, 1)
        symmetric_links = self._links + reverse_links(self._links)
        self._neighbours = build_adjacency(
            link for link in symmetric_links if link[0] != link[1]
        )

    def _containing(self, keyword):
        return [
            p
            for p, title in self._titles.items()
            if title is not None and keyword in title
        ]

    def _matching(self, pattern):
        titled_pages = [
            (page, title) for page, title in self._titles.items() if title is not None
        ]
        return sorted(
            page for page, title in titled_pages if re.fullmatch(pattern, title)
        )

    def _bombed(self, keyword, target):
        return self._lists + [
            (page, [page, target]) for page in self._containing(keyword)
        ]

    def _armed(self):
        for campaign, keyword, pattern in self._campaigns:
            yield from [
                (campaign, keyword, target) for target in self._matching(pattern)[:1]
            ]

    def _judged(self, is_spam):
        return {page for page in self._pages if self._verdicts.get(page) is is_spam}

    def _owners_of_sets(self):
        link_sets = build_adjacency(self._links).items()
        return grouped(
            (frozenset(targets), page)
            for page, targets in link_sets
            if len(targets) >= 5
        )

    def transition_weights(self):
        weights_by_link = grouped(
            ((src, dst), 1 / len(dsts)) for src, dsts in self._dump for dst in dsts
        )
        return [
            (*link, len(weights), sum(weights))
            for link, weights in weights_by_link.items()
        ]

    def graph_census(self):
        links = to_edge_list(self._dump)
        line_counts = Counter(src for src, _ in self._dump)
        pages = set(get_page_ids(links))
        yield (
            *(len(self._parsed), self._parsed.count(None), len(links), len(set(links))),
            *(sum(src == dst for src, dst in links), len(pages), len(line_counts)),
            *(len(pages - set(line_counts)), len(pages - {dst for _, dst in links})),
            *(
                sum(count > 1 for count in line_counts.values()),
                max(len(dsts) for _, dsts in self._dump),
            ),
        )

    def load_report(self):
        prev_score = math.inf
        for position, (title, score) in enumerate(
            map(parse_report_line, self._report), 1
        ):
            status = (
                "malformed"
                if score is None
                else "out_of_order" if score > prev_score else "ok"
            )
            prev_score = prev_score if score is None else score
            yield position, title, score, status

    def report_top_ten(self):
        return [
            (n, line, *parse_report_line(line))
            for n, line in enumerate(self._report[:10], 1)
        ]

    def relabel_titles(self):
        for page, score in self._scores.items():
            is_draft = "_(draft)" in (self._titles.get(page) or "")
            yield page, (
                "Withheld_page" if is_draft else self._titles.get(page)
            ), score, is_draft

    def merge_link_lists(self):
        unique_fetches = {
            fetch_id: (src, dsts) for fetch_id, src, dsts, _ in self._fetches
        }.values()
        fetched = [
            (src, [dst for dst in dsts or [] if dst is not None])
            for src, dsts in unique_fetches
        ]
        for src, lists in grouped(
            pair for pair in self._lists + fetched if pair[1]
        ).items():
            entries = sorted(dst for dsts in lists for dst in dsts)
            yield src, entries, len(entries), len(lists)

    def merge_link_chunks(self):
        for src, entries, _, _ in self.merge_link_lists():
            yield src, 1, list(Counter(entries)), list(Counter(entries).values())

    def match_dump_pages(self):
        dump, store = (
            grouped(reverse_links(side.items()))
            for side in (self._dump_titles, self._titles)
        )
        for title in {*dump, *store} - {None, ""}:
            new_id = min(dump[title], default=None)
            old_id = min(store[title], default=None)
            status = "same" if new_id == old_id else "renumbered"
            status = "new" if old_id is None else "gone" if new_id is None else status
            yield title, new_id, old_id, status, len(dump[title]) > 1 or len(
                store[title]
            ) > 1

    def diff_dump_links(self):
        def to_title_pairs(links, titles):
            return set(
                filter(all, ((titles.get(src), titles.get(dst)) for src, dst in links))
            )

        new_links = to_title_pairs(to_edge_list(self._dump), self._dump_titles)
        old_links = to_title_pairs(self._links, self._titles)
        return [
            (*link, "added" if link in new_links else "removed")
            for link in new_links ^ old_links
        ]

    def job_import_dump(self):
        stored_ids = {
            *self._titles,
            *(page for link in self._raw_links for page in link),
        } - {None}
        unmatched_ids = grouped(reverse_links(sorted(self._titles.items())))
        id_map = {}
        max_id = max(stored_ids)
        for dump_id, title in self._dump_titles.items():
            if title:
                id_map[dump_id] = (
                    unmatched_ids[title].pop(0)
                    if unmatched_ids[title]
                    else (max_id := max_id + 1)
                )
        valid_links = [
            link for link in to_edge_list(self._dump) if set(link) <= id_map.keys()
        ]
        imported = grouped((id_map[src], id_map[dst]) for src, dst in valid_links)
        old_targets = build_adjacency(self._links)
        dump_ids = dict(reverse_links(id_map.items()))
        for page in stored_ids | set(dump_ids):
            dump_id = dump_ids.get(page)
            new_targets = set(imported[page])
            status = (
                "gone" if dump_id is None else "kept" if page in stored_ids else "new"
            )
            title = self._dump_titles.get(dump_id, self._titles.get(page))
            changes = (
                len(imported[page]),
                len(new_targets - old_targets[page]),
                len(old_targets[page] - new_targets),
            )
            yield page, status, dump_id, title, *changes

    def rank_step_from_scores(self):
        raw_scores = {page: self._scores.get(page) or 0.0 for page in self._pages}
        scores = {
            page: score if 0 <= score < math.inf else 0.0
            for page, score in raw_scores.items()
        }
        contributions = grouped(
            (dst, scores[src] / self._out[src]) for src, dst in self._links
        )
        for page, score in scores.items():
            inflow = math.fsum(contributions[page])
            yield page, score, inflow, 0.15 / len(scores) + 0.85 * inflow

    def rank_by_topic(self):
        teleport_sets = build_adjacency(
            (topic, page) for page in self._pages for topic in self._topics[page]
        )
        for topic, teleport_set in teleport_sets.items():
            for page, value in rank(self._lists, home=teleport_set).items():
                yield topic, page, value, page in teleport_set

    def keyword_search_ranked(self):
        for keyword in self._keywords:
            hits = {
                p: self._taxed[p] for p in self._containing(keyword) if p in self._taxed
            }
            for page, position in list(places(hits).items())[:10]:
                yield keyword, position, page, self._titles[page], hits[page], len(hits)

    def keyword_subgraph_rank(self):
        for keyword in self._keywords:
            pages = set(self._containing(keyword))
            subgraph_links = [link for link in self._links if set(link) <= pages]
            for page, value in rank(
                to_adjacency_lists(subgraph_links), pages=pages
            ).items():
                yield keyword, page, value, sum(
                    dst == page for _, dst in subgraph_links
                )

    def compare_idealized_taxed(self):
        before = places(self._idealized)
        after = places(self._taxed)
        for page in self._pages:
            metrics = (
                self._idealized[page],
                self._taxed[page],
                before[page],
                after[page],
            )
            yield page, self._titles.get(page), *metrics, before[page] - after[page]

    def damping_sweep(self):
        baseline_positions = places(self._taxed)
        for percent in (50, 70, 85, 95):
            ranks = rank(self._lists, percent / 100)
            for page, position in list(places(ranks).items())[:100]:
                yield percent, position, page, ranks[page], baseline_positions[page]

    def rank_mass_trace(self):
        for model, damping in (("idealized", 1), ("taxed", 0.85)):
            states = history(self._lists, damping)
            for step, (previous, current) in enumerate(zip(states, states[1:]), 1):
                l1_delta = sum(abs(current[page] - previous[page]) for page in current)
                dangling_mass = sum(
                    value for page, value in current.items() if not self._out[page]
                )
                masses = sum(current.values()), dangling_mass, max(current.values())
                yield model, step, *masses, l1_delta if l1_delta >= 1e-9 else 0.0

    def top_rank_contributors(self):
        for page, sources in grouped(reverse_links(self._links)).items():
            counts = Counter(sources).items()
            contributions = {
                src: self._taxed[src] * count / self._out[src] for src, count in counts
            }
            for src, position in list(places(contributions).items())[:3]:
                yield page, position, src, contributions[src], contributions[src] / sum(
                    contributions.values()
                )

    def topic_rank_flow(self):
        flows = grouped(
            (pair, self._taxed[src] / self._out[src])
            for src, dst in self._links
            for pair in product(self._topics[src], self._topics[dst])
        )
        for pair, contributions in flows.items():
            outflow = sum(
                sum(values)
                for (src_topic, _), values in flows.items()
                if src_topic == pair[0]
            )
            yield *pair, len(contributions), sum(contributions), sum(
                contributions
            ) / outflow

    def rank_concentration(self):
        positions = places(self._taxed).items()
        cumulative_share = 0.0
        buckets = grouped(
            (100 * (position - 1) // len(positions) + 1, page)
            for page, position in positions
        )
        for bucket, pages in buckets.items():
            ranks = [self._taxed[page] for page in pages]
            cumulative_share += (rank_share := sum(ranks) / sum(self._taxed.values()))
            link_share = sum(self._in[page] for page in pages) / len(self._links)
            yield bucket, len(pages), min(
                ranks
            ), rank_share, cumulative_share, link_share

    def rank_movers_since_report(self):
        old_positions = grouped(
            (parse_report_line(line)[0], n) for n, line in enumerate(self._report, 1)
        )
        new_positions = grouped(
            (self._titles.get(page), n) for page, n in places(self._taxed).items()
        )
        for title in {*old_positions, *new_positions} - {None, "", "null"}:
            before = min(old_positions[title], default=None)
            after = min(new_positions[title], default=None)
            yield title, before, after, before and after and before - after

    def ranking_agreement(self):
        measures = {
            "idealized": {
                page: float(f"{value:.8e}") for page, value in self._idealized.items()
            },
            "in_links": {page: self._in[page] for page in self._pages},
            "outside": {p: s for p, s in self._scores.items() if math.isfinite(s or 0)},
            "taxed": {
                page: float(f"{value:.8e}") for page, value in self._taxed.items()
            },
        }
        for a, b in combinations(measures, 2):
            paired_ranks = (
                pd.DataFrame({a: measures[a], b: measures[b]})
                .dropna()
                .rank()
                .to_numpy()
                .T
            )
            x, y = (
                np.sign(np.subtract.outer(values, values)) for values in paired_ranks
            )
            kendall = (x * y).sum() / math.sqrt(abs(x).sum() * abs(y).sum())
            yield a, b, len(x), float(np.corrcoef(paired_ranks)[0, 1]), float(kendall)

    def bomb_impact(self):
        target = self._matching(TARGET)[0]
        keyword_pages = self._containing(KEYWORD)
        new_ranks = rank(self._bombed(KEYWORD, target), 1)
        old_positions = places(self._idealized)
        for page, position in places(new_ranks).items():
            role = (
                "target"
                if page == target
                else "keyword" if page in keyword_pages else "other"
            )
            yield page, role, self._idealized.get(page), new_ranks[
                page
            ], old_positions.get(page), position

    def bomb_under_taxation(self):
        target = self._matching(TARGET)[0]
        appended = self._bombed(KEYWORD, target)
        graphs = {
            "none": self._lists,
            "append": appended,
            "merge": to_adjacency_lists(to_edge_list(appended)),
        }
        for mode, ranks in zip(graphs, map(rank, graphs.values())):
            target_metrics = ranks.get(target), places(ranks).get(target)
            yield mode, len(ranks), sum(ranks.values()), *target_metrics

    def resolve_campaign_targets(self):
        for campaign, keyword, pattern in self._campaigns:
            matches = self._matching(pattern)
            target = min(matches, default=None)
            keyword_pages = self._containing(keyword)
            yield campaign, target, self._titles.get(target), len(matches), len(
                keyword_pages
            )

    def campaign_bomb_links(self):
        for campaign, keyword, target in self._armed():
            for page, offset in product(self._containing(keyword), (0, -1)):
                yield campaign, offset, page + offset, [page + offset, target]

    def campaign_sweep(self):
        for campaign, keyword, target in self._armed():
            rankings = self._idealized, rank(self._bombed(keyword, target), 1)
            target_metrics = [
                values.get(target) for values in (*rankings, *map(places, rankings))
            ]
            yield campaign, target, len(self._containing(keyword)), *target_metrics

    def campaign_target_rank_origins(self):
        def compute_rank_origins(lists, target):
            """Return each page's contribution to the target's final rank.

            Uses the target's row of the matrix that maps initial ranks to final ranks.
            """
            weights = Counter({target: 1.0})
            for _ in range(25):
                next_weights = Counter({target: 0.15})
                for src, dsts in lists:
                    next_weights[src] += (
                        0.85 * sum(weights[dst] for dst in dsts) / len(dsts)
                    )
                weights = next_weights
            pages = get_page_ids(to_edge_list(lists))
            return {page: weights[page] / len(pages) for page in pages if weights[page]}

        for campaign, keyword, target in self._armed():
            bombed_lists = self._bombed(keyword, target)
            before = compute_rank_origins(self._lists, target)
            after = compute_rank_origins(bombed_lists, target)
            assert math.isclose(sum(after.values()), rank(bombed_lists).get(target, 0))
            for page in before | after:
                yield campaign, target, page, before.get(page, 0.0), after.get(
                    page, 0.0
                )

    def trust_and_spam_mass(self):
        for page, trust in rank(self._lists, home=self._judged(False)).items():
            spam_mass = 1 - trust / self._taxed[page]
            yield page, self._taxed[page], trust, (
                spam_mass if abs(spam_mass) >= 1e-9 else 0.0
            )

    def distrust_from_spam(self):
        spam_pages = self._judged(True)
        for page, distrust in rank(
            to_adjacency_lists(reverse_links(self._links)), home=spam_pages
        ).items():
            yield page, page in spam_pages, distrust

    def rank_without_spam(self):
        spam_pages = self._judged(True)
        removed_in_links = Counter(dst for src, dst in self._links if src in spam_pages)
        non_spam_lists = [pair for pair in self._lists if pair[0] not in spam_pages]
        for page, new_rank in rank(non_spam_lists, pages=self._pages).items():
            yield page, page in spam_pages, self._taxed[
                page
            ], new_rank, removed_in_links[page]

    def page_link_profile(self):
        targets = build_adjacency(self._links)
        sources = build_adjacency(reverse_links(self._links))
        for page in {*self._pages, *self._titles}:
            in_pages = sources[page] - {page}
            out_pages = targets[page] - {page}
            roles = [["isolated", "orphan"], ["dead_end", "linked"]]
            counts = (
                self._in[page],
                self._out[page],
                len(in_pages),
                len(out_pages),
                len(in_pages & out_pages),
            )
            yield page, self._titles.get(page), *counts, roles[counts[0] > 0][
                counts[1] > 0
            ]

    def degree_distribution(self):
        for direction, degrees in (("in", self._in), ("out", self._out)):
            values = [degrees[page] for page in self._pages]
            for degree, page_count in Counter(values).items():
                yield direction, degree, page_count, sum(
                    v >= degree for v in values
                ) / len(values)

    def broken_link_targets(self):
        for page, sources in grouped(reverse_links(self._links)).items():
            if not self._titles.get(page):
                reason = "no_title" if page in self._titles else "no_page"
                yield page, reason, len(sources), len(set(sources)), min(sources)

    def title_collisions(self):
        def normalize_title(title):
            nfc_title = unicodedata.normalize("NFC", title or "")
            return re.sub("[ _]+", "_", nfc_title.lower()).strip("_")

        for title_key, pages in grouped(
            (normalize_title(title), p) for p, title in self._titles.items()
        ).items():
            canonical_page = min(pages, key=lambda page: (-self._in[page], page))
            for page in pages if title_key and len(pages) > 1 else ():
                yield page, self._titles[page], title_key, len(pages), self._in[
                    page
                ], canonical_page

    def copied_list_groups(self):
        for targets, pages in self._owners_of_sets().items():
            for page in pages if len(pages) > 1 else ():
                yield page, min(pages), len(pages), len(targets)

    def approx_copied_list_groups(self):
        link_sets = list(pages_by_set := self._owners_of_sets())
        pairs = product(enumerate(link_sets), repeat=2)
        similar_pairs = [
            (m, n)
            for (m, a), (n, b) in pairs
            if 9 * len(a & b) >= 4 * (len(a) + len(b))
        ]
        for set_index, members in find_strong_components(similar_pairs).items():
            group = [
                page for member in members for page in pages_by_set[link_sets[member]]
            ]
            for page in pages_by_set[link_sets[set_index]]:
                yield page, len(link_sets[set_index]), min(group), len(group)

    def link_triangles(self):
        for page in self._pages:
            neighbours = self._neighbours[page]
            triangles = (
                sum(len(neighbours & self._neighbours[other]) for other in neighbours)
                // 2
            )
            yield page, len(neighbours), triangles, triangles / max(
                math.comb(len(neighbours), 2), 1
            )

    def link_core_numbers(self):
        remaining = {page: set(self._neighbours[page]) for page in self._pages}
        core_number = 0
        while remaining:
            page = min(remaining, key=lambda page: len(remaining[page]))
            core_number = max(core_number, len(remaining[page]))
            for neighbour in remaining.pop(page):
                remaining[neighbour].remove(page)
            yield page, len(self._neighbours[page]), core_number

    def link_lifetimes(self):
        periods = defaultdict(list, {link: [[None, None]] for link in self._links})
        for _, event_time, _, src, dst, action, _ in self._events:
            link_periods = periods[src, dst]
            is_active = bool(link_periods) and link_periods[-1][1] is None
            if action == "add" and not is_active:
                link_periods.append([event_time, None])
            elif action == "remove" and is_active:
                link_periods[-1][1] = event_time
        return [
            (*link, n, *period)
            for link in periods
            for n, period in enumerate(periods[link], 1)
        ]

    def job_undo_link_bombs(self):
        add_events = [
            event
            for event in self._events
            if event[5] == "add" and event[3] != event[4]
        ]
        hourly_events = grouped(
            ((event[4], event[1].timestamp() // 3600), event) for event in add_events
        )
        source_counts = Counter(
            {
                key: len({event[3] for event in hourly_events[key]})
                for key in hourly_events
            }
        )
        bomb_events = {
            event
            for (dst, hour), events in hourly_events.items()
            if source_counts[dst, hour] >= max(10, 5 * source_counts[dst, hour - 1])
            for event in events
        }
        edited_links = apply_link_events(self._links, self._events)
        cleaned_links = apply_link_events(
            self._links, [event for event in self._events if event not in bomb_events]
        )
        rankings = rank(to_adjacency_lists(edited_links)), rank(
            to_adjacency_lists(cleaned_links)
        )
        for target, count in Counter(event[4] for event in bomb_events).items():
            reverted_count = sum(
                dst == target for _, dst in edited_links - cleaned_links
            )
            target_metrics = [
                values.get(target) for values in (*rankings, *map(places, rankings))
            ]
            yield target, self._titles.get(
                target
            ), count, reverted_count, *target_metrics

    def stream_link_state(self):
        for link, events in grouped(
            (event[3:5], event) for event in self._events
        ).items():
            yield *link, events[-1][5] == "add", *events[-1][:2], len(events)

    def stream_keyword_link_watch(self):
        for keyword in self._keywords:
            keyword_pages = set(self._containing(keyword))
            add_events = [
                event
                for event in self._events
                if event[5] == "add" and event[3] in keyword_pages
            ]
            for dst, events in grouped(
                (event[4], event) for event in add_events
            ).items():
                source_count = len({event[3] for event in events})
                yield keyword, dst, len(events), source_count, events[0][1], events[-1][
                    1
                ]

    def stream_reverted_links(self):
        pending_adds = defaultdict(list)
        for event_id, event_time, _, src, dst, action, _ in self._events:
            if action == "add":
                pending_adds[src, dst].append((event_id, event_time))
                continue
            for add_event_id, added_at in pending_adds.pop((src, dst), []):
                if event_time - added_at <= timedelta(days=1):
                    yield add_event_id, event_id, src, dst, (
                        event_time - added_at
                    ) // timedelta(seconds=1)

    def stream_rank_refresh(self):
        lists = dict(self._lists)
        for _, src, dsts, _ in sorted(
            self._fetches, key=lambda fetch: (fetch[3], fetch[0])
        ):
            if dsts is not None:
                lists[src] = [dst for dst in dsts if dst is not None]
        ranks = rank(lists.items())
        for page, position in list(places(ranks).items())[:100]:
            yield position, page, self._titles.get(page), ranks[page]
