"""Naive reference implementations of the graph algorithms, used to verify the distributed ones."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

Link = tuple[int, int]


def get_page_ids(links: Iterable[Link]) -> list[int]:
    return sorted({page for link in links for page in link})


def reverse_links(links: Iterable[Link]) -> list[Link]:
    return [(dst, src) for src, dst in links]


def compute_leaky_pagerank(
    links: list[Link], damping: float = 0.85, steps: int = 25, home: int | None = None
) -> dict[int, float]:
    """Compute PageRank without redistributing dangling mass, personalized to ``home`` if given."""
    pages = np.array(get_page_ids(links))
    src, dst = np.searchsorted(pages, np.array(links)).T
    weight = 1 / np.bincount(src)[src]
    teleport = (
        np.full(len(pages), 1 / len(pages)) if home is None else 1.0 * (pages == home)
    )
    ranks = teleport
    for _ in range(steps):
        contributions = np.bincount(dst, ranks[src] * weight, len(pages))
        ranks = (1 - damping) * teleport + damping * contributions
    return dict(zip(pages.tolist(), ranks.tolist()))


def compute_exact_pagerank(links: list[Link]) -> dict[int, float]:
    """Solve the PageRank linear system, treating dangling pages as linking to every page."""
    pages = get_page_ids(links)
    adjacency = np.zeros((len(pages), len(pages)))
    np.add.at(
        adjacency, tuple(np.searchsorted(pages, np.array(reverse_links(links))).T), 1
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(pages)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            pages, np.linalg.solve(coefficients, np.full(len(pages), 0.15 / len(pages)))
        )
    )


def places(values: dict[int, float]) -> dict[int, int]:
    sorted_pages = sorted(
        values, key=lambda page: (-float(f"{values[page]:.8e}"), page)
    )
    return {page: position for position, page in enumerate(sorted_pages, 1)}


def build_adjacency(links: Iterable[Link]) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in links:
        adjacency[src].add(dst)
    return adjacency


def compute_distances(
    adjacency: dict[int, set[int]], sources: Iterable[int]
) -> dict[int, int]:
    distances = dict.fromkeys(sources, 0)
    queue = list(distances)
    for page in queue:
        for neighbor in adjacency[page].difference(distances):
            distances[neighbor] = distances[page] + 1
            queue.append(neighbor)
    return distances


def compute_shortest_paths(links: list[Link], target: int) -> dict[int, tuple]:
    hops = compute_distances(build_adjacency(reverse_links(links)), [target])
    next_hops = build_adjacency(
        (a, b) for a, b in links if b in hops and hops[b] == hops[a] - 1
    )
    return {
        page: (hops.get(page), min(next_hops[page], default=None))
        for page in get_page_ids(links)
    }


def find_strong_components(links: list[Link]) -> dict[int, frozenset[int]]:
    forward = build_adjacency(links)
    backward = build_adjacency(reverse_links(links))
    components = {}
    for page in get_page_ids(links):
        if page not in components:
            members = frozenset(
                compute_distances(forward, [page]).keys()
                & compute_distances(backward, [page])
            )
            components.update(dict.fromkeys(members, members))
    return components


def classify_bow_tie_regions(links: list[Link]) -> dict[int, str]:
    forward = build_adjacency(links)
    backward = build_adjacency(reverse_links(links))
    core = max(
        find_strong_components(links).values(),
        key=lambda pages: (len(pages), -min(pages)),
    )
    in_pages = compute_distances(backward, core).keys() - core
    out_pages = compute_distances(forward, core).keys() - core
    reachable_from_in = compute_distances(forward, in_pages).keys()
    reaching_out = compute_distances(backward, out_pages).keys()
    regions = {
        "core": core,
        "in": in_pages,
        "out": out_pages,
        "tube": reachable_from_in & reaching_out,
        "tendril": reachable_from_in | reaching_out,
    }
    return {
        page: next(
            (name for name, members in regions.items() if page in members), "other"
        )
        for page in get_page_ids(links)
    }


def compute_pruned_pagerank(links: list[Link]) -> dict[int, tuple[float, int | None]]:
    remaining_pages, remaining_links, layers = set(get_page_ids(links)), links, []
    while dangling_pages := remaining_pages - {src for src, _ in remaining_links}:
        layers.append(dangling_pages)
        remaining_pages -= dangling_pages
        remaining_links = [
            link for link in remaining_links if link[1] in remaining_pages
        ]
    result = (
        {
            page: (rank, None)
            for page, rank in compute_leaky_pagerank(remaining_links).items()
        }
        if remaining_links
        else {}
    )
    out_degree = Counter(src for src, _ in links)
    for layer_number, layer in reversed(list(enumerate(layers, 1))):
        for page in layer:
            incoming_rank = sum(
                result[src][0] / out_degree[src] for src, dst in links if dst == page
            )
            result[page] = (float(incoming_rank), layer_number)
    return result


def hubs_and_authorities(links: list[Link]) -> list[tuple[int, float, float]]:
    pages = get_page_ids(links)
    src, dst = np.searchsorted(pages, np.array(sorted(set(links)))).T
    hub = np.ones(len(pages))
    for _ in range(25):
        authority = np.bincount(dst, hub[src], len(pages))
        authority /= authority.max()
        hub = np.bincount(src, authority[dst], len(pages))
        hub /= hub.max()
    return list(zip(pages, hub.tolist(), authority.tolist()))


def modularity(links: list[Link], community: dict[int, int]) -> float:
    edges = {frozenset(link) for link in links if link[0] != link[1]}
    internal_edge_count = sum(
        len({community[page] for page in edge}) == 1 for edge in edges
    )
    volumes = Counter(community[page] for edge in edges for page in edge)
    expected_fraction = sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )
    return internal_edge_count / len(edges) - expected_fraction


def area_under_curve(positives: Iterable[float], negatives: Iterable[float]) -> float:
    differences = np.subtract.outer(list(positives), list(negatives))
    return float(np.mean((differences > 0) + 0.5 * (differences == 0)))
