"""Reference implementations of articulation points, minimum cut and betweenness for small graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

Link = tuple[int, int]


def random_links(
    seed: int, num_pages: int, links: int, first_id: int = 0
) -> list[Link]:
    rng = random.Random(seed)
    return [
        tuple(rng.choices(range(first_id, first_id + num_pages), k=2))
        for _ in range(links)
    ]


def build_bfs_tree(
    adjacency: Mapping[int, Iterable[int]], sources: Iterable[int]
) -> dict[int, int | None]:
    """Map each reachable page to its parent in breadth-first order. Sources map to ``None``."""
    parents = dict.fromkeys(sources)
    for page in (queue := list(parents)):
        for neighbour in adjacency.get(page, ()):
            if neighbour not in parents:
                parents[neighbour] = page
                queue.append(neighbour)
    return parents


def cut_points(links: Iterable[Link]) -> dict[int, tuple[int, int, int, int]]:
    """Compute articulation point and bridge statistics with one depth-first search.

    For each page, return the number of components that its own splits into when the page is
    removed, the number of pages outside the largest of those, the number of incident bridges
    and the ID of its 2-edge-connected component.
    """
    adjacency = defaultdict(set)
    for a, b in links:
        adjacency[a] |= {b} - {a}
        adjacency[b] |= {a} - {b}
    depth, parents, roots = {}, {}, {}
    for root in adjacency:
        stack = [(root, None)]
        while stack:
            page, parent = stack.pop()
            if page not in depth:
                depth[page], parents[page], roots[page] = (
                    depth.get(parent, 0) + 1,
                    parent,
                    root,
                )
                stack += [(neighbour, page) for neighbour in adjacency[page]]
    low = {}
    subtree_size = Counter(adjacency.keys())
    split_sizes = defaultdict(list)
    bridges = defaultdict(set)
    for page, parent in reversed(parents.items()):
        reachable_depths = [
            low[v] if parents[v] == page else depth[v]
            for v in adjacency[page] - {parent}
        ]
        low[page] = min([depth[page], *reachable_depths])
        if parent is not None:
            subtree_size[parent] += subtree_size[page]
            split_sizes[parent] += [subtree_size[page]] * (low[page] >= depth[parent])
            if low[page] > depth[parent]:
                bridges[page].add(parent)
                bridges[parent].add(page)
    bridgeless_adjacency = {page: adjacency[page] - bridges[page] for page in adjacency}
    component_ids = {}
    result = {}
    for page in sorted(adjacency):
        if page not in component_ids:
            component_ids |= dict.fromkeys(
                build_bfs_tree(bridgeless_adjacency, [page]), page
            )
        component_sizes = [
            n
            for n in (
                *split_sizes[page],
                subtree_size[roots[page]] - 1 - sum(split_sizes[page]),
            )
            if n
        ]
        num_disconnected = sum(component_sizes) - max(component_sizes, default=0)
        result[page] = (
            len(component_sizes),
            num_disconnected,
            len(bridges[page]),
            component_ids[page],
        )
    return result


def find_min_spam_cut(
    links: list[Link], is_spam: Mapping[int, bool | None]
) -> list[tuple]:
    """Return the minimum cut closest to the spam pages, using shortest augmenting paths."""
    terminals = {
        page: "spam" if spam else "trust"
        for page, spam in is_spam.items()
        if spam is not None
    }
    incoming_residual = defaultdict(Counter)
    for src, dst in links:
        incoming_residual[terminals.get(dst, dst)][terminals.get(src, src)] += 1
    while (page := "trust") in (
        next_hops := build_bfs_tree(incoming_residual, ["spam"])
    ):
        while (next_page := next_hops[page]) is not None:
            incoming_residual[next_page] -= Counter([page])
            incoming_residual[page][next_page] += 1
            page = next_page
    return [
        (src, dst, count, src in terminals, dst in terminals)
        for (src, dst), count in Counter(links).items()
        if terminals.get(src, src) not in next_hops
        and terminals.get(dst, dst) in next_hops
    ]


def betweenness(links: list[Link]) -> dict[int, float]:
    """Compute exact normalised betweenness centrality with Brandes' algorithm."""
    adjacency = {page: set() for link in links for page in link}
    for src, dst in links:
        adjacency[src].add(dst)
    centrality = dict.fromkeys(adjacency, 0.0)
    for source in adjacency:
        distance, path_counts, dependency = {None: -1}, Counter([source]), Counter()
        for page, parent in (tree := build_bfs_tree(adjacency, [source])).items():
            distance[page] = distance[parent] + 1
        shortest_path_links = [
            (a, b) for a in tree for b in adjacency[a] if distance[b] == distance[a] + 1
        ]
        for a, b in shortest_path_links:
            path_counts[b] += path_counts[a]
        for a, b in reversed(shortest_path_links):
            dependency[a] += path_counts[a] / path_counts[b] * (1 + dependency[b])
        for page in dependency.keys() - {source}:
            centrality[page] += dependency[page] / (
                len(adjacency) * (len(adjacency) - 1)
            )
    return centrality
