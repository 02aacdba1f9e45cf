"""Brute-force reference implementations of the graph algorithms, based on their definitions."""

from collections import Counter, defaultdict
from itertools import count, permutations

import numpy as np

from tests.support import Edges


def get_nodes(edges: Edges) -> set[int]:
    return {node for edge in edges for node in edge}


def reversed_edges(edges: Edges) -> Edges:
    return [(dst, src) for src, dst in edges]


def with_backlinks(edges: Edges) -> Edges:
    src_nodes = {src for src, _ in edges}
    return edges + [(dst, src) for src, dst in edges if dst not in src_nodes]


def successors(edges: Edges) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
    return adjacency


def distances(adjacency: dict[int, set[int]], source: int) -> dict[int, int]:
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def ranks_after(
    edges: Edges, iterations: int, keep_nodes: bool = False
) -> dict[int, float]:
    out_degrees = Counter(src for src, _ in edges)
    ranks = dict.fromkeys(out_degrees, 1.0)
    for _ in range(iterations):
        contributions = defaultdict(
            float, dict.fromkeys(ranks if keep_nodes else (), 0.0)
        )
        for src, dst in edges:
            if src in ranks:
                contributions[dst] += ranks[src] / out_degrees[src]
        ranks = {node: 0.15 + 0.85 * mass for node, mass in contributions.items()}
    return ranks


def strong_components(edges: Edges) -> list[tuple[int, int, int, bool]]:
    adjacency = successors(edges)
    reachable = {node: distances(adjacency, node).keys() for node in get_nodes(edges)}
    components = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    rows = []
    for component in components:
        edge_types = {(src in component, dst in component) for src, dst in edges}
        is_trap = {(True, True), (False, True)} <= edge_types and (
            True,
            False,
        ) not in edge_types
        rows += [(node, min(component), len(component), is_trap) for node in component]
    return sorted(rows)


def weak_components(edges: Edges) -> list[tuple[int, int, int]]:
    return [row[:3] for row in strong_components(edges + reversed_edges(edges))]


def core_numbers(edges: Edges) -> dict[int, int]:
    neighbours = successors(edges + reversed_edges(edges))
    core, coreness = set(neighbours), {}
    for k in count(1):
        while low_degree_nodes := {
            node for node in core if len(neighbours[node] & core) < k
        }:
            core -= low_degree_nodes
        if not core:
            return coreness
        coreness.update(dict.fromkeys(core, k))


def nearest_members(edges: Edges, members: set[int]) -> dict[int, tuple[int, int]]:
    adjacency, nearest = successors(edges), {}
    for member in members & get_nodes(edges):
        for node, hops in distances(adjacency, member).items():
            nearest[node] = min(nearest.get(node, (hops, member)), (hops, member))
    return nearest


def betweenness(edges: Edges) -> dict[int, float]:
    adjacency = successors(edges)
    nodes = get_nodes(edges)
    hops = {node: distances(adjacency, node) for node in nodes}
    n_paths = {source: Counter({source: 1}) for source in nodes}
    for source in nodes:
        for node, distance in hops[source].items():
            for neighbour in adjacency[node]:
                if hops[source][neighbour] == distance + 1:
                    n_paths[source][neighbour] += n_paths[source][node]
    scores = dict.fromkeys(nodes, 0.0)
    for source, via, target in permutations(nodes, 3):
        n_paths_via = n_paths[source][via] * n_paths[via][target]
        if (
            n_paths_via
            and hops[source][via] + hops[via][target] == hops[source][target]
        ):
            scores[via] += n_paths_via / n_paths[source][target]
    return scores


def accumulated_betweenness(edges: Edges) -> dict[int, float]:
    """Compute :func:`betweenness` with Brandes' algorithm, which scales to thousands of nodes."""
    nodes, endpoints = np.unique(list(set(edges)), return_inverse=True)
    src, dst = endpoints.reshape(-1, 2).T.copy()
    scores = np.zeros(len(nodes))
    for source in range(len(nodes)):
        n_paths = np.zeros(len(nodes))
        dependency = np.zeros(len(nodes))
        levels = []
        n_paths[source] = 1
        while (
            frontier_edges := np.flatnonzero(
                (n_paths > 0).take(src) & (n_paths == 0).take(dst)
            )
        ).size:
            levels.append((src[frontier_edges], dst[frontier_edges]))
            np.add.at(n_paths, dst[frontier_edges], n_paths[src[frontier_edges]])
        for pred, succ in levels[:0:-1]:
            np.add.at(
                dependency, pred, n_paths[pred] / n_paths[succ] * (1 + dependency[succ])
            )
        scores += dependency
    return dict(zip(nodes.tolist(), scores))


def modularity(edges: Edges, community: dict[int, int]) -> float:
    links = {(src, dst) for src, dst in edges if src != dst}
    n_internal = sum(community[src] == community[dst] for src, dst in links)
    volumes = Counter(community[node] for link in links for node in link)
    return n_internal / len(links) - sum(
        (volume / 2 / len(links)) ** 2 for volume in volumes.values()
    )
