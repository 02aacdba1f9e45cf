"""A test graph of many small communities, with helpers for expected ranks and shuffle volume."""

from collections import Counter
from itertools import permutations

from swayrank import StopRule

NODES = range(1_200)
FRIEND_EDGES = [
    (src, dst)
    for community_start in NODES[::8]
    for src, dst in permutations(range(community_start, community_start + 8), 2)
    if (src * src + dst) % 7
]

STOP_AFTER_FIRST_ITERATION = StopRule(tolerance=1e9)
"""The job is planned for 25 iterations, but the high tolerance stops it after the first."""


def compute_first_iteration_ranks(
    edges, reset_prob: float = 0.15, base: dict | None = None
) -> dict[int, float]:
    """Return the positive ranks after one iteration from ``base`` (default: 1 for every node)."""
    base = base or dict.fromkeys(NODES, 1.0)
    out_degrees = Counter(src for src, _ in edges)
    ranks = Counter({node: reset_prob * value for node, value in base.items()})
    for src, dst in edges:
        ranks[dst] += (1 - reset_prob) * base.get(src, 0.0) / out_degrees[src]
    return dict(+ranks)


def get_top_ten_ranks(ranks: dict[int, float]) -> list[float]:
    return sorted(ranks.values(), reverse=True)[:10]


def shuffled_doubles_per_node(shuffles, n_lanes: int) -> float:
    """Return the last iteration's shuffle size in doubles per node and rank vector (lane)."""
    return sum(shuffle.n_bytes for shuffle in shuffles[-1]) / (8 * len(NODES) * n_lanes)


def max_shuffle_rows(shuffles) -> int:
    """Return the row count of a loop's largest shuffle.

    Once the edges are partitioned, this is the shuffle that builds the node list.
    """
    return max(shuffle.n_rows for step in shuffles for shuffle in step)
