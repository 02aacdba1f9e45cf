"""Locality-aware partitioning that co-locates neighbours to reduce the shuffle between blocks.

Uses balanced label propagation: each node is repeatedly assigned to the most common block among its
neighbours, subject to block capacity (Martella et al., "Spinner: Scalable Graph Partitioning in the
Cloud"). This only affects where sums are computed: all nodes and edges are preserved.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from swayrank.plans.parcels import (
    Inbox,
    Message,
    BlockExecutor,
    Vectors,
    route_messages,
    filter_parts,
    split_by,
)
from swayrank.plans.workspace import Checkpoint

_LABEL_PROPAGATION_ROUNDS = 14

# If all nodes migrated at once, two neighbours could swap blocks indefinitely.
_MIGRATION_FRACTION = 0.8

# A node with more edges than this from one block likely has edges from every block, so its
# placement does not affect locality.
_HIGH_DEGREE_THRESHOLD = 8

_MAX_LOAD = 1.25


def repartition_by_locality(
    executor: BlockExecutor, edges: DataFrame, nodes: DataFrame
) -> Checkpoint:
    """Return a checkpoint of ``nodes`` and ``edges`` messages addressed to their new blocks.

    ``nodes`` holds messages sorted by node id. Each edge is a row in the block of its ``node`` and
    migrates with it. ``other`` is the opposite endpoint, and ``peer`` is that endpoint's block.
    """
    inputs = Checkpoint(
        executor.gather(_request_neighbour_assignments, edges).unionByName(nodes)
    )
    initial = current = Checkpoint(
        executor.exchange(
            partial(_init_assignments, executor.n_blocks), route_messages(inputs.rows)
        )
    )
    tasks = [
        (
            partial(_update_assignments, executor.n_blocks, x),
            filter_parts(initial.rows, "ties"),
        )
        for x in range(_LABEL_PROPAGATION_ROUNDS)
    ]
    for task, static_df in [
        *tasks,
        (_migrate_nodes, filter_parts(inputs.rows, "nodes", "edges")),
    ]:
        updates = route_messages(filter_parts(current.rows, "chosen", "told"))
        previous = current
        current = Checkpoint(executor.exchange(task, static_df, updates))
        if previous is not initial:
            previous.discard()
    initial.discard()
    inputs.discard()
    return current


def _request_neighbour_assignments(block: int, edges: Vectors) -> Iterator[Message]:
    """Request neighbours' block assignments and store each edge's response index in ``answer``."""
    n_requested = 0
    for peer, peer_edges in split_by(edges.pop("peer"), edges):
        neighbours, response_indices = np.unique(
            peer_edges["other"], return_inverse=True
        )
        yield Message(peer, "asked", {"node": neighbours})
        yield Message(
            block,
            "edges",
            peer_edges | {"answer": (response_indices + n_requested).astype(np.int32)},
        )
        n_requested += len(neighbours)


def _init_assignments(n_blocks: int, block: int, inbox: Inbox) -> Iterator[Message]:
    node_ids = inbox.joined("nodes")["node"]
    empty = np.empty(0, np.int32)
    edges = {"node": empty, "answer": empty} | inbox.joined("edges")
    requests = {peer: request["node"] for peer, request in inbox.each("asked")}
    node_indices = np.searchsorted(node_ids, edges["node"]).astype(np.int32)
    is_low_degree = (
        np.bincount(edges["answer"])[edges["answer"]] <= _HIGH_DEGREE_THRESHOLD
    )
    adjacency = {
        "voter": node_indices[is_low_degree],
        "answer": edges["answer"][is_low_degree],
        "load": (1 + np.bincount(node_indices, minlength=len(node_ids))).astype(
            np.int32
        ),
        "asked": np.searchsorted(
            node_ids, np.concatenate([empty, *requests.values()])
        ).astype(np.int32),
        "askers": np.array(list(requests), np.int32),
        "n_asked": np.array(
            [len(requested_ids) for requested_ids in requests.values()], np.int32
        ),
    }
    yield Message(block, "ties", adjacency)
    assignments = np.random.default_rng(block).integers(n_blocks, size=len(node_ids))
    yield from _send_assignments(
        block, adjacency, assignments.astype(np.min_scalar_type(n_blocks))
    )


def _update_assignments(
    n_blocks: int, turn: int, block: int, inbox: Inbox
) -> Iterator[Message]:
    adjacency = inbox.joined("ties")
    assignments = inbox.joined("chosen")["block"]
    neighbour_blocks = inbox.joined("told").get("block", assignments[:0])
    node_block_keys = (
        adjacency["voter"].astype(np.int64) * n_blocks
        + neighbour_blocks[adjacency["answer"]]
    )
    node_block_keys, neighbour_counts = np.unique(node_block_keys, return_counts=True)
    node_indices, candidate_blocks = np.divmod(node_block_keys, n_blocks)

    rng = np.random.default_rng([block, turn + 1])
    block_loads = np.bincount(assignments, adjacency["load"], n_blocks)
    scores = (
        neighbour_counts
        * rng.uniform(1, 1.1, len(neighbour_counts))
        / (block_loads + block_loads.mean())[candidate_blocks]
    )
    best_scores = np.zeros(len(assignments))
    np.maximum.at(best_scores, node_indices, scores)
    should_migrate = (scores == best_scores[node_indices]) & (
        rng.random(len(assignments)) < _MIGRATION_FRACTION
    )[node_indices]
    assignments[node_indices[should_migrate]] = candidate_blocks[should_migrate]
    _rebalance_blocks(
        assignments, adjacency["load"], best_scores / adjacency["load"], n_blocks
    )
    yield from _send_assignments(block, adjacency, assignments)


def _rebalance_blocks(
    assignments: np.ndarray,
    node_loads: np.ndarray,
    priorities: np.ndarray,
    n_blocks: int,
) -> None:
    """Reassign the lowest-priority nodes from overloaded blocks to underloaded ones, in place.

    Every task balances the assignments of its own nodes, so the blocks stay balanced globally.
    """
    block_loads = np.bincount(assignments, node_loads, n_blocks)
    capacity = _MAX_LOAD * block_loads.mean()
    if block_loads.max() <= capacity:
        return
    order = np.lexsort((-priorities, assignments))
    preceding_load = (
        np.cumsum(node_loads[order])
        - node_loads[order]
        - (np.cumsum(block_loads) - block_loads)[assignments[order]]
    )
    evicted = order[preceding_load >= capacity]
    cumulative_headroom = np.cumsum(np.maximum(block_loads.mean() - block_loads, 0))
    load_offsets = np.cumsum(node_loads[evicted]) - node_loads[evicted]
    assignments[evicted] = np.searchsorted(
        cumulative_headroom[:-1], load_offsets, side="right"
    )


def _send_assignments(
    block: int, adjacency: Vectors, assignments: np.ndarray
) -> Iterator[Message]:
    yield Message(block, "chosen", {"block": assignments})
    responses = np.split(
        assignments[adjacency["asked"]], np.cumsum(adjacency["n_asked"])
    )
    for peer, response in zip(adjacency["askers"], responses):
        yield Message(peer, "told", {"block": response})


def _migrate_nodes(_: int, inbox: Inbox) -> Iterator[Message]:
    nodes, edges = inbox.joined("nodes"), inbox.joined("edges")
    assignments = inbox.joined("chosen")["block"]
    for block, block_nodes in split_by(assignments, nodes):
        yield Message(block, "nodes", block_nodes)
    if edges:
        edges["peer"] = inbox.joined("told")["block"][edges.pop("answer")]
        # Sort edges by node for better compression.
        order = np.argsort(edges["node"])
        edges = {name: array[order] for name, array in edges.items()}
        for block, block_edges in split_by(
            assignments[np.searchsorted(nodes["node"], edges["node"])], edges
        ):
            yield Message(block, "edges", block_edges)
