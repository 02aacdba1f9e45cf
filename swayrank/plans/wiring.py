"""Routing tables for a graph partitioned into blocks of nodes, each held as arrays by one task.

Two blocks communicate through *channels*. A receiver-owned channel carries the sum of all values
sent to that node from the other block. A sender-owned channel carries that node's value once for
all its receivers in the other block. Each edge uses the channel of its higher-degree endpoint,
which keeps the channel count low and avoids concentrating a hub's edges in one block. Both blocks
fix the same channel order up front, so a step never has to send or look up node IDs.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from swayrank.graph import Graph
from swayrank.plans.circles import repartition_by_locality
from swayrank.plans.loops import Loop
from swayrank.plans.parcels import (
    Inbox,
    Message,
    BlockExecutor,
    Vectors,
    route_messages,
    split_by,
)
from swayrank.plans.settings import MIN_EDGES_TO_REPARTITION
from swayrank.plans.skew import SALT
from swayrank.plans.workspace import Checkpoint

SIDES = ("outgoing", "incoming")


def build_routing_tables(
    loop: Loop,
    graph: Graph,
    nodes: Callable[[Graph], DataFrame],
    weight_cols: Sequence[str] = (),
    colocate: bool = False,
) -> tuple[BlockExecutor, DataFrame]:
    """Store and cache each block's ``nodes`` and node-to-channel routing tables for both ``SIDES``.

    Args:
        nodes: Function returning one row per ``node`` of a graph, plus any numeric columns.
        weight_cols: Edge columns to include in the routing tables.
        colocate: Repartition a large graph so that neighbouring nodes share a block. This adds
            extra steps, and is worthwhile if many values will be sent along each edge.
    """
    executor = BlockExecutor(loop.partition_labels())
    edges = graph.edges.select("src", "dst", *weight_cols)
    profile = graph.profile
    is_hot_src = lit(False)
    if profile.hot_hashes:
        is_hot_src = profile.is_hot("src")
    if profile.salts is not None:
        edges = profile.with_one_salt(edges, "src")
        is_hot_src = is_hot_src | (col(SALT) > 0)
    block = executor.label(
        when(is_hot_src, executor.home("dst")).otherwise(executor.home("src"))
    )
    assigned_edges = edges.select(
        "src", "dst", *weight_cols, (~is_hot_src).alias("is_outgoing"), block
    )
    cached_edges = loop.cache(assigned_edges, "block")

    local_edges = cached_edges.select(
        "block",
        "is_outgoing",
        expr("if(is_outgoing, src, dst) AS node"),
        expr("if(is_outgoing, dst, src) AS other"),
        *(col(name).cast("double").alias(f"weight_{name}") for name in weight_cols),
    ).withColumn("peer", executor.home("other"))
    nodes_df = nodes(graph.with_edges(cached_edges.drop("block", "is_outgoing")))
    columns = (col(name).cast("double") for name in nodes_df.columns if name != "node")
    nodes_df = executor.gather(
        _sort_nodes,
        nodes_df.select(executor.label(executor.home("node")), "node", *columns),
    )

    if colocate and graph.estimated_edges >= MIN_EDGES_TO_REPARTITION.get(graph.spark):
        repartitioned = repartition_by_locality(executor, local_edges, nodes_df)
        channel_plan = Checkpoint(
            executor.exchange(_init_block, route_messages(repartitioned.rows))
        )
        repartitioned.discard()
        routing_tables = executor.exchange(
            _connect_channels, route_messages(channel_plan.rows)
        )
    else:
        channel_plan = Checkpoint(executor.gather(_assign_channels, local_edges))
        routing_tables = executor.exchange(
            _connect_channels, route_messages(channel_plan.rows), nodes_df
        )
    stored_tables = loop.store(routing_tables)
    channel_plan.discard()
    cached_edges.unpersist()
    return executor, loop.cache(stored_tables, "block")


def get_routing_table(inbox: Inbox, side: str) -> Vectors:
    """Return one side's routing table, in which ``places`` holds node indices grouped by channel.

    ``starts`` and ``lengths`` give each channel's slice of ``places``. Channels are ordered by
    ``peers``, and ``n_channels`` is the channel count for each peer.
    """
    table = inbox.joined(side)
    table["places"] = table["places"].astype(np.intp)
    table["starts"] = np.flatnonzero(np.unpackbits(table["opens"]).view(bool))
    table["lengths"] = np.diff(table["starts"], append=len(table["places"]))
    return table


def _sort_nodes(block: int, nodes: Vectors) -> Iterator[Message]:
    order = np.argsort(nodes["node"])
    yield Message(block, "nodes", {name: array[order] for name, array in nodes.items()})


def _init_block(block: int, inbox: Inbox) -> Iterator[Message]:
    yield from _sort_nodes(block, inbox.joined("nodes"))
    if edges := inbox.joined("edges"):
        yield from _assign_channels(block, edges)


def _assign_channels(block: int, edges: Vectors) -> Iterator[Message]:
    """Assign each edge to a channel and send both blocks their channel endpoints."""
    routes = 2 * edges.pop("peer").astype(np.int32) + edges.pop("is_outgoing")
    for route, route_edges in split_by(routes, edges):
        peer, is_outgoing = divmod(route, 2)
        sides = SIDES if is_outgoing else SIDES[::-1]
        for receiver, other, side, endpoint in zip(
            (block, peer), (peer, block), sides, _channel_endpoints(route_edges)
        ):
            endpoint["route"] = np.full(
                len(endpoint["node"]), 2 * other + is_outgoing, np.int32
            )
            yield Message(receiver, side, endpoint)


def _channel_endpoints(edges: Vectors) -> Iterator[Vectors]:
    """Yield the local and then the remote endpoints of the channels between two blocks.

    Each channel has a single entry on its owner's side and one entry per edge on the other.
    """
    local, remote = (
        np.unique(edges[column], return_inverse=True)[1] for column in ("node", "other")
    )
    is_local_owner = np.bincount(local)[local] > np.bincount(remote)[remote]
    # Route all of an existing owner's edges through its channel, which may eliminate other channels.
    is_local_owner = np.bincount(local, is_local_owner)[local] > 0
    is_local_owner = np.bincount(remote, ~is_local_owner)[remote] == 0

    channels = np.where(is_local_owner, len(remote) + local, remote)
    order = np.argsort(channels)
    is_start = np.diff(channels[order], prepend=-1) > 0
    is_local_owner = is_local_owner[order]
    weight_cols = [name for name in edges if name.startswith("weight_")]
    for column, is_owner in (("node", is_local_owner), ("other", ~is_local_owner)):
        mask = is_start | ~is_owner
        indices = order[mask]
        weights = {
            name: np.where(is_owner[mask], 1.0, edges[name][indices])
            for name in weight_cols
        }
        yield {"node": edges[column][indices], "opens": is_start[mask]} | weights


def _connect_channels(block: int, inbox: Inbox) -> Iterator[Message]:
    nodes = inbox.joined("nodes")
    yield Message(block, "nodes", nodes, lasting=True)
    for side in SIDES:
        endpoints = inbox.joined(side) or dict.fromkeys(
            ["node", "opens", "route"], np.empty(0, int)
        )
        order = np.argsort(endpoints["route"], kind="stable")
        ids, is_start, routes = (
            endpoints.pop(name)[order] for name in ("node", "opens", "route")
        )
        peers, n_channels = np.unique(routes[is_start] // 2, return_counts=True)
        table = {
            "places": pc.index_in(ids, pa.array(nodes["node"])).to_numpy(),
            "opens": np.packbits(is_start),
            "peers": peers,
            "n_channels": n_channels,
        }
        table |= {
            name: weights[order]
            for name, weights in endpoints.items()
            if (weights != 1).any()
        }
        yield Message(block, side, table, lasting=True)
