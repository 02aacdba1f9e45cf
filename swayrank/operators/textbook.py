"""Standard formulations of PageRank and HITS that return a score for every node."""

import itertools
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from swayrank.graph import Graph
from swayrank.operators.edges import add_backlinks, distinct_edges
from swayrank.operators.nodes import all_nodes
from swayrank.operators.steps import RESET, damped_rank
from swayrank.plans.blocks import (
    BlockGraph,
    Flow,
    BlockResult,
    Vectors,
    fill_nulls_with_zero,
)
from swayrank.plans.loops import graph_loop

# A common multiple of the shortest and most frequent cycle lengths.
_RING_PERIOD = 12

_RESCALE_ABOVE = 1e100


def normalized_ranks(
    graph: Graph, reset: float = RESET, iterations: int = 25
) -> DataFrame:
    """Compute PageRank normalized to sum to 1, redistributing the rank of sinks over all nodes."""

    def update_ranks(sink_share: float, nodes: Vectors, masses: Vectors) -> BlockResult:
        rank = (
            damped_rank(fill_nulls_with_zero(masses["rank"]) + sink_share, reset)
            if masses
            else nodes["rank"]
        )
        block_metrics = {
            "n_nodes": len(rank),
            "at_sinks": rank[nodes["out_degree"] == 0].sum(),
        }
        return BlockResult(
            {"rank": rank}, _rank_per_out_edge(nodes, rank), block_metrics
        )

    metric_aggs = {"n_nodes": F.sum, "at_sinks": F.sum}
    with graph_loop(graph) as loop:
        blocks = BlockGraph(
            loop, distinct_edges(graph), {"rank": Flow()}, _build_uniform_state
        )
        # Ranks are kept at a mean of 1 inside the loop and normalized at the end.
        metrics = blocks.advance(partial(update_ranks, 0.0), metric_aggs)
        n_nodes = metrics["n_nodes"] or 1
        for _ in range(iterations):
            metrics = blocks.advance(
                partial(update_ranks, (metrics["at_sinks"] or 0.0) / n_nodes),
                metric_aggs,
            )
    return blocks.rows("rank").withColumn("rank", col("rank") / n_nodes)


def converged_ranks(
    graph: Graph,
    reset: float = RESET,
    max_relative_error: float = 0.01,
    mean_error: float = 0.001,
) -> DataFrame:
    """Add backlinks from sinks and run PageRank to convergence, within guaranteed error bounds.

    The remaining error is the last delta propagated through all further iterations, and the fixed
    point is ``reset`` propagated the same way. So if no rank changed by more than ``e * reset``,
    no relative error exceeds ``e``, and the mean error is at most the mean delta times
    ``(1 - reset) / reset``.

    The slowest-decaying errors come from short closed cycles and shrink by a factor of exactly
    ``1 - reset`` per iteration. One extrapolation cancels them and saves about a third of the
    iterations (Haveliwala et al., "Computing PageRank using power extrapolation").
    """
    if min(reset, max_relative_error, mean_error) <= 0:
        raise ValueError("reset and both error bounds must be positive")
    decay = (1 - reset) ** _RING_PERIOD

    def update_ranks(iteration: int, nodes: Vectors, masses: Vectors) -> BlockResult:
        rank = (
            damped_rank(fill_nulls_with_zero(masses["rank"]), reset)
            if iteration
            else nodes["rank"]
        )
        delta = np.abs(rank - nodes.get("extrapolated", nodes["rank"]))
        state = {"rank": rank}
        if _RING_PERIOD <= iteration < 2 * _RING_PERIOD:
            state["earlier"] = nodes.get("earlier", rank)
        elif iteration == 2 * _RING_PERIOD:
            state["extrapolated"] = (
                (rank - decay * nodes["earlier"]) / (1 - decay)
            ).clip(reset)
        block_metrics = {
            "largest": delta.max(),
            "total": delta.sum(),
            "n_nodes": len(rank),
        }
        return BlockResult(
            state,
            _rank_per_out_edge(nodes, state.get("extrapolated", rank)),
            block_metrics,
        )

    metric_aggs = {"largest": F.max, "total": F.sum, "n_nodes": F.sum}
    with graph_loop(graph) as loop:
        blocks = BlockGraph(
            loop,
            add_backlinks(distinct_edges(graph)),
            {"rank": Flow()},
            _build_uniform_state,
        )
        blocks.advance(partial(update_ranks, 0), {})
        for iteration in itertools.count(1):
            metrics = blocks.advance(partial(update_ranks, iteration), metric_aggs)
            if not metrics["n_nodes"] or (
                metrics["largest"] <= max_relative_error * reset
                and metrics["total"] / metrics["n_nodes"] * (1 - reset)
                <= mean_error * reset
            ):
                return blocks.rows("rank")


def hubs_and_authorities(graph: Graph, iterations: int = 25) -> DataFrame:
    """Compute Kleinberg's HITS scores, each normalized to a maximum of 1.

    A good ``authority`` is followed by good hubs, and a good ``hub`` follows good authorities.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be 1 or more, not {iterations}")
    flows = {"hub": Flow(), "authority": Flow(backward=True)}

    def update_authorities(
        scale: float, is_last: bool, _: Vectors, sums: Vectors
    ) -> BlockResult:
        scores = {"authority": fill_nulls_with_zero(sums["hub"]) / scale}
        return BlockResult(
            scores if is_last else {}, scores, {"authority": scores["authority"].max()}
        )

    def update_hubs(is_last: bool, nodes: Vectors, sums: Vectors) -> BlockResult:
        hub = (
            fill_nulls_with_zero(sums["authority"])
            if sums
            else np.ones(len(nodes["node"]))
        )
        if is_last:
            return BlockResult(
                {"hub": hub, "authority": nodes["authority"]}, {}, {"hub": hub.max()}
            )
        return BlockResult({}, {"hub": hub}, {"hub": hub.max()})

    with graph_loop(graph) as loop:
        blocks = BlockGraph(loop, distinct_edges(graph), flows, all_nodes)
        max_scores = blocks.advance(partial(update_hubs, False), {"hub": F.max})
        for iteration in range(1, iterations + 1):
            # Scaling commutes with summation, so defer it until the values risk overflowing.
            scale = (
                max_scores["hub"] if (max_scores["hub"] or 0) > _RESCALE_ABOVE else 1.0
            )
            is_last = iteration == iterations
            max_scores = blocks.advance(
                partial(update_authorities, scale, is_last), {"authority": F.max}
            )
            max_scores |= blocks.advance(partial(update_hubs, is_last), {"hub": F.max})
    return blocks.rows(*flows).withColumns(
        {name: col(name) / max_scores[name] for name in flows}
    )


def _build_uniform_state(graph: Graph) -> DataFrame:
    by_node = graph.ends().groupBy("node")
    return by_node.agg(count_if("sends").alias("out_degree"), lit(1.0).alias("rank"))


def _rank_per_out_edge(nodes: Vectors, rank: np.ndarray) -> Vectors:
    return {"rank": rank / np.maximum(nodes["out_degree"], 1)}
