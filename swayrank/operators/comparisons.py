"""Rank one graph under several settings, with a single pass over its edges per iteration."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from swayrank.graph import Graph
from swayrank.operators.iteration import (
    FIXED_ITERATIONS,
    Lane,
    LaneRanks,
    StopRule,
    rank_lanes,
)
from swayrank.operators.leaderboards import top_k
from swayrank.operators.pagerank import MULTIGRAPH, SIMPLE, RankSettings

BACKLINK_VARIANTS = ("with_backlinks", "without_backlinks")


def compare_backlinks(
    graph: Graph, settings: RankSettings = MULTIGRAPH, k: int = 10
) -> DataFrame:
    """Return the top ``k`` with and without backlinks. Each ``variant`` stops independently."""
    lanes = [
        Lane(name, settings.reset, weight=f"{name}_weight")
        for name in BACKLINK_VARIANTS
    ]
    result = rank_lanes(
        _with_variant_weights(graph, settings.dedup), lanes, settings.stop
    )
    top_k_dfs = (
        _top_k_for_lane(result, lane, k).select(lit(lane.name).alias("variant"), "*")
        for lane in lanes
    )
    return reduce(DataFrame.unionByName, top_k_dfs)


def compare_profiles(graph: Graph, stop: StopRule = FIXED_ITERATIONS) -> DataFrame:
    """Return each node's final rank under the three standard profiles, or null if unranked."""
    lanes = [
        Lane("rank_simple"),
        Lane("rank_multi", weight="with_backlinks_weight"),
        Lane("rank_leaky", weight="without_backlinks_weight"),
    ]
    return rank_lanes(_with_variant_weights(graph, dedup=False), lanes, stop).ranks


def reset_sweep(
    graph: Graph, percents: Sequence[int], stop: StopRule = StopRule(), k: int = 10
) -> DataFrame:
    """Return the top ``k`` nodes and the number of ``iterations`` for each ``reset_percent``."""
    lanes = {
        percent: Lane(f"reset_{percent}", reset=percent / 100) for percent in percents
    }
    result = rank_lanes(SIMPLE.prepare(graph), list(lanes.values()), stop)
    top_k_dfs = (
        _top_k_for_lane(result, lane, k).select(
            lit(percent).alias("reset_percent"),
            "*",
            lit(len(result.steps[lane.name])).alias("iterations"),
        )
        for percent, lane in lanes.items()
    )
    return reduce(DataFrame.unionByName, top_k_dfs)


def _with_variant_weights(graph: Graph, dedup: bool) -> Graph:
    prepared = RankSettings(dedup=dedup).prepare(graph)
    weights = {
        "with_backlinks_weight": prepared.copies,
        "without_backlinks_weight": when(~col("is_backlink"), prepared.copies),
    }
    return graph.with_edges(
        prepared.edges.withColumns(weights), prepared.is_stored, all_send=True
    )


def _top_k_for_lane(result: LaneRanks, lane: Lane, k: int) -> DataFrame:
    return top_k(result.ranks.select("node", col(lane.name).alias("rank")), k)
