"""Select seed accounts by greedy maximum coverage of their followers, using exact counts.

Scanning the edges once per seed would be slow, so seeds are selected in batches. The greedy order
of the top candidates is estimated from a bounded sample of their followers. One pass then counts
each candidate's followers by the position in that order at which they are first covered. These
counts verify the correct prefix of the estimate and give the true seed at the first mismatch.
Sampling therefore affects only the number of passes, not the result.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    xxhash64,
)

from swayrank.graph import Graph
from swayrank.operators.edges import simple_edges
from swayrank.plans.workspace import materialize

N_CONTENDERS = 1_000
SAMPLED_FOLLOWS = 500_000

_SCHEMA = "position int, node long, n_new long, n_reached long"


def select_campaign_seeds(graph: Graph, k: int = 100) -> DataFrame:
    """Greedily select up to ``k`` seeds, each time taking the node with most uncovered followers.

    Ties go to the smaller id, and selection stops when no node adds coverage. Each row has the
    ``position``, ``node``, ``n_followers``, marginal gain ``n_new`` and cumulative ``n_reached``.
    """
    if k < 1:
        raise ValueError(f"k must be 1 or more, not {k}")
    follows = uncovered = simple_edges(graph).materialized()
    seeds: list[tuple[int, int, int, int]] = []
    n_reached = 0
    while True:
        audience_sizes = uncovered.edges.groupBy("dst").agg(F.count("*").alias("size"))
        top_nodes = audience_sizes.orderBy(desc("size"), "dst").take(N_CONTENDERS + 1)
        batch = (
            dict(_select_next_seeds(uncovered, top_nodes, k - len(seeds)))
            if top_nodes
            else {}
        )
        for node, n_new in batch.items():
            n_reached += n_new
            seeds.append((len(seeds) + 1, node, n_new, n_reached))
        if not batch or len(seeds) >= k:
            break
        covered = uncovered.edges.where(col("dst").isin(*batch)).selectExpr(
            "src AS node"
        )
        uncovered = uncovered.attach(covered.distinct(), "src", "anti").materialized()

    seeds_df = broadcast(graph.spark.createDataFrame(seeds, _SCHEMA))
    return (
        follows.edges.join(seeds_df, col("dst") == col("node"))
        .groupBy(seeds_df.columns)
        .agg(F.count("*").alias("n_followers"))
        .select("position", "node", "n_followers", "n_new", "n_reached")
    )


def _select_next_seeds(
    uncovered: Graph, top_nodes: list[Row], limit: int
) -> Iterator[tuple[int, int]]:
    """Yield the next batch of one or more seeds as (node, marginal gain) pairs."""
    nodes = sorted(row.dst for row in top_nodes[:N_CONTENDERS])
    best_excluded = max(
        ((row.size, -row.dst) for row in top_nodes[N_CONTENDERS:]), default=(0, 0)
    )
    candidates = uncovered.spark.createDataFrame(
        enumerate(nodes), "contender int, dst long"
    )
    follows = materialize(
        uncovered.edges.join(broadcast(candidates), "dst").drop("dst")
    )
    estimate = _estimate_greedy_order(
        follows, sum(row.size for row in top_nodes), limit
    )

    positions = [
        estimate.index(i) if i in estimate else len(estimate) for i in range(len(nodes))
    ]
    coverage_counts = (
        follows.groupBy("src")
        .agg(collect_list("contender"), F.min(lit(positions)[col("contender")]))
        .toDF("src", "contenders", "place")
        .select("place", explode("contenders").alias("contender"))
        .groupBy("place", "contender")
        .count()
    )
    coverage_matrix = np.zeros((len(estimate) + 1, len(nodes)), np.int64)
    for position, candidate, count in coverage_counts.collect():
        coverage_matrix[position, candidate] = count

    for position, predicted in enumerate(estimate):
        gains = coverage_matrix[position:].sum(axis=0)
        best = int(gains.argmax())
        if not gains[best] or (int(gains[best]), -nodes[best]) < best_excluded:
            return
        yield nodes[best], int(gains[best])
        if best != predicted:
            return


def _estimate_greedy_order(follows: DataFrame, n_follows: int, limit: int) -> list[int]:
    """Estimate the candidates' greedy order from a hash-based sample of followers.

    The result is never empty.
    """
    is_sampled = xxhash64("src") % math.ceil(n_follows / SAMPLED_FOLLOWS) == 0
    sample = follows.where(is_sampled).limit(2 * SAMPLED_FOLLOWS).toArrow()
    followers = np.unique(sample["src"].to_numpy(), return_inverse=True)[1]
    candidates = sample["contender"].to_numpy()
    order = []
    while candidates.size and len(order) < limit:
        order.append(int(np.bincount(candidates).argmax()))
        is_uncovered = ~np.isin(followers, followers[candidates == order[-1]])
        followers = followers[is_uncovered]
        candidates = candidates[is_uncovered]
    return order or [0]
