"""PageRank diagnostics: dropped nodes, rank leakage and top contributors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
    zeroifnull,
)

from swayrank.graph import Graph
from swayrank.operators.nodes import sinks
from swayrank.operators.pagerank import LEAKY, SIMPLE, RankSettings, pagerank
from swayrank.operators.steps import contributions, incoming_mass
from swayrank.plans.loops import graph_loop, join_messages
from swayrank.plans.ordering import top_per_group


def find_dropped_nodes(graph: Graph, max_iterations: int = 25) -> DataFrame:
    """Find nodes dropped by the default ranking, with the iteration (``lost_in``) and out-degree.

    A node is dropped one iteration after its last ranked follower, so only newly dropped nodes send
    messages.
    """
    iteration = col("iteration")
    lost_in = col("lost_in")
    n_newly_dropped = count_if(lost_in == iteration).alias("n_just_lost")
    with graph_loop(graph) as loop:
        edges = loop.lay_out(SIMPLE.prepare(graph))
        n_followers = count_if(~col("sends"))
        state = (
            edges.graph.ends()
            .groupBy("node")
            .agg(
                count_if("sends").alias("n_following"),
                n_followers.alias("n_ranked_followers"),
                when(n_followers == 0, 1).alias("lost_in"),
                lit(1).alias("iteration"),
            )
        )
        checkpoint = loop.advance(state, n_newly_dropped)

        n_remaining = col("n_ranked_followers") - zeroifnull("n_gone")
        updates = {
            "n_ranked_followers": n_remaining,
            "lost_in": coalesce(lost_in, when(n_remaining == 0, iteration + 1)),
            "iteration": iteration + 1,
        }
        for _ in range(max_iterations - 1):
            if not checkpoint.measured["n_just_lost"]:
                break
            newly_dropped = checkpoint.rows.where(lost_in == iteration).select("node")
            messages = edges.gather(newly_dropped, count("*").alias("n_gone"))
            state = (
                join_messages(checkpoint.rows, messages)
                .withColumns(updates)
                .drop("n_gone")
            )
            checkpoint = loop.advance(state, n_newly_dropped)
    return checkpoint.rows.where(lost_in.isNotNull()).select(
        "node", "lost_in", "n_following"
    )


def compute_rank_leakage(graph: Graph, settings: RankSettings = LEAKY) -> DataFrame:
    """Return the ranked node count, total rank and rank at sinks for each PageRank iteration."""
    history = pagerank(graph, settings, keep_history=True).history
    sink_rank = when(col("is_sink"), col("rank")).otherwise(0.0)
    return (
        history.join(sinks(graph).withColumn("is_sink", lit(True)), "node", "left")
        .groupBy("iteration")
        .agg(
            count("*").alias("n_ranked"),
            F.sum("rank").alias("total_rank"),
            F.sum(sink_rank).alias("rank_at_sinks"),
        )
    )


def find_top_contributors(
    graph: Graph, ranks: DataFrame, k: int = 3, *, backlinks: bool = False
) -> DataFrame:
    """Return each node's top ``k`` contributors and their ``share`` of its incoming rank."""
    contribs = contributions(graph, ranks, backlinks=backlinks)
    incoming = contribs.select(
        col("dst").alias("node"), col("src").alias("sender"), "contribution"
    )
    top_contribs = top_per_group(
        incoming, ["node"], [desc("contribution"), "sender"], k
    )
    share = (col("contribution") / col("mass")).alias("share")
    return top_contribs.join(incoming_mass(contribs), "node").select(
        "node", "position", "sender", "contribution", share
    )
