"""Rank by home area."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, when, zeroifnull

from swayrank.functions.labels import clean_label
from swayrank.graph import Graph
from swayrank.operators.edges import add_backlinks, distinct_edges
from swayrank.operators.iteration import StopRule
from swayrank.operators.nodes import out_degrees
from swayrank.operators.steps import damped_rank
from swayrank.plans.loops import graph_loop, join_messages

MAX_BROADCAST_AREAS = 100_000
"""Maximum number of areas for which per-area convergence status is broadcast."""


def get_home_areas(accounts: DataFrame) -> DataFrame:
    """Return the normalized home ``area`` of each ``node`` that has one."""
    return accounts.select("node", clean_label("home_area").alias("area")).dropna(
        subset="area"
    )


def area_rank_flow(graph: Graph, ranks: DataFrame, areas: DataFrame) -> DataFrame:
    """Aggregate the distinct edge count and rank flow by source and destination area.

    Nodes without an area are grouped under the empty string. Unranked source nodes contribute 0.
    """
    graph = distinct_edges(graph)
    src_attrs = (
        out_degrees(graph)
        .join(ranks, "node", "left")
        .join(areas, "node", "left")
        .select(
            "node",
            col("area").alias("from_area"),
            zeroifnull(col("rank") / col("out_degree")).alias("carried"),
        )
    )
    dst_attrs = areas.withColumnRenamed("area", "to_area")
    return (
        graph.attach(src_attrs, "src")
        .attach(dst_attrs, "dst", "left")
        .edges.fillna("", ["from_area", "to_area"])
        .groupBy("from_area", "to_area")
        .agg(count("*").alias("n_edges"), F.sum("carried").alias("flow"))
    )


def rank_within_areas(
    graph: Graph, areas: DataFrame, stop: StopRule = StopRule()
) -> DataFrame:
    """Rank each area's subgraph, returning ``node``, ``area``, ``rank`` and area ``iterations``.

    Dropping cross-area edges makes the subgraphs independent, so they are ranked as one graph,
    partitioned by node regardless of area size. Once an area's maximum delta is below the
    tolerance, its nodes keep their ranks and stop sending contributions.
    """
    prepared = add_backlinks(_filter_intra_area_edges(graph, areas))
    is_active, rank = col("moves"), col("rank")
    next_rank = when(is_active, damped_rank(col("mass"))).otherwise(rank)
    update = {
        "rank": next_rank,
        "iterations": col("iterations") + is_active.cast("int"),
        "is_restless": is_active & ~_has_converged(stop, F.abs(next_rank - rank)),
    }
    with graph_loop(prepared) as loop:
        links = loop.lay_out(prepared)
        initial = {"rank": lit(1.0), "iterations": lit(0), "moves": lit(True)}
        state = loop.advance(
            out_degrees(links.graph).join(areas, "node").withColumns(initial)
        ).rows
        use_broadcast = state.select("area").distinct().count() <= MAX_BROADCAST_AREAS
        for _ in range(stop.max_iterations):
            contribs = state.where(is_active).selectExpr(
                "node", "rank / out_degree AS share"
            )
            received = join_messages(
                state, links.gather(contribs, F.sum("share").alias("mass"))
            )
            saved = loop.advance(
                received.withColumns(update).drop("mass", "moves"),
                count_if("is_restless").alias("n_restless"),
            )
            if not saved.measured["n_restless"]:
                break
            active = (
                saved.rows.where("is_restless")
                .selectExpr("area", "true AS moves")
                .distinct()
            )
            if use_broadcast:
                state = saved.rows.join(broadcast(active), "area", "left")
            else:
                state = loop.look_up(saved.rows, active, "area")
            state = state.withColumn("moves", is_active.isNotNull())
    return saved.rows.select("node", "area", "rank", "iterations").dropna(subset="rank")


def _has_converged(stop: StopRule, delta: Column) -> Column:
    return lit(False) if stop.tolerance is None else delta < stop.tolerance


def _filter_intra_area_edges(graph: Graph, areas: DataFrame) -> Graph:
    with_areas = distinct_edges(graph).attach_to_both_ends(areas)
    intra_area = with_areas.edges.where(col("src_area") == col("dst_area")).select(
        "src", "dst"
    )
    return graph.with_edges(intra_area).materialized()
