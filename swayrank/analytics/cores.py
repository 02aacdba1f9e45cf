"""K-core decomposition, ignoring edge direction.

Each node has an upper ``bound`` on its core number, initially its degree. The bound is lowered to
the largest k such that k neighbours have a bound of at least k, until convergence (Montresor et
al., "Distributed k-core decomposition"). Two optimizations keep long cascades of small updates
cheap. Every few steps, converged nodes and their edges are pruned. Chains of mutually dependent
nodes with no slack are also lowered in one step, regardless of length.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from swayrank.analytics.components import find_weak_components
from swayrank.graph import Graph
from swayrank.operators.edges import both_directions, neighbour_pairs
from swayrank.operators.nodes import out_degrees
from swayrank.plans.loops import PartitionedEdges, Loop, graph_loop, join_messages
from swayrank.plans.skew import lookup_join
from swayrank.plans.workspace import Checkpoint, materialize

_STEPS_PER_PHASE = 12

# Pulling neighbour bounds shuffles several times more data than pushing them, so it only pays off
# when few bounds change.
_INCREMENTAL_UPDATE_THRESHOLD = 0.02


def compute_core_numbers(graph: Graph) -> DataFrame:
    """Return each node's core number: the largest k for which it belongs to the k-core."""
    graph = both_directions(neighbour_pairs(graph)).materialized()
    state = out_degrees(graph).selectExpr("node", "out_degree AS bound", "0L AS n_firm")
    floor, converged = 0, []
    while (checkpoint := _tighten_core_bounds(graph, state, floor)).measured[
        "floor"
    ] is not None:
        # Lowering a bound only affects nodes whose bounds lie between its new and old values.
        floor = checkpoint.measured["floor"]
        ceiling = checkpoint.measured["ceiling"]
        is_active = col("bound").between(floor + 1, ceiling)
        converged.append(checkpoint.rows.where(~is_active))
        edges = materialize(
            graph.attach_to_both_ends(checkpoint.rows.select("node", "bound"))
            .edges.where(col("src_bound").between(floor + 1, ceiling))
            .where(col("dst_bound") > floor)
        )
        state = _prepare_next_phase(
            checkpoint.rows.where(is_active), edges, floor, ceiling
        )
        active_edges = edges.where(col("dst_bound") <= ceiling)
        graph = Graph(active_edges.select("src", "dst"), is_stored=True)
    final_state = reduce(DataFrame.unionByName, converged, checkpoint.rows)
    return final_state.select("node", col("bound").cast("int").alias("core_number"))


def _tighten_core_bounds(graph: Graph, state: DataFrame, floor: int) -> Checkpoint:
    """Run one phase of bound updates and return the last checkpoint.

    The ``floor`` and ``ceiling`` metrics are the lowest new bound and highest old bound among nodes
    updated in the last step. ``n_firm`` counts pruned neighbours with a higher core number.
    """
    bound = col("bound")
    supported = col("supported")
    was_lowered = col("fell_from").isNotNull()
    updates = {
        "bound": least(bound, supported),
        "fell_from": when(supported < bound, bound),
    }
    metrics = (
        F.min(when(was_lowered, bound)).alias("floor"),
        F.max("fell_from").alias("ceiling"),
        count("fell_from").alias("n_fallen"),
    )
    with graph_loop(graph) as loop:
        edges = loop.lay_out(graph)
        state, frontier = loop.advance(loop.by_node(state)).rows, None
        for _ in range(_STEPS_PER_PHASE):
            messages = loop.by_node(_gather_neighbour_bounds(edges, state, frontier))
            joined = join_messages(
                state, _compute_supported_bounds(messages, state, floor)
            )
            checkpoint = loop.advance(
                joined.withColumns(updates).drop("supported"), *metrics
            )
            if checkpoint.measured["floor"] is None:
                break
            state, frontier = checkpoint.rows, None
            if (
                checkpoint.measured["n_fallen"]
                < _INCREMENTAL_UPDATE_THRESHOLD * checkpoint.n_rows
            ):
                min_bounds = edges.gather(
                    state.where(was_lowered), F.min("bound").alias("lowest")
                )
                frontier = join_messages(state, min_bounds).where("lowest < bound")
    return checkpoint


def _gather_neighbour_bounds(
    edges: PartitionedEdges, state: DataFrame, frontier: DataFrame | None
) -> DataFrame:
    """Gather neighbour bounds with a ``count`` for the ``frontier``, or all nodes if it is None."""
    bounds = state.selectExpr("node", "bound AS their_bound")
    profile = edges.graph.profile
    if frontier is None:
        messages = edges.send(bounds).selectExpr("dst AS node", "their_bound")
    else:
        requests = edges.graph.with_edges(edges.send(frontier.select("node")))
        responses = requests.attach(bounds.hint("shuffle_hash"), "dst").edges
        messages = responses.selectExpr("src AS node", "their_bound")
    if not profile.hot_hashes:
        return messages.withColumn("count", lit(1))
    # Pre-aggregate by bound so that even a hub has fewer than sqrt(4 * edges) rows to sort.
    non_hub_messages, hub_messages = profile.split(messages, "node")
    hub_counts = hub_messages.groupBy("node", "their_bound").count()
    return non_hub_messages.withColumn("count", lit(1)).unionByName(hub_counts)


def _compute_supported_bounds(
    messages: DataFrame, state: DataFrame, floor: int
) -> DataFrame:
    """Compute the highest bound that each node's neighbour bounds support (their h-index)."""
    level = least("bound", "their_bound").alias("level")
    level_counts = (
        messages.join(state.hint("shuffle_hash"), "node")
        .groupBy("node", "bound", "n_firm", level)
        .agg(F.sum("count").alias("count"))
    )
    n_at_least = F.sum("count").over(Window.partitionBy("node").orderBy(desc("level")))
    candidate_bounds = least("bound", "n_firm"), least(
        "level", n_at_least + col("n_firm")
    )
    return (
        level_counts.select("node", greatest(*candidate_bounds).alias("supported"))
        .groupBy("node")
        .agg(greatest(F.max("supported"), lit(floor)).alias("supported"))
    )


def _prepare_next_phase(
    state: DataFrame, edges: DataFrame, floor: int, ceiling: int
) -> DataFrame:
    """Build the next phase's state, lowering the bounds of all under-supported chains up front.

    A node is *tight* if it has no more supporting neighbours than its bound requires. Lowering it
    cascades to its tight neighbours with the same bound, and so to their whole connected component.
    """
    counts = edges.groupBy(col("src").alias("node")).agg(
        count("*").alias("n_edges"),
        count_if(col("dst_bound") >= col("src_bound")).alias("n_supporting"),
        count_if(col("dst_bound") > ceiling).alias("n_settled"),
    )
    with_counts = state.join(counts, "node", "left").fillna(0)
    nodes = materialize(
        with_counts.selectExpr("*", "n_firm + n_supporting - bound AS spare")
    )
    tight_nodes = nodes.where("spare <= 0").select("node")
    same_bound = Graph(
        edges.where("src_bound = dst_bound AND src < dst").select("src", "dst")
    )
    chains = find_weak_components(
        same_bound.attach_to_both_ends(tight_nodes).materialized()
    )
    unsupported = (
        chains.join(nodes.where("spare < 0"), "node").select("component").distinct()
    )
    decrements = lookup_join(chains, unsupported, ["component"]).selectExpr(
        "node", "1 AS fall"
    )
    new_bound = least(col("bound") - zeroifnull("fall"), col("n_firm") + col("n_edges"))
    return nodes.join(decrements, "node", "left").select(
        "node",
        greatest(new_bound, lit(floor)).alias("bound"),
        (col("n_firm") + col("n_settled")).alias("n_firm"),
    )
