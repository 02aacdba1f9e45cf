"""Find strongly connected components (SCCs) by forward-backward colouring.

Each phase assigns every node a new random label. The forward pass colours each node with the
minimum label among the nodes that reach it. Edges between colours are dropped, as they cannot be
on a cycle. The backward pass repeats this on the reversed edges. A node with the same colour in
both passes is in the SCC of the node with that label.

Two optimizations speed up convergence: nodes with no remaining incoming edges are trimmed, and
pointer jumping propagates updates along long paths in fewer steps.
"""

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    least,
    lit,
    when,
    xxhash64,
)

from swayrank.graph import Graph
from swayrank.operators.edges import reverse_edges
from swayrank.plans.loops import PartitionedEdges, Loop, graph_loop, join_messages
from swayrank.plans.workspace import materialize, empty_dataframe

_STEPS_BEFORE_JUMPING = 3
_LOWEST_LABEL = -(2**63)

_LabelFunction = Callable[[str], Column]


def find_cycles(graph: Graph) -> DataFrame:
    """Return a (``phase``, ``colour``) key that identifies the SCC of each ``node``.

    The graph must have distinct edges and no self-loops. Omitted nodes are not on any cycle.
    """
    resolved = empty_dataframe(graph.spark, "node long, phase int, colour long")
    for phase in itertools.count():
        if graph.edges.isEmpty():
            return resolved
        label_fn = _make_label_function(graph, phase)
        forward = _colour_nodes(graph, label_fn)
        transposed = reverse_edges(_edges_within_colours(graph, forward))
        backward = _colour_nodes(transposed, label_fn)
        matched = backward.join(forward, ["node", "colour"], "semi")
        resolved = resolved.unionByName(matched.withColumn("phase", lit(phase)))
        # The node with the minimum label is now resolved or trimmed, so the graph always shrinks.
        graph = _edges_within_colours(
            transposed, backward.join(forward, ["node", "colour"], "anti")
        )


def _make_label_function(graph: Graph, phase: int) -> _LabelFunction:
    """Build a function that maps node ids to unique pseudorandom labels.

    The hash and the XOR are both one-to-one, so labels never collide. The XOR mask gives the
    best-connected node the minimum label, so a giant component is resolved in one phase.
    """
    min_degree = least(count_if("sends"), count_if(~col("sends"))).alias("links")
    hashed = (
        graph.ends().groupBy(xxhash64(lit(phase), "node").alias("hash")).agg(min_degree)
    )
    xor_mask = hashed.orderBy(desc("links"), "hash").first().hash ^ _LOWEST_LABEL
    return lambda column: xxhash64(lit(phase), column).bitwiseXOR(xor_mask)


def _colour_nodes(graph: Graph, label_fn: _LabelFunction) -> DataFrame:
    """Propagate minimum labels to convergence and return each untrimmed node's ``colour``."""
    is_dst = ~col("sends")
    sole_predecessor = when(count_if(is_dst) == 1, F.max(when(is_dst, col("src"))))
    n_changed = count_if(expr("changed AND n_in > 0")).alias("n_changed")
    with graph_loop(graph) as loop:
        edges = loop.lay_out(graph)
        nodes = (
            edges.graph.ends()
            .groupBy("node")
            .agg(count_if(is_dst).alias("n_in"), sole_predecessor.alias("guide"))
        )
        initial_state = nodes.withColumn("label", label_fn("node")).selectExpr(
            "*", "label AS colour", "true AS changed", "false AS peeled"
        )
        state = loop.advance(initial_state).rows
        for step in itertools.count(1):
            checkpoint = loop.advance(_propagate_and_trim(edges, state), n_changed)
            state = checkpoint.rows
            if not checkpoint.measured["n_changed"]:
                return state.where("n_in > 0").select("node", "colour")
            if step >= _STEPS_BEFORE_JUMPING:
                state = (
                    _compress_paths(loop, state)
                    if step % 4
                    else _shortcut_colours(loop, state)
                )


def _propagate_and_trim(edges: PartitionedEdges, state: DataFrame) -> DataFrame:
    """Propagate changed colours by one hop and trim nodes with no remaining incoming edges."""
    senders = state.selectExpr("*", "n_in <= 0 AND NOT peeled AS leaves").where(
        "changed OR leaves"
    )
    msgs = edges.gather(
        senders, F.min("colour").alias("offer"), count_if("leaves").alias("lost")
    )
    return join_messages(state, msgs).selectExpr(
        "node",
        "label",
        "guide",
        "least(colour, offer) AS colour",
        "offer < colour AS changed",
        "n_in - ifnull(lost, 0) AS n_in",
        "n_in <= 0 AS peeled",
    )


def _shortcut_colours(loop: Loop, state: DataFrame) -> DataFrame:
    """Replace each colour with the current colour of the node that has it as its label."""
    requests = state.where(
        f"n_in > 0 AND colour != label AND colour != {_LOWEST_LABEL}L"
    )
    lookup = state.where("colour != label").selectExpr(
        "label AS colour", "colour AS offer"
    )
    responses = loop.look_up(requests.select("node", "colour"), lookup, "colour")
    return _apply_colour_updates(join_messages(state, responses.drop("colour")))


def _compress_paths(loop: Loop, state: DataFrame) -> DataFrame:
    """Propagate colour and trim status along unbranched paths by pointer jumping.

    ``guide`` points to an ancestor on the path. Each call replaces it with that ancestor's pointer,
    doubling the distance until it reaches the head of the path.
    """
    requests = state.where("n_in > 0 AND guide IS NOT NULL").select("node", "guide")
    lookup = state.selectExpr(
        "node AS guide", "colour AS offer", "guide AS further", "n_in <= 0 AS cut_off"
    )
    updates = {
        "guide": coalesce("further", "guide"),
        "n_in": expr("if(cut_off, 0, n_in)"),
    }
    responses = loop.look_up(requests, lookup, "guide").drop("guide")
    next_state = join_messages(state, responses).withColumns(updates)
    return _apply_colour_updates(next_state.drop("further", "cut_off"))


def _apply_colour_updates(state: DataFrame) -> DataFrame:
    updates = {
        "colour": least("colour", "offer"),
        "changed": expr("changed OR offer < colour"),
    }
    return state.withColumns(updates).drop("offer")


def _edges_within_colours(graph: Graph, colours: DataFrame) -> Graph:
    internal_edges = graph.attach_to_both_ends(colours).edges.where(
        "src_colour = dst_colour"
    )
    return Graph(materialize(internal_edges.select("src", "dst")))
