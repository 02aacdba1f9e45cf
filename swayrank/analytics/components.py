"""Weakly and strongly connected components, with no limit on path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, least, xxhash64

from swayrank.analytics.cycles import find_cycles
from swayrank.graph import Graph
from swayrank.operators.contraction import contract, resolve_final_labels
from swayrank.operators.edges import (
    both_directions,
    distinct_edges,
    drop_self_loops,
    mutual_pairs,
)
from swayrank.operators.nodes import all_nodes
from swayrank.plans.loops import graph_loop
from swayrank.plans.skew import lookup_join
from swayrank.plans.workspace import materialize

_MERGE_RADIUS = 4


def find_weak_components(graph: Graph) -> DataFrame:
    """Return each node's weakly connected ``component`` (its smallest node id) and its size."""
    return _assign_component_ids(compute_component_labels(graph))


def compute_component_labels(graph: Graph) -> DataFrame:
    """Return a (``level``, ``label``) key that identifies the weak component of each ``node``.

    In each phase, every node takes the minimum label within a few hops, and nodes with the same
    label are contracted. Even a long chain shrinks by a constant factor, and only the first phase
    reads the whole graph (Bögeholz et al., "In-database connected component analysis").
    """
    remaining, label_maps = graph, []
    while not label_maps or not remaining.edges.isEmpty():
        label_maps.append(_propagate_min_labels(remaining))
        remaining = drop_self_loops(contract(remaining, label_maps[-1]))
    return materialize(resolve_final_labels(label_maps))


def find_strong_components(graph: Graph) -> DataFrame:
    """Return each node's strongly connected ``component``, its size and an ``is_trap`` flag.

    A spider trap has internal and incoming edges but no outgoing edges, so it accumulates rank.

    Nodes connected by mutual follows are contracted first. This is cheap and leaves a much smaller
    graph to search for longer cycles.
    """
    graph = distinct_edges(graph).materialized()
    mutual_components = find_weak_components(mutual_pairs(graph).materialized())
    label_map = materialize(
        all_nodes(graph)
        .join(mutual_components, "node", "left")
        .select("node", coalesce("component", "node").alias("label"))
    )
    contracted = contract(graph, label_map)
    cycles = find_cycles(drop_self_loops(contracted)).toDF("label", "phase", "cycle")
    labelled = lookup_join(label_map, cycles, ["label"], "left").selectExpr(
        "node", "ifnull(phase, -1) AS level", "ifnull(cycle, label) AS label"
    )
    components = materialize(_assign_component_ids(materialize(labelled)))
    # A contracted node uses a member's id, and its internal edges remain as a self-loop.
    flagged = lookup_join(
        components, _flag_spider_traps(contracted, components), ["component"]
    )
    return flagged.select("node", "component", "component_size", "is_trap")


def _assign_component_ids(labelled: DataFrame) -> DataFrame:
    keys = ["level", "label"]
    components = labelled.groupBy(*keys).agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(labelled, components, keys).select(
        "node", "component", "component_size"
    )


def _propagate_min_labels(graph: Graph) -> DataFrame:
    """Label each node with the minimum hashed id within ``_MERGE_RADIUS`` hops.

    ``xxhash64`` is one-to-one on 64-bit integers, so the hashes never collide.
    """
    with graph_loop(graph, work_per_edge=2) as loop:
        edges = loop.lay_out(both_directions(distinct_edges(graph)))
        labels = edges.graph.edges.groupBy(col("src").alias("node")).agg(
            F.min(least(xxhash64("src"), xxhash64("dst"))).alias("label")
        )
        for _ in range(_MERGE_RADIUS - 1):
            labels = edges.gather(labels, F.min("label").alias("label"))
        return loop.advance(labels).rows


def _flag_spider_traps(graph: Graph, components: DataFrame) -> DataFrame:
    endpoints = graph.attach_to_both_ends(
        components.select("node", "component")
    ).edges.selectExpr(
        "src_component = dst_component AS inside",
        "stack(2, src_component, true, dst_component, false) AS (component, sends)",
    )
    internal, is_src = col("inside"), col("sends")
    is_trap = (
        bool_or(internal) & bool_or(~internal & ~is_src) & ~bool_or(~internal & is_src)
    )
    return endpoints.groupBy("component").agg(is_trap.alias("is_trap"))
