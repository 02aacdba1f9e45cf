"""Follow recommendations based on two-hop (friend-of-friend) paths.

Enumerating every two-hop path is too expensive when popular accounts also have a high out-degree.
Paths through these *hubs* are therefore counted once per group of nodes that follow the same set of
hubs, under a representative node, the *anchor*. Each node enumerates only its remaining paths and
joins their endpoints to its anchor's counts. Of the anchor's other candidates, only the top few can
qualify. The result is exact.

Internally, ``candidate`` is a node's index when all nodes are sorted by rank and id. This compact
index serves as both identifier and tie-breaker, so path rows do not need a rank column.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from swayrank.graph import Graph
from swayrank.operators.edges import simple_edges
from swayrank.operators.nodes import find_structural_equivalents
from swayrank.plans.ordering import OrderedGroups, top_per_group
from swayrank.plans.settings import choose_partition_count
from swayrank.plans.skew import MAX_HOT_KEYS, lookup_join, tiled_join
from swayrank.plans.workspace import materialize

_PathCounter = Callable[[DataFrame, DataFrame], DataFrame]


def suggest_follows(
    graph: Graph, ranks: DataFrame, k: int = 10, min_anchor_following: int = 2_000
) -> DataFrame:
    """Return each node's top ``k`` candidates by ``n_paths``, then rank, then smallest id."""
    graph = simple_edges(graph).materialized()
    nodes = _rank_candidate_nodes(graph, ranks)
    graph = graph.attach(nodes.select("node", "candidate"), "dst").materialized()
    hubs = nodes.where(col("out_degree") >= max(min_anchor_following, 1))
    hubs = materialize(hubs.select("node", "out_degree"))
    hot_keys = [row.node for row in hubs.orderBy(desc("out_degree")).take(MAX_HOT_KEYS)]
    count_paths = _make_path_counter(nodes, hot_keys, min_anchor_following)
    if not hot_keys:
        candidates = count_paths(_expand_two_hop_paths(graph.edges, graph), graph.edges)
    else:
        follows = _flag_shared_follows(graph, hubs)
        anchors = _group_by_shared_follows(follows).selectExpr("node", "twin AS anchor")
        unanchored = graph.attach(anchors, "src", "anti").materialized().edges
        anchored = follows.attach(anchors, "src").materialized().edges
        candidates = count_paths(
            _expand_two_hop_paths(unanchored, graph), unanchored
        ).unionByName(_generate_anchored_candidates(anchored, graph, k, count_paths))
    top_candidates = materialize(
        top_per_group(candidates, ["node"], [desc("n_paths"), "candidate"], k)
    )
    suggestions = lookup_join(
        top_candidates, nodes.selectExpr("candidate", "node AS id"), ["candidate"]
    )
    return suggestions.selectExpr("node", "position", "id AS candidate", "n_paths")


def _rank_candidate_nodes(graph: Graph, ranks: DataFrame) -> DataFrame:
    """Compute each node's in-degree, out-degree and ``candidate`` index."""
    degrees = (
        graph.ends()
        .groupBy("node")
        .agg(
            count_if("sends").alias("out_degree"),
            count_if(~col("sends")).alias("in_degree"),
        )
    )
    ranked = materialize(degrees.join(ranks.select("node", "rank"), "node", "left"))
    ordered = OrderedGroups.of_few(ranked, [], [desc_nulls_last("rank"), "node"])
    return materialize(ordered.count_before("candidate").rows.drop("rank"))


def _flag_shared_follows(graph: Graph, hubs: DataFrame) -> Graph:
    """Flag edges to hubs as ``is_shared``, so that their paths are counted once per anchor.

    If too few nodes follow the same set of hubs, only the edge to the hub with the highest
    out-degree is flagged, since many more nodes will have that one hub in common.
    """
    edges_with_degree = graph.attach(hubs, "dst", "left").materialized().edges
    follows = graph.with_edges(
        edges_with_degree.withColumn("is_shared", isnotnull("out_degree"))
    )
    groups = _group_by_shared_follows(follows)
    small_group_nodes = (
        follows.edges.where("is_shared")
        .groupBy(col("src").alias("node"))
        .agg(
            F.sum("out_degree").alias("total"),
            F.max(struct("out_degree", "dst")).alias("top"),
        )
        .join(lookup_join(groups, groups.groupBy("twin").count(), ["twin"]), "node")
        .where("total - top.out_degree < total / count")
        .selectExpr("node", "top.dst AS widest")
    )
    flagged_edges = follows.attach(small_group_nodes, "src", "left").edges.selectExpr(
        "src",
        "dst",
        "candidate",
        "is_shared AND dst = ifnull(widest, dst) AS is_shared",
    )
    return graph.with_edges(flagged_edges).materialized()


def _group_by_shared_follows(follows: Graph) -> DataFrame:
    return find_structural_equivalents(
        follows.with_edges(follows.edges.where("is_shared"))
    )


def _expand_two_hop_paths(start_edges: DataFrame, graph: Graph) -> DataFrame:
    """Return one row per two-hop path, preserving the first edge's extra columns."""
    first_hop = start_edges.drop("candidate", "is_shared")
    first_hop = first_hop.withColumnsRenamed({"src": "node", "dst": "middle"})
    second_hop = graph.edges.selectExpr("src AS middle", "candidate")
    return (
        tiled_join(first_hop, second_hop, "middle")
        .drop("middle")
        .withColumn("n_paths", lit(1))
    )


def _make_path_counter(
    nodes: DataFrame, hot_keys: Sequence[int], min_anchor_following: int
) -> _PathCounter:
    """Build a function that counts paths per pair, excluding self-pairs and existing follows.

    Paths are partitioned by node, so each task only has to emit a node's top candidates. Nodes in
    ``hot_keys`` are salted by candidate to spread their paths across all partitions.
    """
    rows_per_edge = least("out_degree", lit(min_anchor_following)) + 1.0
    estimated_rows = nodes.agg(F.sum(col("in_degree") * rows_per_edge)).first()[0] or 0
    n_partitions = choose_partition_count(nodes.sparkSession, estimated_rows)
    salt = when(col("node").isin(*hot_keys), col("candidate")).otherwise(0)

    def count_paths(paths: DataFrame, follows: DataFrame) -> DataFrame:
        excluded_pairs = nodes.select("node", "candidate").union(
            follows.select("src", "candidate")
        )
        passthrough_cols = paths.drop("node", "candidate", "n_paths").columns
        return (
            paths.unionByName(excluded_pairs, allowMissingColumns=True)
            .withColumn("band", salt)
            .repartition(n_partitions, "node", "band")
            .groupBy("node", "band", "candidate")
            .agg(
                F.sum("n_paths").alias("n_paths"),
                bool_or(isnull("n_paths")).alias("is_known"),
                *(F.max(column).alias(column) for column in passthrough_cols),
            )
            .where("NOT is_known")
            .drop("band", "is_known")
        )

    return count_paths


def _generate_anchored_candidates(
    follows: DataFrame, graph: Graph, k: int, count_paths: _PathCounter
) -> DataFrame:
    """Return every candidate that could be in the top ``k`` for a source node in ``follows``."""
    hub_path_counts = materialize(
        _expand_two_hop_paths(follows.where("is_shared AND src = anchor"), graph)
        .groupBy("anchor", "candidate")
        .agg(count("*").alias("n_wide"))
    )
    unshared_paths = _expand_two_hop_paths(follows.where("NOT is_shared"), graph)
    shortlists = _build_anchor_shortlists(follows, hub_path_counts, k).withColumn(
        "n_paths", lit(0)
    )
    candidates = materialize(
        count_paths(unshared_paths.unionByName(shortlists), follows)
    )
    with_hub_counts = lookup_join(
        candidates, hub_path_counts, ["anchor", "candidate"], "left"
    )
    n_paths = col("n_paths") + zeroifnull("n_wide")
    return with_hub_counts.select("node", "candidate", n_paths.alias("n_paths"))


def _build_anchor_shortlists(
    follows: DataFrame, hub_path_counts: DataFrame, k: int
) -> DataFrame:
    """For each node, take enough of its anchor's top candidates to leave ``k`` after exclusions."""
    sort_keys = [desc("n_wide"), "candidate"]
    ranked_candidates = (
        OrderedGroups.of_many(hub_path_counts, ["anchor"], sort_keys)
        .count_before("place")
        .rows
    )
    # Take k positions, plus one per followed account and one for the node itself.
    indexed_follows = (
        OrderedGroups.of_many(follows, ["src"], ["dst"]).count_before("index").rows
    )
    last_position = col("index") + k + 1
    positions = sequence(
        when(col("index") == 0, 0).otherwise(last_position), last_position
    )
    lookup_keys = indexed_follows.select(
        col("src").alias("node"), "anchor", explode(positions).alias("place")
    )
    return lookup_join(lookup_keys, ranked_candidates, ["anchor", "place"]).drop(
        "place", "n_wide"
    )
