"""Graph-to-graph edge transformations."""

from collections.abc import Callable, Sequence

from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from swayrank.graph import Graph
from swayrank.plans.settings import overridden, choose_partition_count
from swayrank.plans.sieve import sieved
from swayrank.plans.skew import lookup_join
from swayrank.plans.workspace import materialize

# Memory per source node in the hash table, in rows. At worst, every edge has a distinct source.
_ROWS_PER_HASHED_SENDER = 4


def reverse_edges(graph: Graph) -> Graph:
    """Swap the source and destination of every edge."""
    swapped = graph.edges.withColumns({"src": col("dst"), "dst": col("src")})
    return graph.with_edges(swapped)


def drop_self_loops(graph: Graph) -> Graph:
    """Remove edges from a node to itself."""
    return graph.with_edges(graph.edges.where(col("src") != col("dst")))


def dedup_edges(graph: Graph) -> Graph:
    """Aggregate parallel edges into one row, with their count in ``copies``."""
    if graph.counts_copies:
        return graph
    return graph.with_edges(
        graph.edges.groupBy("src", "dst").agg(count("*").alias("copies"))
    )


def distinct_edges(graph: Graph) -> Graph:
    """Deduplicate edges on ``(src, dst)``, discarding their counts."""
    pairs = graph.edges.select("src", "dst")
    if graph.counts_copies:
        return graph.with_edges(pairs, graph.is_stored)
    return graph.with_edges(pairs.distinct())


def simple_edges(graph: Graph) -> Graph:
    """Remove self-loops and duplicate edges."""
    return distinct_edges(drop_self_loops(graph))


def neighbour_pairs(graph: Graph) -> Graph:
    """Return one edge with ``src < dst`` for each pair of nodes linked in either direction."""
    pairs = drop_self_loops(graph).edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return graph.with_edges(pairs.distinct())


def mutual_pairs(graph: Graph) -> Graph:
    """Return one edge with ``src < dst`` for each pair of nodes that follow each other."""
    is_ascending = col("src") < col("dst")
    pairs = graph.edges.groupBy(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    ).agg((bool_or(is_ascending) & bool_or(~is_ascending)).alias("mutual"))
    return graph.with_edges(pairs.where("mutual").drop("mutual"))


def both_directions(graph: Graph, marker: str | None = None) -> Graph:
    """Emit each edge and its reverse in one pass. The optional ``marker`` flags the originals."""
    attr_cols = graph.edges.drop("src", "dst").columns
    bidirectional = graph.edges.select(
        expr("stack(2, src, dst, true, dst, src, false) AS (src, dst, _original)"),
        *attr_cols,
    )
    if marker is None:
        return graph.with_edges(bidirectional.drop("_original"))
    return graph.with_edges(bidirectional.withColumnRenamed("_original", marker))


def backlinks(graph: Graph, hashed: bool = False) -> Graph:
    """Return the reverse of every edge into a sink (a node with no outgoing edges).

    ``hashed`` is passed to :func:`lookup_join`, for callers that size the shuffle to the graph.
    """
    sources = graph.edges.selectExpr("src AS dst").distinct()
    sink_edges = lookup_join(
        graph.edges, sources, ["dst"], "anti", graph.profile, hashed=hashed
    )
    return reverse_edges(graph.with_edges(sink_edges.select(*graph.edges.columns)))


def add_backlinks(
    graph: Graph, dedup_fn: Callable[[Graph], Graph] | None = None
) -> Graph:
    """Add backlinks from sinks (dangling nodes), flagged by ``is_backlink``.

    Each sink then returns its rank to its predecessors, so no sinks remain. If the graph is
    already materialized, only the backlinks are materialized in addition.

    ``dedup_fn`` is :func:`distinct_edges` or :func:`dedup_edges`. It is applied to the graph
    first, saving one edge shuffle compared with calling it separately.
    """
    if dedup_fn and graph.counts_copies:
        return add_backlinks(dedup_fn(graph))
    if graph.is_stored and not dedup_fn:
        original = graph.edges.withColumn("is_backlink", lit(False))
        n_partitions = choose_partition_count(
            graph.spark, _ROWS_PER_HASHED_SENDER * graph.estimated_edges
        )
        with overridden(graph.spark, {"spark.sql.shuffle.partitions": n_partitions}):
            backlink_graph = backlinks(graph, hashed=True).materialized()
        backlink_edges = backlink_graph.edges.withColumn("is_backlink", lit(True))
        return graph.with_edges(
            original.unionByName(backlink_edges), is_stored=True, all_send=True
        )

    # The edges still need computing, so emit them and their backlinks in a single pass.
    sources = graph.edges.selectExpr("src AS dst", "true AS _sends").distinct()
    dedup_rows = dedup_fn and (lambda df: dedup_fn(graph.with_edges(df)).edges)
    flagged = lookup_join(
        graph.edges, sources, ["dst"], "left", graph.profile, dedup_rows
    )
    directions = expr("explode(if(_sends, array(false), array(false, true)))")
    edges = flagged.withColumn("is_backlink", directions)
    ends = {
        "src": expr("if(is_backlink, dst, src)"),
        "dst": expr("if(is_backlink, src, dst)"),
    }
    deduped = dedup_fn(graph) if dedup_fn else graph
    columns = dict.fromkeys([*deduped.edges.columns, "is_backlink"])
    return graph.with_edges(edges.withColumns(ends).select(*columns), all_send=True)


def add_backlinks_per_layer(graph: Graph, layers: Sequence[str]) -> Graph:
    """Add backlinks for the sinks of several graph layers that share one edge list.

    Each layer is a weight column that is null for edges outside that layer, so a node can be a
    sink in one layer but not in another. Only edges that may lead into a sink are shuffled.
    """
    sink_flags = (
        bool_and(when(isnotnull(layer), ~col("sends"))).alias(f"{layer}_sink")
        for layer in layers
    )
    is_any_sink = " OR ".join(f"`{layer}_sink`" for layer in layers)
    sinks = materialize(
        graph.ends().groupBy("node").agg(*sink_flags).where(is_any_sink)
    )
    candidates = graph.with_edges(
        sieved(graph.edges, sinks.selectExpr("node AS dst"), "dst")
    )
    backlink_edges = candidates.attach(sinks, "dst").edges.select(
        col("dst").alias("src"),
        col("src").alias("dst"),
        *(when(col(f"{layer}_sink"), col(layer)).alias(layer) for layer in layers),
    )
    edges = graph.edges.select("src", "dst", *layers).unionByName(backlink_edges)
    return graph.with_edges(edges.dropna(how="all", subset=list(layers)), all_send=True)
