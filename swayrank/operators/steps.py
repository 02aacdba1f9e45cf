"""The steps of one PageRank iteration, for inspecting it or updating a stored rank vector once.

A rank vector is a DataFrame of ``node`` and ``rank`` with one row per ranked node.

With ``backlinks``, a function treats each sink (dangling node) as linking back to its sources. This
is cheaper than adding the backlinks first, since one aggregation per node yields both the sinks and
their new out-degrees.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from swayrank.graph import Graph
from swayrank.operators.edges import both_directions
from swayrank.operators.nodes import all_nodes, out_degrees, src_nodes

RESET = 0.15
"""Default reset (teleport) probability, equal to 1 minus the damping factor."""


def validate_reset(reset: float) -> None:
    """Raise ``ValueError`` if the reset probability is not between 0 and 1."""
    if not 0 <= reset <= 1:
        raise ValueError(f"reset must lie between 0 and 1, not {reset!r}")


def transfer_weights(graph: Graph, *, backlinks: bool = False) -> DataFrame:
    """Return each source node's ``out_degree`` and ``weight`` (fraction of its rank per edge)."""
    return _senders(graph, backlinks).selectExpr(
        "node", "out_degree", "1 / out_degree AS weight"
    )


def transition_edges(graph: Graph, *, backlinks: bool = False) -> Graph:
    """Add the source node's ``out_degree`` and transition ``weight`` to each edge."""
    edges = _outgoing_edges(graph, _senders(graph, backlinks), backlinks)
    weight = (1.0 / col("out_degree")).alias("weight")
    return graph.with_edges(edges.select(*graph.edges.columns, "out_degree", weight))


def initial_ranks(graph: Graph, *, backlinks: bool = False) -> DataFrame:
    """Initialize every source node to rank 1. Without backlinks, sinks start unranked."""
    return (all_nodes if backlinks else src_nodes)(graph).withColumn("rank", lit(1.0))


def contributions(
    graph: Graph, ranks: DataFrame, *, backlinks: bool = False
) -> DataFrame:
    """Compute the ``contribution`` of each edge whose source node has a rank."""
    ranked_sources = _senders(graph, backlinks).join(
        ranks.select("node", "rank"), "node"
    )
    contribution = (col("rank") / col("out_degree") * graph.copies).alias(
        "contribution"
    )
    return _outgoing_edges(graph, ranked_sources, backlinks).select(
        "src", "dst", contribution
    )


def incoming_mass(contribs: DataFrame) -> DataFrame:
    """Sum the contributions to each destination node as its ``mass``."""
    return contribs.groupBy(col("dst").alias("node")).agg(
        F.sum("contribution").alias("mass")
    )


def damped_rank(
    mass: Column, reset: float = RESET, base: Column | float = 1.0
) -> Column:
    """Apply the PageRank damping formula to a node's incoming ``mass``."""
    return reset * base + (1 - reset) * mass


def apply_damping(masses: DataFrame, reset: float = RESET) -> DataFrame:
    """Add a damped ``rank`` column computed from ``mass``."""
    return masses.withColumn("rank", damped_rank(col("mass"), reset))


def rank_step(
    graph: Graph, ranks: DataFrame, reset: float = RESET, *, backlinks: bool = False
) -> DataFrame:
    """Compute each node's next ``mass`` and ``rank``, omitting nodes with no contributions."""
    return apply_damping(
        incoming_mass(contributions(graph, ranks, backlinks=backlinks)), reset
    )


def rank_deltas(new_ranks: DataFrame, old_ranks: DataFrame) -> DataFrame:
    """Return ``old_rank``, ``new_rank`` and the absolute ``delta`` for nodes in both vectors."""
    joined = old_ranks.select("node", col("rank").alias("old_rank")).join(
        new_ranks.select("node", col("rank").alias("new_rank")), "node"
    )
    return joined.withColumn("delta", F.abs(col("new_rank") - col("old_rank")))


def max_delta(deltas: DataFrame) -> DataFrame:
    """Return one row with the maximum ``delta``, which is null for empty input."""
    return deltas.agg(F.max("delta").alias("max_delta"))


def _senders(graph: Graph, backlinks: bool) -> DataFrame:
    if not backlinks:
        return out_degrees(graph)
    n_outgoing = F.sum(when(col("sends"), graph.copies))
    out_degree = coalesce(n_outgoing, F.sum(graph.copies)).alias("out_degree")
    return (
        graph.ends()
        .groupBy("node")
        .agg(out_degree, n_outgoing.isNull().alias("is_sink"))
    )


def _outgoing_edges(graph: Graph, sources: DataFrame, backlinks: bool) -> DataFrame:
    """Join source nodes from :func:`_senders` to their outgoing edges, keeping their columns."""
    if not backlinks:
        return graph.attach(sources, "src").edges
    bidirectional = both_directions(graph, marker="is_original")
    return bidirectional.attach(sources, "src").edges.where("is_original OR is_sink")
