"""Time-aware rankings: recency weighting and monthly snapshots."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when

from swayrank.functions.clock import to_microseconds, utc_month
from swayrank.graph import Graph
from swayrank.operators.changes import sortable_change, get_latest_changes
from swayrank.operators.edges import (
    add_backlinks,
    add_backlinks_per_layer,
    distinct_edges,
)
from swayrank.operators.iteration import (
    FIXED_ITERATIONS,
    MAX_LANES,
    Lane,
    StopRule,
    rank_lanes,
)
from swayrank.operators.leaderboards import top_k
from swayrank.plans.ordering import iter_distinct_pages
from swayrank.plans.workspace import materialize, empty_dataframe


def recency_weighted_ranks(
    changes: DataFrame,
    half_life: timedelta = timedelta(days=30),
    stop: StopRule = FIXED_ITERATIONS,
) -> DataFrame:
    """Rank the graph of active follows, halving an edge's weight for every ``half_life`` of age."""
    active_follows = get_latest_changes(changes).where("is_follow")
    edges = active_follows.select(
        "src", "dst", unix_micros("happened_at").alias("followed")
    )
    graph = add_backlinks(Graph(materialize(edges)))
    # Only the relative weights of a source node's edges matter. Measuring age from its latest edge
    # keeps them from all underflowing to 0, regardless of clock skew.
    latest = graph.edges.groupBy(col("src").alias("node")).agg(
        F.max("followed").alias("newest")
    )
    weight = F.pow(0.5, (col("newest") - col("followed")) / to_microseconds(half_life))
    weighted = graph.with_edges(
        graph.attach(latest, "src").edges.withColumn("weight", weight)
    )
    return rank_lanes(weighted, [Lane(weight="weight")], stop).ranks.dropna(
        subset="rank"
    )


def monthly_top_ranks(
    initial_graph: Graph,
    changes: DataFrame,
    k: int = 10,
    stop: StopRule = FIXED_ITERATIONS,
) -> DataFrame:
    """Return the top ``k`` nodes as of the end of each UTC month that has a change.

    Monthly snapshots share most of their edges, so up to a year of them is ranked in one pass.
    """
    schema = "month_start date, position int, node long, rank double"
    result = empty_dataframe(initial_graph.spark, schema)
    for months in iter_distinct_pages(changes, utc_month("happened_at"), MAX_LANES):
        layers = [f"month_{index}" for index in range(len(months))]
        graph = add_backlinks_per_layer(
            _build_month_end_snapshots(initial_graph, changes, months, layers), layers
        )
        lanes = [Lane(f"{layer}_rank", weight=layer) for layer in layers]
        ranks = rank_lanes(graph, lanes, stop).ranks
        for month, lane in zip(months, lanes):
            top_nodes = top_k(ranks.select("node", col(lane.name).alias("rank")), k)
            result = result.unionByName(top_nodes.withColumn("month_start", lit(month)))
    return result


def _build_month_end_snapshots(
    initial_graph: Graph,
    changes: DataFrame,
    months: Sequence[date],
    layers: Sequence[str],
) -> Graph:
    """Return all edges with one column per month: 1 if active at month end, otherwise null."""
    change_month = utc_month("happened_at")
    month_end_states = changes.groupBy("src", "dst").agg(
        *(
            F.max(when(change_month <= month, sortable_change())).is_follow.alias(layer)
            for month, layer in zip(months, layers)
        )
    )
    edge_states = (
        distinct_edges(initial_graph)
        .edges.withColumn("initially", lit(True))
        .join(month_end_states, ["src", "dst"], "full")
    )
    weights = (when(coalesce(layer, "initially"), 1).alias(layer) for layer in layers)
    return Graph(materialize(edge_states.select("src", "dst", *weights)))
