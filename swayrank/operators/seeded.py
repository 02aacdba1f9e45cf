"""Personalized PageRank, in which rank originates only from seed nodes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from swayrank.graph import Graph
from swayrank.operators.iteration import (
    FIXED_ITERATIONS,
    MAX_LANES,
    Lane,
    StopRule,
    rank_lanes,
)
from swayrank.operators.nodes import all_nodes
from swayrank.operators.pagerank import SIMPLE
from swayrank.plans.ordering import iter_distinct_pages
from swayrank.plans.workspace import materialize, empty_dataframe


def map_list_batches(
    graph: Graph,
    seed_lists: DataFrame,
    batch_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn(members, names)`` to each batch of seed lists and union the results.

    ``seed_lists`` has columns ``list_name`` and ``node``. ``members`` holds the batch's distinct
    rows whose node is in the graph, so lists with no nodes in the graph are skipped.
    """
    seeds = seed_lists.select("list_name", "node").dropna().distinct()
    members = materialize(seeds.join(all_nodes(graph, among=seeds), "node"))
    result = empty_dataframe(graph.spark, schema)
    for names in iter_distinct_pages(members, "list_name", MAX_LANES):
        result = result.unionByName(
            batch_fn(members.where(col("list_name").isin(names)), names)
        )
    return result


def personalized_ranks(
    graph: Graph, seed_lists: DataFrame, stop: StopRule = FIXED_ITERATIONS
) -> DataFrame:
    """Return each reached node's personalized ``rank`` per ``list_name``, summing to 1 per list."""
    prepared = SIMPLE.prepare(graph)

    def rank_batch(members: DataFrame, names: Sequence[str]) -> DataFrame:
        sizes = dict(members.groupBy("list_name").count().collect())
        lanes = {
            name: Lane(
                f"list_{index}",
                base=when(array_contains("on_lists", name), 1 / sizes[name]).otherwise(
                    0.0
                ),
            )
            for index, name in enumerate(names)
        }
        memberships = members.groupBy("node").agg(
            collect_list("list_name").alias("on_lists")
        )
        result = rank_lanes(
            prepared, list(lanes.values()), stop, node_values=memberships
        )
        list_ranks = (
            struct(lit(name).alias("list_name"), col(lane.name).alias("rank"))
            for name, lane in lanes.items()
        )
        return result.ranks.select("node", inline(array(*list_ranks))).where(
            col("rank") > 0
        )

    schema = "list_name string, node long, rank double"
    return map_list_batches(graph, seed_lists, rank_batch, schema)


def trusted_rank_share(
    graph: Graph, trusted: DataFrame, spam: DataFrame, stop: StopRule = FIXED_ITERATIONS
) -> DataFrame:
    """Return each node's ``rank`` and the fractions originating from trusted and spam nodes.

    A high rank with a high ``spam_share`` and a near-zero ``trusted_share`` indicates the target
    of a link farm.
    """
    seed_flags = (
        trusted.selectExpr("node", "1 AS is_trusted", "0 AS is_spam")
        .unionByName(spam.selectExpr("node", "0 AS is_trusted", "1 AS is_spam"))
        .groupBy("node")
        .agg(F.max("is_trusted").alias("is_trusted"), F.max("is_spam").alias("is_spam"))
    )
    lanes = [
        Lane("rank", base=lit(1)),
        Lane("from_trusted", base=zeroifnull("is_trusted")),
        Lane("from_spam", base=zeroifnull("is_spam")),
    ]
    ranks = rank_lanes(SIMPLE.prepare(graph), lanes, stop, node_values=seed_flags).ranks
    return ranks.select(
        "node",
        "rank",
        (col("from_trusted") / col("rank")).alias("trusted_share"),
        (col("from_spam") / col("rank")).alias("spam_share"),
    )
