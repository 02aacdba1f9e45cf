"""Multi-source breadth-first search (BFS) whose cost scales with the frontier size.

Searches are batched into bundles, so those at the same node share one row and one message per edge
(Then et al., "The More the Merrier: Efficient Multi-Source Graph Traversal"). Each step writes only
newly visited nodes. Every few steps, edges into nodes that all active searches have visited are
pruned, so the long tail of the traversal runs on a small graph.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, bit_or, col, create_map, expr, lit, posexplode

from swayrank.plans.loops import PartitionedEdges, Loop
from swayrank.plans.workspace import materialize

BUNDLE_KEY = ["node", "bundle"]

VALUES = [f"value_{slot}" for slot in range(16)]
"""One column per search in a bundle, null if the row's node is not in that search's frontier."""

_COMPACTION_INTERVAL = 8
_NON_NULL_BITMASK = " | ".join(
    f"if({name} IS NULL, 0L, {1 << slot}L)" for slot, name in enumerate(VALUES)
)


@dataclass(frozen=True)
class Level:
    """One BFS level: the nodes at distance ``hops`` from a search's start.

    ``bundles`` has the columns of ``BUNDLE_KEY`` and ``VALUES``. ``links`` holds at least the edges
    from these nodes to those of the next level.
    """

    hops: int
    bundles: DataFrame
    links: PartitionedEdges

    @property
    def rows(self) -> DataFrame:
        """The level unpacked into ``node``, ``search`` and ``value`` rows."""
        return _unpack_bundles(self.bundles)


def breadth_first_search(
    loop: Loop,
    edges: PartitionedEdges,
    starts: DataFrame,
    agg_fn: Callable[[str], Column],
    folder: str,
) -> list[Level]:
    """Run BFS from ``starts`` to any depth, writing each level under ``folder`` as ``hops=<n>``.

    ``starts`` has a ``node``, a 0-based ``search`` id, and a non-null ``value``. A newly visited
    node's value is ``agg_fn`` applied to the values of its predecessors in the previous level.
    """
    agg_exprs = [agg_fn(name).alias(name) for name in VALUES]
    unvisited_exprs = [
        f"if(ifnull(bits, 0) & {1 << slot} = 0, {name}, NULL) AS {name}"
        for slot, name in enumerate(VALUES)
    ]
    frontier = _pack_bundles(starts)
    levels = []
    visited = []
    n_edges = edges.graph.edges.count()
    for hops in itertools.count():
        observation = Observation()
        active_df = frontier.selectExpr("*", f"{_NON_NULL_BITMASK} AS bits").where(
            "bits != 0"
        )
        level = materialize(
            active_df.observe(observation, expr("count(1) AS n")),
            f"{folder}/hops={hops}",
        )
        if not observation.get.get("n"):
            return levels
        visited.append(level.select(*BUNDLE_KEY, "bits"))
        if hops and hops % _COMPACTION_INTERVAL == 0:
            edges, n_edges, compacted = _prune_search_state(
                loop, edges, n_edges, _merge_visited(visited), level
            )
            visited = [compacted]
        bundles = level.drop("bits")
        levels.append(Level(hops, bundles, edges))

        candidates = (
            edges.send(bundles)
            .groupBy(col("dst").alias("node"), "bundle")
            .agg(*agg_exprs)
        )
        with_visited = candidates.join(
            _merge_visited(visited).hint("shuffle_hash"), BUNDLE_KEY, "left"
        )
        frontier = with_visited.selectExpr(*BUNDLE_KEY, *unvisited_exprs)


def read_levels(spark: SparkSession, folder: str, value_type: str) -> DataFrame:
    """Read :func:`breadth_first_search` output as ``node``, ``search``, ``value`` and ``hops``."""
    value_schema = ", ".join(f"{name} {value_type}" for name in VALUES)
    bundles = spark.read.schema(
        f"node long, bundle int, {value_schema}, hops int"
    ).parquet(folder)
    return _unpack_bundles(bundles, "hops")


def _unpack_bundles(bundles: DataFrame, *extra_cols: str) -> DataFrame:
    slots = posexplode(array(*VALUES)).alias("slot", "value")
    return (
        bundles.select(*BUNDLE_KEY, slots, *extra_cols)
        .where("value IS NOT NULL")
        .selectExpr(
            "node", f"bundle * {len(VALUES)} + slot AS search", "value", *extra_cols
        )
    )


def _pack_bundles(df: DataFrame) -> DataFrame:
    bundle_size = len(VALUES)
    value_cols = (
        expr(f"max(if(search % {bundle_size} = {slot}, value, NULL)) AS {name}")
        for slot, name in enumerate(VALUES)
    )
    return df.groupBy("node", expr(f"int(search div {bundle_size}) AS bundle")).agg(
        *value_cols
    )


def _merge_visited(visited: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, visited)
        .groupBy(*BUNDLE_KEY)
        .agg(bit_or("bits").alias("bits"))
    )


def _prune_search_state(
    loop: Loop,
    edges: PartitionedEdges,
    n_edges: int,
    visited: DataFrame,
    level: DataFrame,
):
    """Drop unneeded visited bits, and prune and repartition the edges once half can be dropped."""
    active_bundles = level.groupBy("bundle").agg(bit_or("bits")).collect()
    masks = create_map(
        *(lit(value).cast("long") for row in active_bundles for value in row)
    )
    active_mask = masks[col("bundle")]
    compacted = materialize(
        visited.withColumn("bits", active_mask.bitwiseAND(col("bits"))).where(
            "bits != 0"
        )
    )
    fully_visited = (
        compacted.where(col("bits") == active_mask)
        .groupBy("node")
        .count()
        .where(col("count") == len(active_bundles))
    )
    remaining = edges.graph.attach(fully_visited, "dst", "anti")
    n_remaining = remaining.edges.count()
    if 2 * n_remaining > n_edges:
        return edges, n_edges, compacted
    edges = loop.lay_out(remaining)
    dst_nodes = edges.graph.edges.select(col("dst").alias("node")).distinct()
    return edges, n_remaining, materialize(compacted.join(dst_nodes, "node", "semi"))
