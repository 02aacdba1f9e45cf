"""The execution strategy shared by all iterative graph algorithms.

Edges are partitioned by source node once and cached. Per-node state is co-partitioned with them and
checkpointed after every step. A step therefore joins without shuffling either side and shuffles
only pre-aggregated messages, and a lost executor costs at most the current step.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from swayrank.graph import Graph
from swayrank.plans.settings import HOT_KEY_ROWS, overridden, choose_partition_count
from swayrank.plans.skew import SALT, KeyProfile, lookup_join, profile_keys
from swayrank.plans.workspace import Checkpoint, materialize, new_scratch_path
from swayrank.sources.filesystem import SharedPath

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionedEdges:
    """The edges of ``graph``, partitioned for sending per-node values from ``src`` to ``dst``.

    Edges of the hottest source nodes are partitioned by destination instead, and those nodes'
    values, a bounded number of rows, are broadcast. Other skewed source nodes are salted.
    """

    graph: Graph
    _senders: KeyProfile
    _by_sender: DataFrame
    _by_receiver: DataFrame | None = None
    _by_salt: DataFrame | None = None

    def send(self, values: DataFrame) -> DataFrame:
        """Inner-join each edge to the row of ``values`` whose ``node`` is the edge's source."""
        src_values = values.withColumnRenamed("node", "src")
        messages = self._by_sender.join(src_values.hint("shuffle_hash"), "src")
        if self._by_receiver is not None:
            hot_values = broadcast(src_values.where(self._senders.is_hot("src")))
            messages = messages.unionByName(self._by_receiver.join(hot_values, "src"))
        if self._by_salt is not None:
            salted = self._senders.with_every_salt(src_values, "src").where(
                col(SALT) > 0
            )
            messages = messages.unionByName(
                self._by_salt.join(salted, ["src", SALT]).drop(SALT)
            )
        return messages

    def gather(self, values: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Send values along the edges and aggregate the messages by destination ``node``."""
        return self.send(values).groupBy(expr("dst AS node")).agg(*agg_exprs)


def join_messages(state: DataFrame, messages: DataFrame) -> DataFrame:
    """Left-join the per-node state to its incoming messages, with nulls where there are none."""
    return state.join(messages.hint("shuffle_hash"), "node", "left")


class Loop:
    """Manages the cached edges and the checkpoints of one iterative computation."""

    def __init__(self, spark: SparkSession, n_partitions: int):
        self._spark = spark
        self._partitions = n_partitions
        self._edge_folder = new_scratch_path(spark, "links")
        self._cached: list[DataFrame] = []
        self._latest: Checkpoint | None = None
        self._keep_latest = False

    def lay_out(self, graph: Graph) -> PartitionedEdges:
        """Materialize, partition and cache a graph's edges until the loop ends."""
        edges = graph.edges if graph.is_stored else self.store(graph.edges)
        src_profile = (
            profile_keys(edges, ["src"]) if graph.profile.hot_hashes else graph.profile
        )
        if not src_profile.hot_hashes:
            by_src = self.cache(edges, "src")
            return PartitionedEdges(graph.with_edges(by_src), src_profile, by_src)

        is_hot = src_profile.is_hot("src")
        regular_edges = edges.where(~is_hot)
        by_salt = None
        by_dst = skewed_edges = self.cache(edges.where(is_hot), "dst")
        if src_profile.salts is not None:
            salted = src_profile.with_one_salt(regular_edges, "src")
            regular_edges = salted.where(col(SALT) == 0).drop(SALT)
            by_salt = self.cache(salted.where(col(SALT) > 0), "src", SALT)
            skewed_edges = skewed_edges.unionByName(by_salt.drop(SALT))
        by_src = self.cache(regular_edges, "src")
        partitioned_graph = graph.with_edges(by_src.unionByName(skewed_edges))
        return PartitionedEdges(partitioned_graph, src_profile, by_src, by_dst, by_salt)

    def by_node(self, df: DataFrame, node_col: str = "node") -> DataFrame:
        """Co-partition a DataFrame with the state after a shuffle on another key."""
        return df.repartition(self._partitions, node_col)

    def partition_labels(self) -> list[int]:
        """Return keys that hash to distinct partitions, so each key's group gets its own task."""
        keys = self.by_node(self._spark.range(0, 32 * self._partitions, 1, 1), "id")
        return sorted(
            key for _, key in keys.groupBy(spark_partition_id()).min("id").collect()
        )

    def look_up(self, state: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
        """Left-join rows of the latest checkpointed state to ``lookup`` on a possibly skewed key."""
        profile = KeyProfile(self._latest.n_rows)
        if self._latest.n_rows >= HOT_KEY_ROWS.get(self._spark):
            profile = profile_keys(self._latest.rows, [join_key])
        return self.by_node(lookup_join(state, lookup, [join_key], "left", profile))

    def advance(
        self, state: DataFrame, *metrics: Column, keep: bool = False
    ) -> Checkpoint:
        """Checkpoint a state and discard the previous one, unless that was saved with ``keep``."""
        checkpoint = Checkpoint(state, *metrics)
        logger.debug(
            "saved a state of %d rows: %s", checkpoint.n_rows, checkpoint.measured
        )
        if self._latest is not None and not self._keep_latest:
            self._latest.discard()
        self._latest, self._keep_latest = checkpoint, keep
        return checkpoint

    def close(self) -> None:
        for edges in self._cached:
            edges.unpersist()
        SharedPath(self._spark, self._edge_folder).remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to a scratch table that is removed when the loop ends."""
        return materialize(df, f"{self._edge_folder}/{uuid.uuid4().hex}")

    def cache(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition a DataFrame by ``keys`` and cache it until the loop ends."""
        cached = df.repartition(self._partitions, *keys).persist()
        self._cached.append(cached)
        return cached


@contextmanager
def graph_loop(graph: Graph, work_per_edge: float = 1) -> Iterator[Loop]:
    """Open a loop sized for a graph. The final checkpoint and any saved with ``keep`` outlive it.

    Adaptive query execution would partition each step differently and force the edges to be
    reshuffled, so it is disabled in favour of a fixed partition count. These settings are
    session-wide: use a separate session for each concurrent loop.
    """
    n_partitions = choose_partition_count(
        graph.spark, graph.estimated_edges * work_per_edge
    )
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.requireAllClusterKeysForCoPartition": False,
        "spark.sql.constraintPropagation.enabled": False,
        "spark.sql.inMemoryColumnarStorage.compressed": False,
    }
    loop = Loop(graph.spark, n_partitions)
    with overridden(graph.spark, settings):
        try:
            yield loop
        finally:
            loop.close()
