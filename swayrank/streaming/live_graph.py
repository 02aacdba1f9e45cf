"""Materialized views of the current graph, updated from the stream of follows and unfollows."""

from abc import abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from swayrank.graph import Graph
from swayrank.jobs.edge_store import EdgeStore
from swayrank.operators.changes import extract_edge_changes
from swayrank.operators.pagerank import SIMPLE, RankSettings, pagerank
from swayrank.plans.workspace import materialize, empty_dataframe
from swayrank.sources.records import RANK_SCHEMA, read_records, write_ranks
from swayrank.sources.stored_tables import KeyedTable
from swayrank.sources.versions import VersionedFolder
from swayrank.streaming.job import StreamJob


class LiveGraphJob(StreamJob):
    """Maintains the current edges in ``store`` and a view derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = EdgeStore(spark, f"{folder}/edges")

    def seed(self, initial_graph: Graph) -> Self:
        """Load the edges that existed before the first event. Safe to call on every start."""
        self.store.seed(initial_graph)
        return self

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.merge(extract_edge_changes(batch_df), batch_id)
        self.refresh(batch_id)

    @abstractmethod
    def refresh(self, batch_id: int) -> None:
        """Refresh the derived view after a batch has been merged into the store."""


class LiveDegrees(LiveGraphJob):
    """Incrementally updates degrees and sink status from each batch's added and removed edges."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "node long, n_followers long, n_following long"
        self._degrees = KeyedTable(spark, f"{folder}/degrees", schema, ["node"])

    def seed(self, initial_graph: Graph) -> Self:
        super().seed(initial_graph)
        self.refresh(0)
        return self

    def refresh(self, batch_id: int) -> None:
        is_source = col("sends")
        edge_delta = col("step")
        deltas = (
            self.store.flips(batch_id)
            .ends()
            .groupBy("node")
            .agg(
                F.sum(when(~is_source, edge_delta).otherwise(0)).alias("n_followers"),
                F.sum(when(is_source, edge_delta).otherwise(0)).alias("n_following"),
            )
        )
        self._degrees.increment(batch_id, deltas)

    def degrees(self) -> DataFrame:
        """Return the degrees and sink status of each node that currently has an edge."""
        return self._degrees.read().withColumn("is_sink", col("n_following") == 0)


class RankRefresh(LiveGraphJob):
    """Recomputes and publishes PageRank for the current graph after each batch.

    Ranks are fully recomputed so that they depend only on the graph, not on how the events were
    batched. Choose a trigger interval long enough for a full run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: RankSettings = SIMPLE
    ):
        super().__init__(spark, folder)
        self._settings = settings
        self._published = VersionedFolder(spark, f"{folder}/ranks")

    def refresh(self, batch_id: int) -> None:
        if batch_id < self._published.next_number():
            return
        edges = materialize(
            self.store.edges().select("src", "dst", lit(1).alias("copies"))
        )
        if edges.isEmpty():
            ranks = empty_dataframe(self.spark, RANK_SCHEMA)
        else:
            ranks = pagerank(Graph(edges), self._settings).ranks
        with self._published.commit(batch_id) as output_path:
            write_ranks(ranks, output_path, "parquet")

    def ranks(self) -> DataFrame:
        """Return the latest committed ranks, which are empty if the graph has no edges."""
        return read_records(
            self.spark, self._published.current().folder, RANK_SCHEMA, "parquet"
        )
