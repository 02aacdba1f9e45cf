"""The current edges of a graph, updated incrementally from batches of follows and unfollows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from swayrank.functions.clock import utc_month
from swayrank.graph import Graph
from swayrank.operators.changes import (
    edges_to_changes,
    sortable_change,
    get_latest_changes,
)
from swayrank.operators.edges import distinct_edges
from swayrank.plans.ordering import iter_distinct_values
from swayrank.plans.workspace import materialize
from swayrank.sources.stored_tables import KeyedTable

_SCHEMA = "src long, dst long, happened_at timestamp, event_id long, is_follow boolean, was_edge boolean"


class EdgeStore:
    """Stores the latest change for each ``(src, dst)`` pair.

    Unfollows are kept as tombstones, so a late-arriving change can neither overwrite a newer one
    nor restore a deleted edge. Merges are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, keys=["src", "dst"])

    def seed(self, initial_graph: Graph) -> None:
        """Write the snapshot from before the first event as batch 0, unless already written."""
        edges = edges_to_changes(distinct_edges(initial_graph))
        self._table.upsert(0, edges.withColumn("was_edge", lit(False)))

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Atomically upsert changes, which may be out of order. Skip batches already merged."""
        batch_id = self._table.next_batch() if batch_id is None else batch_id
        incoming = materialize(get_latest_changes(changes))
        existing = self._table.matching(incoming.select("src", "dst"), before=batch_id)
        updates = incoming.join(
            existing.select("src", "dst", sortable_change().alias("stored")),
            ["src", "dst"],
            "left",
        ).where(isnull("stored") | (sortable_change() > col("stored")))
        was_edge = coalesce("stored.is_follow", lit(False))
        self._table.upsert(batch_id, updates.withColumn("was_edge", was_edge))

    def merge_by_month(self, changes: DataFrame) -> None:
        """Merge a large change log in one batch per UTC month of ``logged_at``, oldest first."""
        for month in iter_distinct_values(changes, utc_month("logged_at")):
            self.merge(changes.where(utc_month("logged_at") == month))

    def edges(self) -> DataFrame:
        """Return the active edges with their ``changed_at`` timestamp, null if never changed."""
        active_edges = self._table.read().where("is_follow")
        return active_edges.select("src", "dst", col("happened_at").alias("changed_at"))

    def flips(self, batch_id: int) -> Graph:
        """Return the edges that a batch added (``step`` 1) or removed (``step`` -1)."""
        delta = col("is_follow").cast("int") - col("was_edge").cast("int")
        edge_deltas = self._table.written_by(batch_id).select(
            "src", "dst", delta.alias("step")
        )
        return Graph(edge_deltas.where(col("step") != 0))
