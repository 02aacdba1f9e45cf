"""The directed graph abstraction used by all operators."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, isnotnull, isnull, lit, when
from pyspark.sql.types import IntegralType

from swayrank.plans.skew import KeyProfile, lookup_join, profile_keys
from swayrank.plans.workspace import materialize


class Graph:
    """An edge list with a cached profile of its hot keys (hub nodes) for skew-aware joins.

    ``edges`` has the non-null bigint columns ``src`` and ``dst`` and may have others. Rank flows
    from ``src`` to ``dst``, and nodes exist only as edge endpoints. Parallel edges are either
    duplicate rows or, if there is a ``copies`` column, one row per pair with its multiplicity.

    Hot keys are profiled once, when a join first needs them, and derived graphs reuse the result.
    Profiling scans ``edges`` an extra time, so materialize inputs that are expensive to compute.
    ``is_stored`` means ``edges`` only reads scratch tables, so iterative algorithms do not copy it.
    ``all_send`` means every node has an outgoing edge, so they can skip the search for sinks.
    """

    def __init__(
        self,
        edges: DataFrame,
        origin: Graph | None = None,
        is_stored: bool = False,
        all_send: bool = False,
    ):
        self.edges = edges
        self.is_stored = is_stored
        self.all_send = all_send
        self._origin = origin

    @classmethod
    def from_table(
        cls,
        table: DataFrame,
        src: str = "src",
        dst: str = "dst",
        *,
        strict: bool = True,
    ) -> Graph:
        """Build a graph from two integer columns. Drop null endpoints, or fail if ``strict``."""
        edges = _select_edge_columns(table, src, dst, strict)
        return cls(
            edges if strict else edges.where(isnotnull("src") & isnotnull("dst"))
        )

    @classmethod
    def stored_from_table(
        cls,
        table: DataFrame,
        src: str = "src",
        dst: str = "dst",
        *,
        strict: bool = True,
    ) -> tuple[Graph, int]:
        """Materialize a table's edges with their ``copies`` and count skipped rows, in one scan."""
        has_null_endpoint = isnull("src") | isnull("dst")
        skipped_metrics = Observation()
        edges = materialize(
            _select_edge_columns(table, src, dst, strict)
            .groupBy("src", "dst")
            .agg(count("*").alias("copies"))
            .observe(
                skipped_metrics,
                F.sum(when(has_null_endpoint, col("copies"))).alias("n"),
            )
            .where(~has_null_endpoint)
        )
        return cls(edges, is_stored=True), skipped_metrics.get.get("n") or 0

    @property
    def spark(self) -> SparkSession:
        return self.edges.sparkSession

    @property
    def counts_copies(self) -> bool:
        return "copies" in self.edges.columns

    @property
    def copies(self) -> Column:
        """The edge multiplicity of each row."""
        return col("copies") if self.counts_copies else lit(1)

    @cached_property
    def profile(self) -> KeyProfile:
        """The hot key profile across both edge endpoints."""
        if self._origin is not None:
            return self._origin.profile
        return profile_keys(self.ends(), ["node"])

    @property
    def estimated_edges(self) -> int:
        return self.profile.n_rows // 2

    def ends(self) -> DataFrame:
        """Unpivot edges to one row per endpoint, adding ``node`` and ``sends`` (true for ``src``)."""
        return self.edges.selectExpr(
            "*", "stack(2, src, true, dst, false) AS (node, sends)"
        )

    def with_edges(
        self, edges: DataFrame, is_stored: bool = False, all_send: bool = False
    ) -> Graph:
        """Return a derived graph that reuses this key profile, assuming no new hot keys."""
        return Graph(edges, origin=self, is_stored=is_stored, all_send=all_send)

    def materialized(self) -> Graph:
        """Return this graph with its edges materialized, for plans that read them repeatedly."""
        return (
            self
            if self.is_stored
            else self.with_edges(materialize(self.edges), is_stored=True)
        )

    def attach(self, node_attrs: DataFrame, endpoint: str, how: str = "inner") -> Graph:
        """Join a table with one row per ``node`` to each edge's ``src`` or ``dst`` endpoint."""
        lookup = node_attrs.select(
            col("node").cast("long").alias(endpoint), *node_attrs.drop("node").columns
        )
        return self.with_edges(
            lookup_join(self.edges, lookup, [endpoint], how, self.profile)
        )

    def attach_to_both_ends(self, node_attrs: DataFrame, how: str = "inner") -> Graph:
        """Apply :meth:`attach` to both endpoints, naming new columns ``src_*`` and ``dst_*``."""
        graph = self
        for endpoint in ("src", "dst"):
            renames = {
                name: f"{endpoint}_{name}"
                for name in node_attrs.columns
                if name != "node"
            }
            graph = graph.attach(node_attrs.withColumnsRenamed(renames), endpoint, how)
        return graph


def _select_edge_columns(
    table: DataFrame, src: str, dst: str, strict: bool
) -> DataFrame:
    for column in table.select(src, dst).schema:
        if not isinstance(column.dataType, IntegralType):
            actual_type = column.dataType.simpleString()
            raise TypeError(
                f"column {column.name} must hold integers, not {actual_type}"
            )
    edges = table.select(col(src).cast("long"), col(dst).cast("long")).toDF(
        "src", "dst"
    )
    if not strict:
        return edges
    has_both_endpoints = col("src").isNotNull() & col("dst").isNotNull()
    return edges.where(
        assert_true(has_both_endpoints, f"edge with a null {src} or {dst}").isNull()
    )
