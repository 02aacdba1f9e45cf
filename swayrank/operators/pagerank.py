"""Influence ranking of a follower graph.

Every node with outgoing edges starts at rank 1. In each iteration, ranked nodes distribute their
rank evenly over those edges, and nodes with contributions get ``reset + (1 - reset) * received``.

This differs from standard PageRank in three ways. Ranks are not normalized. A node that receives
no contributions becomes unranked and stops contributing. Sinks (dangling nodes) either return
their rank to their followers through backlinks or leak it. See
:mod:`swayrank.operators.textbook` for the standard algorithms.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from swayrank.graph import Graph
from swayrank.operators.edges import add_backlinks, dedup_edges, distinct_edges
from swayrank.operators.iteration import Lane, IterationStats, StopRule, rank_lanes
from swayrank.operators.steps import RESET, validate_reset

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RankSettings:
    """Configuration for a PageRank run.

    Attributes:
        dedup: Count parallel edges once. Otherwise they act as weights.
        backlinks: Add an edge from each sink back to each of its predecessors.
        reset: Reset probability (one minus the damping factor).
        stop: When to stop iterating.
    """

    dedup: bool = True
    backlinks: bool = True
    reset: float = RESET
    stop: StopRule = StopRule()

    def __post_init__(self):
        validate_reset(self.reset)

    def prepare(self, graph: Graph) -> Graph:
        """Merge parallel edges and add backlinks if enabled. Self-loops are preserved."""
        dedup_fn = distinct_edges if self.dedup else dedup_edges
        return add_backlinks(graph, dedup_fn) if self.backlinks else dedup_fn(graph)

    def lane(self, **overrides) -> Lane:
        """Build the :class:`Lane` for ranking a prepared graph with these settings."""
        return Lane(
            reset=self.reset, weight=None if self.dedup else "copies", **overrides
        )


# Standard profiles. Those that treat duplicate edges as weights stop much earlier, as they are
# meant to quickly estimate the top nodes of very large graphs, where ranks reach the thousands.
COARSE_STOP = StopRule(tolerance=30.0)
SIMPLE = RankSettings()
MULTIGRAPH = RankSettings(dedup=False, stop=COARSE_STOP)
LEAKY = RankSettings(dedup=False, backlinks=False, stop=COARSE_STOP)
PROFILES = {"simple": SIMPLE, "multigraph": MULTIGRAPH, "leaky": LEAKY}


@dataclass(frozen=True)
class RankResult:
    """The final ``ranks`` and convergence history of a run."""

    ranks: DataFrame
    steps: Sequence[IterationStats]
    converged: bool
    vectors: DataFrame | None = None

    @property
    def iterations(self) -> int:
        return self.steps[-1].iteration

    @property
    def log(self) -> DataFrame:
        """The number of ranked input nodes and the maximum delta for each iteration."""
        schema = "iteration int, n_input_nodes long, max_delta double"
        return self.ranks.sparkSession.createDataFrame(self.steps, schema)

    @property
    def history(self) -> DataFrame:
        """The ``rank`` per ``iteration`` and ``node``, where iteration 0 is the initial state."""
        if self.vectors is None:
            raise ValueError("the ranking was run without keep_history")
        return self.vectors.withColumnRenamed("step", "iteration").dropna(subset="rank")


def pagerank(
    graph: Graph,
    settings: RankSettings = SIMPLE,
    *,
    start: DataFrame | None = None,
    keep_history: bool = False,
) -> RankResult:
    """Rank the nodes of a graph.

    Returns the ranks from the last iteration, which may not have converged; check ``converged``.

    Args:
        start: A previous rank vector to warm-start from. Missing nodes start at 1, and nodes
            with a NaN rank start unranked.
        keep_history: Keep the vector of every iteration for ``RankResult.history``.

    Raises:
        NoCommonNodes: If no node stays ranked through an iteration, as in an empty graph.
    """
    lane = settings.lane(start=None if start is None else coalesce("rank", lit(1.0)))
    result = rank_lanes(
        settings.prepare(graph),
        [lane],
        settings.stop,
        node_values=start,
        keep_history=keep_history,
    )
    steps = result.steps[lane.name]
    converged = settings.stop.is_met_by(steps[-1].max_delta)
    logger.info(
        "ranking ended after %d iterations; converged: %s", len(steps), converged
    )
    vectors = result.history.get(lane.name)
    return RankResult(result.ranks.dropna(subset="rank"), steps, converged, vectors)
