"""Iterative ranking of one or more rank vectors that share a pass over the edges."""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from swayrank.graph import Graph
from swayrank.operators.steps import RESET, validate_reset, damped_rank
from swayrank.plans.blocks import (
    BlockGraph,
    Flow,
    BlockResult,
    UpdateRule,
    Vectors,
    fill_nulls_with_zero,
)
from swayrank.plans.loops import graph_loop

logger = logging.getLogger(__name__)

MAX_LANES = 12
"""Maximum rankings callers should batch per pass. More would make rows too wide for codegen."""

# The arrays for this many lanes use about as much memory as one row per edge.
_LANES_PER_ROW = 4

# Repartitioning nodes trades time for disk space, which pays off once this many vectors are
# shuffled or stored.
_MIN_VECTORS_TO_REPARTITION = 50


class NoCommonNodes(ValueError):
    """Two consecutive rank vectors have no nodes in common, so convergence cannot be checked."""


@dataclass(frozen=True)
class StopRule:
    """Stop once the maximum rank delta is below ``tolerance``, or after ``max_iterations``.

    The delta is measured after each update, so at least one iteration runs. Without a tolerance,
    exactly ``max_iterations`` run.
    """

    tolerance: float | None = 0.001
    max_iterations: int = 25

    def __post_init__(self):
        if self.tolerance is not None and (
            not isinstance(self.tolerance, int | float) or math.isnan(self.tolerance)
        ):
            raise ValueError(f"tolerance must be a number, not {self.tolerance!r}")
        if not isinstance(self.max_iterations, int) or self.max_iterations < 1:
            raise ValueError(
                f"max_iterations must be 1 or more, not {self.max_iterations!r}"
            )

    def is_met_by(self, delta: float | None) -> bool:
        return self.tolerance is not None and delta < self.tolerance


FIXED_ITERATIONS = StopRule(tolerance=None)


@dataclass(frozen=True, eq=False)
class Lane:
    """Configuration for one rank vector, stored as a column of the per-node state.

    Attributes:
        name: Name of the rank column, which is null for unranked nodes.
        reset: Reset probability (one minus the damping factor).
        weight: Edge weight column used to distribute each node's rank, null for edges excluded
            from this ranking. Defaults to uniform weights.
        start: Initial rank of each node. By default, sinks start unranked and other nodes at 1.
        base: Personalization vector that scales each node's reset term and sets its initial rank.
            If set, all nodes stay ranked; otherwise nodes with no contributions become unranked.
    """

    name: str = "rank"
    reset: float = RESET
    weight: str | None = None
    start: Column | None = None
    base: Column | None = None

    def __post_init__(self):
        validate_reset(self.reset)

    def column(self, suffix: str) -> str:
        """Return the name of one of this lane's intermediate columns."""
        return f"{self.name}_{suffix}"

    @property
    def total(self) -> str:
        """The column of total outgoing weight per node, shared by lanes with the same weight."""
        return f"_total_{self.weight or ''}"


class IterationStats(NamedTuple):
    """Convergence metrics for one iteration of one lane."""

    iteration: int
    n_input_nodes: int
    max_delta: float | None


class LaneRanks(NamedTuple):
    """The result of :func:`rank_lanes`.

    ``ranks`` has one row per node and one column per lane. If requested, ``history`` holds each
    lane's ranks by ``step`` and ``node``, where step 0 is the initial state.
    """

    ranks: DataFrame
    steps: dict[str, list[IterationStats]]
    history: dict[str, DataFrame]


def rank_lanes(
    graph: Graph,
    lanes: Sequence[Lane],
    stop: StopRule,
    *,
    node_values: DataFrame | None = None,
    keep_history: bool = False,
    iterations_done: int = 0,
    after_iteration: (
        Callable[[DataFrame, dict[str, IterationStats]], None] | None
    ) = None,
) -> LaneRanks:
    """Compute ranks iteratively without preprocessing the graph. Each lane stops independently.

    Args:
        node_values: Per-``node`` columns that the lanes' ``start`` and ``base`` can reference.
        keep_history: Keep the ranks of every iteration instead of only the last.
        iterations_done: Number of iterations already completed when resuming from ``start``.
        after_iteration: Callback that receives the new ranks and the stats of each updated lane.

    Raises:
        NoCommonNodes: If a tolerance is set and a lane's delta cannot be computed.
    """
    names = [lane.name for lane in lanes]
    steps: dict[str, list[IterationStats]] = {name: [] for name in names}
    n_vectors = (
        len(lanes)
        * (stop.max_iterations - iterations_done)
        * (2 if keep_history else 1)
    )
    should_repartition = n_vectors >= _MIN_VECTORS_TO_REPARTITION
    with graph_loop(graph, work_per_edge=max(1, len(lanes) / _LANES_PER_ROW)) as loop:
        flows = {lane.name: Flow(lane.weight) for lane in lanes}
        init_state = partial(_build_initial_state, lanes, node_values, graph.all_send)
        blocks = BlockGraph(loop, graph, flows, init_state, should_repartition)
        blocks.advance(_build_update_rule(lanes, lanes), {}, keep_history)

        active = lanes
        for iteration in range(iterations_done + 1, stop.max_iterations + 1):
            metric_aggs = {lane.column("inputs"): F.sum for lane in active}
            metric_aggs |= {lane.column("delta"): F.max for lane in active}
            sending = active if iteration < stop.max_iterations else []
            metrics = blocks.advance(
                _build_update_rule(lanes, sending, active), metric_aggs, keep_history
            )
            lane_stats = {
                lane.name: _build_iteration_stats(lane, iteration, metrics, stop)
                for lane in active
            }
            for name, stats in lane_stats.items():
                steps[name].append(stats)
            if after_iteration is not None:
                after_iteration(blocks.rows(*names), lane_stats)

            active = [
                lane
                for lane in active
                if not stop.is_met_by(lane_stats[lane.name].max_delta)
            ]
            if not active:
                break
    history = {name: blocks.history(name) for name in names if keep_history}
    return LaneRanks(blocks.rows(*names), steps, history)


def _build_initial_state(
    lanes: Sequence[Lane], node_values: DataFrame | None, all_send: bool, graph: Graph
) -> DataFrame:
    """Build the per-node state: total outgoing weights, and each lane's base and initial rank.

    Lanes initialized from their base have no initial rank column.
    """
    weights = {lane.total: _edge_weight(lane) for lane in lanes}
    totals = (
        F.sum(when(col("sends"), weight)).alias(name)
        for name, weight in weights.items()
    )
    # Prefer grouping by source: a node's outgoing edges are co-located, whereas a destination
    # would appear in every block that has an edge to it.
    ends = (
        graph.edges.selectExpr("*", "src AS node", "true AS sends")
        if all_send
        else graph.ends()
    )
    nodes = ends.groupBy("node").agg(*totals)
    if node_values is not None:
        nodes = nodes.join(node_values, "node", "left")

    columns = []
    for lane in lanes:
        if lane.base is not None:
            columns.append(lane.base.cast("double").alias(lane.column("base")))
        if lane.start is not None:
            columns.append(lane.start.cast("double").alias(lane.name))
        elif lane.base is None:
            columns.append(when(isnotnull(lane.total), 1.0).alias(lane.name))
    return nodes.select("node", *weights, *columns)


def _build_update_rule(
    lanes: Sequence[Lane], sending: Sequence[Lane], active: Sequence[Lane] = ()
) -> UpdateRule:
    """Build a rule that updates ``active`` lanes, then emits contributions for ``sending`` ones."""
    bases = {lane.name: lane.column("base") for lane in lanes}
    totals = {lane.name: lane.total for lane in sending}
    updates = [
        (lane.name, lane.reset, *map(lane.column, ("base", "inputs", "delta")))
        for lane in active
    ]

    def update(nodes: Vectors, masses: Vectors) -> BlockResult:
        ranks = {
            name: nodes[name if name in nodes else base] for name, base in bases.items()
        }
        metrics = {}
        for name, reset, base, inputs_col, delta_col in updates:
            if base in nodes:
                ranks[name] = damped_rank(
                    fill_nulls_with_zero(masses[name]), reset, nodes[base]
                )
            else:
                ranks[name] = damped_rank(masses[name], reset)
            max_delta = np.fmax.reduce(np.abs(ranks[name] - nodes[name]))
            metrics[inputs_col] = np.count_nonzero(~np.isnan(nodes[name]))
            metrics[delta_col] = None if np.isnan(max_delta) else max_delta
        return BlockResult(
            ranks, {name: ranks[name] / nodes[totals[name]] for name in totals}, metrics
        )

    return update


def _edge_weight(lane: Lane) -> Column:
    return col(lane.weight).cast("double") if lane.weight else lit(1.0)


def _build_iteration_stats(
    lane: Lane, iteration: int, metrics: dict, stop: StopRule
) -> IterationStats:
    n_inputs = int(metrics[lane.column("inputs")] or 0)
    stats = IterationStats(iteration, n_inputs, metrics[lane.column("delta")])
    if stats.max_delta is None and stop.tolerance is not None:
        raise NoCommonNodes(
            f"no node is ranked both before and after iteration {iteration}"
        )
    logger.info(
        "%s, iteration %d: %d nodes went in, largest change %s", lane.name, *stats
    )
    return stats
