"""Block-partitioned execution for algorithms that sum a value over every edge in each superstep.

Each task holds the values of one block of nodes as arrays. These stay in their partition, and a
superstep shuffles only one scalar per channel between two blocks (:mod:`swayrank.plans.wiring`).

In the arrays, NaN represents null.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, posexplode

from swayrank.graph import Graph
from swayrank.plans.loops import Loop
from swayrank.plans.parcels import (
    Inbox,
    Message,
    Vectors,
    messages_to_rows,
    route_messages,
    metric_column,
    filter_parts,
    report_metrics,
    join_states,
)
from swayrank.plans.wiring import SIDES, get_routing_table, build_routing_tables

# Maximum number of a block's state vectors that a task holds at once when reading history.
_RETAINED_STEPS_PER_TASK = 10


class Flow(NamedTuple):
    """The optional weight column and the direction used to propagate a value over edges."""

    weight: str | None = None
    backward: bool = False

    @property
    def sides(self) -> tuple[str, str]:
        return SIDES[::-1] if self.backward else SIDES


class BlockResult(NamedTuple):
    """A block's superstep output: node state, outgoing values per flow, and block metrics."""

    state: Vectors
    sent: Vectors
    figures: Mapping[str, float | None] = {}


UpdateRule = Callable[[Vectors, Vectors], BlockResult]
"""Takes the node columns and state, and the incoming sums per flow (null if none received)."""


class BlockGraph:
    """A block-partitioned graph with the state and messages from its latest superstep.

    ``build_nodes`` returns one row per ``node`` of a graph. Its other, numeric columns are passed
    to every superstep, unless shadowed by a state vector of the same name. ``regroup`` is passed
    to :func:`build_routing_tables`.
    """

    def __init__(
        self,
        loop: Loop,
        graph: Graph,
        flows: Mapping[str, Flow],
        build_nodes: Callable[[Graph], DataFrame],
        regroup: bool = False,
    ):
        self._loop, self._flows = loop, dict(flows)
        weight_cols = sorted({flow.weight for flow in flows.values() if flow.weight})
        self._post, self._wiring = build_routing_tables(
            loop, graph, build_nodes, weight_cols, regroup
        )
        self._saved: DataFrame | None = None
        self._kept: list[DataFrame] = []

    def advance(
        self,
        update_fn: UpdateRule,
        metric_aggs: Mapping[str, Callable[[Column], Column]],
        keep: bool = False,
    ) -> dict[str, float | None]:
        """Run one superstep on every block, checkpoint it, and return the aggregated metrics."""
        previous = [] if self._saved is None else [route_messages(self._saved)]
        updated = self._post.exchange(
            partial(_run_superstep, update_fn, self._flows), self._wiring, *previous
        )
        metrics = (
            agg_fn(metric_column(name)).alias(name)
            for name, agg_fn in metric_aggs.items()
        )
        checkpoint = self._loop.advance(updated, *metrics, keep=keep)
        self._saved = checkpoint.rows
        if keep:
            self._kept.append(filter_parts(checkpoint.rows, "state"))
        return checkpoint.measured

    def rows(self, *names: str) -> DataFrame:
        """Return the named vectors of the current state as one row per ``node``."""
        return messages_to_rows(filter_parts(self._saved, "state"), *names)

    def history(self, name: str) -> DataFrame:
        """Return a vector from every state saved with ``keep``, by 0-based ``step`` and ``node``.

        Each node's steps are adjacent, so the node id column compresses well when written.
        """
        batches = []
        for offset in range(0, len(self._kept), _RETAINED_STEPS_PER_TASK):
            retained = self._kept[offset : offset + _RETAINED_STEPS_PER_TASK]
            states = {f"step_{index}": state for index, state in enumerate(retained)}
            values = posexplode(array(*states)).alias("index", name)
            exploded = join_states(states, name).select("node", values)
            batches.append(
                exploded.select((col("index") + offset).alias("step"), "node", name)
            )
        return reduce(DataFrame.unionByName, batches)


def fill_nulls_with_zero(values: np.ndarray) -> np.ndarray:
    """Replace nulls (NaN) with 0."""
    return np.where(np.isnan(values), 0.0, values)


def _run_superstep(
    update_fn: UpdateRule, flows: Mapping[str, Flow], block: int, inbox: Inbox
) -> Iterator[Message]:
    nodes = inbox.joined("nodes")
    routing_tables = {name: get_routing_table(inbox, name) for name in SIDES}
    received = {
        name: _sum_by_node(
            routing_tables[flows[name].sides[1]],
            sums,
            flows[name].weight,
            len(nodes["node"]),
        )
        for name, sums in inbox.joined("sent").items()
    }
    result = update_fn(nodes | inbox.joined("state"), received)

    yield Message(block, "state", {"node": nodes["node"]} | result.state)
    for name, values in result.sent.items():
        routing = routing_tables[flows[name].sides[0]]
        sums = np.split(
            _sum_by_channel(routing, values, flows[name].weight),
            np.cumsum(routing["n_channels"]),
        )
        yield from (
            Message(peer, "sent", {name: peer_sums})
            for peer, peer_sums in zip(routing["peers"], sums)
        )
        if block not in routing["peers"]:
            # Send an empty message so that a block with no incoming edges still sees this flow.
            yield Message(block, "sent", {name: np.empty(0)})
    yield report_metrics(block, result.figures)


def _sum_by_channel(
    routing: Vectors, values: np.ndarray, weight_col: str | None
) -> np.ndarray:
    """Aggregate per-node values into one sum per channel."""
    terms = _compute_edge_terms(
        values, lambda x: x.take(routing["places"]), routing.get(f"weight_{weight_col}")
    )
    return _restore_nulls(np.add.reduceat(terms, routing["starts"]))


def _sum_by_node(
    routing: Vectors, values: np.ndarray, weight_col: str | None, n_nodes: int
) -> np.ndarray:
    """Aggregate per-channel values into one sum per node."""
    terms = _compute_edge_terms(
        values,
        lambda x: x.repeat(routing["lengths"]),
        routing.get(f"weight_{weight_col}"),
    )
    sums = np.full(n_nodes, -0.0)
    np.add.at(sums, routing["places"], terms)
    return _restore_nulls(sums)


def _compute_edge_terms(
    values: np.ndarray, expand_to_edges: Callable, weights: np.ndarray | None
) -> np.ndarray:
    """Expand values to their edges and apply weights, reserving -0.0 as the null sentinel.

    Adding -0.0 leaves any number unchanged, and a sum is -0.0 only if all its terms are. All-null
    inputs can therefore be detected from the sums alone, avoiding a second pass over the edges.
    """
    if weights is not None:
        values = expand_to_edges(values) * weights
    terms = np.where(np.isnan(values), -0.0, values + 0.0)
    return expand_to_edges(terms) if weights is None else terms


def _restore_nulls(sums: np.ndarray) -> np.ndarray:
    return np.where((sums == 0) & np.signbit(sums), np.nan, sums)
