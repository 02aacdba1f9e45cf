"""Tests for PageRank on graphs small enough to verify by hand."""

import pytest
from hypothesis import given, settings, strategies

from swayrank import (
    LEAKY,
    MULTIGRAPH,
    SIMPLE,
    Graph,
    NoCommonNodes,
    RankSettings,
    StopRule,
    pagerank,
    top_k,
)
from swayrank.operators.comparisons import reset_sweep
from tests import brute_force
from tests.support import SAMPLE_EDGES, create_graph, collect_sorted_rows

DUPLICATE_EDGES = [(1, 2), (1, 2), (1, 3), (2, 1), (2, 3), (2, 3)]
CHAIN_EDGES = [(1, 2), (2, 3), (3, 4), (4, 3)]
CYCLE_EDGES = [(1, 2), (2, 3), (3, 1)]
STAR_EDGES = [(follower, 0) for follower in range(1, 41)]

# Each case is (edges, settings, iterations, final max delta, ranks).
KNOWN_RESULTS = {
    "backlinks": (
        SAMPLE_EDGES,
        MULTIGRAPH,
        1,
        0.708333,
        {1: 0.858333, 2: 0.858333, 3: 0.858333, 4: 1.708333, 5: 0.716667},
    ),
    "a sink is left out of the first change": (
        SAMPLE_EDGES,
        LEAKY,
        1,
        0.566667,
        {1: 0.858333, 2: 0.575, 3: 0.575, 4: 1.708333, 5: 0.433333},
    ),
    "repeats count once": (DUPLICATE_EDGES, SIMPLE, 1, 0.0, {1: 1.0, 2: 1.0, 3: 1.0}),
    "repeats as weights": (
        DUPLICATE_EDGES,
        MULTIGRAPH,
        1,
        0.283333,
        {1: 0.716667, 2: 1.283333, 3: 1.0},
    ),
    "repeats without backlinks": (
        DUPLICATE_EDGES,
        LEAKY,
        1,
        0.566667,
        {1: 0.433333, 2: 0.716667, 3: 1.0},
    ),
    "unfollowed nodes vanish": (
        CHAIN_EDGES,
        SIMPLE,
        25,
        0.006605,
        {3: 1.017198, 4: 1.020233},
    ),
    "a stable graph runs once": (CYCLE_EDGES, SIMPLE, 1, 0.0, {1: 1.0, 2: 1.0, 3: 1.0}),
    "a change above 30": (
        STAR_EDGES,
        MULTIGRAPH,
        2,
        28.1775,
        {0: 5.9725} | dict.fromkeys(range(1, 41), 0.875688),
    ),
}


@pytest.mark.parametrize("case", KNOWN_RESULTS)
def test_known_results(spark, case):
    edges, profile, iterations, final_delta, ranks = KNOWN_RESULTS[case]
    result = pagerank(create_graph(spark, edges), profile)
    assert result.iterations == iterations
    assert result.converged == (iterations < 25)
    assert result.steps[-1].max_delta == pytest.approx(final_delta, abs=1e-6)
    assert dict(collect_sorted_rows(result.ranks)) == pytest.approx(ranks, abs=1e-6)


def test_sample_graph_converges(spark):
    result = pagerank(create_graph(spark, SAMPLE_EDGES))
    assert (result.iterations, result.converged) == (21, True)
    deltas = [step.max_delta for step in result.steps]
    assert deltas[:3] + deltas[-2:] == pytest.approx(
        [0.708333, 0.280972, 0.227454, 0.001088, 0.000790], abs=1e-6
    )
    _, nodes, ranks = zip(*collect_sorted_rows(top_k(result.ranks)))
    assert nodes == (4, 2, 3, 5, 1)
    assert ranks == pytest.approx(
        (1.549287, 0.916007, 0.916007, 0.848406, 0.770293), abs=1e-6
    )


def test_pagerank_on_tpch_customer_part_graph(spark, data_root):
    orders_df, line_items_df = (
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        for name in ("orders", "lineitem")
    )
    purchases_df = (
        line_items_df.where("l_quantity <= 5")
        .join(orders_df, orders_df.o_orderkey == line_items_df.l_orderkey)
        .selectExpr(
            "o_custkey AS src", "if(l_linenumber = 1, l_partkey % 3, l_partkey) AS dst"
        )
    )
    result = pagerank(Graph.from_table(purchases_df), MULTIGRAPH)
    assert (result.iterations, result.ranks.count()) == (3, 1913)
    assert collect_sorted_rows(top_k(result.ranks, k=1)) == [
        (1, 0, pytest.approx(107.407129, abs=1e-6))
    ]


def test_delta_equal_to_tolerance_does_not_converge(spark):
    result = pagerank(
        create_graph(spark, CYCLE_EDGES), RankSettings(stop=StopRule(0.0, 2))
    )
    assert (result.iterations, result.converged) == (2, False)


def test_history_shows_one_node_dropped_per_iteration(spark):
    profile = RankSettings(stop=StopRule(None, 2))
    result = pagerank(create_graph(spark, CHAIN_EDGES), profile, keep_history=True)
    assert collect_sorted_rows(result.history.groupBy("iteration").min("node")) == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]
    assert [row[:2] for row in collect_sorted_rows(result.log)] == [(1, 4), (2, 3)]


@pytest.mark.parametrize(
    ("edges", "profile"), [([], SIMPLE), ([(1, 2)], LEAKY), (STAR_EDGES, LEAKY)]
)
def test_pagerank_raises_when_iterations_have_no_common_nodes(spark, edges, profile):
    with pytest.raises(NoCommonNodes, match="iteration 1"):
        pagerank(create_graph(spark, edges), profile)


@pytest.mark.parametrize(
    "arguments", [("1", 5), (float("nan"), 5), (1.0, 0), (1.0, 2.5)]
)
def test_stop_rule_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        StopRule(*arguments)


def test_reset_sweep_rankings_converge_independently(spark):
    graph = create_graph(spark, SAMPLE_EDGES)
    stop_rule = StopRule(tolerance=0.2)
    sweep_rows = collect_sorted_rows(reset_sweep(graph, [15, 60], stop_rule, k=1))
    assert [iterations for *_, iterations in sweep_rows] == [4, 2]
    for reset_percent, _, node, rank, _ in sweep_rows:
        standalone_result = pagerank(
            graph, RankSettings(reset=reset_percent / 100, stop=stop_rule)
        )
        assert rank == pytest.approx(
            dict(collect_sorted_rows(standalone_result.ranks))[node]
        )


_NODE_ID_STRATEGY = strategies.integers(-3, 4)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    edges=strategies.lists(
        strategies.tuples(_NODE_ID_STRATEGY, _NODE_ID_STRATEGY), min_size=4, max_size=20
    ),
    dedup=strategies.booleans(),
    backlinks=strategies.booleans(),
)
def test_pagerank_matches_brute_force_on_random_graphs(spark, edges, dedup, backlinks):
    prepared_edges = list(set(edges)) if dedup else edges
    prepared_edges = (
        brute_force.with_backlinks(prepared_edges) if backlinks else prepared_edges
    )
    profile = RankSettings(dedup, backlinks, stop=StopRule(None, 3))
    result = pagerank(create_graph(spark, edges), profile)
    assert dict(collect_sorted_rows(result.ranks)) == pytest.approx(
        brute_force.ranks_after(prepared_edges, 3)
    )
