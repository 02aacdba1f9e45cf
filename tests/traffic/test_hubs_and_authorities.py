"""Tests that both HITS directions share one edge partitioning and shuffle only score values."""

from swayrank.operators.textbook import hubs_and_authorities
from tests.support import create_graph, collect_sorted_rows


def test_each_direction_shuffles_at_most_one_double_per_edge(spark, shuffles):
    cycle_edges = [(node, (node + 1) % 2_000) for node in range(2_000)]
    scores = hubs_and_authorities(create_graph(spark, cycle_edges), iterations=2)
    assert collect_sorted_rows(scores) == [(node, 1.0, 1.0) for node in range(2_000)]
    # Allow for four passes over the edges, plus the final authority scores carried through the last pass.
    assert sum(shuffle.n_bytes for step in shuffles for shuffle in step) < 5 * 9 * len(
        cycle_edges
    )


def test_scores_propagate_in_both_directions_with_high_fanout_node(spark, either_plan):
    edges = [(0, followee) for followee in range(1, 9)] + [(9, 1)]
    scores = collect_sorted_rows(
        hubs_and_authorities(create_graph(spark, edges), iterations=1)
    )
    leaf_scores = [(node, 0.0, 0.5) for node in range(2, 9)]
    assert scores == [(0, 1.0, 0.0), (1, 0.0, 1.0), *leaf_scores, (9, 2 / 9, 0.0)]
