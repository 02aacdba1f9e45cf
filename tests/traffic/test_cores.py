"""Tests that a k-core decomposition step shuffles neighbour bounds only once."""

from swayrank.analytics.cores import compute_core_numbers
from tests import brute_force
from tests.support import create_graph, random_edges, collect_sorted_rows


def test_step_with_many_bound_updates_uses_one_shuffle(spark, shuffles):
    edges = random_edges(2, n_nodes=40, n_edges=300)
    assert dict(
        collect_sorted_rows(compute_core_numbers(create_graph(spark, edges)))
    ) == brute_force.core_numbers(edges)
    assert [len(step) for step in shuffles[1:3]] == [1, 1]
