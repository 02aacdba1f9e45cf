"""Tests that standard PageRank shuffles only arrays of values between node blocks."""

import pytest

from swayrank.operators.textbook import converged_ranks
from tests.support import create_graph, collect_sorted_rows


def test_iteration_shuffles_few_arrays(spark, shuffles):
    cycle_edges = [(node, (node + 1) % 2_000) for node in range(2_000)]
    ranks = dict(collect_sorted_rows(converged_ranks(create_graph(spark, cycle_edges))))
    assert ranks == pytest.approx(dict.fromkeys(range(2_000), 1.0))
    (shuffle,) = shuffles[-1]
    assert shuffle.n_rows <= 6 and shuffle.n_bytes < 17 * len(cycle_edges)


def test_empty_graph_has_no_ranks(spark):
    assert collect_sorted_rows(converged_ranks(create_graph(spark, []))) == []
