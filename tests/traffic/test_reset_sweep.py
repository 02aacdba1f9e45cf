"""Tests that a reset sweep shuffles little data when each community is co-located in one block."""

import pytest

from swayrank.operators.comparisons import reset_sweep
from tests.support import create_graph, collect_sorted_rows
from tests.traffic.friends import (
    STOP_AFTER_FIRST_ITERATION,
    FRIEND_EDGES,
    get_top_ten_ranks,
    shuffled_doubles_per_node,
    compute_first_iteration_ranks,
)


def test_iteration_shuffles_less_than_one_double_per_node_per_reset_probability(
    spark, several_blocks, shuffles
):
    reset_percents = (5, 15, 30, 50)
    top_rows = collect_sorted_rows(
        reset_sweep(
            create_graph(spark, FRIEND_EDGES),
            reset_percents,
            STOP_AFTER_FIRST_ITERATION,
        )
    )
    expected = [
        rank
        for percent in reset_percents
        for rank in get_top_ten_ranks(
            compute_first_iteration_ranks(FRIEND_EDGES, percent / 100)
        )
    ]
    assert [row[3] for row in top_rows] == pytest.approx(expected, rel=1e-12)
    assert shuffled_doubles_per_node(shuffles, n_lanes=4) < 1
