"""Tests that per-profile edge weights are preserved when nodes are repartitioned."""

import pytest

from swayrank.operators.comparisons import compare_profiles
from tests.brute_force import ranks_after, with_backlinks
from tests.support import create_graph, collect_sorted_rows
from tests.traffic.friends import (
    STOP_AFTER_FIRST_ITERATION,
    FRIEND_EDGES,
    NODES,
    shuffled_doubles_per_node,
    max_shuffle_rows,
)


def test_each_profile_shuffles_less_than_one_double_per_node(
    spark, several_blocks, shuffles
):
    distinct_edges = FRIEND_EDGES + [(node, -1) for node in NODES[::8]]
    edges = distinct_edges + distinct_edges[::9]
    rows = collect_sorted_rows(
        compare_profiles(create_graph(spark, edges), STOP_AFTER_FIRST_ITERATION)
    )
    for column, profile_edges in enumerate(
        (with_backlinks(distinct_edges), with_backlinks(edges), edges), 1
    ):
        actual = {row[0]: row[column] for row in rows if row[column] is not None}
        assert actual == pytest.approx(ranks_after(profile_edges, 1), rel=1e-12)
    assert shuffled_doubles_per_node(shuffles, n_lanes=3) < 1


def test_node_list_shuffles_one_row_per_node_when_profile_has_sinks(
    spark, several_blocks, shuffles
):
    rows = collect_sorted_rows(
        compare_profiles(
            create_graph(spark, FRIEND_EDGES + [(0, -1)]), STOP_AFTER_FIRST_ITERATION
        )
    )
    assert [row[0] for row in rows] == [-1, *NODES]
    assert max_shuffle_rows(shuffles) == len(rows)
