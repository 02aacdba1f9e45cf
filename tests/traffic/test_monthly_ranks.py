"""Tests that monthly graph snapshots share one community-based partitioning."""

from datetime import UTC, datetime

import pytest

from swayrank.graph import Graph
from swayrank.operators.changes import extract_edge_changes
from swayrank.operators.edges import add_backlinks_per_layer
from swayrank.operators.temporal import monthly_top_ranks
from swayrank.sources.event_files import EVENT_SCHEMA
from tests.support import create_dataframe, create_graph, collect_sorted_rows
from tests.traffic.friends import (
    STOP_AFTER_FIRST_ITERATION,
    FRIEND_EDGES,
    get_top_ten_ranks,
    shuffled_doubles_per_node,
    compute_first_iteration_ranks,
)


def test_iteration_shuffles_less_than_one_double_per_node_and_month(
    spark, several_blocks, shuffles
):
    january, february = (datetime(2024, month, 15, tzinfo=UTC) for month in (1, 2))
    followers = range(100, 120)
    events = [
        (follower, follower, 0, "follow", january, january) for follower in followers
    ]
    events += [
        (-follower, follower, 0, "unfollow", february, february)
        for follower in followers
    ]
    changes = extract_edge_changes(spark.createDataFrame(events, EVENT_SCHEMA))
    top_rows = collect_sorted_rows(
        monthly_top_ranks(
            create_graph(spark, FRIEND_EDGES), changes, stop=STOP_AFTER_FIRST_ITERATION
        )
    )
    snapshots = (FRIEND_EDGES + [(follower, 0) for follower in followers], FRIEND_EDGES)
    expected = [
        rank
        for edges in snapshots
        for rank in get_top_ten_ranks(compute_first_iteration_ranks(edges))
    ]
    assert [row[3] for row in top_rows] == pytest.approx(expected, rel=1e-12)
    assert shuffled_doubles_per_node(shuffles, n_lanes=2) < 1


def test_adding_backlinks_shuffles_only_edges_into_monthly_sinks(spark, rows_shuffled):
    edges = [(src, dst, 1, 1) for src, dst in FRIEND_EDGES]
    edges += [(0, -1, 1, 1), (-1, 5, None, 1), (1, -2, None, 1)]
    edges_df = create_dataframe(
        spark, edges + [(2, -3, None, None)], "src long, dst long, jan int, feb int"
    )
    result = add_backlinks_per_layer(Graph(edges_df), ["jan", "feb"]).edges
    expected = edges + [(-1, 0, 1, None), (-2, 1, None, 1)]
    assert collect_sorted_rows(result) == sorted(expected, key=lambda edge: edge[:2])
    assert sum(rows_shuffled(result)) < 30
