"""Tests that graph preparation takes a single pass, since every PageRank run repeats it."""

from collections import Counter

import pytest

from swayrank.operators.pagerank import MULTIGRAPH, SIMPLE
from swayrank.plans import skew
from tests.brute_force import with_backlinks
from tests.support import (
    create_graph,
    get_executed_plan,
    random_edges,
    collect_sorted_rows,
)
from tests.traffic.friends import FRIEND_EDGES


def test_edges_and_backlinks_are_deduplicated_in_one_pass(spark):
    edges = SIMPLE.prepare(
        create_graph(spark, [(1, 2), (1, 2), (2, 3), (2, 3), (4, 4)])
    ).edges
    assert "Union" not in get_executed_plan(edges)
    assert collect_sorted_rows(edges) == [
        (1, 2, False),
        (2, 3, False),
        (3, 2, True),
        (4, 4, False),
    ]


@pytest.mark.parametrize("settings", [SIMPLE, MULTIGRAPH], ids=["simple", "multigraph"])
def test_deduplication_and_sink_detection_share_one_edge_shuffle(
    spark, rows_shuffled, settings
):
    row_counts = rows_shuffled(
        settings.prepare(create_graph(spark, FRIEND_EDGES + FRIEND_EDGES[::9])).edges
    )
    assert row_counts[0] >= len(FRIEND_EDGES) > 2 * row_counts[1]


def test_materialized_graph_is_deduplicated(spark):
    edges = SIMPLE.prepare(create_graph(spark, [(1, 2), (1, 2)]).materialized()).edges
    assert collect_sorted_rows(edges) == [(1, 2, False), (2, 1, True)]


def test_duplicate_edges_are_counted_for_hot_and_salted_destinations(
    spark, low_hot_threshold, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    edges = random_edges(3, 60, 120) + [(node % 9, 1_000) for node in range(12)]
    prepared_df = MULTIGRAPH.prepare(create_graph(spark, edges)).edges.drop(
        "is_backlink"
    )
    expected = Counter(with_backlinks(edges))
    assert collect_sorted_rows(prepared_df) == sorted(
        (*edge, count) for edge, count in expected.items()
    )
