"""Tests that a single PageRank run shuffles only cross-block contributions."""

import pytest

from swayrank.jobs.rank_files import load_graph, rank_edge_files
from swayrank.operators.pagerank import MULTIGRAPH, pagerank
from tests.brute_force import ranks_after, with_backlinks
from tests.support import create_graph, collect_sorted_rows, write_edge_file
from tests.traffic.friends import FRIEND_EDGES, NODES, shuffled_doubles_per_node


def test_block_local_ranks_and_sums_are_not_shuffled(spark, shuffles):
    edges = [(node, (node + 1) % len(NODES)) for node in NODES] + [
        (x, x) for x in NODES[::3]
    ]
    edges += edges[::7]
    result = pagerank(create_graph(spark, edges), MULTIGRAPH)
    assert dict(collect_sorted_rows(result.ranks)) == pytest.approx(
        ranks_after(edges, 1), rel=1e-12
    )
    assert shuffled_doubles_per_node(shuffles, n_lanes=1) < 1


def test_sink_detection_does_not_sort_crawl_edges(
    spark, tmp_path, saved_plans, either_plan
):
    edges = [(node, node % 2 - 1) for node in range(20)] + [(0, -1)]
    graph, _ = load_graph(spark, write_edge_file(tmp_path, edges), strict=True)
    backlinks = MULTIGRAPH.prepare(graph).edges.where("is_backlink").drop("is_backlink")
    assert collect_sorted_rows(backlinks) == [
        (-1, 0, 2),
        *((-1, node, 1) for node in range(2, 20, 2)),
    ]
    assert "LeftAnti" in saved_plans[-1] and "Sort" not in saved_plans[-1]


def test_node_list_shuffles_one_row_per_node_with_duplicate_edges(
    spark, tmp_path, listings
):
    edges = FRIEND_EDGES + FRIEND_EDGES[::7] + [(0, -1), (0, -1), (9, -1)]
    ranks = rank_edge_files(
        spark, write_edge_file(tmp_path, edges), MULTIGRAPH
    ).result.ranks
    assert dict(collect_sorted_rows(ranks)) == pytest.approx(
        ranks_after(with_backlinks(edges), 1), rel=1e-12
    )
    assert listings == [len(NODES) + 1]
