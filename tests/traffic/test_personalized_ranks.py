"""Tests that community-based partitioning keeps personalized PageRank contributions block-local."""

import pytest

from swayrank.operators.nodes import all_nodes
from swayrank.operators.seeded import personalized_ranks
from tests.support import create_dataframe, create_graph, collect_sorted_rows
from tests.traffic.friends import (
    STOP_AFTER_FIRST_ITERATION,
    FRIEND_EDGES,
    NODES,
    shuffled_doubles_per_node,
    compute_first_iteration_ranks,
)


def test_iteration_shuffles_less_than_one_double_per_node_and_seed_list(
    spark, several_blocks, shuffles
):
    seed_lists = {"many": NODES[::2], "few": NODES[::300]}
    seed_rows = [(name, node) for name, nodes in seed_lists.items() for node in nodes]
    seeds_df = spark.createDataFrame(seed_rows, "list_name string, node long")
    ranks = collect_sorted_rows(
        personalized_ranks(
            create_graph(spark, FRIEND_EDGES), seeds_df, STOP_AFTER_FIRST_ITERATION
        )
    )
    for name, nodes in seed_lists.items():
        expected = compute_first_iteration_ranks(
            FRIEND_EDGES, base=dict.fromkeys(nodes, 1 / len(nodes))
        )
        actual = {node: rank for list_name, node, rank in ranks if list_name == name}
        assert actual == pytest.approx(expected, rel=1e-12)
    assert shuffled_doubles_per_node(shuffles, n_lanes=2) < 1


def test_seed_lookup_does_not_shuffle_other_nodes(spark, rows_shuffled):
    seeds_df = create_dataframe(spark, [(5,), (5,), (700,), (-3,), (None,)], "node int")
    matched_df = all_nodes(create_graph(spark, FRIEND_EDGES), among=seeds_df)
    assert collect_sorted_rows(matched_df) == [(5,), (700,)]
    assert sum(rows_shuffled(matched_df)) < 30
