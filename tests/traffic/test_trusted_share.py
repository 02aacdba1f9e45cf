"""Tests that trust and spam ranks propagate within each community's block with little shuffling."""

import pytest

from swayrank.operators.seeded import trusted_rank_share
from tests.support import create_graph, collect_sorted_rows
from tests.traffic.friends import (
    STOP_AFTER_FIRST_ITERATION,
    FRIEND_EDGES,
    NODES,
    shuffled_doubles_per_node,
    compute_first_iteration_ranks,
)


def test_iteration_shuffles_less_than_one_double_per_node_per_seed_set(
    spark, several_blocks, shuffles
):
    trusted_df, spam_df = (
        spark.range(0, len(NODES), step).toDF("node") for step in (3, 50)
    )
    rows = collect_sorted_rows(
        trusted_rank_share(
            create_graph(spark, FRIEND_EDGES),
            trusted_df,
            spam_df,
            STOP_AFTER_FIRST_ITERATION,
        )
    )
    for column_index, step in ((2, 3), (3, 50)):
        actual = {
            row[0]: row[1] * row[column_index] for row in rows if row[column_index]
        }
        expected = compute_first_iteration_ranks(
            FRIEND_EDGES, base=dict.fromkeys(NODES[::step], 1.0)
        )
        assert actual == pytest.approx(expected, rel=1e-12)
    assert shuffled_doubles_per_node(shuffles, n_lanes=3) < 1


def test_seed_sets_share_one_degree_column(spark, several_blocks, shuffles):
    seeds_df = spark.range(0, len(NODES), 50).toDF("node")
    trusted_rank_share(
        create_graph(spark, FRIEND_EDGES),
        seeds_df,
        seeds_df,
        STOP_AFTER_FIRST_ITERATION,
    )
    node_shuffles = [
        shuffle for step in shuffles for shuffle in step if shuffle.n_rows >= len(NODES)
    ]
    # Each row is six 8-byte words: the null bitmap, block, node, degree and two seed flags.
    assert max(shuffle.n_bytes for shuffle in node_shuffles) == 6 * 8 * len(NODES)
