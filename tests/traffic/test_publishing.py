"""Tests that publishing ranks has low per-edge overhead during setup and in each iteration."""

import numpy as np
import pytest

from swayrank import RankSettings
from swayrank.jobs.publish import publish_ranks, read_published_ranks
from swayrank.plans import blocks
from tests.brute_force import ranks_after, with_backlinks
from tests.support import create_graph, collect_sorted_rows
from tests.traffic.friends import STOP_AFTER_FIRST_ITERATION, FRIEND_EDGES, NODES


def test_sums_distinguish_null_from_zero_without_checking_every_edge(monkeypatch):
    segments = [[0] * 200, [0], [0, 1], [2, 0], [3, 0, 3], [3, 4]]
    lengths = np.array([len(segment) for segment in segments])
    offsets = np.cumsum(lengths) - lengths
    edge_index = {
        "places": np.concatenate(segments),
        "lengths": lengths,
        "starts": offsets,
    }
    checked_sizes, original_isnan = [], np.isnan
    with monkeypatch.context() as patch:
        patch.setattr(
            np,
            "isnan",
            lambda values: checked_sizes.append(len(values)) or original_isnan(values),
        )
        channel_sums = blocks._sum_by_channel(
            edge_index, np.array([np.nan, 0.0, -0.0, 1.5, -1.5]), None
        )
        node_sums = blocks._sum_by_node(
            edge_index, np.array([np.nan, 1, np.nan, -0.0, 2, 3]), None, 6
        )
    np.testing.assert_array_equal(channel_sums, [np.nan, np.nan, 0, 0, 3, 0])
    np.testing.assert_array_equal(node_sums, [3, np.nan, 0, 7, 3, np.nan])
    assert max(checked_sizes) <= len(segments)


def test_publish_lists_each_node_once_and_includes_sinks(spark, tmp_path, listings):
    edges = FRIEND_EDGES + [(0, -1), (9, -1)]
    output_dir = f"{tmp_path}/out"
    publish_ranks(
        create_graph(spark, edges).edges,
        output_dir,
        RankSettings(stop=STOP_AFTER_FIRST_ITERATION),
    )
    published_ranks = dict(
        collect_sorted_rows(read_published_ranks(spark, output_dir, "text"))
    )
    assert published_ranks == pytest.approx(
        ranks_after(with_backlinks(edges), 1), rel=1e-12
    )
    assert listings == [len(NODES) + 1]
