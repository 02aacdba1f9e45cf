"""Tests that a PageRank iteration shuffles only packed numeric values between node blocks."""

import pytest
from pyspark.sql.functions import spark_partition_id

from swayrank import RankSettings, StopRule, pagerank
from swayrank.plans import skew
from swayrank.plans.loops import Loop
from swayrank.plans.settings import HOT_KEY_ROWS, ROWS_PER_TASK, overridden
from tests import brute_force
from tests.support import create_graph, collect_sorted_rows


def test_iteration_shuffles_at_most_one_value_per_edge_and_node(spark, shuffles):
    ring_edges = [(node, (node + 1) % 2_000) for node in range(2_000)]
    pagerank(create_graph(spark, ring_edges), RankSettings(stop=StopRule(None, 2)))
    (shuffle,) = shuffles[-1]
    assert shuffle.n_rows <= 6 and shuffle.n_bytes < 17 * len(ring_edges)


def test_hub_edges_are_balanced_across_blocks_and_preserve_weights(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    partition_sizes, original_cache = [], Loop.cache

    def cache_spy(*args, **kwargs):
        cached_df = original_cache(*args, **kwargs)
        if "src" in cached_df.columns:
            partition_sizes.extend(
                n for _, n in cached_df.groupBy(spark_partition_id()).count().collect()
            )
        return cached_df

    monkeypatch.setattr(Loop, "cache", cache_spy)
    edges = [(node % 3 or node, node + 1) for node in range(3_000)]
    edges += edges[::7]
    with overridden(spark, {HOT_KEY_ROWS.key: 100, ROWS_PER_TASK.key: 400}):
        result = pagerank(
            create_graph(spark, edges),
            RankSettings(dedup=False, stop=StopRule(None, 3)),
        )
    expected = brute_force.ranks_after(brute_force.with_backlinks(edges), 3)
    assert dict(collect_sorted_rows(result.ranks)) == pytest.approx(expected, rel=1e-10)
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)
