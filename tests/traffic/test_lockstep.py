"""Tests that follow edges are shuffled before they are exploded into LSH bands."""

from swayrank.analytics.audiences import find_lockstep_followers
from tests.support import create_graph, collect_sorted_rows


def test_follows_are_shuffled_by_node_before_banding(spark, saved_plans):
    edges = [(node, -followee) for node in (1, 2) for followee in range(1, 11 + node)]
    assert collect_sorted_rows(find_lockstep_followers(create_graph(spark, edges))) == [
        (1, 2, 11, 11 / 12)
    ]
    banding_plan = next(plan for plan in saved_plans if "partial_min(xxhash64" in plan)
    assert banding_plan.index("Generate explode") < banding_plan.index("Exchange")
