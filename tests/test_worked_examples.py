"""Tests for rankings and reports on small graphs with hand-computed results."""

from datetime import date

import pytest

from swayrank import RankSettings, StopRule, pagerank
from swayrank.analytics import runs
from swayrank.analytics.audiences import (
    compute_audience_overlap,
    find_lockstep_followers,
)
from swayrank.analytics.cohesion import count_triangles
from swayrank.analytics.diagnostics import compute_rank_leakage, find_dropped_nodes
from swayrank.operators import areas, steps
from swayrank.operators.changes import CHANGE_SCHEMA
from swayrank.operators.edges import add_backlinks
from swayrank.operators.seeded import personalized_ranks, trusted_rank_share
from swayrank.operators.temporal import monthly_top_ranks, recency_weighted_ranks
from swayrank.operators.textbook import hubs_and_authorities, normalized_ranks
from swayrank.sources.records import RANK_SCHEMA
from tests.support import (
    SAMPLE_EDGES,
    timestamp_at,
    create_dataframe,
    create_graph,
    collect_sorted_rows,
)

ONCE, TWICE = StopRule(None, 1), StopRule(None, 2)
MINUTES_PER_DAY = 24 * 60

# Node 1 follows 2 and 3, node 2 follows 3, and 3 is a sink.
FORK_EDGES = [(1, 2), (1, 3), (2, 3)]

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 8)


def assert_rows_approx_equal(result, expected: list[tuple]) -> None:
    assert collect_sorted_rows(result) == [pytest.approx(row) for row in expected]


def make_change_event(event_id, src, dst, day, is_follow=True):
    return (
        event_id,
        src,
        dst,
        is_follow,
        timestamp_at(day * MINUTES_PER_DAY),
        timestamp_at(day * MINUTES_PER_DAY),
    )


@pytest.fixture
def two_runs(spark):
    rows = [
        (FIRST, node, score) for node, score in {1: 4.0, 2: 3.0, 3: 2.0, 4: 1.0}.items()
    ]
    rows += [
        (SECOND, node, score)
        for node, score in {1: 1.0, 2: 5.0, 3: 3.0, 5: 1.0}.items()
    ]
    return create_dataframe(
        spark, rows + rows[:2], "run_date date, node long, score double"
    )


def test_sink_probability_is_redistributed_to_all_nodes(spark):
    base_rank = 0.15 / 3 + 0.85 / 9
    result = normalized_ranks(create_graph(spark, FORK_EDGES), iterations=1)
    assert_rows_approx_equal(
        result, [(1, base_rank), (2, base_rank + 0.85 / 6), (3, base_rank + 0.85 / 2)]
    )


def test_hits_scores_converge_to_golden_ratio_on_fork_graph(spark):
    ratio = (5**0.5 - 1) / 2
    result = hubs_and_authorities(create_graph(spark, FORK_EDGES), 10).select(
        "node", "hub", "authority"
    )
    assert_rows_approx_equal(result, [(1, 1, 0), (2, ratio, ratio), (3, 0, 1)])


def test_personalized_rank_originates_only_from_seed_nodes(spark):
    seed_lists = create_dataframe(
        spark, [("a", 1), ("a", 1), ("a", 99), (None, 2)], "list_name string, node long"
    )
    result = personalized_ranks(create_graph(spark, FORK_EDGES), seed_lists, ONCE)
    assert_rows_approx_equal(result, [("a", 1, 0.15), ("a", 2, 0.425), ("a", 3, 0.425)])


def test_rank_is_attributed_to_trusted_and_spam_nodes(spark):
    trusted, spam = (create_dataframe(spark, [(node,)], "node long") for node in (1, 2))
    result = trusted_rank_share(
        create_graph(spark, [(1, 2), (2, 3), (3, 1)]), trusted, spam, ONCE
    )
    assert_rows_approx_equal(
        result, [(1, 1, 0.15, 0), (2, 1, 0.85, 0.15), (3, 1, 0, 0.85)]
    )


@pytest.mark.parametrize("max_broadcast", [10, 1])
def test_areas_converge_independently(spark, monkeypatch, max_broadcast):
    """A two-leaf hub's rank changes by 0.85 ** n in iteration n, while a pair's ranks are constant."""
    monkeypatch.setattr(areas, "MAX_BROADCAST_AREAS", max_broadcast)
    node_areas = [(1, "pair"), (2, "pair"), (3, "star"), (4, "star"), (5, "star")]
    graph = create_graph(spark, [(1, 2), (3, 4), (3, 5), (2, 3), (4, 9)])
    areas_df = create_dataframe(spark, node_areas, "node long, area string")
    hub_delta = 0.85 - 0.85**2 + 0.85**3
    leaves = [(node, "star", 1 - hub_delta / 2, 3) for node in (4, 5)]
    expected = [
        (1, "pair", 1, 1),
        (2, "pair", 1, 1),
        (3, "star", 1 + hub_delta, 3),
        *leaves,
    ]
    assert_rows_approx_equal(
        areas.rank_within_areas(graph, areas_df, StopRule(tolerance=0.7)), expected
    )


def test_follow_weight_halves_after_one_half_life(spark):
    events = [
        make_change_event(1, 1, 2, 0),
        make_change_event(2, 1, 3, 30),
        make_change_event(3, 1, 4, 1),
        make_change_event(4, 1, 4, 2, False),
    ]
    result = recency_weighted_ranks(
        create_dataframe(spark, events, CHANGE_SCHEMA), stop=ONCE
    )
    assert_rows_approx_equal(
        result, [(1, 1.85), (2, 0.15 + 0.85 / 3), (3, 0.15 + 0.85 * 2 / 3)]
    )


def test_monthly_ranks_use_month_end_snapshots(spark):
    events = [
        make_change_event(1, 3, 1, 30),
        make_change_event(2, 3, 1, 31, False),
        make_change_event(3, 3, 2, 40),
    ]
    changes = create_dataframe(spark, events, CHANGE_SCHEMA)
    result = monthly_top_ranks(
        create_graph(spark, [(2, 1), (1, 2)]), changes, k=1, stop=ONCE
    )
    assert_rows_approx_equal(
        result, [(date(2024, 1, 1), 1, 1, 1.85), (date(2024, 2, 1), 1, 2, 1.85)]
    )


def test_warm_start_uses_stored_ranks_and_defaults_to_one(spark):
    initial_ranks = create_dataframe(spark, [(1, 3.0), (9, 7.0)], RANK_SCHEMA)
    result = pagerank(
        create_graph(spark, [(1, 2)]), RankSettings(stop=ONCE), start=initial_ranks
    )
    assert_rows_approx_equal(result.ranks, [(1, 1), (2, 2.7)])


def test_rank_step_backlinks_option_matches_explicit_backlinks(spark, either_plan):
    graph = create_graph(spark, SAMPLE_EDGES + SAMPLE_EDGES[2:5])
    ranks = create_dataframe(
        spark, [(node, float(node)) for node in (1, 3, 4)], RANK_SCHEMA
    )
    expected = collect_sorted_rows(steps.rank_step(add_backlinks(graph), ranks))
    assert_rows_approx_equal(steps.rank_step(graph, ranks, backlinks=True), expected)


def test_chain_drops_one_node_per_iteration(spark):
    assert_rows_approx_equal(
        find_dropped_nodes(create_graph(spark, [(1, 2), (2, 3), (3, 4)])),
        [(1, 1, 1), (2, 2, 1)],
    )


def test_rank_leaks_through_sink(spark):
    result = compute_rank_leakage(
        create_graph(spark, FORK_EDGES), RankSettings(backlinks=False, stop=TWICE)
    )
    final_rank = 0.15 + 0.85 * 0.575
    assert_rows_approx_equal(
        result, [(0, 2, 2, 0), (1, 2, 2, 1.425), (2, 1, final_rank, final_rank)]
    )


def test_triangle_counts_on_sample_graph(spark):
    one_triangle = (3, 1, 1 / 3)
    two_triangles = (3, 2, 2 / 3)
    expected = [
        (1, *one_triangle),
        (2, 2, 0, 0),
        (3, *two_triangles),
        (4, *one_triangle),
        (5, *two_triangles),
    ]
    assert_rows_approx_equal(
        count_triangles(create_graph(spark, SAMPLE_EDGES)), expected
    )


def test_triangle_counts_on_wheel_graph(spark, low_hot_threshold):
    wheel_edges = [
        edge for node in range(20) for edge in ((node, (node + 1) % 20), (node, 99))
    ]
    counts = count_triangles(create_graph(spark, wheel_edges)).select(
        "node", "n_triangles"
    )
    assert_rows_approx_equal(counts, [*((node, 2) for node in range(20)), (99, 20)])


def test_lockstep_similarity_threshold_is_inclusive(spark):
    follows = {
        1: range(100, 120),
        2: range(100, 114),
        3: range(107, 120),
        4: range(100, 109),
    }
    graph = create_graph(
        spark, [(node, dst) for node, followees in follows.items() for dst in followees]
    )
    assert_rows_approx_equal(find_lockstep_followers(graph), [(1, 2, 14, 0.7)])


def test_audience_overlap_of_top_ranked_nodes(spark):
    ranks = create_dataframe(
        spark, [(4, 3.0), (1, 2.0), (2, 1.0), (5, 0.5)], RANK_SCHEMA
    )
    assert_rows_approx_equal(
        compute_audience_overlap(create_graph(spark, SAMPLE_EDGES * 2), ranks, k=3),
        [(1, 4, 2, 2 / 3)],
    )


def test_top_rank_movers_between_two_runs(two_runs):
    expected = [
        (SECOND, "down", 1, 1, 1, 3),
        (SECOND, "up", 1, 2, 2, 1),
        (SECOND, "up", 2, 3, 3, 2),
    ]
    assert_rows_approx_equal(runs.find_top_rank_movers(two_runs), expected)


def test_rank_stability_between_two_runs(two_runs):
    assert_rows_approx_equal(
        runs.compute_rank_stability(two_runs),
        [(SECOND, 3, 1, 1, 3, 1 - 6 * (4 + 1 + 1) / 24)],
    )


def test_rank_concentration_of_two_runs(two_runs):
    expected = [(FIRST, 4, 10, 0.4, 10 / 40), (SECOND, 4, 10, 0.5, 14 / 40)]
    assert_rows_approx_equal(runs.compute_rank_concentration(two_runs), expected)
