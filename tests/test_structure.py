"""Tests for graph algorithms against brute-force reference implementations."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from swayrank.analytics import audiences, cores, suggestions
from swayrank.analytics.components import find_strong_components, find_weak_components
from swayrank.analytics.cores import compute_core_numbers
from swayrank.analytics.runs import get_latest_ranks
from swayrank.analytics.suggestions import suggest_follows
from swayrank.plans import frontier
from swayrank.plans.loops import Loop, graph_loop
from swayrank.plans.workspace import new_scratch_path
from swayrank.queries import structure_sql
from swayrank.sources.dataset import Dataset
from swayrank.sources.records import RANK_SCHEMA
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    create_dataframe,
    create_graph,
    random_edges,
    collect_sorted_rows,
)


@pytest.fixture
def steps_taken(monkeypatch) -> list:
    """Record one entry per ``Loop.advance`` call, across all loops."""
    steps, original_advance = [], Loop.advance

    def advance_spy(*args, **kwargs):
        steps.append(None)
        return original_advance(*args, **kwargs)

    monkeypatch.setattr(Loop, "advance", advance_spy)
    return steps


def track_row_counts(monkeypatch, module, func_name: str) -> list[int]:
    """Patch a function in ``module`` to record the row count of each DataFrame it returns."""
    row_counts = []
    original_func = getattr(module, func_name)

    def row_count_spy(*args):
        result = original_func(*args)
        row_counts.append(result.count())
        return result

    monkeypatch.setattr(module, func_name, row_count_spy)
    return row_counts


def test_weak_components_converge_quickly_on_long_chain(
    spark, steps_taken, low_hot_threshold
):
    result = find_weak_components(create_graph(spark, list(pairwise(range(1_000)))))
    assert collect_sorted_rows(result) == [(node, 0, 1_000) for node in range(1_000)]
    assert len(steps_taken) < 20


def test_strong_components_converge_quickly_on_long_cycle(spark, steps_taken):
    edges = [*pairwise(range(1_000)), (999, 0), (-1, 0)]
    result = find_strong_components(create_graph(spark, edges))
    cycle_rows = [(node, 0, 1_000, True) for node in range(1_000)]
    assert collect_sorted_rows(result) == [(-1, -1, 1, False), *cycle_rows]
    assert len(steps_taken) < 40


def test_strong_components_converge_quickly_on_long_path_between_cycles(
    spark, steps_taken
):
    edges = [*pairwise(range(900)), (299, 0), (899, 600)]
    result = find_strong_components(create_graph(spark, edges))
    assert collect_sorted_rows(result) == brute_force.strong_components(edges)
    assert len(steps_taken) < 120


def test_long_bidirectional_chain_is_one_strong_component(spark, steps_taken):
    chain = list(pairwise(range(300)))
    result = find_strong_components(
        create_graph(spark, chain + brute_force.reversed_edges(chain))
    )
    assert collect_sorted_rows(result) == [(node, 0, 300, False) for node in range(300)]
    assert len(steps_taken) < 20


def test_core_numbers_match_brute_force_with_hot_keys(spark, low_hot_threshold):
    edges = random_edges(3, n_nodes=25, n_edges=80)
    assert dict(
        collect_sorted_rows(compute_core_numbers(create_graph(spark, edges)))
    ) == brute_force.core_numbers(edges)


def test_core_numbers_converge_quickly_on_long_chain(spark, steps_taken):
    edges = [*pairwise(range(1_000)), *combinations(range(-4, 1), 2)]
    assert dict(
        collect_sorted_rows(compute_core_numbers(create_graph(spark, edges)))
    ) == brute_force.core_numbers(edges)
    assert len(steps_taken) < 40


def test_core_numbers_are_correct_when_converged_nodes_are_pruned_early(
    spark, monkeypatch
):
    monkeypatch.setattr(cores, "_STEPS_PER_PHASE", 1)
    edges = random_edges(5, n_nodes=300, n_edges=1_500)
    assert dict(
        collect_sorted_rows(compute_core_numbers(create_graph(spark, edges)))
    ) == brute_force.core_numbers(edges)


def test_late_bfs_steps_scale_with_frontier_size(spark, monkeypatch):
    materialized_counts = track_row_counts(monkeypatch, frontier, "materialize")
    graph = create_graph(
        spark, [(0, -leaf) for leaf in range(1, 2_000)] + list(pairwise(range(20)))
    )
    sources = create_dataframe(spark, [(0, 70, 1)], "node long, search int, value long")
    with graph_loop(graph) as loop:
        scratch_dir = new_scratch_path(spark, "levels")
        levels = frontier.breadth_first_search(
            loop, loop.lay_out(graph), sources, F.sum, scratch_dir
        )
        assert levels[-1].links.graph.edges.count() < 20
    assert (
        collect_sorted_rows(levels[-1].rows) == [(19, 70, 1)] and levels[-1].hops == 19
    )
    assert max(materialized_counts[-12:]) < 20


def test_overlapping_searches_share_rows_and_keep_separate_values(spark):
    graph = create_graph(spark, [(0, 1), (0, 2), (1, 3), (2, 3)])
    search_ids = range(2 * len(frontier.VALUES) + 1)
    sources = create_dataframe(
        spark, [(0, s, s) for s in search_ids], "node long, search int, value long"
    )
    with graph_loop(graph) as loop:
        scratch_dir = new_scratch_path(spark, "levels")
        last_level = frontier.breadth_first_search(
            loop, loop.lay_out(graph), sources, F.sum, scratch_dir
        )[-1]
    assert last_level.bundles.count() == 3
    assert sorted(collect_sorted_rows(last_level.rows)) == [
        (3, search_id, 2 * search_id) for search_id in search_ids
    ]


def test_suggestions_are_exact_without_expanding_high_fanout_accounts(
    spark, odd_dataset, either_plan
):
    dataset = Dataset(spark, odd_dataset)
    ranks = get_latest_ranks(dataset.table("past_scores"))
    result = suggest_follows(dataset.follow_graph(), ranks, min_anchor_following=1)
    assert_matches_sql(result, odd_dataset, structure_sql.FOLLOW_SUGGESTIONS)


def test_high_fanout_accounts_are_expanded_once_for_all_followers(spark, monkeypatch):
    join_counts = track_row_counts(monkeypatch, suggestions, "tiled_join")
    edges = [
        (-hub, 1_000 * hub + offset) for hub in (1, 2, 3) for offset in range(2_500)
    ]
    edges += [(user, -hub) for user in range(500) for hub in (1, 2, 3)] + [(0, 3_000)]
    result = suggest_follows(
        create_graph(spark, edges), create_dataframe(spark, [], RANK_SCHEMA), k=1
    )
    assert collect_sorted_rows(result) == [
        (user, 1, 3_000 + (user == 0), 3) for user in range(500)
    ]
    assert sum(join_counts) == 3 * 2_500


def test_shared_hub_is_expanded_once_alongside_distinct_high_fanout_accounts(
    spark, monkeypatch
):
    join_counts = track_row_counts(monkeypatch, suggestions, "tiled_join")
    edges = [(-1, 1_000 + offset) for offset in range(5_000)]
    edges += [
        (100 + user, 1_000 + user + offset)
        for user in range(50)
        for offset in range(20)
    ]
    edges += [(user, followee) for user in range(50) for followee in (-1, 100 + user)]
    result = suggest_follows(
        create_graph(spark, edges), create_dataframe(spark, [], RANK_SCHEMA), 1, 20
    )
    assert collect_sorted_rows(result) == [
        (user, 1, 1_000 + user, 2) for user in range(50)
    ]
    assert sum(join_counts) == 5_000 + 50 * 20


def test_popular_followees_generate_few_candidate_pairs(spark, monkeypatch):
    join_counts = track_row_counts(monkeypatch, audiences, "tiled_join")
    edges = [(node, -followee) for node in range(2_000) for followee in range(1, 8)]
    edges += [
        (node, 10_000 * i + max(node, 1)) for node in range(2_000) for i in (1, 2, 3)
    ]
    result = audiences.find_lockstep_followers(create_graph(spark, [*edges, (0, -99)]))
    assert collect_sorted_rows(result) == [(0, 1, 10, 10 / 11)]
    assert sum(join_counts) < 5_000


def test_lockstep_scales_linearly_with_accounts_sharing_a_followee_pool(
    spark, monkeypatch
):
    join_counts = track_row_counts(monkeypatch, audiences, "tiled_join")
    rows_per_run = []
    materialized_counts = track_row_counts(monkeypatch, audiences, "materialize")
    for n_accounts in (1_000, 2_000):
        rng = random.Random(0)
        follows = {
            node: set(rng.sample(range(-100, 0), 12)) for node in range(n_accounts)
        }
        follows |= {
            1: follows[0],
            2: follows[0],
            3: follows[0] | {-500},
            4: follows[5] | {-7, -8},
        }
        edges = [
            (node, dst) for node, followees in follows.items() for dst in followees
        ]
        assert collect_sorted_rows(
            audiences.find_lockstep_followers(create_graph(spark, edges))
        ) == [
            (a, b, len(follows[a] & follows[b]), jaccard)
            for a, b in combinations(follows, 2)
            if (jaccard := len(follows[a] & follows[b]) / len(follows[a] | follows[b]))
            >= 0.7
        ]
        rows_per_run.append(sum(join_counts + materialized_counts) - sum(rows_per_run))
    assert rows_per_run[1] < 2.1 * rows_per_run[0]
