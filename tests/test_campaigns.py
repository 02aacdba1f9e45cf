"""Tests that campaign seed selection matches a sequential greedy reference."""

import pytest

from swayrank.analytics import campaigns
from tests import brute_force
from tests.support import Edges, create_graph, random_edges, collect_sorted_rows


def reference_greedy_selection(edges: Edges, k: int) -> list[tuple]:
    followers = brute_force.successors(brute_force.reversed_edges(edges))
    covered, rows = set(), []
    while followers and len(rows) < k:
        node = min(
            followers,
            key=lambda candidate: (-len(followers[candidate] - covered), candidate),
        )
        newly_covered = followers[node] - covered
        if not newly_covered:
            break
        covered |= newly_covered
        rows.append(
            (
                len(rows) + 1,
                node,
                len(followers[node]),
                len(newly_covered),
                len(covered),
            )
        )
    return rows


def test_matches_greedy_reference_with_small_sample_and_few_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(campaigns, "N_CONTENDERS", 4)
    monkeypatch.setattr(campaigns, "SAMPLED_FOLLOWS", 15)
    edges = random_edges(1, n_nodes=100, n_edges=300)
    assert collect_sorted_rows(
        campaigns.select_campaign_seeds(create_graph(spark, edges), 9)
    ) == reference_greedy_selection(edges, 9)


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(1, 2), (1, 3), (2, 1)]])
def test_selection_stops_when_marginal_gain_is_zero(spark, edges):
    assert collect_sorted_rows(
        campaigns.select_campaign_seeds(create_graph(spark, edges))
    ) == reference_greedy_selection(edges, 100)
