"""Tests that approximate queries stay within their documented error bounds."""

import pytest

from swayrank.queries import crawl, rankings, scores
from swayrank.queries.common_sql import PARSED_LINES, build_statement
from tests import brute_force
from tests.support import read_follow_edges, collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["odd rows", "larger sample"])
def dataset(request, odd_dataset, data_root) -> str:
    return odd_dataset if request.param == "odd rows" else str(data_root / "sf0.1")


def test_approx_graph_stats_are_within_five_percent(spark, dataset):
    counts_sql = """
        SELECT coalesce(file_name, ''), count(node) // 2, count(DISTINCT node),
               count(DISTINCT (src, dst)) FILTER (valid)
        FROM (SELECT *, unnest(if(valid, [src, dst], [NULL])) AS node FROM parsed)
        GROUP BY ROLLUP (file_name)"""
    exact_counts = {
        name: counts
        for name, *counts in fetch_sql_rows(
            dataset, build_statement(PARSED_LINES, counts_sql)
        )
    }
    estimates = collect_sorted_rows(crawl.approx_graph_stats(spark, dataset))
    assert len(estimates) == len(exact_counts)
    for scope, name, n_edges, *approx_counts in estimates:
        assert scope == ("file" if name else "all")
        assert n_edges == exact_counts[name][0]
        assert approx_counts == pytest.approx(exact_counts[name][1:], rel=0.05)


def test_approx_quantiles_are_within_rank_error(spark, dataset):
    sorted_scores_sql = """SELECT run_date, list(score ORDER BY score)
                 FROM (SELECT DISTINCT * FROM past_scores) GROUP BY run_date"""
    scores_by_run = dict(fetch_sql_rows(dataset, sorted_scores_sql))
    estimates = collect_sorted_rows(scores.approx_score_quantiles(spark, dataset))
    assert len(estimates) == 6 * len(scores_by_run)
    for run_date, per_mille, estimate in estimates:
        run_scores = scores_by_run[run_date]
        target, tolerance = (
            per_mille / 1000 * len(run_scores),
            0.0002 * len(run_scores) + 1,
        )
        acceptable_scores = {
            score
            for position, score in enumerate(run_scores, 1)
            if abs(position - target) <= tolerance
        }
        assert estimate in acceptable_scores


def test_approx_converged_ranks_are_close_to_reference(spark, odd_dataset):
    edges = brute_force.with_backlinks(list(set(read_follow_edges(odd_dataset))))
    expected = brute_force.ranks_after(edges, 200, keep_nodes=True)
    ranks = dict(
        collect_sorted_rows(rankings.approx_converged_ranks(spark, odd_dataset))
    )
    assert ranks == pytest.approx(expected, rel=0.01)
    assert sum(abs(ranks[node] - expected[node]) for node in expected) <= 0.001 * len(
        expected
    )
    assert min(ranks.values()) >= 0.15
