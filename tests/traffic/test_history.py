"""Tests that PageRank limits shuffle disk usage when retaining its iteration history."""

from collections import Counter

import pytest

from swayrank import RankSettings, StopRule, pagerank
from swayrank.jobs.rank_files import rank_edge_files
from swayrank.plans.settings import ROWS_PER_TASK, overridden
from tests.brute_force import ranks_after
from tests.support import (
    create_graph,
    read_output_lines,
    collect_sorted_rows,
    write_edge_file,
)
from tests.traffic.friends import (
    STOP_AFTER_FIRST_ITERATION,
    FRIEND_EDGES,
    shuffled_doubles_per_node,
)


def test_iteration_with_history_shuffles_less_than_one_double_per_node(
    spark, several_blocks, shuffles
):
    result = pagerank(
        create_graph(spark, FRIEND_EDGES),
        RankSettings(stop=STOP_AFTER_FIRST_ITERATION),
        keep_history=True,
    )
    history = collect_sorted_rows(result.history)
    for iteration in (0, 1):
        actual = {
            node: rank
            for row_iteration, node, rank in history
            if row_iteration == iteration
        }
        assert actual == pytest.approx(ranks_after(FRIEND_EDGES, iteration), rel=1e-12)
    assert shuffled_doubles_per_node(shuffles, n_lanes=1) < 1


def test_history_is_clustered_by_node_without_shuffle(spark, rows_shuffled):
    edges = [(node, min(node + 1, 20)) for node in range(21)]
    settings = RankSettings(stop=StopRule(None, 11))
    history = pagerank(create_graph(spark, edges), settings, keep_history=True).history
    rows = history.collect()
    expected = {
        (i, node): rank
        for i in range(12)
        for node, rank in ranks_after(edges, i).items()
    }
    assert len(rows) == len(expected)
    assert {row[:2]: row.rank for row in rows} == pytest.approx(expected, rel=1e-12)
    assert sum(
        row.node != next_row.node for row, next_row in zip(rows, rows[1:])
    ) < 2 * len(edges)
    assert rows_shuffled(history) == []


def test_history_sort_is_balanced_across_tasks(spark, tmp_path):
    files = write_edge_file(tmp_path / "in", FRIEND_EDGES)
    settings = RankSettings(stop=STOP_AFTER_FIRST_ITERATION)
    with overridden(spark, {ROWS_PER_TASK.key: 600}):
        rank_edge_files(spark, files, settings, output=f"{tmp_path}/out", debug=True)
    (iteration_dir,) = tmp_path.glob("out/**/iteration=1")
    ranks = [float(line.split(" ")[1]) for line in read_output_lines(iteration_dir)]
    assert ranks == pytest.approx(
        sorted(ranks_after(FRIEND_EDGES, 1).values(), reverse=True)
    )
    part_files = iteration_dir.parent.glob("*/part-*")
    rows_per_task = Counter(
        path.name.split("-")[1]
        for path in part_files
        for _ in path.read_text().splitlines()
    )
    assert max(rows_per_task.values()) < 900
