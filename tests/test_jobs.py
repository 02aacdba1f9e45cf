"""Tests for batch job output, idempotency and failure recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from swayrank import MULTIGRAPH, RankSettings, StopRule, read_edge_list
from swayrank.jobs import publish
from swayrank.jobs.edge_store import EdgeStore
from swayrank.jobs.ingest import convert_dumps, load_edge_files, read_load
from swayrank.jobs.rank_files import compare_edge_files, rank_edge_files
from swayrank.jobs.resumable import ResumableRanking
from swayrank.jobs.score_table import ScoreTable
from swayrank.operators.changes import CHANGE_SCHEMA
from swayrank.plans.settings import overridden
from swayrank.sources.edge_files import read_lines
from swayrank.sources.records import RANK_SCHEMA
from swayrank.sources.versions import VersionedFolder
from tests import brute_force
from tests.support import (
    SAMPLE_EDGES,
    timestamp_at,
    create_dataframe,
    create_graph,
    read_output_lines,
    collect_sorted_rows,
    write_edge_file,
)


def _published(spark, output) -> str:
    return VersionedFolder(spark, str(output)).current().folder


def _read_node_ids(folder: str) -> list[int]:
    return [int(line.split(" ")[0]) for line in read_output_lines(folder)]


def test_rank_edge_files_reports_counts_and_writes_top_k_and_history(spark, tmp_path):
    input_path = write_edge_file(tmp_path / "in", SAMPLE_EDGES + [(2, 4)])
    (tmp_path / "in" / "notes.txt").write_text("# not an edge\n\n")
    settings = RankSettings(stop=StopRule(max_iterations=2))
    ranking = rank_edge_files(
        spark, input_path, settings, output=f"{tmp_path}/out", k=3, debug=True
    )

    assert ranking.counts == {
        "n_nodes": 5,
        "n_edges": 9,
        "n_distinct_edges": 8,
        "n_sinks": 1,
        "n_backlinks": 3,
        "n_backlinks_with_repeats": 4,
        "n_bad_lines": 2,
    }
    folder = _published(spark, tmp_path / "out")
    assert read_output_lines(f"{folder}/top") == [
        f"{node} {rank}" for node, rank in ranking.best()
    ]
    assert _read_node_ids(f"{folder}/top") == [4, 2, 3]
    for iteration in range(3):
        lines = read_output_lines(f"{folder}/history/iteration={iteration}")
        expected = brute_force.ranks_after(
            brute_force.with_backlinks(SAMPLE_EDGES), iteration
        ).values()
        ranks = [float(line.split(" ")[1]) for line in lines]
        assert ranks == pytest.approx(sorted(expected, reverse=True))
    with pytest.raises(SparkRuntimeException, match="bad edge line in notes.txt"):
        rank_edge_files(spark, input_path, strict=True)


def test_compare_edge_files_writes_one_file_per_variant(spark, tmp_path):
    compare_edge_files(
        spark, write_edge_file(tmp_path / "in", SAMPLE_EDGES), output=f"{tmp_path}/out"
    )
    folder = Path(_published(spark, tmp_path / "out"))
    last_ranks = {
        file.parent.name: float(file.read_text().split()[-1])
        for file in folder.glob("*/part-*")
    }
    assert len(list(folder.glob("*/part-*"))) == 2
    assert last_ranks == pytest.approx(
        {"variant=with_backlinks": 0.716667, "variant=without_backlinks": 0.433333},
        abs=1e-6,
    )
    assert _read_node_ids(f"{folder}/variant=with_backlinks") == [4, 1, 2, 3, 5]


def test_load_edge_files_is_idempotent_and_atomic(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1 2\n1 2\n 3 4 \n")
    input_path = f"{tmp_path}/a.txt"
    table_path = f"{tmp_path}/table"
    for _ in range(2):
        load_edge_files(spark, input_path, table_path)
    with pytest.raises(Exception, match="bad edge line"):
        load_edge_files(spark, input_path, table_path, strict=True)
    assert collect_sorted_rows(read_load(spark, table_path).edges) == [
        ("a.txt", 1, 2),
        ("a.txt", 1, 2),
    ]
    assert collect_sorted_rows(read_load(spark, table_path).rejected) == [
        ("a.txt", " 3 4 ")
    ]


def test_convert_dumps_writes_valid_edges_and_is_idempotent(spark, tmp_path):
    (tmp_path / "dump.tsv").write_text("# from\tto\n1\t2\n , +03,-0,x\n4\n")
    first_run = convert_dumps(
        read_lines(spark, f"{tmp_path}/dump.tsv"), f"{tmp_path}/out"
    )
    assert first_run.n_dropped == 2
    assert collect_sorted_rows(read_edge_list(spark, first_run.folder).edges) == [
        (1, 2),
        (3, 0),
    ]
    second_run = convert_dumps(read_lines(spark, first_run.folder), f"{tmp_path}/out")
    assert collect_sorted_rows(second_run.lines) == [
        ("dump.tsv", "1 2", False),
        ("dump.tsv", "3 0", False),
    ]


def test_publish_ranks_replaces_output_in_both_formats(spark, tmp_path):
    output = str(tmp_path)
    columns = {"src": "fan", "dst": "idol"}
    for rows in (SAMPLE_EDGES, [(7, 8), (None, 8), (9, None)]):
        edges_df = create_dataframe(spark, rows, "fan int, idol int")
        publish.publish_ranks(edges_df, output, MULTIGRAPH, **columns)
    with pytest.raises(SparkRuntimeException, match="null fan or idol"):
        publish.publish_ranks(edges_df, output, strict=True, **columns)
    for file_format in publish.RANK_FORMATS:
        assert collect_sorted_rows(
            publish.read_published_ranks(spark, output, file_format)
        ) == [(7, 1), (8, 1)]
    assert VersionedFolder(spark, output).current().notes["n_incomplete_rows"] == 2


def test_leaderboard_is_sorted_across_part_files(spark, tmp_path):
    ranks_df = spark.range(500).selectExpr("id AS node", "double(id % 7) AS rank")
    expected = sorted(range(500), key=lambda node: (-(node % 7), node))
    with overridden(spark, {"spark.sql.adaptive.enabled": False}):
        leaderboard_df = publish.publish_leaderboard(ranks_df, str(tmp_path))
    folder = _published(spark, tmp_path)
    assert len(list(Path(folder).glob("part-*"))) > 1
    assert _read_node_ids(folder) == expected
    assert collect_sorted_rows(leaderboard_df.select("position", "node")) == list(
        enumerate(expected, 1)
    )


def test_export_dense_ids_writes_mapping_to_original_ids(spark, tmp_path):
    publish.export_dense_ids(
        create_graph(spark, [(2**40, -5), (7, 7), (7, 7)]), str(tmp_path)
    )
    folder = _published(spark, tmp_path)
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/nodes")) == [
        (-5, 0),
        (7, 1),
        (2**40, 2),
    ]
    assert sorted(read_output_lines(f"{folder}/edges")) == ["1 1", "2 0"]


def test_ranking_resumes_from_last_completed_iteration(spark, tmp_path):
    edges = SAMPLE_EDGES + [(8, 9), (9, 1)]
    graph = create_graph(spark, edges)
    folder = str(tmp_path)
    settings = RankSettings(stop=StopRule(max_iterations=4))
    assert ResumableRanking(graph, folder, settings).run(pause_after=2)[1:] == (
        2,
        False,
    )
    create_dataframe(spark, [(1, 99.0)], RANK_SCHEMA).write.parquet(
        f"{folder}/00000003-unfinished"
    )

    result = ResumableRanking(graph, folder, settings).run()
    assert result[1:] == (4, True)
    expected = brute_force.ranks_after(brute_force.with_backlinks(edges), 4)
    assert dict(collect_sorted_rows(result.ranks)) == pytest.approx(expected)

    entries_before = set(tmp_path.iterdir())
    assert ResumableRanking(create_graph(spark, edges[::-1]), folder, settings).run()[
        1:
    ] == (4, True)
    assert set(tmp_path.iterdir()) == entries_before
    for other_graph, other_settings in (
        (graph, MULTIGRAPH),
        (create_graph(spark, SAMPLE_EDGES), settings),
    ):
        with pytest.raises(ValueError, match="holds a ranking of"):
            ResumableRanking(other_graph, folder, other_settings).run()


def test_late_and_duplicate_changes_do_not_overwrite_newer_changes(spark, tmp_path):
    store = EdgeStore(spark, str(tmp_path))
    store.seed(create_graph(spark, [(1, 2), (5, 6), (5, 6)]))
    newer_changes = [
        (3, 1, 2, False, timestamp_at(20), timestamp_at(20)),
        (4, 3, 4, True, timestamp_at(20), timestamp_at(20)),
    ]
    late_changes = [
        (5, 1, 2, True, timestamp_at(10), timestamp_at(90)),
        (2, 3, 4, False, timestamp_at(20), timestamp_at(90)),
    ]
    for changes in (newer_changes, late_changes, late_changes):
        store.merge(create_dataframe(spark, changes, CHANGE_SCHEMA))
    assert collect_sorted_rows(store.edges()) == [
        (3, 4, timestamp_at(20)),
        (5, 6, None),
    ]


def test_score_table_merges_each_run_once(spark, tmp_path):
    first_date, second_date, third_date = (date(2024, 1, day) for day in (1, 8, 15))
    rows = [
        (first_date, 1, 1.0),
        (first_date, 2, 2.0),
        (second_date, 2, 3.0),
        (third_date, 1, 4.0),
    ]
    for batch in (rows[:3], rows, rows):
        table = ScoreTable(spark, str(tmp_path))
        table.merge_runs(
            create_dataframe(spark, batch, "run_date date, node long, score double")
        )
    assert collect_sorted_rows(table.read()) == [
        (1, first_date, third_date, 4.0, 1.0, True),
        (2, first_date, second_date, 3.0, 2.0, False),
    ]
    with pytest.raises(ValueError, match="older than"):
        table.merge_run(date(2024, 1, 2), table.read())
