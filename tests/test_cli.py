"""Tests for the command-line interface."""

import pytest

from swayrank import LEAKY, MULTIGRAPH, SIMPLE, RankSettings, StopRule
from swayrank.cli import main, parse_arguments
from swayrank.jobs.publish import read_graph_export, read_published_ranks
from swayrank.streaming.edge_files import EdgeFileIngest
from tests.support import (
    SAMPLE_EDGES,
    create_dataframe,
    collect_sorted_rows,
    write_edge_file,
)


@pytest.fixture
def files(tmp_path) -> str:
    return write_edge_file(tmp_path / "in", SAMPLE_EDGES)


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ("rank in", SIMPLE),
        ("rank in 0.5", RankSettings(stop=StopRule(0.5, 25))),
        ("rank in 10 5 --reset 0.3", RankSettings(reset=0.3, stop=StopRule(10, 5))),
        ("rank in --profile leaky", LEAKY),
        ("compare in", MULTIGRAPH),
    ],
)
def test_parse_arguments_builds_rank_settings(arguments, expected):
    assert parse_arguments(arguments.split()).settings == expected


@pytest.mark.parametrize(
    "arguments",
    [
        "rank",
        "rank in ten",
        "rank in nan",
        "rank in 10 five",
        "rank in 10 0",
        "rank in --reset 2",
        "stream in hourly --output out --seed edges",
        "query in unknown",
    ],
)
def test_parse_arguments_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        parse_arguments(arguments.split())


def test_rank_prints_top_nodes_in_rank_order(spark, files, capsys):
    main(["rank", files, "0.5", "--top", "3"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "4",
        "2",
        "3",
    ]


def test_debug_prints_every_iteration(spark, files, capsys):
    main(["rank", files, "0.001", "1", "--top", "1", "--debug"])
    lines = [line.rsplit(" ", 1)[0] for line in capsys.readouterr().out.splitlines()]
    assert lines == ["iteration 0: 1", "iteration 1: 4", "4"]


def test_stats_prints_graph_counts(spark, files, capsys):
    main(["stats", files, "--strict"])
    assert {"n_nodes 5", "n_edges 8", "n_sinks 1"} < set(
        capsys.readouterr().out.splitlines()
    )


def test_export_replaces_previous_output(spark, files, tmp_path):
    for source in (files, write_edge_file(tmp_path / "other", [(7, 8)])):
        main(["export", source, "--output", f"{tmp_path}/out"])
    transitions_df = read_graph_export(spark, f"{tmp_path}/out")["transitions"]
    assert collect_sorted_rows(transitions_df) == [(7, 8, 1.0), (8, 7, 1.0)]


def test_publish_accepts_custom_src_and_dst_columns(spark, tmp_path):
    create_dataframe(spark, [(1, 2)], "fan int, idol int").write.parquet(
        f"{tmp_path}/table"
    )
    main(
        f"publish {tmp_path}/table --src fan --dst idol --output {tmp_path}/out".split()
    )
    assert collect_sorted_rows(read_published_ranks(spark, f"{tmp_path}/out")) == [
        (1, 1.0),
        (2, 1.0),
    ]


def test_stream_ingests_plain_edge_files(spark, files, tmp_path):
    main(["stream", files, "edge-files", "--output", f"{tmp_path}/out"])
    stored_df = EdgeFileIngest(spark, f"{tmp_path}/out").edges.read()
    assert collect_sorted_rows(stored_df) == [(*edge, 1, 1) for edge in SAMPLE_EDGES]
