"""Tests for reading and writing edge list and rank files."""

import gzip

import pytest
from pyspark.errors import SparkRuntimeException

from swayrank.analytics.crawl_quality import find_invalid_lines
from swayrank.operators.nodes import graph_stats
from swayrank.sources.edge_files import (
    parse_edges,
    read_edge_list,
    read_lines,
    write_lines,
)
from swayrank.sources.records import RANK_SCHEMA, read_records, write_edges, write_ranks
from tests.datasets import HIGHEST_ID, LOWEST_ID
from tests.support import (
    SAMPLE_EDGES,
    create_dataframe,
    create_graph,
    collect_sorted_rows,
)

VALID_LINES = {
    "1 2": (1, 2),
    "1 2 ": (1, 2),
    "1 2 x\ty": (1, 2),
    "+1 -2": (1, -2),
    "007 8": (7, 8),
    "2147483648 1": (2147483648, 1),
    f"{LOWEST_ID} {HIGHEST_ID}": (LOWEST_ID, HIGHEST_ID),
}

# Synthetic test data: deliberately corrupted lines and their rejection reasons.
INVALID_LINES = {
    "": "blank",
    " \t ": "blank",
    "# 1 2": "comment",
    f"1 {HIGHEST_ID + 1}": "out_of_range",
    f"{LOWEST_ID - 1} 1 x": "out_of_range",
    f"1 {HIGHEST_ID + 1}x": "malformed",
    " # 1 2": "malformed",
    "1": "malformed",
    "1.5 2": "malformed",
    " 1 2": "malformed",
    "1\t2": "malformed",
    "1  2": "malformed",
    "1 2\t": "malformed",
    "1 2\u0085": "malformed",
    "١ ٢": "malformed",
}


def _create_lines_df(spark, texts):
    return create_dataframe(spark, [(text,) for text in texts], "line_text string")


def test_lenient_parsing_keeps_only_valid_lines(spark):
    graph = parse_edges(
        _create_lines_df(spark, [*VALID_LINES, *INVALID_LINES]), strict=False
    )
    assert collect_sorted_rows(graph.edges) == sorted(VALID_LINES.values())


def test_invalid_lines_report_first_matching_reason(spark):
    assert (
        dict(
            collect_sorted_rows(
                find_invalid_lines(
                    _create_lines_df(spark, [*VALID_LINES, *INVALID_LINES])
                )
            )
        )
        == INVALID_LINES
    )


def test_strict_parsing_accepts_unusual_valid_lines(spark):
    assert collect_sorted_rows(
        parse_edges(_create_lines_df(spark, VALID_LINES)).edges
    ) == sorted(VALID_LINES.values())


@pytest.mark.parametrize(
    "use", [lambda graph: graph.edges.count(), lambda graph: graph_stats(graph).first()]
)
def test_strict_read_reports_invalid_line_regardless_of_query_plan(
    spark, tmp_path, use
):
    (tmp_path / "dump.txt").write_text("1 2\n3\t4\n")
    with pytest.raises(
        SparkRuntimeException, match="bad edge line in dump.txt: '3\t4'"
    ):
        use(read_edge_list(spark, str(tmp_path)))


def test_read_lines_preserves_file_names_and_blank_lines(spark, tmp_path):
    (tmp_path / "a b+c%é.txt").write_bytes(b"1 2\r\n\r\n3 4")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"5 6\n"))
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == [
        ("a b+c%é.txt", ""),
        ("a b+c%é.txt", "1 2"),
        ("a b+c%é.txt", "3 4"),
        ("packed.txt.gz", "5 6"),
    ]


def test_partitioned_files_round_trip(spark, tmp_path):
    lines = [
        (name, text) for name in ("", "007", "_a/b:c.gz") for text in ("1 2", "", "é ")
    ]
    write_lines(
        create_dataframe(spark, lines, "file_name string, line_text string"),
        f"{tmp_path}/files",
    )
    assert collect_sorted_rows(read_lines(spark, f"{tmp_path}/files")) == sorted(lines)


def test_edges_round_trip_in_strict_mode(spark, tmp_path):
    write_edges(create_graph(spark, SAMPLE_EDGES * 2), f"{tmp_path}/edges")
    assert collect_sorted_rows(
        read_edge_list(spark, f"{tmp_path}/edges").edges
    ) == sorted(SAMPLE_EDGES * 2)


@pytest.mark.parametrize("file_format", ["text", "parquet", "orc", "json", "csv"])
def test_ranks_round_trip_without_precision_loss(spark, tmp_path, file_format):
    ranks = [(LOWEST_ID, 0.1 + 0.2), (0, 1e-300), (HIGHEST_ID, 123456789.123456789)]
    write_ranks(
        create_dataframe(spark, ranks, RANK_SCHEMA), f"{tmp_path}/ranks", file_format
    )
    assert (
        collect_sorted_rows(
            read_records(spark, f"{tmp_path}/ranks", RANK_SCHEMA, file_format)
        )
        == ranks
    )


def test_read_lines_handles_mixed_plain_and_partitioned_files(spark, tmp_path):
    (tmp_path / "file_name=x").mkdir()
    (tmp_path / "file_name=x" / "part-0").write_text("1 2")
    (tmp_path / "plain.txt").write_text("3 4")
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == [
        ("plain.txt", "3 4"),
        ("x", "1 2"),
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_lines_with_leading_bom_round_trip_in_any_order(spark, tmp_path, step):
    # Synthetic test data: lines corrupted by stray byte order marks (BOMs).
    texts = ["\ufeff7 8", "1 2", "\ufeff", "\ufeff\ufeff9 9", "2 1"][::step]
    lines = [(name, text) for name in ("a 100%+é", "b") for text in texts] + [
        ("c", "\ufeff")
    ]
    write_lines(
        create_dataframe(spark, lines, "file_name string, line_text string"),
        f"{tmp_path}/files",
    )
    assert collect_sorted_rows(read_lines(spark, f"{tmp_path}/files")) == sorted(lines)
