"""Tests that reconciling a crawl with the stored graph writes a diff that brings them in sync."""

import pytest
from pyspark.errors import SparkRuntimeException

from swayrank.cli import main
from swayrank.jobs.reconcile import reconcile_edge_files
from swayrank.sources.versions import VersionedFolder
from tests.support import (
    create_graph,
    read_output_lines,
    collect_sorted_rows,
    write_edge_file,
)


def test_reconcile_removes_edges_only_for_crawled_nodes_and_is_idempotent(
    spark, tmp_path
):
    crawl_path = write_edge_file(tmp_path / "crawl", [(1, 2), (1, 2), (1, 1)])
    output = f"{tmp_path}/out"

    def read_changes():
        folder = VersionedFolder(spark, output).current().folder
        return read_output_lines(f"{folder}/add"), read_output_lines(f"{folder}/remove")

    result_df = reconcile_edge_files(
        create_graph(spark, [(1, 2), (1, 3), (1, 3), (2, 1)]), crawl_path, output
    )
    expected_statuses = [
        (1, 1, "add"),
        (1, 2, "confirmed"),
        (1, 3, "remove"),
        (2, 1, "unchecked"),
    ]
    assert collect_sorted_rows(result_df) == expected_statuses
    assert read_changes() == (["1 1"], ["1 3"])

    create_graph(spark, [(1, 2), (2, 1), (1, 1)]).edges.write.parquet(
        f"{tmp_path}/table"
    )
    main(["reconcile", crawl_path, f"{tmp_path}/table", "--output", output])
    assert read_changes() == ([], [])


def test_strict_reconcile_fails_on_invalid_line_without_publishing(spark, tmp_path):
    crawl_path = write_edge_file(tmp_path / "crawl", [(1, 2), (1, "x")])
    output = f"{tmp_path}/out"
    with pytest.raises(SparkRuntimeException, match="bad edge line"):
        reconcile_edge_files(
            create_graph(spark, [(1, 2)]), crawl_path, output, strict=True
        )
    assert VersionedFolder(spark, output).latest() is None
