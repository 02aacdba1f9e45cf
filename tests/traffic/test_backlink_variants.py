"""Tests that rankings with and without backlinks share one community-based partitioning."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from swayrank.operators.comparisons import compare_backlinks
from swayrank.sources.dataset import TABLE_SCHEMAS, Dataset
from swayrank.sources.edge_files import read_lines
from tests.brute_force import ranks_after, with_backlinks
from tests.support import create_dataframe, create_graph, collect_sorted_rows
from tests.traffic.friends import (
    FRIEND_EDGES,
    NODES,
    get_top_ten_ranks,
    shuffled_doubles_per_node,
)


def test_each_variant_shuffles_less_than_one_double_per_node(
    spark, several_blocks, shuffles
):
    edges = FRIEND_EDGES + [(node, -1 - node) for node in NODES[::100]]
    top_rows = collect_sorted_rows(compare_backlinks(create_graph(spark, edges)))
    expected = get_top_ten_ranks(
        ranks_after(with_backlinks(edges), 1)
    ) + get_top_ten_ranks(ranks_after(edges, 1))
    assert [row[3] for row in top_rows] == pytest.approx(expected, rel=1e-12)
    assert shuffled_doubles_per_node(shuffles, n_lanes=2) < 1


def test_unpacked_crawl_is_compressed_and_preserves_all_lines(spark, tmp_path):
    # The invalid lines are synthetic test data.
    lines = [
        "\ufeff1 2",
        "",
        "# note",
        "1\t2",
        *(f"{src} {dst}" for src, dst in FRIEND_EDGES),
    ]
    rows = [
        ("edges.txt", line_number, line) for line_number, line in enumerate(lines, 1)
    ]
    create_dataframe(spark, rows, TABLE_SCHEMAS["edge_lines"]).write.parquet(
        f"{tmp_path}/edge_lines.parquet"
    )
    crawl_dir = Dataset(spark, str(tmp_path)).unpack_crawl()
    assert collect_sorted_rows(read_lines(spark, crawl_dir)) == sorted(
        ("edges.txt", line) for line in lines
    )
    part_files = Path(urlparse(crawl_dir).path).glob("*/part-*")
    assert (
        0 < sum(path.stat().st_size for path in part_files) < sum(map(len, lines)) / 2
    )
