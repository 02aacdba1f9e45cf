"""Tests for graph construction, preprocessing and single PageRank steps."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from swayrank import Graph, top_k
from swayrank.operators import edges, nodes, steps
from swayrank.operators.changes import (
    extract_edge_changes,
    build_follow_periods,
    graph_as_of,
)
from swayrank.sources.event_files import EVENT_SCHEMA
from swayrank.sources.records import RANK_SCHEMA
from tests import brute_force
from tests.support import (
    SAMPLE_EDGES,
    timestamp_at,
    create_dataframe,
    create_graph,
    get_executed_plan,
    random_edges,
    collect_sorted_rows,
)


def test_from_table_casts_and_validates_edge_columns(spark):
    df = create_dataframe(
        spark, [(1, 2, "x"), (3, None, "y")], "dst int, src short, note string"
    )
    graph = Graph.from_table(df, src="dst", dst="src", strict=False)
    assert graph.edges.dtypes == [("src", "bigint"), ("dst", "bigint")]
    assert collect_sorted_rows(graph.edges) == [(1, 2)]
    with pytest.raises(SparkRuntimeException, match="null src or dst"):
        Graph.from_table(df).edges.count()
    with pytest.raises(TypeError, match="note must hold integers"):
        Graph.from_table(df, dst="note")


def test_backlinks_point_from_sink_to_its_followers(spark):
    graph = create_graph(spark, SAMPLE_EDGES)
    assert (
        collect_sorted_rows(nodes.sinks(graph))
        == collect_sorted_rows(nodes.one_sided_nodes(graph))
        == [(4,)]
    )
    assert collect_sorted_rows(edges.backlinks(graph).edges) == [(4, 2), (4, 3), (4, 5)]


def test_node_with_self_loop_is_not_a_sink(spark):
    assert edges.backlinks(create_graph(spark, [(1, 1), (2, 1)])).edges.isEmpty()


def test_add_backlinks_is_idempotent(spark, either_plan):
    edge_list = random_edges(1, n_nodes=40, n_edges=60)
    backlinked_graph = edges.add_backlinks(create_graph(spark, edge_list))
    assert collect_sorted_rows(backlinked_graph.edges.select("src", "dst")) == sorted(
        brute_force.with_backlinks(edge_list)
    )
    assert edges.backlinks(backlinked_graph).edges.isEmpty()


def test_graph_stats_reports_total_and_distinct_counts(spark):
    graph = create_graph(spark, [(1, 2), (1, 2), (1, 3), (2, 1), (2, 3), (2, 3)])
    assert collect_sorted_rows(nodes.graph_stats(graph)) == [(3, 6, 4, 1, 2, 3)]


def test_count_weighted_edges_rank_the_same_as_duplicate_edges(spark):
    edge_list = random_edges(2, n_nodes=10, n_edges=60)
    multigraph = create_graph(spark, edge_list)
    for graph in (multigraph, edges.dedup_edges(multigraph)):
        ranks_df = steps.rank_step(graph, steps.initial_ranks(graph)).select(
            "node", "rank"
        )
        assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(
            brute_force.ranks_after(edge_list, 1)
        )


def test_top_k_breaks_near_ties_by_smaller_node_id(spark):
    # Truncating to nine decimals would put nodes 9 and 2 on different sides of a boundary.
    ranks = [
        (9, 1.0000000005001),
        (2, 1.0000000004999),
        (7, 3.0),
        (1, 0.999999),
        (0, None),
    ]
    top_df = top_k(create_dataframe(spark, ranks, RANK_SCHEMA), k=2)
    assert collect_sorted_rows(top_df) == [(1, 7, 3.0), (2, 2, 1.0000000004999)]


def test_top_k_avoids_global_sort(spark):
    ranks_df = spark.range(1_000).selectExpr("id AS node", "double(id % 7) AS rank")
    assert "TakeOrderedAndProject" in get_executed_plan(top_k(ranks_df))


def test_graph_as_of_returns_point_in_time_snapshot(spark):
    events = [
        (1, 1, 2, "unfollow", timestamp_at(10), timestamp_at(10)),
        (2, 3, 4, "follow", timestamp_at(10), timestamp_at(99)),
    ]
    changes_df = extract_edge_changes(create_dataframe(spark, events, EVENT_SCHEMA))
    periods_df = build_follow_periods(create_graph(spark, [(1, 2)]), changes_df)
    assert collect_sorted_rows(graph_as_of(periods_df, lit(timestamp_at(9))).edges) == [
        (1, 2)
    ]
    assert collect_sorted_rows(
        graph_as_of(periods_df, lit(timestamp_at(10))).edges
    ) == [(3, 4)]
