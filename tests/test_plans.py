"""Tests for correctness and partition balance of the skew, ordering and iteration plans."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when, zeroifnull

from swayrank import RankSettings, StopRule
from swayrank.jobs.rank_files import rank_edge_files
from swayrank.operators.iteration import Lane, rank_lanes
from swayrank.plans import skew
from swayrank.plans.loops import Loop, graph_loop
from swayrank.plans.ordering import OrderedGroups, iter_distinct_pages, top_per_group
from swayrank.plans.settings import HOT_KEY_ROWS, ROWS_PER_TASK, overridden
from swayrank.plans.skew import lookup_join, tiled_join
from swayrank.plans.workspace import (
    Checkpoint,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from swayrank.queries.steps import rank_step
from tests import brute_force
from tests.support import (
    SAMPLE_EDGES,
    create_graph,
    get_executed_plan,
    collect_sorted_rows,
    write_edge_file,
)


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling automatic broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        HOT_KEY_ROWS.key: 100,
        ROWS_PER_TASK.key: 400,
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 3,000 rows, a third of which have key 0."""
    return spark.range(0, 3_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS key"
    )


def _max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def _list_scratch_entries(spark) -> set[Path]:
    return set(Path(urlparse(get_shared_folder(spark)).path).iterdir())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, as_if_large, skewed, how
):
    lookup_df = spark.range(0, 500, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    assert _max_partition_fraction(joined_df) < 0.2


@pytest.fixture
def one_listed_key(monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_hot_keys_over_broadcast_limit_are_salted(
    spark, as_if_large, one_listed_key, how
):
    df = spark.range(0, 3_000, 1, 8).selectExpr(
        "id", "if(id % 4 > 0, id % 4, id) AS key"
    )
    lookup_df = spark.range(2, 500).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert _max_partition_fraction(joined_df.where("key <= 3")) < 0.3


def test_tiled_join_distributes_key_skewed_on_both_sides(spark, as_if_large):
    left_df = spark.range(150).selectExpr("id AS a", "if(id % 3 = 0, 0, id) AS key")
    right_df = spark.range(240).selectExpr("id AS b", "if(id % 3 = 0, 0, id) AS key")
    joined_df = tiled_join(left_df, right_df, "key")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert _max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize("build", [OrderedGroups.of_few, OrderedGroups.of_many])
def test_running_aggregates_match_window_functions_across_slices(
    as_if_large, skewed, build
):
    value = when(col("id") % 4 > 0, F.hash("id").cast("long"))
    groups = build(skewed, ["key"], [desc("id")])
    actual_df = groups.sum_before("total", value).min_before("least", value).rows
    window = Window.partitionBy("key").orderBy(desc("id"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_sum = F.sum(value).over(preceding_window)
    running_min = F.min(value).over(preceding_window)
    expected_df = skewed.select("id", zeroifnull(running_sum), running_min)
    assert collect_sorted_rows(
        actual_df.select("id", "total", "least")
    ) == collect_sorted_rows(expected_df)


def test_large_groups_over_hot_key_limit_are_split(spark, as_if_large, one_listed_key):
    df = spark.range(0, 3_000, 1, 8).selectExpr("id", "id % 2 AS key")
    indexed_df = OrderedGroups.of_many(df, ["key"], ["id"]).count_before("index").rows
    assert collect_sorted_rows(indexed_df.select("id", "index")) == [
        (i, i // 2) for i in range(3_000)
    ]
    assert _max_partition_fraction(indexed_df) < 0.45


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_per_group(skewed, ["key"], ["id"], 3))
    assert plan.index("Exchange") < plan.index("3, Partial")


def test_iter_distinct_pages_yields_each_value_once(skewed):
    assert list(iter_distinct_pages(skewed, col("id") % 4, 2)) == [[0, 1], [2, 3]]


def test_hot_source_node_is_distributed_across_partitions(spark, as_if_large):
    edges = [(0 if node % 3 == 0 else node, node + 1) for node in range(3_000)]
    graph = create_graph(spark, edges)
    with graph_loop(graph) as loop:
        messages_df = loop.lay_out(graph).send(spark.range(3_000).toDF("node"))
        assert collect_sorted_rows(messages_df) == sorted(edges)
        assert _max_partition_fraction(messages_df) < 0.2


def test_hot_source_nodes_over_broadcast_limit_are_salted(
    spark, as_if_large, one_listed_key
):
    edges = [(node % 3 or node, node + 1) for node in range(3_000)]
    graph = create_graph(spark, edges)
    with graph_loop(graph) as loop:
        partitioned_edges = loop.lay_out(graph)
        messages_df = partitioned_edges.send(spark.range(3_000).toDF("node"))
        assert (
            collect_sorted_rows(messages_df)
            == collect_sorted_rows(partitioned_edges.graph.edges)
            == sorted(edges)
        )
        assert _max_partition_fraction(messages_df) < 0.25


def test_rank_step_with_backlinks_scans_edges_at_most_twice(
    spark, as_if_large, data_root
):
    with overridden(spark, {HOT_KEY_ROWS.key: HOT_KEY_ROWS.default}):
        plan = get_executed_plan(rank_step(spark, str(data_root / "sf0.001")))
    assert 1 <= plan.count("FileScan parquet [src") <= 2


def test_rank_edge_files_materializes_only_edges_and_backlinks(
    spark, tmp_path, saved_plans
):
    settings = RankSettings(stop=StopRule(max_iterations=1))
    rank_edge_files(spark, write_edge_file(tmp_path, SAMPLE_EDGES), settings)
    pre_loop_plans = [plan for plan in saved_plans if "InMemoryTableScan" not in plan]
    assert ["LeftAnti" in plan and "Union" not in plan for plan in pre_loop_plans] == [
        False,
        True,
    ]


def test_iteration_shuffles_only_messages(spark, monkeypatch, either_plan):
    plans, original_advance = [], Loop.advance

    def spy_advance(loop, state_df, *metrics, **options):
        plans.append(get_executed_plan(state_df))
        return original_advance(loop, state_df, *metrics, **options)

    monkeypatch.setattr(Loop, "advance", spy_advance)
    star_edges = [
        edge for follower in range(1, 9) for edge in ((follower, 0), (0, follower))
    ]
    rank_lanes(create_graph(spark, star_edges), [Lane()], StopRule(None, 4))
    assert [plan.count("ENSURE_REQUIREMENTS") for plan in plans[1:]] == [1, 1, 1, 1]
    assert len({plan.count("\n") for plan in plans[2:]}) == 1
    assert plans[-1].count("InMemoryTableScan") == plans[-1].count("FileScan")


def test_ranking_is_correct_after_cache_is_cleared(spark):
    result = rank_lanes(
        create_graph(spark, SAMPLE_EDGES),
        [Lane()],
        StopRule(None, 3),
        after_iteration=lambda *_: spark.catalog.clearCache(),
    )
    assert dict(collect_sorted_rows(result.ranks)) == pytest.approx(
        brute_force.ranks_after(SAMPLE_EDGES, 3)
    )


def test_loop_restores_session_config_and_keeps_only_final_result(spark):
    conf_before = spark.conf.getAll
    entries_before = _list_scratch_entries(spark)
    rank_lanes(create_graph(spark, SAMPLE_EDGES), [Lane()], StopRule(None, 3))
    assert spark.conf.getAll == conf_before
    assert len(_list_scratch_entries(spark) - entries_before) == 1


def test_plan_size_estimates_stay_bounded_across_iterations(spark):
    state_df = spark.range(3).toDF("node")
    entries_before = _list_scratch_entries(spark)
    with graph_loop(create_graph(spark, SAMPLE_EDGES)) as loop:
        for _ in range(12):
            state_df = loop.advance(
                state_df.join(state_df, "node").join(state_df, "node")
            ).rows
    assert (
        state_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**4_000
    )
    assert len(_list_scratch_entries(spark) - entries_before) <= 2


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    entries_before = _list_scratch_entries(spark)
    with scratch_scope(spark):
        assert Checkpoint(
            materialize(outer_df), F.sum("id").alias("total")
        ).measured == {"total": 3}
    assert _list_scratch_entries(spark) == entries_before


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
