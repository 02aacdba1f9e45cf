"""Tests that compare each query expressible in SQL with its DuckDB reference result."""

import pytest

from swayrank.queries import (
    crawl,
    crawl_sql,
    history,
    history_sql,
    preparation,
    preparation_sql,
    rankings,
    rankings_sql,
    scores,
    scores_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.datasets import write_empty
from tests.support import assert_matches_sql, get_executed_plan

SQL_BY_QUERY = {
    crawl.rank_top_ten: crawl_sql.RANK_TOP_TEN,
    crawl.multigraph_ranks: crawl_sql.MULTIGRAPH_RANKS,
    crawl.no_backlink_ranks: crawl_sql.NO_BACKLINK_RANKS,
    crawl.rank_with_arguments: crawl_sql.RANK_WITH_ARGUMENTS,
    crawl.rank_history: crawl_sql.RANK_HISTORY,
    crawl.convergence_log: crawl_sql.CONVERGENCE_LOG,
    crawl.compare_backlinks: crawl_sql.COMPARE_BACKLINKS,
    crawl.graph_stats: crawl_sql.GRAPH_STATS,
    crawl.read_edge_list: crawl_sql.VALID_EDGES,
    crawl.parse_edges: crawl_sql.VALID_EDGES,
    crawl.load_edge_list: crawl_sql.LOAD_EDGE_LIST,
    crawl.quarantine_bad_lines: crawl_sql.QUARANTINE_BAD_LINES,
    crawl.edge_file_audit: crawl_sql.EDGE_FILE_AUDIT,
    crawl.convert_edge_dumps: crawl_sql.CONVERT_EDGE_DUMPS,
    crawl.reconcile_crawl: crawl_sql.RECONCILE_CRAWL,
    preparation.reverse_edges: preparation_sql.REVERSE_EDGES,
    preparation.drop_self_loops: preparation_sql.DROP_SELF_LOOPS,
    preparation.dedup_edges: preparation_sql.DEDUP_EDGES,
    preparation.src_nodes: preparation_sql.SRC_NODES,
    preparation.dst_nodes: preparation_sql.DST_NODES,
    preparation.all_nodes: preparation_sql.ALL_NODES,
    preparation.one_sided_nodes: preparation_sql.ONE_SIDED_NODES,
    preparation.sinks: preparation_sql.SINKS,
    preparation.sink_nodes: preparation_sql.SINK_NODES,
    preparation.out_degrees: preparation_sql.OUT_DEGREES,
    preparation.node_degrees: preparation_sql.NODE_DEGREES,
    preparation.backlinks: preparation_sql.BACKLINKS,
    preparation.add_backlinks: preparation_sql.ADD_BACKLINKS,
    preparation.write_edges: preparation_sql.COMPLETE_EDGES,
    preparation.export_graph_files: preparation_sql.EXPORT_GRAPH_FILES,
    preparation.dense_node_ids: preparation_sql.DENSE_NODE_IDS,
    steps.transfer_weights: steps_sql.TRANSFER_WEIGHTS,
    steps.transition_edges: steps_sql.TRANSITION_EDGES,
    steps.initial_ranks: steps_sql.INITIAL_RANKS,
    steps.contributions: steps_sql.CONTRIBUTIONS,
    steps.incoming_mass: steps_sql.INCOMING_MASS,
    steps.apply_damping: steps_sql.APPLY_DAMPING,
    steps.rank_step: steps_sql.RANK_STEP,
    steps.rank_deltas: steps_sql.RANK_DELTAS,
    steps.max_delta: steps_sql.MAX_DELTA,
    steps.top_rank_contributors: steps_sql.TOP_RANK_CONTRIBUTORS,
    rankings.simple_ranks: rankings_sql.SIMPLE_RANKS,
    rankings.repeat_weighted_ranks: rankings_sql.REPEAT_WEIGHTED_RANKS,
    rankings.leaky_ranks: rankings_sql.LEAKY_RANKS,
    rankings.early_stopped_ranks: rankings_sql.EARLY_STOPPED_RANKS,
    rankings.publish_ranks: rankings_sql.SIMPLE_RANKS,
    rankings.resume_ranking: rankings_sql.RESUME_RANKING,
    rankings.reversed_ranks: rankings_sql.REVERSED_RANKS,
    rankings.warm_start_ranks: rankings_sql.WARM_START_RANKS,
    rankings.reset_sweep: rankings_sql.RESET_SWEEP,
    rankings.profile_rank_shift: rankings_sql.PROFILE_RANK_SHIFT,
    rankings.vanished_nodes: rankings_sql.VANISHED_NODES,
    rankings.rank_leakage: rankings_sql.RANK_LEAKAGE,
    rankings.normalized_ranks: rankings_sql.NORMALIZED_RANKS,
    rankings.hubs_and_authorities: rankings_sql.HUBS_AND_AUTHORITIES,
    rankings.personalized_ranks: rankings_sql.PERSONALIZED_RANKS,
    rankings.trusted_rank_share: rankings_sql.TRUSTED_RANK_SHARE,
    rankings.ranks_within_areas: rankings_sql.RANKS_WITHIN_AREAS,
    rankings.area_rank_flow: rankings_sql.AREA_RANK_FLOW,
    scores.sorted_ranks: scores_sql.SORTED_RANKS,
    scores.top_k: scores_sql.TOP_K,
    scores.write_ranks: scores_sql.LATEST_RANKS,
    scores.top_ranks_per_run: scores_sql.TOP_RANKS_PER_RUN,
    scores.topic_leaders: scores_sql.TOPIC_LEADERS,
    scores.rank_movers: scores_sql.RANK_MOVERS,
    scores.rank_stability: scores_sql.RANK_STABILITY,
    scores.rank_concentration: scores_sql.RANK_CONCENTRATION,
    scores.upsert_score_table: scores_sql.UPSERT_SCORE_TABLE,
    history.merge_follow_changes: history_sql.MERGE_FOLLOW_CHANGES,
    history.follow_periods: history_sql.FOLLOW_PERIODS,
    history.recency_weighted_ranks: history_sql.RECENCY_WEIGHTED_RANKS,
    history.monthly_top_ranks: history_sql.MONTHLY_TOP_RANKS,
    streams.stream_edge_files: streams_sql.EDGES_WITH_FILE_COUNTS,
    streams.stream_live_degrees: streams_sql.LIVE_DEGREES,
    streams.stream_rank_refresh: streams_sql.LIVE_RANKS,
    streams.stream_hourly_changes: streams_sql.HOURLY_CHANGES,
    streams.stream_trending_accounts: streams_sql.TRENDING_ACCOUNTS,
    streams.stream_follow_bursts: streams_sql.FOLLOW_BURSTS,
    streams.stream_follow_backs: streams_sql.FOLLOW_BACKS,
}

SKEW_AWARE_QUERIES = [
    preparation.add_backlinks,
    steps.top_rank_contributors,
    rankings.early_stopped_ranks,
    rankings.area_rank_flow,
    scores.rank_movers,
    scores.rank_stability,
    history.follow_periods,
]

QUERIES_WITH_ROWS_ON_EMPTY_INPUT = [
    crawl.graph_stats,
    crawl.load_edge_list,
    crawl.convert_edge_dumps,
    preparation.dense_node_ids,
    steps.rank_deltas,
    rankings.personalized_ranks,
    rankings.ranks_within_areas,
    rankings.vanished_nodes,
    scores.top_k,
    scores.rank_stability,
    scores.upsert_score_table,
    history.monthly_top_ranks,
    streams.stream_edge_files,
    streams.stream_follow_backs,
]


def _name(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=_name)
def test_query_matches_reference_sql(spark, odd_dataset, saved_plans, query):
    result_df = query(spark, odd_dataset)
    assert_matches_sql(result_df, odd_dataset, SQL_BY_QUERY[query])
    plans = "".join([*saved_plans, get_executed_plan(result_df)])
    assert not any(
        operator in plans
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


@pytest.mark.parametrize("query", SKEW_AWARE_QUERIES, ids=_name)
def test_query_matches_reference_sql_with_hot_keys(
    spark, odd_dataset, low_hot_threshold, query
):
    assert_matches_sql(query(spark, odd_dataset), odd_dataset, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", QUERIES_WITH_ROWS_ON_EMPTY_INPUT, ids=_name)
def test_query_matches_reference_sql_on_empty_tables(spark, data_root, tmp_path, query):
    empty_dataset = write_empty(data_root / "sf0.001", tmp_path)
    assert_matches_sql(query(spark, empty_dataset), empty_dataset, SQL_BY_QUERY[query])
