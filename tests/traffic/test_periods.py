"""Tests that the edge history is built in partitions of bounded size."""

from pyspark.sql.functions import spark_partition_id

from swayrank.operators.changes import CHANGE_SCHEMA, build_follow_periods
from swayrank.plans.settings import ROWS_PER_TASK, overridden
from tests.support import (
    timestamp_at,
    create_dataframe,
    create_graph,
    collect_sorted_rows,
)


def test_follow_periods_limit_partition_size_and_ignore_duplicates(spark):
    edges = [(node, node + 1) for node in range(3_000)] + [(0, 1)]
    events = 2 * [
        (1, 0, 1, False, timestamp_at(1), timestamp_at(1)),
        (2, 0, 1, True, timestamp_at(2), timestamp_at(2)),
    ]
    with overridden(spark, {ROWS_PER_TASK.key: 300}):
        periods = build_follow_periods(
            create_graph(spark, edges), create_dataframe(spark, events, CHANGE_SCHEMA)
        )
    assert (
        max(n for _, n in periods.groupBy(spark_partition_id()).count().collect())
        <= 300
    )
    assert collect_sorted_rows(periods.where("src = 0")) == [
        (0, 1, 1, None, timestamp_at(1)),
        (0, 1, 2, timestamp_at(2), None),
    ]
