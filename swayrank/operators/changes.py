"""Reconstruct a graph's edges from a change log of follow and unfollow events.

Events for each ``(src, dst)`` pair apply in order of ``happened_at``, then ``event_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from swayrank.graph import Graph
from swayrank.plans.ordering import OrderedGroups
from swayrank.plans.settings import choose_partition_count
from swayrank.plans.skew import profile_keys
from swayrank.plans.workspace import materialize

CHANGE_SCHEMA = (
    "event_id long, src long, dst long, is_follow boolean, happened_at timestamp, "
    "logged_at timestamp"
)

_TIMES_HELD = 3
"""Memory multiplier: a task building periods buffers rows in a sort and two aggregations at once."""


def extract_edge_changes(events: DataFrame) -> DataFrame:
    """Select follows and unfollows with no null fields from a batch or stream. Keeps duplicates."""
    is_follow = (col("kind") == "follow").alias("is_follow")
    return (
        events.where(col("kind").isin("follow", "unfollow"))
        .select("event_id", "src", "dst", is_follow, "happened_at", "logged_at")
        .dropna()
    )


def filter_non_self_follows(changes: DataFrame) -> DataFrame:
    """Return follow events, excluding self-follows."""
    return changes.where(col("is_follow") & (col("src") != col("dst")))


def edges_to_changes(graph: Graph) -> DataFrame:
    """Convert edges to follows with a null timestamp and ID, which sort before all real events."""
    return graph.edges.select(
        lit(None).cast("long").alias("event_id"),
        "src",
        "dst",
        lit(True).alias("is_follow"),
        lit(None).cast("timestamp").alias("happened_at"),
    )


def sortable_change() -> Column:
    """Pack a change into a struct that sorts in event order."""
    return struct("happened_at", "event_id", "is_follow")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each ``(src, dst)`` pair."""
    latest = changes.groupBy("src", "dst").agg(F.max(sortable_change()).alias("last"))
    return latest.select("src", "dst", "last.*")


def build_follow_periods(initial: Graph, changes: DataFrame) -> DataFrame:
    """Build each edge's validity intervals (SCD Type 2), numbered per pair by ``period_no``.

    ``valid_from`` is null for edges in the initial graph, and ``valid_to`` for current edges.
    """
    keys = ["src", "dst"]
    order_by = ["happened_at", "event_id"]
    history = edges_to_changes(initial).unionByName(changes.drop("logged_at"))
    profile = profile_keys(history, keys)
    non_skewed, skewed = (
        profile.split(history, *keys) if profile.hot_hashes else (history, None)
    )
    n_partitions = choose_partition_count(initial.spark, _TIMES_HELD * profile.n_rows)
    # Duplicate events do not change the state, so there is no need to deduplicate first.
    periods = _histories_to_periods(
        OrderedGroups.of_small(
            non_skewed.repartition(n_partitions, *keys), keys, order_by
        )
    )
    if skewed is None:
        return periods
    skewed_groups = OrderedGroups.of_few(materialize(skewed.distinct()), keys, order_by)
    return periods.unionByName(_histories_to_periods(skewed_groups))


def _histories_to_periods(histories: OrderedGroups) -> DataFrame:
    is_follow = col("is_follow")
    # After dropping no-op events, each pair alternates between follow and unfollow.
    transitions = (
        histories.max_before("before", sortable_change())
        .where(is_follow != coalesce("before.is_follow", lit(False)))
        .sum_before("n_opened", is_follow.cast("int"))
        .rows
    )
    period_no = (col("n_opened") + is_follow.cast("int")).cast("int").alias("period_no")
    return transitions.groupBy("src", "dst", period_no).agg(
        F.max(when(is_follow, col("happened_at"))).alias("valid_from"),
        F.max(when(~is_follow, col("happened_at"))).alias("valid_to"),
    )


def graph_as_of(periods: DataFrame, timestamp: Column) -> Graph:
    """Return the graph as of ``timestamp`` (inclusive) from :func:`build_follow_periods` output."""
    has_started = isnull("valid_from") | (col("valid_from") <= timestamp)
    not_ended = isnull("valid_to") | (col("valid_to") > timestamp)
    return Graph(periods.where(has_started & not_ended).select("src", "dst"))
