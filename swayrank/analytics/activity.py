"""Detect follow bursts and follow-backs in deduplicated follow events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from swayrank.functions.clock import floor_timestamp, shift_timestamp
from swayrank.plans.ordering import OrderedGroups
from swayrank.plans.skew import lookup_join

MAX_BURST_GAP = timedelta(minutes=5)
MIN_BURST_FOLLOWS = 10
FOLLOW_BACK_WINDOW = timedelta(hours=168)


def detect_follow_bursts(
    follows: DataFrame,
    gap: timedelta = MAX_BURST_GAP,
    min_follows: int = MIN_BURST_FOLLOWS,
) -> DataFrame:
    """Sessionize follows by ``src`` and return sessions with at least ``min_follows`` events.

    Consecutive events in a session are at most ``gap`` apart, so all events in a time slot of
    length ``gap`` share a session. Sessionizing slots instead of events bounds each window
    partition by the time range, even for the most active account.
    """
    slotted = follows.withColumn("slot", floor_timestamp("happened_at", gap))
    slot_window = Window.partitionBy("src").orderBy("slot")
    continues_session = col("first") <= shift_timestamp(
        lag("last").over(slot_window), gap
    )
    session_window = Window.partitionBy("src", "started_at")
    burst_slots = (
        slotted.groupBy("src", "slot")
        .agg(
            F.min("happened_at").alias("first"),
            F.max("happened_at").alias("last"),
            count("*").alias("n_events"),
        )
        .withColumn("opening", when(continues_session, None).otherwise(col("first")))
        .withColumn("started_at", F.max("opening").over(slot_window))
        .withColumn("n_follows", F.sum("n_events").over(session_window))
        .where(col("n_follows") >= min_follows)
        .select("src", "slot", "started_at")
    )
    return (
        lookup_join(slotted, burst_slots, ["src", "slot"])
        .groupBy("src", "started_at")
        .agg(
            F.max("happened_at").alias("ended_at"),
            count("*").alias("n_follows"),
            count_distinct("dst").alias("n_targets"),
        )
    )


def find_follow_backs(
    follows: DataFrame, within: timedelta = FOLLOW_BACK_WINDOW
) -> DataFrame:
    """Match each follow to its earliest strictly later follow-back, at most ``within`` after it.

    This is a forward as-of join. Each account pair's events are scanned from latest to earliest
    with a running minimum per direction, so each follow gets at most one match.
    """
    is_low_to_high = col("src") < col("dst")
    # Emit each event as a probe row and a candidate match. Probes sort first on timestamp ties.
    events = with_pair_key(follows).select(
        "*", explode(lit([False, True])).alias("is_answer")
    )
    candidate = when(col("is_answer"), struct("happened_at", "event_id"))
    latest_first = [desc("happened_at"), "is_answer", "event_id"]
    probes = (
        OrderedGroups.of_many(events, ["low", "high"], latest_first)
        .min_before("next_up", when(is_low_to_high, candidate))
        .min_before("next_down", when(~is_low_to_high, candidate))
        .rows.where(~col("is_answer"))
    )
    follow_back = when(is_low_to_high, col("next_down")).otherwise(col("next_up"))
    return probes.select(
        "event_id",
        "src",
        "dst",
        col("happened_at").alias("followed_at"),
        follow_back.event_id.alias("answer_id"),
        follow_back.happened_at.alias("answered_at"),
    ).where(col("answered_at") <= shift_timestamp("followed_at", within))


def with_pair_key(events: DataFrame) -> DataFrame:
    """Add ``low`` and ``high`` as a direction-independent key for each node pair."""
    return events.withColumns(
        {"low": least("src", "dst"), "high": greatest("src", "dst")}
    )
