"""Event stream monitors: hourly changes, trending accounts, follow bursts and follow-backs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    xxhash64,
)

from swayrank.analytics.activity import (
    FOLLOW_BACK_WINDOW,
    MAX_BURST_GAP,
    MIN_BURST_FOLLOWS,
    find_follow_backs,
    detect_follow_bursts,
)
from swayrank.functions.clock import floor_timestamp, to_microseconds, shift_timestamp
from swayrank.operators.changes import CHANGE_SCHEMA, filter_non_self_follows
from swayrank.plans.ordering import top_per_group
from swayrank.plans.skew import lookup_join
from swayrank.plans.workspace import materialize
from swayrank.sources.stored_tables import KeyedTable, LogTable
from swayrank.streaming.job import EventJob, get_padded_time_ranges


class HourlyChanges(EventJob):
    """Counts follows and unfollows per UTC hour, quarantining events that exceed ``max_delay``."""

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: timedelta = timedelta(days=1)
    ):
        super().__init__(spark, folder, key=col("event_id"))
        self._max_delay = max_delay
        schema = "hour_start timestamp, n_follows long, n_unfollows long, n_late long"
        self.counts = KeyedTable(spark, f"{folder}/counts", schema, ["hour_start"])
        self.late_events = LogTable(spark, f"{folder}/late", CHANGE_SCHEMA)

    def update(self, new_events: DataFrame, batch_id: int) -> None:
        is_late = col("logged_at") > shift_timestamp("happened_at", self._max_delay)
        self.late_events.append(batch_id, new_events.where(is_late))
        hour_start = floor_timestamp("happened_at", timedelta(hours=1)).alias(
            "hour_start"
        )
        deltas = new_events.groupBy(hour_start).agg(
            count_if(~is_late & col("is_follow")).alias("n_follows"),
            count_if(~is_late & ~col("is_follow")).alias("n_unfollows"),
            count_if(is_late).alias("n_late"),
        )
        self.counts.increment(batch_id, deltas)


class TrendingAccounts(EventJob):
    """Tracks the top ``k`` nodes by distinct new followers in each sliding window.

    Counts never decrease, so a window's new top ``k`` comes from its previous top ``k`` and the
    nodes affected by the batch. Only the affected nodes are recounted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = timedelta(hours=24),
        slide: timedelta = timedelta(hours=6),
        k: int = 10,
    ):
        super().__init__(spark, folder, key=col("dst"))
        self._length = length
        self._slide = slide
        self._k = k
        schema = "window_start timestamp, position int, node long, n_new_followers long"
        keys = ["window_start", "position"]
        self.leaders = KeyedTable(
            spark, f"{folder}/leaders", schema, keys, lookup_keys=keys[:1]
        )

    def relevant(self, changes: DataFrame) -> DataFrame:
        return filter_non_self_follows(changes)

    def update(self, new_events: DataFrame, batch_id: int) -> None:
        keys = ["window_start", "node"]
        affected = self._per_window(new_events).select(*keys).distinct()
        windowed = self._per_window(
            self.events_in(get_padded_time_ranges(new_events, self._length))
        )
        updated_counts = (
            lookup_join(windowed, affected, keys, "semi")
            .groupBy(*keys)
            .agg(count_distinct("src").alias("n_new_followers"))
        )
        previous_top_k = self.leaders.matching(
            affected.select("window_start").distinct(), before=batch_id
        )
        candidates = (
            updated_counts.unionByName(previous_top_k.drop("position"))
            .groupBy(*keys)
            .agg(F.max("n_new_followers").alias("n_new_followers"))
        )
        order = [desc("n_new_followers"), "node"]
        self.leaders.upsert(
            batch_id, top_per_group(candidates, ["window_start"], order, self._k)
        )

    def _per_window(self, follows: DataFrame) -> DataFrame:
        length, slide = (
            f"{to_microseconds(duration)} microseconds"
            for duration in (self._length, self._slide)
        )
        windowed = follows.select(F.window("happened_at", length, slide), "src", "dst")
        return windowed.selectExpr("window.start AS window_start", "dst AS node", "src")


class FollowBursts(EventJob):
    """Detects accounts that follow many others in quick succession.

    A late event can extend a session or merge two. Sessions are therefore recomputed for the time
    range around each account's new events, replacing the bursts stored for that range.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = MAX_BURST_GAP,
        min_follows: int = MIN_BURST_FOLLOWS,
    ):
        super().__init__(spark, folder, key=col("src"))
        self._gap = max_gap
        self._min_follows = min_follows
        schema = "src long, started_at timestamp, ended_at timestamp, n_follows long, n_targets long"
        keys = ["src", "started_at"]
        self.bursts = KeyedTable(
            spark, f"{folder}/bursts", schema, keys, lookup_keys=keys[:1]
        )

    def relevant(self, changes: DataFrame) -> DataFrame:
        return changes.where("is_follow")

    def update(self, new_events: DataFrame, batch_id: int) -> None:
        # This padding covers any adjacent session that was too short to be stored as a burst.
        time_ranges = get_padded_time_ranges(new_events, self._gap * self._min_follows)
        overlaps = expr("src = key AND started_at <= until AND ended_at >= since")
        stale_bursts = materialize(
            self.bursts.matching(new_events, before=batch_id)
            .join(time_ranges, overlaps, "semi")
            .select("src", "started_at", "ended_at")
        )
        events = self.events_in(time_ranges.union(stale_bursts))
        updated_bursts = materialize(
            detect_follow_bursts(events, self._gap, self._min_follows)
        )
        superseded_bursts = stale_bursts.join(
            updated_bursts, ["src", "started_at"], "anti"
        )
        self.bursts.upsert(batch_id, updated_bursts, removed=superseded_bursts)


class FollowBacks(EventJob):
    """Tracks reciprocated follows. A follow-back may arrive before the original follow."""

    def __init__(
        self, spark: SparkSession, folder: str, window: timedelta = FOLLOW_BACK_WINDOW
    ):
        pair_hash = xxhash64(least("src", "dst"), greatest("src", "dst"))
        super().__init__(spark, folder, key=pair_hash)
        self._within = window
        schema = (
            "event_id long, src long, dst long, followed_at timestamp, answer_id long, "
            "answered_at timestamp"
        )
        self.matches = KeyedTable(spark, f"{folder}/matches", schema, ["event_id"])

    def relevant(self, changes: DataFrame) -> DataFrame:
        return filter_non_self_follows(changes)

    def update(self, new_events: DataFrame, batch_id: int) -> None:
        events = self.events_in(get_padded_time_ranges(new_events, self._within))
        # The loaded history is complete only around new events, and only their matches can change.
        updated_matches = (
            find_follow_backs(events, self._within)
            .withColumn("involved", explode(array("event_id", "answer_id")))
            .join(new_events.selectExpr("event_id AS involved"), "involved", "semi")
        )
        self.matches.upsert(batch_id, updated_matches.drop("involved").distinct())
