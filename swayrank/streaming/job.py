"""Base classes for streaming jobs that update a directory of tables on each micro-batch.

Arbitrarily late events must be processed, which rules out watermarks. State is therefore kept in
stored tables instead of executor memory, and a batch rewrites only the rows it affects.

After a restart, Spark replays the unfinished batch with the same batch ID. Table writes are
idempotent per batch ID, and each batch is computed from the table state that preceded it, so no
row is lost or duplicated even if the job stopped between two table writes.
"""

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, every, explode, inline, sequence, struct
from pyspark.sql.streaming import StreamingQuery

from swayrank.functions.clock import shift_timestamp, utc_day
from swayrank.operators.changes import CHANGE_SCHEMA, extract_edge_changes
from swayrank.plans.skew import lookup_join
from swayrank.plans.workspace import materialize, scratch_scope
from swayrank.sources.stored_tables import LogTable


class StreamJob(ABC):
    """Maintains the tables under ``folder``, alongside the streaming checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. IDs start at 1; 0 is reserved for the initial load."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = stream.writeStream.foreachBatch(self._take_batch)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()
        return self

    def _take_batch(self, batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, epoch_id + 1)


class EventJob(StreamJob):
    """A job that deduplicates follow and unfollow events within and across batches.

    Events are stored by day and by ``key``, an integer that groups related events. A batch reads
    only its own keys and days, so a late event causes no extra work for other keys.
    """

    def __init__(self, spark: SparkSession, folder: str, key: Column):
        super().__init__(spark, folder)
        self._key = key
        self._events = LogTable(
            spark,
            f"{folder}/events",
            f"{CHANGE_SCHEMA}, key long",
            lookup_keys=["key"],
            time_column="happened_at",
        )

    def relevant(self, changes: DataFrame) -> DataFrame:
        """Filter the changes to those this job processes."""
        return changes

    @abstractmethod
    def update(self, new_events: DataFrame, batch_id: int) -> None:
        """Update the tables with previously unseen events."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = self.relevant(extract_edge_changes(batch_df)).withColumn(
            "key", self._key
        )
        existing = self._events.matching(
            incoming.withColumn("day", utc_day("happened_at")), batch_id
        )
        # Unlike an anti join, an aggregation combines duplicate events before the shuffle.
        flagged = incoming.selectExpr("*", "true AS is_new").union(
            existing.selectExpr("*", "false")
        )
        deduplicated = flagged.groupBy(*incoming.columns).agg(
            every("is_new").alias("is_new")
        )
        self._events.append(batch_id, deduplicated.where("is_new"))
        self.update(self._events.written_by(batch_id), batch_id)

    def events_in(self, time_ranges: DataFrame) -> DataFrame:
        """Return all stored events in the given time ranges (``key``, ``since``, ``until``).

        Ranges that share a key and a day are merged, including the gaps between them.
        """
        time_range = struct(
            "since",
            "until",
            utc_day("since").alias("first"),
            utc_day("until").alias("last"),
        )
        ranges_by_key = materialize(
            time_ranges.groupBy("key").agg(collect_list(time_range).alias("spans"))
        )
        covered_days = ranges_by_key.select(inline("spans")).select(
            explode(sequence("first", "last"))
        )
        days = [day for (day,) in covered_days.distinct().collect()]
        events = materialize(self._events.matching(ranges_by_key, days=days))
        day = utc_day("happened_at")
        same_day_ranges = F.filter(
            "spans", lambda span: day.between(span["first"], span["last"])
        )
        return (
            lookup_join(events, ranges_by_key, ["key"])
            .withColumn("spans", same_day_ranges)
            .where(
                "happened_at BETWEEN array_min(spans.since) AND array_max(spans.until)"
            )
            .drop("spans")
        )


def get_padded_time_ranges(events: DataFrame, padding: timedelta) -> DataFrame:
    """Return the event-time range per ``key`` and day, extended by ``padding`` at both ends."""
    daily_ranges = events.groupBy("key", utc_day("happened_at")).agg(
        shift_timestamp(F.min("happened_at"), -padding).alias("since"),
        shift_timestamp(F.max("happened_at"), padding).alias("until"),
    )
    return daily_ranges.select("key", "since", "until")
