"""Tests that a batch looks up each pair's earlier events once, however many days they span."""

from swayrank.sources.event_files import EVENT_SCHEMA
from swayrank.streaming import job
from swayrank.streaming.monitors import FollowBacks
from tests.support import timestamp_at, create_dataframe, collect_sorted_rows


def test_batch_materializes_no_more_lookup_rows_than_events(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_materialize = job.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(job, "materialize", materialize_spy)
    events = [
        (node, node, -node, "follow", timestamp_at(0), timestamp_at(0))
        for node in range(1, 21)
    ]
    events.append((99, -1, 1, "follow", timestamp_at(5_000), timestamp_at(5_000)))
    monitor = FollowBacks(spark, str(tmp_path))
    monitor.apply(create_dataframe(spark, events, EVENT_SCHEMA), 1)
    assert collect_sorted_rows(
        monitor.matches.read().select("event_id", "answer_id")
    ) == [(1, 99)]
    assert max(row_counts) <= len(events)
