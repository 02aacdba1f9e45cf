"""Tests for exactly-once recovery and late event handling in streaming jobs."""

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from swayrank import NoCommonNodes, RankSettings, StopRule
from swayrank.queries.streams import stream_rank_refresh
from swayrank.sources.edge_files import stream_lines
from swayrank.sources.event_files import EVENT_SCHEMA, stream_events
from swayrank.sources.versions import VersionedFolder
from swayrank.streaming.edge_files import EdgeFileIngest
from swayrank.streaming.live_graph import LiveDegrees, RankRefresh
from swayrank.streaming.monitors import (
    FollowBacks,
    FollowBursts,
    HourlyChanges,
    TrendingAccounts,
)
from tests.support import (
    create_arrow_table,
    timestamp_at,
    create_graph,
    collect_sorted_rows,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def state(tmp_path) -> str:
    return f"{tmp_path}/state"


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes events to a new file and returns the landing directory stream."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_events(*events):
        pq.write_table(
            create_arrow_table(list(events), EVENT_SCHEMA),
            landing_dir / f"{uuid.uuid4()}.parquet",
        )
        return stream_events(spark, str(landing_dir))

    return write_events


def follow(event_id, src, dst, minute, delay=0):
    return (
        event_id,
        src,
        dst,
        "follow",
        timestamp_at(minute),
        timestamp_at(minute + delay),
    )


def make_unfollow_event(event_id, src, dst, minute):
    return (event_id, src, dst, "unfollow", timestamp_at(minute), timestamp_at(minute))


def run_with_interruptions(job, stream, last_table: str) -> None:
    """Fail the job before its last table commit, then after all commits, then run it to completion."""
    original_commit = VersionedFolder.commit
    original_apply = type(job).apply

    def fail_before_last_commit(folder, *args, **kwargs):
        if folder.path.endswith(f"/{last_table}"):
            raise InterruptedError
        return original_commit(folder, *args, **kwargs)

    def fail_after_apply(*args):
        original_apply(*args)
        raise InterruptedError

    for failure_point in (
        (VersionedFolder, "commit", fail_before_last_commit),
        (type(job), "apply", fail_after_apply),
    ):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(*failure_point)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job.catch_up(stream)
    job.catch_up(stream)


def test_file_is_counted_once_when_parts_span_batches(spark, tmp_path, state):
    def write_part(file_name, part_name, text):
        partition_dir = tmp_path / "landing" / f"file_name={file_name}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / part_name).write_text(text)
        return stream_lines(spark, f"{tmp_path}/landing")

    job = EdgeFileIngest(spark, state).catch_up(
        write_part("a", "first", "1 2\n01 +2\n# note")
    )
    write_part("a", "second", "1 2\n3 4")
    (tmp_path / "landing" / "plain.txt").write_text("3 4")
    run_with_interruptions(job, write_part("b", "only", "1 2\n5\t6"), "edges")
    assert collect_sorted_rows(job.edges.read()) == [(1, 2, 4, 2), (3, 4, 2, 2)]
    assert collect_sorted_rows(job.rejected.read()) == [
        ("a", "# note", "comment"),
        ("b", "5\t6", "malformed"),
    ]


def test_degrees_track_edge_changes_and_drop_isolated_nodes(spark, deliver, state):
    initial_graph = create_graph(spark, [(1, 2), (1, 2), (3, 4)])
    job = (
        LiveDegrees(spark, state)
        .seed(initial_graph)
        .catch_up(deliver(make_unfollow_event(2, 3, 4, 20)))
    )
    assert collect_sorted_rows(job.degrees()) == [(1, 0, 1, False), (2, 1, 0, True)]

    job = LiveDegrees(spark, state).seed(initial_graph)
    stream = deliver(follow(1, 3, 4, 10), follow(3, 2, 2, 30), follow(4, 1, 2, 30))
    run_with_interruptions(job, stream, "degrees")
    assert collect_sorted_rows(job.degrees()) == [(1, 0, 1, False), (2, 2, 1, False)]


def test_ranks_are_published_after_each_batch(spark, deliver, state):
    job = RankRefresh(spark, state, RankSettings(stop=StopRule(max_iterations=1)))
    job.seed(create_graph(spark, [(1, 2)])).catch_up(
        deliver(make_unfollow_event(1, 1, 2, 0))
    )
    assert job.ranks().isEmpty()
    run_with_interruptions(job, deliver(follow(2, 3, 4, 5)), "ranks")
    assert collect_sorted_rows(job.ranks()) == [(3, 1.0), (4, 1.0)]


def test_hourly_counts_and_late_events_ignore_redelivery(spark, deliver, state):
    on_time = follow(1, 1, 2, 5, delay=MINUTES_PER_DAY)
    late = follow(2, 1, 3, 59, delay=MINUTES_PER_DAY + 1)
    job = HourlyChanges(spark, state).catch_up(deliver(on_time, on_time, late))
    run_with_interruptions(
        job,
        deliver(late, make_unfollow_event(3, 1, 2, 7), follow(4, 1, 1, 60)),
        "counts",
    )
    assert collect_sorted_rows(job.counts.read()) == [
        (timestamp_at(0), 1, 1, 1),
        (timestamp_at(60), 1, 0, 0),
    ]
    assert collect_sorted_rows(job.late_events.read().select("event_id")) == [(2,)]


def test_trending_retains_followers_of_nodes_outside_top_k(spark, deliver, state):
    job = TrendingAccounts(spark, state, k=1)
    job.catch_up(deliver(follow(1, 1, 8, 0), follow(2, 1, 9, 0)))
    run_with_interruptions(
        job,
        deliver(follow(3, 1, 8, 1), follow(4, 2, 9, MINUTES_PER_DAY - 1)),
        "leaders",
    )
    leaders = {
        start: (node, count)
        for start, _, node, count in collect_sorted_rows(job.leaders.read())
    }
    assert len(leaders) == 7
    assert (
        leaders[timestamp_at(-360)],
        leaders[timestamp_at(0)],
        leaders[timestamp_at(360)],
    ) == ((8, 1), (9, 2), (9, 1))


def test_late_follow_merges_sessions(spark, deliver, state, low_hot_threshold):
    short_session = (0, 5)
    long_session = range(15, 100, 5)
    separate_session = (200, 200, 201)
    minutes = [*short_session, *long_session, *separate_session]
    job = FollowBursts(spark, state, min_follows=3)
    job.catch_up(
        deliver(*(follow(i, 1, i % 4, minute) for i, minute in enumerate(minutes)))
    )
    assert collect_sorted_rows(job.bursts.read()) == [
        (1, timestamp_at(15), timestamp_at(95), 17, 4),
        (1, timestamp_at(200), timestamp_at(201), 3, 3),
    ]
    run_with_interruptions(
        job, deliver(follow(99, 1, 7, 10, delay=9 * MINUTES_PER_DAY)), "bursts"
    )
    assert collect_sorted_rows(job.bursts.read()) == [
        (1, timestamp_at(0), timestamp_at(95), 20, 5),
        (1, timestamp_at(200), timestamp_at(201), 3, 3),
    ]


def test_follow_backs_are_rematched_when_events_arrive_out_of_order(
    spark, deliver, state, low_hot_threshold
):
    job = FollowBacks(spark, state).catch_up(
        deliver(follow(1, 1, 2, 10), follow(9, 2, 1, 50))
    )
    assert collect_sorted_rows(job.matches.read()) == [
        (1, 1, 2, timestamp_at(10), 9, timestamp_at(50))
    ]
    stream = deliver(follow(2, 1, 2, 30), follow(6, 2, 1, 30), follow(5, 2, 1, 30))
    run_with_interruptions(job, stream, "matches")
    assert collect_sorted_rows(job.matches.read()) == [
        (1, 1, 2, timestamp_at(10), 5, timestamp_at(30)),
        (2, 1, 2, timestamp_at(30), 9, timestamp_at(50)),
    ]


def test_late_event_rereads_only_affected_pair_and_time_range(
    spark, deliver, state, small_buckets, monkeypatch
):
    unrelated_events = [
        follow(100 + day, 5, 6, day * MINUTES_PER_DAY) for day in range(40)
    ]
    pair_events = [
        follow(1, 1, 2, 6 * MINUTES_PER_DAY),
        follow(2, 2, 1, 9 * MINUTES_PER_DAY),
        follow(3, 2, 1, 12 * MINUTES_PER_DAY),
    ]
    job = FollowBacks(spark, state).catch_up(deliver(*unrelated_events, *pair_events))
    reread_ids = []
    original_events_in = FollowBacks.events_in

    def events_in_spy(job, time_ranges):
        events = original_events_in(job, time_ranges)
        reread_ids.extend(row.event_id for row in events.collect())
        return events

    monkeypatch.setattr(FollowBacks, "events_in", events_in_spy)
    job.catch_up(
        deliver(
            follow(4, 1, 2, 0, delay=18 * MINUTES_PER_DAY),
            follow(5, 1, 2, 18 * MINUTES_PER_DAY),
        )
    )
    assert sorted(reread_ids) == [1, 3, 4, 5]
    assert collect_sorted_rows(job.matches.read().select("event_id", "answer_id")) == [
        (1, 2),
        (3, 5),
    ]


def test_rank_refresh_raises_on_empty_final_graph(spark, tmp_path):
    pq.write_table(
        create_arrow_table([(1, 2)], "src long, dst long"),
        tmp_path / "follow_edges.parquet",
    )
    events = create_arrow_table([make_unfollow_event(1, 1, 2, 0)], EVENT_SCHEMA)
    pq.write_table(events, tmp_path / "follow_events.parquet")
    with pytest.raises(NoCommonNodes):
        stream_rank_refresh(spark, str(tmp_path))
