"""Tests that pointer jumping involves only nodes whose labels can still change."""

from itertools import pairwise

from swayrank.analytics.cycles import find_cycles
from swayrank.plans.loops import Loop
from tests.support import create_graph, collect_sorted_rows


def test_pointer_jumping_skips_followers_outside_cycle(spark, monkeypatch):
    lookup_counts, original_look_up = [], Loop.look_up

    def look_up_spy(loop, requests_df, *args):
        lookup_counts.append(requests_df.count())
        return original_look_up(loop, requests_df, *args)

    monkeypatch.setattr(Loop, "look_up", look_up_spy)
    edges = [
        *pairwise(range(12)),
        (11, 0),
        *((follower, 0) for follower in range(100, 400)),
    ]
    rows = collect_sorted_rows(find_cycles(create_graph(spark, edges)))
    assert [row[0] for row in rows] == list(range(12))
    assert len({row[1:] for row in rows}) == 1
    assert max(lookup_counts) <= 12
