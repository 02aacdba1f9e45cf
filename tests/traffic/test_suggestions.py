"""Tests that the two-hop join for follow suggestions outputs only node ID columns."""

from swayrank.analytics import suggestions
from swayrank.sources.records import RANK_SCHEMA
from tests.support import create_dataframe, create_graph, collect_sorted_rows


def test_paths_omit_rank_column_and_ties_break_by_rank_then_id(spark, monkeypatch):
    path_columns = set()
    original_join = suggestions.tiled_join

    def join_spy(*args):
        paths_df = original_join(*args)
        path_columns.update(paths_df.columns)
        return paths_df

    monkeypatch.setattr(suggestions, "tiled_join", join_spy)
    edges = [
        (0, 1),
        (0, 2),
        (2, 9),
        *((1, followed) for followed in (0, 2, 5, 6, 7, 8, 9)),
    ]
    ranks_df = create_dataframe(
        spark, [(8, 2.0), (7, -1.0), (6, -1.0), (0, 5.0)], RANK_SCHEMA
    )
    suggestions_df = suggestions.suggest_follows(
        create_graph(spark, edges), ranks_df
    ).where("node = 0")
    assert collect_sorted_rows(suggestions_df) == [
        (0, 1, 9, 2),
        (0, 2, 8, 1),
        (0, 3, 6, 1),
        (0, 4, 7, 1),
        (0, 5, 5, 1),
    ]
    assert path_columns == {"node", "middle", "candidate"}
