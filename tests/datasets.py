"""Helpers for writing test datasets."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from swayrank.sources.dataset import TABLE_SCHEMAS

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1

_MONTH_END = datetime(2024, 1, 31, 23, 59, 59, 999_999, tzinfo=UTC)
_DST_TRANSITION = datetime(2024, 3, 10, 5, 0, tzinfo=UTC)
_TICK = timedelta(microseconds=1)
_LATEST_RUN = date(2023, 12, 25)

# Synthetic test data: deliberately malformed lines mixed with valid but unusual ones.
_EDGE_CASE_LINES = [
    "+1 -2",
    "-2 001",
    "-0 +0",
    "1 -2 extra fields",
    f"{LOWEST_ID} {HIGHEST_ID}",
    f"{HIGHEST_ID + 1} 1",
    "",
    " \t",
    "# 1 2",
    " 1 2",
    "1\t2",
    "1  2",
    "1 2\t",
    "1,2,",
    "1 2 ",
    "1 2",
    "1.0 2",
    "１ ２",
    "1",
    "- 1",
    "0" * 40 + "3 1 " + "x" * 30_000,
]

_EDGE_CASE_EVENTS = [
    # Tied timestamps on one pair, a month boundary, and an unfollow of a pair that never existed.
    (1, 2, "unfollow", _MONTH_END),
    (1, 2, "follow", _MONTH_END),
    (1, 2, "unfollow", _MONTH_END),
    (1, 2, "follow", _MONTH_END + _TICK),
    (1, 2, "follow", _MONTH_END + 2 * _TICK),
    (2, 1, "follow", _MONTH_END + _TICK),
    (8, 9, "unfollow", _MONTH_END),
    (3, 3, "follow", _MONTH_END),
    (3, 3, "follow", _MONTH_END + _TICK),
    # Follow-backs exactly at and just past the seven-day limit, across a DST transition.
    (4, 5, "follow", _DST_TRANSITION),
    (5, 4, "follow", _DST_TRANSITION + timedelta(days=7)),
    (6, 7, "follow", _DST_TRANSITION),
    (7, 6, "follow", _DST_TRANSITION + timedelta(days=7) + _TICK),
    # A burst with gaps of exactly five minutes, and one more follow just past the session gap.
    *(
        (-1, step % 7, "follow", _DST_TRANSITION + timedelta(minutes=5 * step))
        for step in range(10)
    ),
    (-1, 1, "follow", _DST_TRANSITION + timedelta(minutes=50) + _TICK),
    (None, 1, "follow", _MONTH_END),
    (1, None, "follow", _MONTH_END),
    (1, 9, "follow", None),
    (1, 9, None, _MONTH_END),
    (1, 9, "Follow", _MONTH_END),
]
_DELAYS = [
    timedelta(0),
    timedelta(days=1),
    timedelta(days=1) + _TICK,
    timedelta(days=40),
]

EDGE_CASE_ROWS = {
    "edge_lines": [
        *(
            ("odd lines+1%.txt", line_number, line)
            for line_number, line in enumerate(_EDGE_CASE_LINES, 1)
        ),
        ("_only/bad.gz", 1, "nothing valid"),
        ("007", 1, "1 -2"),
    ],
    "follow_edges": [
        (1, 2),
        (1, 2),
        (2, 1),
        (2, -5),
        (7, 7),
        (-5, None),
        (None, 1),
        (None, None),
        (0, 1),
        (LOWEST_ID, HIGHEST_ID),
        (HIGHEST_ID, 1),
    ],
    "follow_events": 2
    * [
        (index - 100, *event, (event[3] or _MONTH_END) + _DELAYS[index % 4])
        for index, event in enumerate(_EDGE_CASE_EVENTS)
    ],
    "past_scores": 2
    * [
        *((_LATEST_RUN, node, 99.5) for node in (1, 2, -5, LOWEST_ID)),
        (date(2023, 1, 2), 1, 0.15),
        (date(2023, 1, 2), 2, 0.15),
        (date(2023, 1, 9), 1, 0.5),
        (date(2023, 1, 9), 2, 0.7),
    ],
    "accounts": [
        (1, None, " ÉTÉ  ", None, None, [" Chess", "chess", None, "", "\tchess"], None),
        (2, "", "été", "", None, None, ""),
        (-5, "x", "   ", "active", None, [], None),
        (7, "y", "alone", "active", None, [None], None),
    ],
    "spam_reviews": [
        (1, True, _MONTH_END),
        (1, False, _MONTH_END),
        (-5, None, _MONTH_END),
    ],
    "curated_lists": [
        ("it's `odd`", 7),
        ("it's `odd`", 7),
        ("", 0),
        ("Trusted", 1),
        (None, 1),
    ],
}


def write_with_edge_cases(sample_dir: Path, output_dir: Path) -> str:
    """Write each table of a sample dataset with its ``EDGE_CASE_ROWS`` appended."""
    for name in TABLE_SCHEMAS:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        rows = [dict(zip(table.column_names, row)) for row in EDGE_CASE_ROWS[name]]
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty(sample_dir: Path, output_dir: Path) -> str:
    """Write empty tables with the schemas of a sample dataset."""
    for name in TABLE_SCHEMAS:
        empty = pq.read_schema(sample_dir / f"{name}.parquet").empty_table()
        pq.write_table(empty, output_dir / f"{name}.parquet")
    return str(output_dir)
