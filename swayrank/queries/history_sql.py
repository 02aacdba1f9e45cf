"""DuckDB SQL equivalents of the queries in :mod:`swayrank.queries.history`."""

from swayrank.queries.common_sql import (
    EVENTS,
    LIVE_EDGES,
    TABLE_EDGES,
    build_ranking_ctes,
    build_statement,
)

_WEIGHTED_WITH_BACKLINKS = """
SELECT run, src, dst, weight FROM weighted
UNION ALL
SELECT a.run, a.dst, a.src, a.weight
FROM weighted AS a ANTI JOIN weighted AS b ON b.run = a.run AND b.src = a.dst"""

_TIMELINE = """
timeline AS (
    SELECT src, dst, is_follow, happened_at, event_id FROM changes
    UNION SELECT src, dst, true, NULL, NULL FROM raw)"""

MERGE_FOLLOW_CHANGES = build_statement(LIVE_EDGES, "SELECT * FROM edges")

FOLLOW_PERIODS = build_statement(
    TABLE_EDGES,
    EVENTS,
    _TIMELINE,
    """flips AS (
           SELECT *, row_number() OVER pair AS step FROM timeline
           WINDOW pair AS (PARTITION BY src, dst ORDER BY happened_at NULLS FIRST, event_id)
           QUALIFY is_follow <> lag(is_follow, 1, false) OVER pair)""",
    """SELECT src, dst, ((row_number() OVER flip + 1) // 2)::INT AS period_no,
              happened_at AS valid_from, lead(happened_at) OVER flip AS valid_to
       FROM flips WINDOW flip AS (PARTITION BY src, dst ORDER BY step) QUALIFY is_follow""",
)

RECENCY_WEIGHTED_RANKS = build_statement(
    EVENTS,
    """weighted AS (
           SELECT 0 AS run, src, dst,
                  pow(0.5, (max(epoch_us(happened_at)) OVER () - epoch_us(happened_at))
                           / (30 * 86400e6)) AS weight
           FROM last_changes QUALIFY is_follow)""",
    build_ranking_ctes(_WEIGHTED_WITH_BACKLINKS, tolerance=0),
    "SELECT node, rank FROM ranks",
)

MONTHLY_TOP_RANKS = build_statement(
    TABLE_EDGES,
    EVENTS,
    _TIMELINE,
    "months AS (SELECT DISTINCT date_trunc('month', happened_at)::DATE AS run FROM changes)",
    """weighted AS (
           SELECT run, src, dst, 1 AS weight
           FROM months JOIN timeline ON coalesce(happened_at < run + INTERVAL 1 MONTH, true)
           QUALIFY is_follow AND 1 = row_number() OVER (
               PARTITION BY run, src, dst ORDER BY happened_at DESC NULLS LAST, event_id DESC))""",
    build_ranking_ctes(_WEIGHTED_WITH_BACKLINKS, tolerance=0),
    "SELECT run AS month_start, position, node, rank FROM top_ten",
)
