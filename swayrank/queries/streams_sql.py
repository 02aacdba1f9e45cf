"""DuckDB SQL equivalents of :mod:`swayrank.queries.streams`, as full-table batch queries."""

from swayrank.queries.common_sql import (
    EVENTS,
    LIVE_EDGES,
    PARSED_LINES,
    WITH_BACKLINKS,
    build_ranking_ctes,
    build_statement,
)

_NON_SELF_FOLLOWS = "follows AS (SELECT * FROM changes WHERE is_follow AND src <> dst)"

EDGES_WITH_FILE_COUNTS = build_statement(
    PARSED_LINES,
    """SELECT src, dst, count(*) AS copies, count(DISTINCT file_name) AS n_files
       FROM parsed WHERE valid GROUP BY ALL""",
)

LIVE_DEGREES = build_statement(
    LIVE_EDGES,
    "ends(node, sends) AS (SELECT src, true FROM edges UNION ALL SELECT dst, false FROM edges)",
    """SELECT node, count(*) FILTER (NOT sends) AS n_followers,
              count(*) FILTER (sends) AS n_following, n_following = 0 AS is_sink
       FROM ends GROUP BY node""",
)

LIVE_RANKS = build_statement(
    LIVE_EDGES, WITH_BACKLINKS, build_ranking_ctes(), "SELECT node, rank FROM ranks"
)

HOURLY_CHANGES = build_statement(
    EVENTS,
    "timed AS (SELECT *, logged_at > happened_at + INTERVAL 24 HOURS AS late FROM changes)",
    """SELECT date_trunc('hour', happened_at) AS hour_start,
              count(*) FILTER (NOT late AND is_follow) AS n_follows,
              count(*) FILTER (NOT late AND NOT is_follow) AS n_unfollows,
              count(*) FILTER (late) AS n_late
       FROM timed GROUP BY hour_start""",
)

TRENDING_ACCOUNTS = build_statement(
    EVENTS,
    _NON_SELF_FOLLOWS,
    """windowed AS (
           SELECT time_bucket(INTERVAL 6 HOURS, happened_at) - to_hours(unnest([0, 6, 12, 18]))
                  AS window_start, src, dst
           FROM follows)""",
    """SELECT window_start,
              (row_number() OVER (PARTITION BY window_start
                                  ORDER BY count(DISTINCT src) DESC, dst))::INT AS position,
              dst AS node, count(DISTINCT src) AS n_new_followers
       FROM windowed GROUP BY window_start, dst QUALIFY position <= 10""",
)

FOLLOW_BURSTS = build_statement(
    EVENTS,
    """gaps AS (
           SELECT *, happened_at - lag(happened_at) OVER in_order AS gap
           FROM changes WHERE is_follow
           WINDOW in_order AS (PARTITION BY src ORDER BY happened_at))""",
    """sessions AS (
           SELECT *, count(*) FILTER (gap > INTERVAL 5 MINUTES)
                     OVER (PARTITION BY src ORDER BY happened_at) AS session_no
           FROM gaps)""",
    """SELECT src, min(happened_at) AS started_at, max(happened_at) AS ended_at,
              count(*) AS n_follows, count(DISTINCT dst) AS n_targets
       FROM sessions GROUP BY src, session_no HAVING count(*) >= 10""",
)

FOLLOW_BACKS = build_statement(
    EVENTS,
    _NON_SELF_FOLLOWS,
    """SELECT a.event_id, a.src, a.dst, a.happened_at AS followed_at,
              b.event_id AS answer_id, b.happened_at AS answered_at
       FROM follows AS a JOIN follows AS b ON b.src = a.dst AND b.dst = a.src
       WHERE b.happened_at > a.happened_at AND b.happened_at <= a.happened_at + INTERVAL 168 HOURS
       QUALIFY 1 = row_number() OVER (
           PARTITION BY a.event_id ORDER BY b.happened_at, b.event_id)""",
)
