"""DuckDB SQL fragments shared by the reference queries.

Each fragment is one or more common table expressions (CTEs); :func:`build_statement` combines them.
"""


def build_statement(*parts: str) -> str:
    """Build a SQL statement from CTE fragments followed by the final query."""
    *ctes, query = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + query


PARSED_LINES = """
shaped AS (
    SELECT *, regexp_matches(line_text, '^[+-]?[0-9]+ [+-]?[0-9]+( |$)') AS has_shape,
           try_cast(split_part(line_text, ' ', 1) AS BIGINT) AS src,
           try_cast(split_part(line_text, ' ', 2) AS BIGINT) AS dst
    FROM edge_lines),
parsed AS (SELECT *, has_shape AND src IS NOT NULL AND dst IS NOT NULL AS valid FROM shaped)"""

FILE_EDGES = f"{PARSED_LINES}, raw AS (SELECT src, dst FROM parsed WHERE valid)"

TABLE_EDGES = "raw AS (SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"

NODES = "nodes AS (SELECT src AS node FROM raw UNION SELECT dst FROM raw)"

DISTINCT_EDGES = "edges AS (SELECT DISTINCT src, dst FROM raw)"

MULTIGRAPH_EDGES = "edges AS (SELECT src, dst FROM raw)"

SIMPLE_EDGES = "edges AS (SELECT DISTINCT src, dst FROM raw WHERE src <> dst)"

NEIGHBOURS = """
neighbours AS (
    SELECT src, dst FROM raw WHERE src <> dst UNION SELECT dst, src FROM raw WHERE src <> dst)"""

WITH_BACKLINKS = """
graph AS (
    SELECT src, dst, false AS is_backlink FROM edges
    UNION ALL
    SELECT dst, src, true FROM edges WHERE dst NOT IN (SELECT src FROM edges))"""

WITHOUT_BACKLINKS = "graph AS (SELECT src, dst FROM edges)"

REPAIRED_TABLE = f"{TABLE_EDGES}, {DISTINCT_EDGES}, {WITH_BACKLINKS}"

LATEST_SCORES = """
scores AS (
    SELECT DISTINCT node, score FROM past_scores
    WHERE run_date = (SELECT max(run_date) FROM past_scores))"""

AREAS = """
areas AS (
    SELECT node, lower(trim(home_area, ' ')) AS area FROM accounts
    WHERE trim(home_area, ' ') <> '')"""

LIST_MEMBERS = """
members AS (
    SELECT DISTINCT list_name, node FROM curated_lists JOIN nodes USING (node)
    WHERE list_name IS NOT NULL)"""

EVENTS = """
changes AS (
    SELECT DISTINCT event_id, src, dst, kind = 'follow' AS is_follow,
           make_timestamp(epoch_us(happened_at)) AS happened_at,
           make_timestamp(epoch_us(logged_at)) AS logged_at
    FROM follow_events
    WHERE kind IN ('follow', 'unfollow')
      AND src IS NOT NULL AND dst IS NOT NULL AND happened_at IS NOT NULL),
last_changes AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY happened_at DESC, event_id DESC) = 1
)"""

LIVE_EDGES = f"""{TABLE_EDGES}, {EVENTS},
edges AS (
    SELECT src, dst, happened_at AS changed_at FROM last_changes WHERE is_follow
    UNION ALL
    SELECT DISTINCT src, dst, NULL FROM raw ANTI JOIN last_changes USING (src, dst))"""


def build_ranking_ctes(
    edges_sql: str = "SELECT 0 AS run, src, dst, 1 AS weight FROM graph",
    *,
    tolerance: float = 0.001,
    max_iterations: int = 25,
    reset: str = "0.15",
    start: str = "SELECT DISTINCT run, src, 1 FROM links",
) -> str:
    """Build PageRank CTEs for each ``run`` of weighted edges; tolerance 0 disables early stopping.

    Defines ``history`` and ``progress`` up to each run's last iteration, plus its final ``ranks``
    and ``top_ten``.
    """
    return f"""
links AS MATERIALIZED (
    SELECT run, src, dst, weight::DOUBLE / sum(weight) OVER (PARTITION BY run, src) AS share
    FROM ({edges_sql})),
vectors(run, iteration, node, rank) AS (
    SELECT run, 0, node, rank::DOUBLE FROM ({start}) AS first(run, node, rank)
    UNION ALL
    SELECT run, iteration + 1, dst, ({reset})::DOUBLE + (1 - ({reset})::DOUBLE) * sum(rank * share)
    FROM (SELECT run, iteration, node AS src, rank FROM vectors) JOIN links USING (run, src)
    WHERE iteration < {max_iterations}
    GROUP BY run, iteration, dst),
deltas AS (
    SELECT old.run, old.iteration + 1 AS iteration, count(*) AS n_input_nodes,
           max(abs(new.rank - old.rank)) AS max_delta
    FROM vectors AS old LEFT JOIN vectors AS new
      ON new.run = old.run AND new.node = old.node AND new.iteration = old.iteration + 1
    GROUP BY ALL),
stops AS (
    SELECT run,
           coalesce(min(iteration) FILTER (max_delta < {tolerance}), {max_iterations}) AS rounds,
           count(*) FILTER (max_delta < {tolerance}) > 0 AS converged
    FROM deltas GROUP BY run),
history AS (SELECT * FROM vectors JOIN stops USING (run) WHERE iteration <= rounds),
progress AS (SELECT * FROM deltas JOIN stops USING (run) WHERE iteration <= rounds),
ranks AS (SELECT * FROM history WHERE iteration = rounds),
top_ten AS (
    SELECT *, (row_number() OVER (PARTITION BY run ORDER BY round(rank, 9) DESC, node))::INT
              AS position
    FROM ranks QUALIFY position <= 10)"""


def build_seeded_ranking_ctes(seeds_sql: str) -> str:
    """Build CTEs for ``ranks`` after 25 iterations over ``graph``, seeded by (run, node, base)."""
    return f"""
bases(run, node, base) AS MATERIALIZED ({seeds_sql}),
links AS MATERIALIZED (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM graph),
vectors(run, iteration, node, rank) AS (
    SELECT run, 0, node, base::DOUBLE FROM bases
    UNION ALL
    SELECT run, iteration + 1, node, sum(part) FROM (
        SELECT run, iteration, dst AS node, 0.85 * rank * share AS part
        FROM vectors JOIN links ON src = node
        UNION ALL
        SELECT run, iteration, node, 0.15 * base::DOUBLE FROM vectors JOIN bases USING (run, node))
    WHERE iteration < 25
    GROUP BY ALL),
ranks AS (SELECT run, node, rank FROM vectors WHERE iteration = 25)"""
