"""DuckDB reference SQL for the queries in :mod:`swayrank.queries.crawl`."""

from swayrank.queries.common_sql import (
    DISTINCT_EDGES,
    FILE_EDGES,
    NODES,
    PARSED_LINES,
    MULTIGRAPH_EDGES,
    TABLE_EDGES,
    WITH_BACKLINKS,
    WITHOUT_BACKLINKS,
    build_ranking_ctes,
    build_statement,
)

_SIMPLE = (FILE_EDGES, DISTINCT_EDGES, WITH_BACKLINKS)
_MULTIGRAPH = (FILE_EDGES, MULTIGRAPH_EDGES, WITH_BACKLINKS)
_LEAKY = (FILE_EDGES, MULTIGRAPH_EDGES, WITHOUT_BACKLINKS)

RANK_TOP_TEN = build_statement(
    *_SIMPLE, build_ranking_ctes(), "SELECT position, node, rank FROM top_ten"
)

MULTIGRAPH_RANKS = build_statement(
    *_MULTIGRAPH,
    build_ranking_ctes(tolerance=30),
    "SELECT node, rank, rounds FROM ranks",
)

NO_BACKLINK_RANKS = build_statement(
    *_LEAKY, build_ranking_ctes(tolerance=30), "SELECT node, rank, rounds FROM ranks"
)

RANK_WITH_ARGUMENTS = build_statement(
    *_SIMPLE,
    build_ranking_ctes(tolerance=10, max_iterations=5),
    "SELECT node, rank, rounds, converged FROM ranks",
)

RANK_HISTORY = build_statement(
    *_SIMPLE, build_ranking_ctes(), "SELECT iteration, node, rank FROM history"
)

CONVERGENCE_LOG = build_statement(
    *_SIMPLE,
    build_ranking_ctes(),
    "SELECT iteration, n_input_nodes, max_delta FROM progress",
)

COMPARE_BACKLINKS = build_statement(
    *_MULTIGRAPH,
    build_ranking_ctes(
        """SELECT 'with_backlinks' AS run, src, dst, 1 AS weight FROM graph
           UNION ALL SELECT 'without_backlinks', src, dst, 1 FROM edges""",
        tolerance=30,
    ),
    "SELECT run AS variant, position, node, rank FROM top_ten",
)

GRAPH_STATS = build_statement(
    FILE_EDGES,
    NODES,
    "marked AS (SELECT *, dst NOT IN (SELECT src FROM raw) AS into_sink FROM raw)",
    """SELECT (SELECT count(*) FROM nodes) AS n_nodes,
              count(*) AS n_edges,
              count(DISTINCT (src, dst)) AS n_distinct_edges,
              count(DISTINCT dst) FILTER (into_sink) AS n_sinks,
              count(DISTINCT (src, dst)) FILTER (into_sink) AS n_backlinks,
              count(*) FILTER (into_sink) AS n_backlinks_with_repeats
       FROM marked""",
)

VALID_EDGES = build_statement(FILE_EDGES, "SELECT src, dst FROM raw")

LOAD_EDGE_LIST = build_statement(
    PARSED_LINES, "SELECT file_name, src, dst FROM parsed WHERE valid"
)

QUARANTINE_BAD_LINES = build_statement(
    PARSED_LINES,
    """SELECT file_name, line_no, line_text,
              CASE WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
                   WHEN starts_with(line_text, '#') THEN 'comment'
                   WHEN has_shape THEN 'out_of_range'
                   ELSE 'malformed' END AS reason
       FROM parsed WHERE NOT valid""",
)

EDGE_FILE_AUDIT = build_statement(
    PARSED_LINES,
    """spread AS (
           SELECT src, dst, count(DISTINCT file_name) AS n_files
           FROM parsed WHERE valid GROUP BY ALL)""",
    """SELECT file_name, count(*) AS n_lines,
              count(*) FILTER (NOT valid) AS n_bad,
              min(line_no) FILTER (NOT valid) AS first_bad_line,
              count(DISTINCT (src, dst)) FILTER (valid) AS n_distinct_edges,
              count(DISTINCT (src, dst)) FILTER (valid AND n_files = 1) AS n_exclusive_edges
       FROM parsed LEFT JOIN spread USING (src, dst) GROUP BY file_name""",
)

CONVERT_EDGE_DUMPS = build_statement(
    r"cut AS (SELECT *, regexp_extract_all(line_text, '[^ \t,]+') AS fields FROM edge_lines)",
    """clean AS (
           SELECT *, try_cast(fields[1] AS BIGINT) || ' ' || try_cast(fields[2] AS BIGINT) AS line
           FROM cut WHERE regexp_full_match(fields[1], '[+-]?[0-9]+')
                      AND regexp_full_match(fields[2], '[+-]?[0-9]+'))""",
    """SELECT file_name, line_no, line AS clean_line, line <> line_text AS changed
       FROM clean WHERE line IS NOT NULL""",
)

RECONCILE_CRAWL = build_statement(
    PARSED_LINES,
    TABLE_EDGES,
    "crawled AS (SELECT DISTINCT src, dst, true AS is_crawled FROM parsed WHERE valid)",
    "kept AS (SELECT DISTINCT src, dst, true AS is_kept FROM raw)",
    """
SELECT src, dst, CASE WHEN is_crawled AND is_kept THEN 'confirmed'
                      WHEN is_crawled THEN 'add'
                      WHEN src IN (SELECT src FROM crawled) THEN 'remove'
                      ELSE 'unchecked' END AS status
FROM crawled FULL JOIN kept USING (src, dst)""",
)
