"""DuckDB SQL equivalents of the queries in :mod:`swayrank.queries.steps`."""

from swayrank.queries.common_sql import (
    LATEST_SCORES,
    REPAIRED_TABLE,
    MULTIGRAPH_EDGES,
    TABLE_EDGES,
    WITH_BACKLINKS,
    build_ranking_ctes,
    build_statement,
)

_CONTRIBUTION_CTES = f"""{REPAIRED_TABLE}, {LATEST_SCORES},
sent AS (
    SELECT src, dst, score / count(*) OVER (PARTITION BY src) AS contribution
    FROM graph JOIN scores ON node = src)"""

_MASSES = (
    "masses AS (SELECT dst AS node, sum(contribution) AS mass FROM sent GROUP BY dst)"
)

_RANK_DELTA_CTES = """
aged AS (
    SELECT DISTINCT node, score, dense_rank() OVER (ORDER BY run_date DESC) AS age
    FROM past_scores),
moves AS (
    SELECT node, old.score AS old_score, new.score AS new_score, abs(new.score - old.score) AS delta
    FROM aged AS old JOIN aged AS new USING (node) WHERE old.age = 2 AND new.age = 1)"""

TRANSFER_WEIGHTS = build_statement(
    REPAIRED_TABLE, "SELECT src AS node, 1 / count(*) AS weight FROM graph GROUP BY src"
)

TRANSITION_EDGES = build_statement(
    TABLE_EDGES,
    MULTIGRAPH_EDGES,
    WITH_BACKLINKS,
    "sized AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree FROM graph)",
    """SELECT src, dst, count(*) AS copies, out_degree, 1 / out_degree AS weight
       FROM sized GROUP BY src, dst, out_degree""",
)

INITIAL_RANKS = build_statement(
    REPAIRED_TABLE, "SELECT DISTINCT src AS node, 1::DOUBLE AS rank FROM graph"
)

CONTRIBUTIONS = build_statement(_CONTRIBUTION_CTES, "SELECT * FROM sent")

INCOMING_MASS = build_statement(_CONTRIBUTION_CTES, _MASSES, "SELECT * FROM masses")

APPLY_DAMPING = build_statement(
    REPAIRED_TABLE, build_ranking_ctes(max_iterations=1), "SELECT node, rank FROM ranks"
)

RANK_STEP = build_statement(
    _CONTRIBUTION_CTES, _MASSES, "SELECT *, 0.15 + 0.85 * mass AS rank FROM masses"
)

RANK_DELTAS = build_statement(_RANK_DELTA_CTES, "SELECT * FROM moves")

MAX_DELTA = build_statement(
    _RANK_DELTA_CTES, "SELECT max(delta) AS max_delta FROM moves"
)

TOP_RANK_CONTRIBUTORS = build_statement(
    _CONTRIBUTION_CTES,
    """SELECT dst AS node,
              (row_number() OVER (PARTITION BY dst
                                  ORDER BY contribution DESC, src))::INT AS position,
              src AS sender, contribution,
              contribution / sum(contribution) OVER (PARTITION BY dst) AS share
       FROM sent QUALIFY position <= 3""",
)
