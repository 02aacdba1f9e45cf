"""DuckDB SQL equivalents of the queries in :mod:`swayrank.queries.scores`."""

from swayrank.queries.common_sql import LATEST_SCORES, build_statement

_RUNS = """
runs AS (
    SELECT *, dense_rank() OVER (ORDER BY run_date) AS run_no,
           rank() OVER (PARTITION BY run_date ORDER BY score DESC) AS place,
           row_number() OVER (PARTITION BY run_date ORDER BY score DESC, node) AS seat,
           count(*) OVER (PARTITION BY run_date) AS n_nodes
    FROM (SELECT DISTINCT run_date, node, score FROM past_scores))"""

_COMMON_NODES = """
common AS (
    SELECT new.run_date, new.node, old.score AS old_score, new.score AS new_score,
           old.place AS old_place, new.place AS new_place
    FROM runs AS old JOIN runs AS new ON new.node = old.node AND new.run_no = old.run_no + 1)"""

SORTED_RANKS = build_statement(
    LATEST_SCORES,
    "SELECT row_number() OVER (ORDER BY score DESC, node) AS position, node, score FROM scores",
)

TOP_K = build_statement(
    LATEST_SCORES,
    """SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, node))::INT AS position,
              node, score AS rank
       FROM scores QUALIFY position <= 10""",
)

LATEST_RANKS = build_statement(LATEST_SCORES, "SELECT node, score AS rank FROM scores")

TOP_RANKS_PER_RUN = build_statement(
    _RUNS,
    """SELECT run_date, seat::INT AS position, node, score, handle, standing
       FROM runs LEFT JOIN accounts USING (node) WHERE seat <= 10""",
)

TOPIC_LEADERS = build_statement(
    LATEST_SCORES,
    """listed AS (
           SELECT DISTINCT node, handle, lower(trim(unnest(topics), ' ')) AS topic
           FROM accounts)""",
    """SELECT topic,
              (row_number() OVER (PARTITION BY topic ORDER BY score DESC, node))::INT AS position,
              node, handle, score
       FROM listed JOIN scores USING (node) WHERE topic <> '' QUALIFY position <= 10""",
)

RANK_MOVERS = build_statement(
    _RUNS,
    _COMMON_NODES,
    """SELECT run_date, if(new_place < old_place, 'up', 'down') AS direction,
              (row_number() OVER (PARTITION BY run_date, direction
                                  ORDER BY abs(new_place - old_place) DESC, node))::INT AS position,
              node, old_place, new_place
       FROM common WHERE new_place <> old_place QUALIFY position <= 100""",
)

RANK_STABILITY = build_statement(
    _RUNS,
    _COMMON_NODES,
    """sizes AS (
           SELECT run_date, count(*) AS n_new, lag(count(*)) OVER (ORDER BY run_date) AS n_old
           FROM runs GROUP BY run_date)""",
    """placed AS (
           SELECT *, rank() OVER (PARTITION BY run_date ORDER BY old_score)
                     + (count(*) OVER (PARTITION BY run_date, old_score) - 1) / 2 AS x,
                  rank() OVER (PARTITION BY run_date ORDER BY new_score)
                     + (count(*) OVER (PARTITION BY run_date, new_score) - 1) / 2 AS y
           FROM common)""",
    """SELECT run_date, count(node) AS n_common, n_new - n_common AS n_entered,
              n_old - n_common AS n_left, max(abs(new_score - old_score)) AS max_delta,
              if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS spearman
       FROM sizes LEFT JOIN placed USING (run_date)
       WHERE n_old IS NOT NULL GROUP BY run_date, n_new, n_old""",
)

RANK_CONCENTRATION = build_statement(
    _RUNS,
    """SELECT run_date, n_nodes, sum(score) AS total_score,
              sum(score) FILTER (seat <= ceil(n_nodes / 100)) / total_score AS top_percent_share,
              sum(score * (n_nodes + 1 - 2 * seat)) / (n_nodes * total_score) AS gini
       FROM runs GROUP BY run_date, n_nodes""",
)

UPSERT_SCORE_TABLE = build_statement(
    _RUNS,
    """SELECT node, min(run_date) AS first_run, max(run_date) AS last_run,
              arg_max(runs.score, run_date) AS score,
              list(runs.score ORDER BY run_date DESC)[2] AS previous_score,
              max(run_date) = (SELECT max(run_date) FROM runs) AS is_current
       FROM runs GROUP BY node""",
)
