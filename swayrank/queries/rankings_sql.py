"""DuckDB SQL equivalents of the queries in :mod:`swayrank.queries.rankings`."""

from swayrank.queries.common_sql import (
    AREAS,
    DISTINCT_EDGES,
    LATEST_SCORES,
    LIST_MEMBERS,
    NODES,
    REPAIRED_TABLE,
    MULTIGRAPH_EDGES,
    TABLE_EDGES,
    WITH_BACKLINKS,
    WITHOUT_BACKLINKS,
    build_ranking_ctes,
    build_seeded_ranking_ctes,
    build_statement,
)

_MULTIGRAPH = (TABLE_EDGES, MULTIGRAPH_EDGES, WITH_BACKLINKS)
_LEAKY = (TABLE_EDGES, MULTIGRAPH_EDGES, WITHOUT_BACKLINKS)
_FINAL_RANKS = "SELECT node, rank FROM ranks"

SIMPLE_RANKS = build_statement(REPAIRED_TABLE, build_ranking_ctes(), _FINAL_RANKS)

REPEAT_WEIGHTED_RANKS = build_statement(
    *_MULTIGRAPH, build_ranking_ctes(tolerance=30), _FINAL_RANKS
)

LEAKY_RANKS = build_statement(*_LEAKY, build_ranking_ctes(tolerance=30), _FINAL_RANKS)

EARLY_STOPPED_RANKS = build_statement(
    REPAIRED_TABLE, build_ranking_ctes(tolerance=10, max_iterations=5), _FINAL_RANKS
)

RESUME_RANKING = build_statement(
    REPAIRED_TABLE,
    build_ranking_ctes(),
    "SELECT node, rank, rounds, greatest(rounds - 10, 0) AS resumed_rounds FROM ranks",
)

REVERSED_RANKS = build_statement(
    TABLE_EDGES,
    "edges(src, dst) AS (SELECT DISTINCT dst, src FROM raw)",
    WITH_BACKLINKS,
    build_ranking_ctes(),
    "SELECT node, rank, rounds FROM ranks",
)

WARM_START_RANKS = build_statement(
    REPAIRED_TABLE,
    NODES,
    LATEST_SCORES,
    """starts AS (
           SELECT node, coalesce(score, 1) AS start_rank
           FROM nodes LEFT JOIN scores USING (node))""",
    build_ranking_ctes(start="SELECT 0, node, start_rank FROM starts"),
    "SELECT node, start_rank, rank, rounds FROM ranks JOIN starts USING (node)",
)

RESET_SWEEP = build_statement(
    REPAIRED_TABLE,
    build_ranking_ctes(
        "SELECT unnest([5, 15, 30, 50]) AS run, src, dst, 1 AS weight FROM graph",
        reset="run / 100",
    ),
    "SELECT run AS reset_percent, position, node, rank, rounds FROM top_ten",
)

PROFILE_RANK_SHIFT = build_statement(
    *_MULTIGRAPH,
    NODES,
    build_ranking_ctes(
        """SELECT DISTINCT 'simple' AS run, src, dst, 1 AS weight FROM graph
           UNION ALL SELECT 'multi', src, dst, 1 FROM graph
           UNION ALL SELECT 'leaky', src, dst, 1 FROM edges""",
        tolerance=0,
    ),
    """SELECT node, max(rank) FILTER (run = 'simple') AS rank_simple,
              max(rank) FILTER (run = 'multi') AS rank_multi,
              max(rank) FILTER (run = 'leaky') AS rank_leaky
       FROM nodes LEFT JOIN ranks USING (node) GROUP BY node""",
)

VANISHED_NODES = build_statement(
    REPAIRED_TABLE,
    build_ranking_ctes(tolerance=0),
    "sizes AS (SELECT src AS node, count(*) AS n_following FROM graph GROUP BY src)",
    """SELECT node, max(iteration) + 1 AS lost_in_round, n_following
       FROM history JOIN sizes USING (node) GROUP BY ALL HAVING max(iteration) < 25""",
)

RANK_LEAKAGE = build_statement(
    *_LEAKY,
    build_ranking_ctes(tolerance=30),
    """SELECT iteration, count(*) AS n_ranked, sum(rank) AS total_rank,
              sum(if(node IN (SELECT src FROM edges), 0, rank)) AS rank_at_sinks
       FROM history GROUP BY iteration""",
)

NORMALIZED_RANKS = build_statement(
    TABLE_EDGES,
    DISTINCT_EDGES,
    NODES,
    "links AS MATERIALIZED (SELECT *, 1 / count(*) OVER (PARTITION BY src) AS share FROM edges)",
    """vectors(iteration, node, is_sink, rank) AS (
           SELECT 0, node, node NOT IN (SELECT src FROM edges), 1 / count(*) OVER () FROM nodes
           UNION ALL
           SELECT iteration + 1, node, is_sink,
                  (0.15 + 0.85 * sum(if(is_sink, rank, 0)) OVER ()) / count(*) OVER ()
                  + 0.85 * coalesce(mass, 0)
           FROM vectors LEFT JOIN (
               SELECT dst AS node, sum(rank * share) AS mass
               FROM vectors JOIN links ON src = vectors.node GROUP BY dst) USING (node)
           WHERE iteration < 25)""",
    "SELECT node, rank FROM vectors WHERE iteration = 25",
)

HUBS_AND_AUTHORITIES = build_statement(
    TABLE_EDGES,
    DISTINCT_EDGES,
    NODES,
    """links(parity, sender, receiver) AS MATERIALIZED (
           SELECT 0, src, dst FROM edges UNION ALL SELECT 1, dst, src FROM edges)""",
    """halves(half, node, score) AS (
           SELECT 0, node, 1::DOUBLE FROM nodes
           UNION ALL
           SELECT half + 1, receiver, sum(score) / max(sum(score)) OVER ()
           FROM halves JOIN links ON sender = node AND parity = half % 2
           WHERE half < 50 GROUP BY half, receiver)""",
    """SELECT node, max(if(half = 50, score, 0)) AS hub, max(if(half = 49, score, 0)) AS authority
       FROM halves GROUP BY node""",
)

PERSONALIZED_RANKS = build_statement(
    REPAIRED_TABLE,
    NODES,
    LIST_MEMBERS,
    build_seeded_ranking_ctes(
        "SELECT *, 1 / count(*) OVER (PARTITION BY list_name) FROM members"
    ),
    "SELECT run AS list_name, node, rank FROM ranks WHERE rank > 0",
)

TRUSTED_RANK_SHARE = build_statement(
    REPAIRED_TABLE,
    NODES,
    LIST_MEMBERS,
    build_seeded_ranking_ctes(
        """SELECT 'all', node, 1 FROM nodes
           UNION SELECT 'trusted', node, 1 FROM members WHERE list_name = 'trusted'
           UNION SELECT 'spam', node, 1 FROM spam_reviews JOIN nodes USING (node) WHERE is_spam"""
    ),
    """parts AS (
           SELECT node, max(rank) FILTER (run = 'all') AS whole,
                  max(if(run = 'trusted', rank, 0)) AS trusted,
                  max(if(run = 'spam', rank, 0)) AS spam
           FROM ranks GROUP BY node)""",
    """SELECT node, whole AS rank, trusted / whole AS trusted_share, spam / whole AS spam_share
       FROM parts""",
)

RANKS_WITHIN_AREAS = build_statement(
    TABLE_EDGES,
    AREAS,
    """edges AS (
           SELECT DISTINCT src, dst
           FROM raw JOIN areas AS a ON a.node = src JOIN areas AS b ON b.node = dst
           WHERE a.area = b.area)""",
    WITH_BACKLINKS,
    build_ranking_ctes(
        "SELECT area AS run, src, dst, 1 AS weight FROM graph JOIN areas ON node = src"
    ),
    "SELECT node, run AS area, rank, rounds FROM ranks",
)

AREA_RANK_FLOW = build_statement(
    TABLE_EDGES,
    DISTINCT_EDGES,
    LATEST_SCORES,
    AREAS,
    """carried AS (
           SELECT src, dst, coalesce(score, 0) / count(*) OVER (PARTITION BY src) AS amount
           FROM edges LEFT JOIN scores ON node = src)""",
    """SELECT coalesce(a.area, '') AS from_area, coalesce(b.area, '') AS to_area,
              count(*) AS n_edges, sum(amount) AS flow
       FROM carried LEFT JOIN areas AS a ON a.node = src LEFT JOIN areas AS b ON b.node = dst
       GROUP BY ALL""",
)
