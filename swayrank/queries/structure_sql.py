"""DuckDB SQL equivalents of the queries in :mod:`swayrank.queries.structure`."""

from swayrank.queries.common_sql import (
    DISTINCT_EDGES,
    LATEST_SCORES,
    NEIGHBOURS,
    NODES,
    SIMPLE_EDGES,
    TABLE_EDGES,
    build_statement,
)

DEGREE_DISTRIBUTION = build_statement(
    TABLE_EDGES,
    DISTINCT_EDGES,
    NODES,
    """degrees(direction, degree) AS (
           SELECT 'in', count(src) FROM nodes LEFT JOIN edges ON dst = node GROUP BY node
           UNION ALL
           SELECT 'out', count(dst) FROM nodes LEFT JOIN edges ON src = node GROUP BY node)""",
    """SELECT direction, degree, count(*) AS n_nodes,
              sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
              / (SELECT count(*) FROM nodes) AS share_at_least
       FROM degrees GROUP BY direction, degree""",
)

MUTUAL_FOLLOWS = build_statement(
    TABLE_EDGES,
    SIMPLE_EDGES,
    """SELECT edges.src AS node, count(*) AS n_following, count(back.src) AS n_mutual,
              n_mutual / n_following AS reciprocity
       FROM edges LEFT JOIN edges AS back ON back.src = edges.dst AND back.dst = edges.src
       GROUP BY edges.src""",
)

TRIANGLE_COUNTS = build_statement(
    TABLE_EDGES,
    NEIGHBOURS,
    "degrees AS (SELECT src AS node, count(*) AS n_neighbours FROM neighbours GROUP BY src)",
    """upward AS MATERIALIZED (
           SELECT src, dst
           FROM neighbours JOIN degrees AS a ON a.node = src JOIN degrees AS b ON b.node = dst
           WHERE (a.n_neighbours, src) < (b.n_neighbours, dst))""",
    """corners AS (
           SELECT unnest([ab.src, bc.src, bc.dst]) AS corner
           FROM upward AS ab JOIN upward AS bc ON bc.src = ab.dst
                JOIN upward AS ac ON ac.src = ab.src AND ac.dst = bc.dst)""",
    """SELECT node, n_neighbours, count(corner) AS n_triangles,
              2 * n_triangles / greatest(n_neighbours * (n_neighbours - 1), 1) AS clustering
       FROM degrees LEFT JOIN corners ON corner = node GROUP BY node, n_neighbours""",
)

FOLLOW_SUGGESTIONS = build_statement(
    TABLE_EDGES,
    SIMPLE_EDGES,
    LATEST_SCORES,
    """paths AS (
           SELECT a.src, b.dst, count(*) AS n_paths
           FROM edges AS a JOIN edges AS b ON b.src = a.dst WHERE a.src <> b.dst GROUP BY ALL)""",
    """SELECT src AS node,
              (row_number() OVER (PARTITION BY src
                                  ORDER BY n_paths DESC, score DESC NULLS LAST, dst))::INT
              AS position,
              dst AS candidate, n_paths
       FROM paths ANTI JOIN edges USING (src, dst) LEFT JOIN scores ON scores.node = dst
       QUALIFY position <= 10""",
)

AUDIENCE_OVERLAP = build_statement(
    TABLE_EDGES,
    SIMPLE_EDGES,
    LATEST_SCORES,
    """audiences AS (
           SELECT src, dst, count(*) OVER (PARTITION BY dst) AS size FROM edges
           WHERE dst IN (SELECT node FROM scores ORDER BY score DESC, node LIMIT 100))""",
    """SELECT a.dst AS node_a, b.dst AS node_b, count(*) AS n_shared,
              n_shared / (a.size + b.size - n_shared) AS jaccard
       FROM audiences AS a JOIN audiences AS b ON a.src = b.src AND a.dst < b.dst
       GROUP BY a.dst, b.dst, a.size, b.size""",
)

LOCKSTEP_FOLLOWERS = build_statement(
    TABLE_EDGES,
    SIMPLE_EDGES,
    "busy AS (SELECT *, count(*) OVER (PARTITION BY src) AS size FROM edges QUALIFY size >= 10)",
    """SELECT a.src AS node_a, b.src AS node_b, count(*) AS n_shared,
              n_shared / (a.size + b.size - n_shared) AS jaccard
       FROM busy AS a JOIN busy AS b ON a.dst = b.dst AND a.src < b.src
       GROUP BY a.src, b.src, a.size, b.size
       HAVING 10 * n_shared >= 7 * (a.size + b.size - n_shared)""",
)
