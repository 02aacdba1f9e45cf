"""DuckDB SQL equivalents of the queries in :mod:`swayrank.queries.preparation`."""

from swayrank.queries.common_sql import (
    DISTINCT_EDGES,
    NODES,
    REPAIRED_TABLE,
    MULTIGRAPH_EDGES,
    TABLE_EDGES,
    WITH_BACKLINKS,
    build_statement,
)

COMPLETE_EDGES = build_statement(TABLE_EDGES, "SELECT src, dst FROM raw")

REVERSE_EDGES = build_statement(
    TABLE_EDGES, "SELECT raw.dst AS src, raw.src AS dst FROM raw"
)

DROP_SELF_LOOPS = build_statement(
    TABLE_EDGES, "SELECT src, dst FROM raw WHERE src <> dst"
)

DEDUP_EDGES = build_statement(
    TABLE_EDGES, "SELECT src, dst, count(*) AS copies FROM raw GROUP BY ALL"
)

SRC_NODES = build_statement(TABLE_EDGES, "SELECT DISTINCT src AS node FROM raw")

DST_NODES = build_statement(TABLE_EDGES, "SELECT DISTINCT dst AS node FROM raw")

ALL_NODES = build_statement(TABLE_EDGES, NODES, "SELECT node FROM nodes")

ONE_SIDED_NODES = build_statement(
    TABLE_EDGES,
    NODES,
    "SELECT node FROM nodes EXCEPT (SELECT src FROM raw INTERSECT SELECT dst FROM raw)",
)

SINKS = build_statement(
    TABLE_EDGES, "SELECT dst AS node FROM raw EXCEPT SELECT src FROM raw"
)

SINK_NODES = build_statement(
    REPAIRED_TABLE,
    "SELECT src AS node, count(*) AS n_backlinks FROM graph WHERE is_backlink GROUP BY src",
)

OUT_DEGREES = build_statement(
    TABLE_EDGES, "SELECT src AS node, count(*) AS out_degree FROM raw GROUP BY src"
)

NODE_DEGREES = build_statement(
    TABLE_EDGES,
    "sent AS (SELECT src AS node, count(*) AS n, count(DISTINCT dst) AS m FROM raw GROUP BY src)",
    "got AS (SELECT dst AS node, count(*) AS n, count(DISTINCT src) AS m FROM raw GROUP BY dst)",
    """SELECT node, coalesce(sent.n, 0) AS out_degree, coalesce(got.n, 0) AS in_degree,
              coalesce(sent.m, 0) AS n_following, coalesce(got.m, 0) AS n_followers,
              CASE WHEN got.n IS NULL THEN 'source' WHEN sent.n IS NULL THEN 'sink'
                   ELSE 'both' END AS role
       FROM sent FULL JOIN got USING (node)""",
)

BACKLINKS = build_statement(
    REPAIRED_TABLE, "SELECT src, dst FROM graph WHERE is_backlink"
)

ADD_BACKLINKS = build_statement(
    TABLE_EDGES, MULTIGRAPH_EDGES, WITH_BACKLINKS, "SELECT * FROM graph"
)

EXPORT_GRAPH_FILES = build_statement(
    REPAIRED_TABLE,
    """SELECT 'transitions' AS dump, src, dst, 1 / count(*) OVER (PARTITION BY src) AS weight
       FROM graph
       UNION ALL SELECT 'network', src, dst, NULL FROM edges
       UNION ALL SELECT 'backlinks', src, dst, NULL FROM graph WHERE is_backlink
       UNION ALL SELECT 'augmented', src, dst, NULL FROM graph""",
)

DENSE_NODE_IDS = build_statement(
    TABLE_EDGES,
    DISTINCT_EDGES,
    NODES,
    "numbered AS (SELECT node, row_number() OVER (ORDER BY node) - 1 AS number FROM nodes)",
    """SELECT src, dst, a.number AS src_index, b.number AS dst_index
       FROM edges JOIN numbered AS a ON a.node = src JOIN numbered AS b ON b.node = dst""",
)
