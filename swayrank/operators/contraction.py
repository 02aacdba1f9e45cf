"""Contract a graph by merging nodes, and map the resulting labels back to the original nodes.

A mapping is a DataFrame that assigns each ``node`` the ``label`` of the node it is merged into.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from swayrank.graph import Graph
from swayrank.plans.skew import lookup_join
from swayrank.plans.workspace import materialize


def contract(graph: Graph, mapping: DataFrame) -> Graph:
    """Merge nodes by label and sum edge ``copies``. Edges within a label become a self-loop."""
    by_labels = graph.attach_to_both_ends(mapping).edges.groupBy(
        col("src_label").alias("src"), col("dst_label").alias("dst")
    )
    return Graph(materialize(by_labels.agg(F.sum(graph.copies).alias("copies"))))


def resolve_final_labels(mappings: Sequence[DataFrame]) -> DataFrame:
    """Return the final ``label`` and its ``level`` for each ``node`` in the first mapping.

    A label is final if it is absent from the next mapping. Labels may be reused across levels, so
    only the composite key ``(level, label)`` identifies a group.
    """
    labels = mappings[-1].withColumn("level", lit(len(mappings) - 1))
    for level in reversed(range(len(mappings) - 1)):
        coarser_labels = labels.selectExpr(
            "node AS label", "label AS coarser_label", "level"
        )
        labels = lookup_join(mappings[level], coarser_labels, ["label"], "left").select(
            "node",
            coalesce("coarser_label", "label").alias("label"),
            coalesce("level", lit(level)).alias("level"),
        )
    return labels
