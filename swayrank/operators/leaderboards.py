"""Sorting and top-k selection for rank vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, desc, lit

from swayrank.plans.ordering import OrderedGroups, top_per_group, top_rows

TIE_TOLERANCE = 1e-9
"""Ranks within this tolerance are tied, as floating-point summation order is nondeterministic."""


def sorted_ranks(ranks: DataFrame) -> DataFrame:
    """Assign each node a 1-based ``position``, by rank descending and then node ID ascending."""
    ordered = OrderedGroups.of_few(
        ranks.select("node", "rank"), [], [desc("rank"), "node"]
    )
    numbered = ordered.count_before("n_ahead").rows
    return numbered.select((col("n_ahead") + 1).alias("position"), "node", "rank")


def top_k(
    ranks: DataFrame, k: int = 10, tie_tolerance: float = TIE_TOLERANCE
) -> DataFrame:
    """Return ``position``, ``node`` and ``rank`` for the top ``k``, breaking ties by lowest ID.

    Each node's sort key is the highest top-``k`` rank within ``tie_tolerance`` of its own. Unlike
    truncation, this does not split nearly equal ranks at a digit boundary.
    """
    rank = col("rank")
    top_ranks = [
        row.rank for row in ranks.select(rank).dropna().orderBy(rank.desc()).take(k)
    ]
    ties = F.filter(
        lit(top_ranks).cast("array<double>"), lambda x: x - rank <= tie_tolerance
    )
    candidates = ranks.where(rank >= min(top_ranks, default=0.0) - tie_tolerance)
    tiered = candidates.withColumn("tier", array_max(ties))
    return top_rows(tiered, [desc("tier"), "node"], k).select(
        "position", "node", "rank"
    )


def top_per_iteration(history: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` nodes and their ``position`` for each iteration in a rank history."""
    return top_per_group(history, ["iteration"], [desc("rank"), "node"], k)
