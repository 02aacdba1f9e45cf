"""Find accounts that share followers or follow the same accounts."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    xxhash64,
)

from swayrank.graph import Graph
from swayrank.operators.edges import drop_self_loops, simple_edges
from swayrank.operators.nodes import find_structural_equivalents
from swayrank.plans.ordering import OrderedGroups
from swayrank.plans.settings import HOT_KEY_ROWS, choose_partition_count
from swayrank.plans.skew import lookup_join, tiled_join
from swayrank.plans.workspace import materialize

_MAX_PAIRWISE_BUCKET_SIZE = 8
_MIN_BAND_AGREEMENT = 0.1
"""Minimum per-band collision probability for a pair at the threshold; limits the LSH band width."""


def compute_audience_overlap(graph: Graph, ranks: DataFrame, k: int = 100) -> DataFrame:
    """Compute shared follower counts and Jaccard similarity for pairs of the top ``k`` nodes.

    Array, broadcast and result sizes are all bounded in terms of ``k``. Followers of the same set
    of top nodes are pre-aggregated before that set is exploded into pairs.
    """
    top_nodes = (
        ranks.orderBy(desc("rank"), "node").limit(k).select(col("node").alias("dst"))
    )
    overlap = materialize(
        drop_self_loops(graph)
        .edges.join(broadcast(top_nodes), "dst")
        .groupBy("src")
        .agg(sort_array(collect_set("dst")).alias("followed"))
        .groupBy("followed")
        .count()
        .selectExpr("*", "posexplode(followed) AS (index, node_a)")
        .selectExpr(
            "count",
            "node_a",
            "explode(slice(followed, index + 1, size(followed))) node_b",
        )
        .groupBy("node_a", "node_b")
        .agg(F.sum("count").alias("n_shared"))
    )
    sizes = broadcast(overlap.where("node_a = node_b").select("node_a", "n_shared"))
    return _with_jaccard(
        overlap.where("node_a < node_b")
        .join(sizes.toDF("node_a", "size_a"), "node_a")
        .join(sizes.toDF("node_b", "size_b"), "node_b")
    )


def find_lockstep_followers(
    graph: Graph,
    min_jaccard: float = 0.7,
    min_following: int = 10,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Find node pairs with near-identical follow sets, with exact overlap counts.

    Nodes with identical follow sets are collapsed to one representative. MinHash LSH generates
    candidates: all hashes in a band must match, which requires several shared follows. In large
    buckets, a prefix filter also requires a pair to share one of their rarest follows. This keeps
    a common pool of accounts or popular hubs from producing spurious candidates. The false negative
    rate is ``miss_rate`` at the threshold and lower for more similar pairs.
    """
    if not (0 < min_jaccard <= 1 and 0 < miss_rate < 1):
        raise ValueError("min_jaccard and miss_rate must lie between 0 and 1")
    graph = simple_edges(graph).materialized()
    members = find_structural_equivalents(graph).where(col("size") >= min_following)
    follows = graph.attach(
        members.where("node = twin").drop("twin"), "src"
    ).materialized()

    candidates = materialize(_generate_candidate_pairs(follows, min_jaccard, miss_rate))
    edges = follows.edges.select("src", "dst")
    similar = (
        tiled_join(candidates, edges.toDF("twin_a", "dst"), "twin_a")
        .join(edges.toDF("twin_b", "dst"), ["twin_b", "dst"], "semi")
        .groupBy("twin_a", "twin_b", "size_a", "size_b")
        .agg(count("*").alias("n_shared"))
        .where(_meets_jaccard_threshold(col("n_shared"), min_jaccard))
    )
    exact = (
        members.where("node != twin")
        .select("twin", "twin", "size", "size", "size")
        .distinct()
    )
    pairs = similar.union(exact)
    for side in "ab":
        side_members = members.select("twin", "node").toDF(
            f"twin_{side}", f"node_{side}"
        )
        pairs = tiled_join(materialize(pairs), side_members, f"twin_{side}")
    return _with_jaccard(pairs.where("twin_a != twin_b OR node_a < node_b"))


def _assign_lsh_buckets(
    follows: Graph, min_jaccard: float, miss_rate: float
) -> DataFrame:
    """Assign each ``src`` an LSH ``bucket`` per band, with the bucket's node ``count``.

    Singleton buckets are dropped.
    """
    band_width = max(
        w for w in range(1, 9) if w == 1 or min_jaccard**w >= _MIN_BAND_AGREEMENT
    )
    collision_prob = min(min_jaccard**band_width, 1 - miss_rate)
    n_bands = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    minhashes = [
        F.min(xxhash64(lit(seed), "band", "dst")) for seed in range(band_width)
    ]

    def hash_bands(edges: DataFrame) -> DataFrame:
        return (
            edges.withColumn("band", explode(sequence(lit(1), lit(n_bands))))
            .groupBy("src", "size", "band")
            .agg(xxhash64(*minhashes).alias("bucket"))
            .drop("band")
        )

    # Repartition by src before exploding by band, except for hot keys too large for one task.
    is_hub = col("size") >= HOT_KEY_ROWS.get(follows.spark)
    n_nodes = follows.edges.agg(F.sum(1 / col("size"))).first()[0] or 0
    n_rows = max(follows.estimated_edges, n_nodes * n_bands * band_width)
    n_partitions = choose_partition_count(follows.spark, n_rows)
    non_hubs = follows.edges.where(~is_hub).repartition(n_partitions, "src")
    buckets = materialize(
        hash_bands(non_hubs).unionByName(hash_bands(follows.edges.where(is_hub)))
    )
    bucket_sizes = buckets.groupBy("bucket").count().where("count > 1")
    return materialize(lookup_join(buckets, bucket_sizes, ["bucket"]))


def _generate_candidate_pairs(
    follows: Graph, min_jaccard: float, miss_rate: float
) -> DataFrame:
    """Return pairs that share an LSH bucket and could meet the threshold, smaller set first."""
    members = _assign_lsh_buckets(follows, min_jaccard, miss_rate).withColumn(
        "n_left", col("size")
    )
    is_oversized = col("count") > _MAX_PAIRWISE_BUCKET_SIZE
    oversized = members.where(is_oversized).drop("n_left")
    if not oversized.isEmpty():
        prefixes = oversized.join(_select_prefix_follows(follows, min_jaccard), "src")
        sub_buckets = prefixes.withColumn("bucket", xxhash64("bucket", "dst")).drop(
            "dst"
        )
        members = materialize(members.where(~is_oversized).unionByName(sub_buckets))

    smaller, larger = (
        members.selectExpr(
            "bucket", f"src AS twin_{x}", f"size AS size_{x}", f"n_left AS left_{x}"
        )
        for x in "ab"
    )
    # The smaller set's maximum overlap must meet the threshold even against an equal-sized set.
    same_size = smaller.withColumn("size_b", col("size_a"))
    smaller = same_size.where(
        _meets_jaccard_threshold(col("left_a"), min_jaccard)
    ).drop("size_b")
    return (
        tiled_join(smaller, larger, "bucket")
        .where("size_a < size_b OR (size_a = size_b AND twin_a < twin_b)")
        .where(_meets_jaccard_threshold(least("left_a", "left_b"), min_jaccard))
        .select("twin_a", "twin_b", "size_a", "size_b")
        .distinct()
    )


def _select_prefix_follows(follows: Graph, min_jaccard: float) -> DataFrame:
    """Select a prefix of each node's follows, rarest first, long enough that similar nodes overlap.

    ``n_left`` counts the follows from the current one onwards. At the rarest follow that two nodes
    share, it is an upper bound on their overlap.
    """
    in_degrees = follows.edges.groupBy(col("dst").alias("node")).count()
    edges_with_degree = follows.attach(in_degrees, "dst").materialized().edges
    return (
        OrderedGroups.of_many(edges_with_degree, ["src"], ["count", "dst"])
        .count_before("n_rarer")
        .rows.withColumn("n_left", col("size") - col("n_rarer"))
        .where((col("count") > 1) & (col("n_left") >= min_jaccard * col("size") - 1e-6))
        .select("src", "dst", "n_left")
    )


def _meets_jaccard_threshold(n_shared: Column, min_jaccard: float) -> Column:
    """Check whether ``n_shared`` follows meet the threshold, using exact integer arithmetic."""
    threshold = Fraction(min_jaccard).limit_denominator(1_000_000)
    union_size = col("size_a") + col("size_b") - n_shared
    return n_shared * threshold.denominator >= union_size * threshold.numerator


def _with_jaccard(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "least(node_a, node_b) AS node_a",
        "greatest(node_a, node_b) AS node_b",
        "n_shared",
        "n_shared / (size_a + size_b - n_shared) AS jaccard",
    )
