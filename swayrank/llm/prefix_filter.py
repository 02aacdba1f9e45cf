"""Prefix filtering to generate candidate pairs of similar texts with no false negatives.

Shingles are ordered globally by ascending frequency. The overlap of two texts is bounded by the
number of shingles each has left from their first shared shingle onwards, so only a prefix of each
needs to be compared (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection").
Texts that share only boilerplate have none of it in their prefixes and are never paired.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, least, struct

from swayrank.llm.arrays import counts_to_offsets
from swayrank.llm.bag_minhash import ShingleBags
from swayrank.llm.kernels import flat_map_chunks, stage
from swayrank.plans.skew import lookup_join, tiled_join

MAX_COMMON_SHINGLES = 100_000
"""Maximum number of shingle frequencies sent to every task. The rest are looked up with a join."""

_MIN_COMMON_FREQUENCY = 20
_EPSILON = 1e-9


def find_cross_cluster_candidates(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return candidate bag pairs (``src``, ``dst``) covering every similar pair across clusters.

    ``texts`` is a materialised table with one row per ``bag``, its ``text`` and cluster ``label``.
    For each shingle, the largest cluster is never joined with itself, regardless of its size.
    """
    cluster_sizes = stage(texts.groupBy("label").agg(F.count("*").alias("class_size")))
    prefixes = stage(
        _build_prefixes(
            lookup_join(texts, cluster_sizes, ["label"]), shingle_words, threshold
        )
    )
    cross_cluster_shingles = (
        prefixes.groupBy("shingle")
        .agg(
            F.max(struct("class_size", "label"))["label"].alias("largest"),
            (F.min("label") < F.max("label")).alias("is_contested"),
        )
        .where("is_contested")
    )
    overlap_ratio = threshold / (1 + threshold)
    # The smaller text of a similar pair must have enough shingles left to match a text of its own
    # size (the indexing prefix). Two entries that are both outside their indexing prefixes get
    # different join keys and are never paired.
    in_index_prefix = col("rest") >= 2 * overlap_ratio * col("size") - _EPSILON
    entries = stage(
        lookup_join(prefixes, cross_cluster_shingles, ["shingle"]).select(
            (2 * col("shingle")).alias("key"),
            in_index_prefix.cast("int").alias("early"),
            expr("label = largest AS in_largest"),
            struct("bag", "label", "size", "rest").alias("entry"),
        )
    )
    left_entries = entries.where("NOT in_largest").selectExpr(
        "key + 1 - early AS key", "entry AS a"
    )
    right_entries = entries.withColumn(
        "key", expr("explode(sequence(key, key + early))")
    )
    pairs = tiled_join(
        left_entries, right_entries.withColumnRenamed("entry", "b"), "key"
    )
    min_overlap = overlap_ratio * (col("a.size") + col("b.size")) - _EPSILON
    return (
        pairs.where("in_largest OR a.label < b.label")
        .where(least("a.rest", "b.rest") >= min_overlap)
        .selectExpr("least(a.bag, b.bag) AS src", "greatest(a.bag, b.bag) AS dst")
    )


def _build_prefixes(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each bag's prefix shingles that also occur in another bag.

    Each row includes the bag's ``size`` and ``rest``, its shingle count from that position onwards.
    """
    kernel = partial(_explode_shingles, shingle_words)
    shingles = stage(
        flat_map_chunks(texts.select("bag", "text"), kernel, "bag long, shingle long")
    )
    shared_shingles = stage(shingles.groupBy("shingle").count().where("count > 1"))
    is_common = col("count") >= _find_frequency_cutoff(shared_shingles)
    rare_shingles = (
        lookup_join(shingles, shared_shingles.where(~is_common), ["shingle"])
        .groupBy("bag")
        .agg(collect_list(struct("shingle", "count")).alias("others"))
    )
    common_lookup = [
        column.to_numpy()
        for column in shared_shingles.where(is_common).toArrow().columns
    ]
    return flat_map_chunks(
        texts.join(rare_shingles, "bag", "left").select(
            "bag", "label", "class_size", "text", "others"
        ),
        partial(_extract_prefixes, shingle_words, threshold, common_lookup),
        "shingle long, bag long, label long, class_size long, size long, rest long",
    )


def _find_frequency_cutoff(shared_shingles: DataFrame) -> int:
    """Return the lowest frequency cutoff that selects at most ``MAX_COMMON_SHINGLES`` shingles.

    The cutoff is at least ``_MIN_COMMON_FREQUENCY``. The histogram is safe to collect because N
    shingle occurrences have fewer than sqrt(2N) distinct frequencies.
    """
    histogram = shared_shingles.groupBy(col("count").alias("frequency")).count()
    n_shingles = 0
    for frequency, count in sorted(histogram.collect(), reverse=True):
        n_shingles += count
        if n_shingles > MAX_COMMON_SHINGLES:
            return max(frequency + 1, _MIN_COMMON_FREQUENCY)
    return _MIN_COMMON_FREQUENCY


def _explode_shingles(shingle_words: int, bag_ids: pa.Array, texts: pa.Array):
    bags = ShingleBags.of(texts, shingle_words)
    return bag_ids.take(bags.rows), bags.shingles.view(np.int64)


def _extract_prefixes(
    shingle_words, threshold, common, bag_ids, labels, cluster_sizes, texts, others
):
    bags = ShingleBags.of(texts, shingle_words)
    rows = bags.rows
    shingles = bags.shingles.view(np.int64)
    shared_shingles, counts = (
        np.concatenate((common_values, rare_values.to_numpy()))
        for common_values, rare_values in zip(common, others.flatten().flatten())
    )
    lookup_idx = (
        pc.index_in(shingles, pa.array(shared_shingles))
        .fill_null(len(shared_shingles))
        .to_numpy()
    )
    frequency = np.append(counts, 1)[lookup_idx]

    order = np.lexsort((frequency, rows))
    cumulative_counts = counts_to_offsets(bags.counts[order])
    suffix_sizes = cumulative_counts[bags.offsets[rows + 1]] - cumulative_counts[:-1]
    bag_sizes = bags.sizes[rows]
    prefix_mask = (suffix_sizes >= threshold * bag_sizes - _EPSILON) & (
        frequency[order] > 1
    )
    bag_columns = (
        column.take(rows[prefix_mask]) for column in (bag_ids, labels, cluster_sizes)
    )
    return (
        shingles[order[prefix_mask]],
        *bag_columns,
        bag_sizes[prefix_mask],
        suffix_sizes[prefix_mask],
    )
