"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

Identical shingle multisets (bags) are deduplicated first. The rest are assigned to LSH buckets by
banding their BagMinHash signatures. Each bucket member is verified only against the bucket's most
central member, so a group of n copies costs about n comparisons. If a bucket still spans several
clusters, an exact prefix filter finds the remaining matches. Clusters are the connected components
of the match graph.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    struct,
    xxhash64,
)

from swayrank.analytics.components import compute_component_labels
from swayrank.graph import Graph
from swayrank.llm.bag_minhash import ShingleBags, compute_band_keys
from swayrank.llm.kernels import (
    annotate,
    doc_key,
    stage,
    sanitize_utf8,
    temp_column_name,
)
from swayrank.llm.prefix_filter import find_cross_cluster_candidates
from swayrank.operators.contraction import contract
from swayrank.plans.skew import lookup_join, profile_keys
from swayrank.plans.workspace import new_scratch_path, scratch_scope

_SKETCH_SCHEMA = "bag long, bands array<long>"


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingling and LSH settings. Texts match if their similarity is at least ``threshold``.

    The default banding misses 1 in 20,000 matches at a similarity of 0.8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_slots: int = 5
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for each input row.

    ``class_id`` is the smallest id in the cluster, and only that document is not flagged as a
    duplicate. Null ids sort last, ties between texts are broken by hash, and identical input rows
    produce identical output rows. A text shorter than one shingle matches only texts with the same
    words, so null, empty and blank texts form one cluster. Other columns are ignored, and empty
    input produces empty output.
    """
    return _build_clusters(docs, similarity).drop("doc")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one unchanged row per cluster found by :func:`cluster_near_duplicates`."""
    key_col = temp_column_name()
    canonical_keys = (
        _build_clusters(docs, similarity)
        .where("NOT is_duplicate")
        .select(col("doc").alias(key_col))
    )
    distinct_docs = docs.withColumn(key_col, doc_key()).dropDuplicates([key_col])
    return distinct_docs.join(canonical_keys.distinct(), key_col, "semi").drop(key_col)


def _build_clusters(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    keyed_docs = docs.select(
        doc_key().alias("doc"), col("doc_id").cast("long"), sanitize_utf8()
    )
    output_path = new_scratch_path(docs.sparkSession, "classes")
    with scratch_scope(docs.sparkSession):
        sketched_docs = annotate(
            keyed_docs, partial(_compute_sketches, similarity), _SKETCH_SCHEMA, "text"
        )
        sketches = stage(sketched_docs.drop("text"))
        members = stage(_assign_lsh_buckets(sketches))
        candidate_docs = members.groupBy("doc").agg(first("bag").alias("bag"))
        texts = stage(
            keyed_docs.dropDuplicates(["doc"])
            .join(candidate_docs, "doc")
            .select("bag", "text")
        )

        non_representatives = stage(
            _with_bucket_representatives(members).where("bag != leader")
        )
        representative_pairs = non_representatives.selectExpr(
            "bag AS src", "leader AS dst"
        )
        labels = texts.selectExpr("bag", "bag AS label")
        labels = _merge_linked_labels(
            labels, _verify_candidate_pairs(representative_pairs, texts, similarity)
        )

        unresolved_texts = stage(
            texts.join(_find_mixed_bucket_members(non_representatives, labels), "bag")
        )
        if not unresolved_texts.isEmpty():
            candidates = find_cross_cluster_candidates(
                unresolved_texts, similarity.shingle_words, similarity.threshold
            )
            matches = _verify_candidate_pairs(candidates, texts, similarity)
            labels = _merge_linked_labels(
                labels, contract(matches, labels.toDF("node", "label"))
            )
        return stage(_assign_cluster_ids(sketches, labels), output_path)


def _compute_sketches(similarity: SimilaritySettings, texts: pa.Array):
    bags = ShingleBags.of(texts, similarity.shingle_words)
    signatures = bags.signatures(
        similarity.n_bands * similarity.band_slots, similarity.seed
    )
    band_keys = compute_band_keys(signatures, similarity.n_bands)
    return bags.fingerprints(), pa.FixedSizeListArray.from_arrays(
        band_keys.ravel(), band_keys.shape[1]
    )


def _assign_lsh_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct ``bag`` and LSH ``bucket``, excluding singleton buckets.

    Each row includes the bucket's ``size`` and an arbitrary ``doc`` with that bag.
    """
    distinct_bags = stage(
        sketches.select("bag", "doc", "bands").dropDuplicates(["bag"])
    )
    members = distinct_bags.select("bag", "doc", explode("bands").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    return lookup_join(members, shared_buckets, ["bucket"])


def _with_bucket_representatives(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's representative (``leader``), the most central bag.

    Centrality is the total size of a bag's buckets. This favours the original in a group of edited
    copies, since it appears in the greatest number of large buckets.
    """
    centrality = members.groupBy("bag").agg(F.sum("size").alias("centrality"))
    representatives = (
        members.join(centrality, "bag")
        .groupBy("bucket")
        .agg(F.max(struct("centrality", "bag"))["bag"].alias("leader"))
    )
    return lookup_join(members.select("bucket", "bag"), representatives, ["bucket"])


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> Graph:
    """Return a graph of the pairs whose exact weighted Jaccard similarity meets the threshold."""

    def compute_similarity(left, right):
        bags = (
            ShingleBags.of(side, similarity.shingle_words) for side in (left, right)
        )
        return (ShingleBags.similarity(*bags),)

    text_pairs = candidates = stage(pairs.distinct())
    for join_key in ("src", "dst"):
        # Texts can be arbitrarily large, so salt hot keys instead of broadcasting their texts.
        skew_profile = profile_keys(candidates, [join_key], salt_all=True)
        text_pairs = lookup_join(
            text_pairs,
            texts.toDF(join_key, f"{join_key}_text"),
            [join_key],
            profile=skew_profile,
        )
    scored_pairs = annotate(
        text_pairs, compute_similarity, "similarity double", "src_text", "dst_text"
    )
    edges = scored_pairs.where(col("similarity") >= similarity.threshold).select(
        "src", "dst"
    )
    return Graph(stage(edges))


def _merge_linked_labels(labels: DataFrame, matches: Graph) -> DataFrame:
    """Assign one ``label`` to all bags whose labels are in the same connected component."""
    if matches.edges.isEmpty():
        return labels
    components = compute_component_labels(matches).select(
        "node", xxhash64("level", "label")
    )
    joined = lookup_join(
        labels, components.toDF("label", "component"), ["label"], "left"
    )
    return stage(joined.select("bag", coalesce("component", "label").alias("label")))


def _find_mixed_bucket_members(
    non_representatives: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return ``bag`` and ``label`` for non-representatives in buckets where their labels differ."""
    labelled = non_representatives.join(labels, "bag")
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("label") < F.max("label")).alias("is_split"))
        .where("is_split")
    )
    return labels.join(
        lookup_join(non_representatives, mixed_buckets, ["bucket"], "semi"),
        "bag",
        "semi",
    )


def _assign_cluster_ids(sketches: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = stage(
        lookup_join(sketches.drop("bands"), labels, ["bag"], "left").select(
            "doc", "doc_id", coalesce("label", "bag").alias("label")
        )
    )
    canonical_doc = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "doc"))
    clusters = labelled.groupBy("label").agg(
        canonical_doc.alias("first"), count("*").alias("class_size")
    )
    return lookup_join(labelled, stage(clusters), ["label"]).selectExpr(
        "doc",
        "doc_id",
        "first.doc_id AS class_id",
        "class_size",
        "doc != first.doc AS is_duplicate",
    )
