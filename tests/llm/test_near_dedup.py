"""Tests that MinHash estimates weighted Jaccard similarity and clusters match brute force."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from swayrank.llm import prefix_filter, queries
from swayrank.llm.bag_minhash import ShingleBags
from swayrank.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tests.llm import support
from tests.llm.support import documents, apply_random_edits, generate_text


def shingles(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def find_similar_pairs(texts: dict[int, str]) -> set[tuple[int, int]]:
    bags = {doc_id: shingles(text) for doc_id, text in sorted(texts.items())}
    sizes = {doc_id: bag.total() for doc_id, bag in bags.items()}
    return {
        (a, b)
        for a, b in combinations(bags, 2)
        if 5 * min(sizes[a], sizes[b]) >= 4 * max(sizes[a], sizes[b])
        and 9 * (bags[a] & bags[b]).total() >= 4 * (sizes[a] + sizes[b])
    }


def expected_clusters(texts: dict[int, str]) -> dict[int, int]:
    clusters = {doc_id: doc_id for doc_id in texts}
    for pair in find_similar_pairs(texts):
        min_id, max_id = sorted(clusters[doc_id] for doc_id in pair)
        clusters = {
            doc_id: min_id if cluster_id == max_id else cluster_id
            for doc_id, cluster_id in clusters.items()
        }
    return clusters


@pytest.mark.parametrize(
    "left, right, similarity",
    [
        ("a b c d", "a b c e", 3 / 5),
        ("a " * 11 + "b " * 3, "a " * 13 + "b c", 12 / 17),
        ("a " * 700, "a " * 1_000, 0.7),
        ("a b", "c d", 0.0),
    ],
    ids=["sets", "small counts", "large counts", "disjoint"],
)
def test_signature_match_rate_estimates_weighted_jaccard(left, right, similarity):
    bags = [ShingleBags.of(pa.array([text]), 1) for text in (left, right)]
    assert ShingleBags.similarity(*bags) == pytest.approx(similarity)
    matches = [
        bags[0].signatures(512, seed) == bags[1].signatures(512, seed)
        for seed in range(40)
    ]
    assert np.mean(matches) == pytest.approx(similarity, abs=0.012)


def test_signature_is_independent_of_other_texts_in_chunk():
    texts = [
        generate_text(300, seed=1),
        "",
        "a a a a a a a a",
        generate_text(9, seed=2),
    ]
    unbatched_signatures = [
        ShingleBags.of(pa.array([text]), 5).signatures(125)[0] for text in texts
    ]
    assert np.array_equal(
        ShingleBags.of(pa.array(texts), 5).signatures(125), unbatched_signatures
    )


def test_clusters_match_brute_force(spark, either_plan):
    original = generate_text(150, seed=1)
    footer = generate_text(100, seed=2)
    texts = [apply_random_edits(original, i % 9, seed=i) for i in range(60)]
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], 2, seed=100 + step))
    texts += [f"{generate_text(30, seed=200 + i // 2)} {footer} {i}" for i in range(30)]
    texts += ["la di " * 50, "la di " * 55, "la di " * 200]
    result = cluster_near_duplicates(documents(spark, texts)).collect()
    expected = expected_clusters(dict(enumerate(texts)))
    assert {row.doc_id: row.class_id for row in result} == expected
    sizes = Counter(expected.values())
    assert all(row.class_size == sizes[row.class_id] for row in result)
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in result)


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(104, seed=1).split()
    other_words = generate_text(104, seed=2).split()
    texts = [
        " ".join(part) for part in (words, words[:84], other_words, other_words[:83])
    ]
    clusters = support.collect_by_doc_id(
        cluster_near_duplicates(documents(spark, texts)), "class_id"
    )
    assert clusters == {0: 0, 1: 0, 2: 2, 3: 3}


@pytest.mark.parametrize("max_common", [100_000, 7])
def test_prefix_filter_keeps_similar_pairs_and_skips_boilerplate(
    spark, monkeypatch, max_common
):
    monkeypatch.setattr(prefix_filter, "MAX_COMMON_SHINGLES", max_common)
    footer = generate_text(100, seed=-1)
    texts = {
        i: f"{i} {generate_text(20, seed=i // 2 + 2)} {footer}" for i in range(200)
    }
    rows = [(i, i, text) for i, text in texts.items()]
    df = spark.createDataFrame(rows, "bag long, label long, text string")
    pairs = prefix_filter.find_cross_cluster_candidates(df, 5, 0.8).distinct().collect()
    assert set(map(tuple, pairs)) == find_similar_pairs(texts)


def test_prefix_filter_avoids_join_explosion_on_boilerplate(spark, monkeypatch):
    join_results = []
    original_join = prefix_filter.tiled_join

    def record_join(*args):
        join_results.append(original_join(*args))
        return join_results[-1]

    monkeypatch.setattr(prefix_filter, "tiled_join", record_join)
    footer = generate_text(89, seed=0)
    rows = [
        (i, i, " ".join([*(f"w{i}.{j}" for j in range(15)), footer]))
        for i in range(1, 300)
    ]
    df = spark.createDataFrame(
        [*rows, (0, 0, footer)], "bag long, label long, text string"
    )
    pairs = prefix_filter.find_cross_cluster_candidates(df, 5, 0.8).distinct().collect()
    assert sorted(pairs) == [(0, i) for i in range(1, 300)]
    assert join_results[0].count() < 20 * 300


def test_handles_edge_cases_and_empty_input(spark):
    docs = support.create_edge_case_documents(spark, "class_id", "bag")
    assert Counter(map(tuple, cluster_near_duplicates(docs).collect())) == {
        (1, 1, 3, False): 1,
        (2, 1, 3, True): 1,
        (3, 1, 3, True): 1,
        (4, 4, 1, False): 1,
        (5, 5, 2, False): 2,
        (6, 6, 1, False): 2,
        (None, None, 1, False): 1,
        (9, 9, 1, False): 1,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 6, 6, None, 9]
    )
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    folder = str(data_root / "sf0.001")
    texts = support.collect_by_doc_id(
        queries.read_table(spark, folder, "documents"), "text"
    )
    assert support.collect_by_doc_id(
        queries.find_near_duplicates(spark, folder), "class_id"
    ) == expected_clusters(texts)
