"""Tests that substring and passage deduplication match a brute-force sliding window search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swayrank.llm import queries, queries_sql
from swayrank.llm.fm_index import FmIndex, WaveletTree
from swayrank.llm.passages import WindowSettings, remove_duplicate_passages
from swayrank.llm.substring_dedup import long_matches, remove_repeated_substrings
from swayrank.llm.suffix_dedup import remove_repeated_passages
from swayrank.llm.words import WORD_PATTERN
from tests.llm import support
from tests.llm.support import documents, apply_random_edits, generate_text

parametrize_dedup_methods = pytest.mark.parametrize(
    "remove", [remove_repeated_substrings, remove_repeated_passages]
)


def expected_deduplicated_words(
    texts: list[str], window_size: int
) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id, text in enumerate(texts):
        words = re.findall(WORD_PATTERN, text)
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        duplicate_positions = {
            i + j
            for i, window in enumerate(windows)
            if window in seen
            for j in range(window_size)
        }
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        seen.update(windows)
    return retained_words


def collect_words_by_doc_id(df) -> dict[int, list[str]]:
    return {
        i: re.findall(WORD_PATTERN, text)
        for i, text in support.collect_by_doc_id(df, "text").items()
    }


@given(st.lists(st.integers(0, 70), min_size=1, max_size=200), st.data())
@settings(deadline=None)
def test_wavelet_tree_returns_range_minimum(values, data):
    start = data.draw(st.integers(0, len(values) - 1))
    end = data.draw(st.integers(start + 1, len(values)))
    tree = WaveletTree(np.array(values))
    assert tree.minimum(np.array([[start], [end]])) == min(values[start:end])


@given(
    st.lists(st.text("123", min_size=1, max_size=60), min_size=1, max_size=6),
    st.text("123"),
)
@settings(deadline=None)
def test_matching_statistics_return_longest_suffix_match_in_earlier_texts(texts, query):
    texts, n_earlier = [*texts, "123"], len(texts) - 1
    offsets = np.cumsum([0, *map(len, texts)])
    index = FmIndex(np.array(list("".join(texts)), int), offsets, np.arange(len(texts)))
    ends = np.arange(len(query) + 1)
    match_lengths = index.matching_statistics(
        np.array(list(query), int), 0 * ends, ends, 0 * ends + n_earlier
    )
    earlier_text = "0".join(texts[:n_earlier])
    assert match_lengths.tolist() == [
        max(n for n in range(end + 1) if query[end - n : end] in earlier_text)
        for end in ends
    ]


@parametrize_dedup_methods
@pytest.mark.parametrize(
    "shard_words", [200_000, 1_500], ids=["whole anchors", "salted anchors"]
)
def test_dense_repeats_match_brute_force(spark, remove, shard_words):
    rng = random.Random(0)
    separators = [" ", "\n", "\t "]
    texts = [
        "".join(
            rng.choice("abé") + rng.choice(separators) for _ in range(rng.randrange(90))
        )
        for _ in range(120)
    ]
    texts += ["a " * 300, "b a " * 40, "a " * 9]
    result = remove(documents(spark, texts), WindowSettings(8, 3, shard_words))
    assert collect_words_by_doc_id(result) == expected_deduplicated_words(texts, 8)


def test_shard_size_is_bounded_when_all_documents_share_a_passage(spark):
    passage = generate_text(30, seed=-1)
    texts = [
        f"{generate_text(20, i)} {apply_random_edits(passage, i % 3, i)} {generate_text(9, 999 + i)}"
        for i in range(400)
    ]

    def bounded_search(shard, window_settings):
        if len(shard.words) > 4 * window_settings.shard_words:
            raise MemoryError(f"a shard of {len(shard.words)} words")
        return long_matches(shard, window_settings)

    result = remove_duplicate_passages(
        documents(spark, texts), WindowSettings(13, 5, 1_000), bounded_search
    )
    assert collect_words_by_doc_id(result) == expected_deduplicated_words(texts, 13)


@parametrize_dedup_methods
def test_preserves_remaining_whitespace_and_reports_removed_spans(spark, remove):
    passage = generate_text(50, seed=1)
    later_text = f"é😀\tone\n{passage}\n\ntwo  three {passage}"
    row = (
        remove(documents(spark, [(7, later_text), (3, passage)]))
        .where("doc_id = 7")
        .first()
    )
    assert (row.text, row.n_words, row.n_removed) == ("é😀\tone\ntwo  three ", 104, 100)
    assert [later_text[start:end] for start, end in row.removed_spans] == [
        passage,
        passage,
    ]


@parametrize_dedup_methods
def test_handles_edge_cases_and_empty_input(spark, remove):
    result = remove(
        support.create_edge_case_documents(spark, "n_words", "intervals")
    ).cache()
    support.assert_rows_pass_through(result)
    assert sorted(
        map(tuple, result.select("doc_id", "text").collect()), key=repr
    ) == sorted(support.edge_case_documents(), key=repr)
    result.unpersist()
    assert remove(documents(spark, [])).collect() == []


def test_null_doc_id_sorts_last(spark):
    docs = documents(
        spark, [(None, generate_text(20, seed=1)), (2**62, generate_text(20, seed=1))]
    )
    assert support.collect_by_doc_id(remove_repeated_substrings(docs), "n_removed") == {
        None: 20,
        2**62: 0,
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.repeated_substrings, queries_sql.REPEATED_SUBSTRINGS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["substrings", "passages"],
)
def test_query_matches_sql(spark, data_root, query, sql):
    folder = data_root / "sf0.01"
    support.assert_matches_sql(query(spark, str(folder)), sql, folder)
