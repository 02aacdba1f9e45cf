"""Tests that the vectorized kernels match pure Python references on arbitrary text."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from swayrank.llm import text_stats
from swayrank.llm.kernels import CHUNK_BYTES, CHUNK_ROWS, iter_chunks
from swayrank.llm.words import WORD_PATTERN, Words

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "😀",
    "#",
    "7",
    "Q",
    "longerthan8",
    " ",
    " ",
    "\n",
    "\r",
    "\xa0",
    "\0",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), min_size=1
)


def expected_counts(text: str) -> list[int]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for j in range(3)
            }
        ),
        sum(not re.search("[A-Za-z]|[^\0-\x7f]", word) for word in words),
    ]


def counts(words: Words) -> list[list[int]]:
    count_fns = (
        text_stats.word_chars,
        text_stats.symbols,
        text_stats.duplicate_lines,
        text_stats.repeated_words,
        text_stats.letterless_words,
    )
    return np.column_stack(
        [words.counts, *(count_fn(words) for count_fn in count_fns)]
    ).tolist()


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_counts_match_reference_before_and_after_filtering(texts):
    words = Words.of(pa.array(["cut off", *texts]).slice(1))
    assert counts(words) == [expected_counts(text) for text in texts]
    even_mask = np.arange(len(texts)) % 2 == 0
    assert counts(words.select(even_mask)) == [
        expected_counts(text) for text in texts[::2]
    ]


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_word_hashes_are_consistent_and_collision_free(texts):
    words = [word for text in texts for word in re.findall(WORD_PATTERN, text)]
    hashes = Words.of(pa.array(texts)).hashes.tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_normalized_words_ignore_case_and_punctuation():
    words = Words.plain(pa.array(["“Große\xa0Tür”—ÉTÉ, 42!", "GROSSE tür été 42"]))
    assert words.counts.tolist() == [4, 4]
    assert words.hashes[:4].tolist() == words.hashes[4:].tolist()


def test_chunks_respect_size_limits_and_preserve_all_rows():
    texts = [None, "x" * (CHUNK_BYTES + 1), *["y" * 1_000] * 2_000, *[""] * 9_000]
    chunks = [chunk.to_pylist() for (chunk,) in iter_chunks(pa.array(texts))]
    assert [text for chunk in chunks for text in chunk] == [
        text or "" for text in texts
    ]
    assert all(len(chunk) <= CHUNK_ROWS for chunk in chunks)
    assert all(
        len(chunk) == 1 or len("".join(chunk)) <= CHUNK_BYTES for chunk in chunks
    )


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # The bytes are intentionally invalid UTF-8.
    docs = spark.sql("SELECT string(x'61ff20c3') AS text")
    assert text_stats.with_text_stats(docs).select("n_words", "word_chars").first() == (
        2,
        3,
    )
