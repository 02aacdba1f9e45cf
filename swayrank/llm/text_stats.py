"""Structural text statistics. Each counting function returns one value per text."""

import numpy as np
from pyspark.sql import DataFrame

from swayrank.llm.arrays import GOLDEN_GAMMA, sum_by_group, hash_spans, mark_run_starts
from swayrank.llm.kernels import annotate, sanitize_utf8
from swayrank.llm.words import Words, between

SYMBOLS = "#*$%&|<>"


def with_text_stats(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    All are 0 for null or empty ``text``. Existing columns with the same names are replaced.
    """

    def compute_stats(texts):
        words = Words.of(texts)
        counters = word_chars, symbols, duplicate_lines, repeated_words
        return words.counts, *(count(words) for count in counters)

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return annotate(docs, compute_stats, schema, sanitize_utf8())


def word_chars(words: Words) -> np.ndarray:
    """Count the code points inside words."""
    continuation_bytes = _count_bytes(words, (words.data & 0xC0) == 0x80)
    return sum_by_group(words.ends - words.starts, words.offsets) - continuation_bytes


def count_characters(words: Words, characters: str) -> np.ndarray:
    """Count occurrences of the given ASCII characters."""
    mask = np.zeros(len(words.data), bool)
    for character in characters:
        mask |= words.data == ord(character)
    return _count_bytes(words, mask)


def symbols(words: Words) -> np.ndarray:
    return count_characters(words, SYMBOLS)


def count_uppercase(words: Words) -> np.ndarray:
    return _count_bytes(words, between(words.data, "A", "Z"))


def count_digits(words: Words) -> np.ndarray:
    return _count_bytes(words, between(words.data, "0", "9"))


def letterless_words(words: Words) -> np.ndarray:
    """Count words that contain only non-alphabetic ASCII characters."""
    is_letter = between(words.data | 0x20, "a", "z") | (words.data >= 0x80)
    return words.counts - sum_by_group(
        np.logical_or.reduceat(is_letter, words.starts), words.offsets
    )


def count_consecutive_duplicate_words(words: Words) -> np.ndarray:
    """Count words that equal the preceding word."""
    starts = words.gram_starts(2)
    duplicate_starts = starts[words.hashes[starts] == words.hashes[starts + 1]]
    return np.diff(np.searchsorted(duplicate_starts, words.offsets))


def lines(words: Words) -> np.ndarray:
    """Count lines that contain at least one word."""
    return np.diff(np.searchsorted(_find_line_spans(words)[0], words.byte_offsets))


def duplicate_lines(words: Words) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    starts, ends = _find_line_spans(words)
    rows = np.searchsorted(words.byte_offsets, starts, side="right") - 1
    order, is_first = _group_hashes_by_text(hash_spans(words.data, starts, ends), rows)
    return np.bincount(rows[order[~is_first]], minlength=words.n_texts)


def repeated_words(words: Words, n: int = 3) -> np.ndarray:
    """Count words covered by n-grams that repeat within a text, including the first occurrence."""
    starts = words.gram_starts(n)
    order, is_first = _group_hashes_by_text(
        words.gram_hashes(n)[starts], words.rows[starts]
    )
    repeated_starts = starts[order[~(is_first & np.roll(is_first, -1))]]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeated_starts[:, None] + np.arange(n)] = True
    return sum_by_group(is_repeated, words.offsets)


def _count_bytes(words: Words, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_offsets))


def _find_line_spans(words: Words) -> tuple[np.ndarray, np.ndarray]:
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate((words.byte_offsets[:-1], newlines + 1)))
    ends = np.sort(np.concatenate((words.byte_offsets[1:], newlines)))
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    return starts[has_word], ends[has_word]


def _group_hashes_by_text(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups equal hashes within each text, and a mask of group starts."""
    keys = hashes + rows.astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    return order, mark_run_starts(keys[order])
