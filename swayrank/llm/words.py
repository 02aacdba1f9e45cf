"""Vectorized tokenization of text batches into flat arrays, with no Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swayrank.llm.arrays import (
    GOLDEN_GAMMA,
    hash_spans,
    counts_to_offsets,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Regular expression equivalent to the tokenization in :meth:`Words.of`."""


@dataclass
class Words:
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``.

    ``offsets[t]`` is the index of the first word of text ``t``.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    _hashes: np.ndarray | None = None

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace, without normalization."""
        data, byte_offsets = _get_utf8_buffers(texts)
        return cls._runs(
            data, byte_offsets, (data != ord(" ")) & ~between(data, "\t", "\r")
        )

    @classmethod
    def plain(cls, texts: pa.Array) -> Words:
        """Split texts into case-insensitive alphanumeric words."""
        data, byte_offsets = _get_utf8_buffers(pc.utf8_lower(texts))
        in_word = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
        lead_idx = np.flatnonzero(data >= 0xC2)
        first, second = data[lead_idx], data[lead_idx + 1]
        latin1_symbols = lead_idx[first == 0xC2]
        punctuation = lead_idx[((first == 0xE2) | (first == 0xE3)) & (second == 0x80)]
        in_word[latin1_symbols[:, None] + np.arange(2)] = False
        in_word[punctuation[:, None] + np.arange(3)] = False
        words = cls._runs(data, byte_offsets, in_word)

        # A sharp s uppercases to SS, so both spellings must have the same hash.
        casefolded = data.copy()
        casefolded[
            lead_idx[(first == 0xC3) & (second == 0x9F)][:, None] + np.arange(2)
        ] = ord("s")
        words._hashes = hash_spans(casefolded, words.starts, words.ends)
        return words

    @classmethod
    def _runs(
        cls, data: np.ndarray, byte_offsets: np.ndarray, in_word: np.ndarray
    ) -> Words:
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(self.n_texts), self.counts)

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = hash_spans(self.data, self.starts, self.ends)
        return self._hashes

    def row_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_idx, side="right") - 1

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the starting word index of every n-gram that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - n + 1, 0))

    def gram_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Only entries at :meth:`gram_starts` are valid."""
        padded = np.concatenate((self.hashes, np.zeros(n, np.uint64)))
        ngram_hashes = self.hashes.copy()
        for shift in range(1, n):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += padded[shift : shift + len(ngram_hashes)]
        return mix64(ngram_hashes)

    def code_points(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within their texts."""
        continuation = np.flatnonzero((self.data & 0xC0) == 0x80)
        starts = self.byte_offsets[rows]
        n_skipped = np.searchsorted(continuation, positions) - np.searchsorted(
            continuation, starts
        )
        return positions - starts - n_skipped

    def select(self, mask: np.ndarray) -> Words:
        """Return the words of the texts selected by a boolean mask."""
        if mask.all():
            return self
        sizes = np.diff(self.byte_offsets)
        word_mask = np.repeat(mask, self.counts)
        byte_offsets = counts_to_offsets(sizes[mask])
        shift = np.repeat(
            self.byte_offsets[:-1][mask] - byte_offsets[:-1], self.counts[mask]
        )
        return Words(
            self.data[np.repeat(mask, sizes)],
            byte_offsets,
            self.starts[word_mask] - shift,
            self.ends[word_mask] - shift,
            counts_to_offsets(self.counts[mask]),
            None if self._hashes is None else self._hashes[word_mask],
        )


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def _get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes and each text's offset. Texts must be non-null."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
