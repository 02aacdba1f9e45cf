"""Benchmark decontamination: find exact and near-exact copies of benchmark items in documents.

Items of similar length share a window size. Document windows are hashed with repeated random
walks (:mod:`swayrank.llm.cgk`) and looked up in the item index, and every candidate match is
verified with the exact word-level edit distance. The index is shipped to the executors to avoid
shuffling the documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    octet_length,
    sort_array,
    struct,
)

from swayrank.llm.arrays import counts_to_offsets, concat_ranges, mark_run_starts
from swayrank.llm.cgk import CgkHasher, substring_edit_distance
from swayrank.llm.kernels import annotate, doc_key, sanitize_utf8, temp_column_name
from swayrank.llm.words import Words
from swayrank.plans.ordering import OrderedGroups
from swayrank.plans.workspace import materialize, new_scratch_path

_MATCHES_SCHEMA = "matches array<struct<item_id: long, edits: int>>"

_WINDOW_SIZE_RATIO = 1.25
_LONG_ITEM_WINDOW = 32
_NGRAM_SIZE = 3
_KEY_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class MatchSettings:
    """Settings for fuzzy matching of benchmark items against documents.

    The maximum edit distance is ``max_edit_share`` times the item's word count, rounded down.
    Exact copies are always found; copies at the maximum distance are found with ``target_recall``.
    Items shorter than ``min_item_words`` are too short to indicate contamination and never match.
    A benchmark larger than ``block_bytes`` is indexed in blocks of that size, each of which
    requires a full scan of the documents.
    """

    max_edit_share: float = 0.15
    target_recall: float = 0.98
    min_item_words: int = 4
    block_bytes: int = 4 << 20
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.max_edit_share < 1 and 0 < self.target_recall < 1):
            raise ValueError(
                "max_edit_share and target_recall must lie between 0 and 1"
            )
        if self.min_item_words < 1:
            raise ValueError("min_item_words must be at least 1")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Flag documents that contain benchmark items.

    Adds a boolean ``contaminated`` column and a ``matches`` column listing each ``item_id`` found
    in the text with its minimum edit distance (``edits``).

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case and punctuation.
    Null or empty texts on either side never match, null item ids are reported as null, and
    duplicate items are reported once. An empty benchmark flags no documents. Each row of ``docs``
    is searched independently and in full. Input columns are preserved, except that existing
    ``contaminated`` and ``matches`` columns are overwritten.
    """
    items_df = benchmark.select(col("item_id").cast("long"), sanitize_utf8()).where(
        "text != ''"
    )
    n_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    if n_bytes <= settings.block_bytes:
        matched_df = _match_items(docs, items_df, settings)
    else:
        matched_df = _match_items_in_blocks(docs, items_df, n_bytes, settings)
    return matched_df.withColumn("contaminated", F.size("matches") > 0)


def _match_items(
    docs: DataFrame, items_df: DataFrame, settings: MatchSettings
) -> DataFrame:
    item_ids, texts = (column.combine_chunks() for column in items_df.toArrow().columns)
    index = ItemIndex.of(item_ids.to_pylist(), texts, settings)
    return annotate(
        docs, lambda chunk: (index.matches(chunk),), _MATCHES_SCHEMA, sanitize_utf8()
    )


def _match_items_in_blocks(
    docs: DataFrame, items_df: DataFrame, n_bytes: int, settings: MatchSettings
) -> DataFrame:
    """Match a large benchmark one block at a time, writing only the matches from each pass.

    A block can exceed ``block_bytes`` by at most one item.
    """
    ordered_items = OrderedGroups.of_few(items_df.distinct(), [], ["item_id", "text"])
    offsets_df = materialize(
        ordered_items.sum_before("offset", octet_length("text")).rows
    )
    matches_path = new_scratch_path(docs.sparkSession, "matches")
    for offset in range(0, n_bytes, settings.block_bytes):
        block_df = offsets_df.where(
            col("offset").between(offset, offset + settings.block_bytes - 1)
        )
        matched_df = _match_items(docs, block_df.select("item_id", "text"), settings)
        exploded_df = matched_df.select(doc_key().alias("doc"), inline("matches"))
        exploded_df.write.parquet(matches_path, mode="append")

    key_col = temp_column_name()
    matches_col = temp_column_name()
    per_doc_df = (
        docs.sparkSession.read.parquet(matches_path)
        .groupBy("doc", "item_id")
        .agg(F.min("edits").alias("edits"))
        .groupBy("doc")
        .agg(sort_array(collect_list(struct("item_id", "edits"))))
    )
    joined_df = docs.withColumn(key_col, doc_key()).join(
        per_doc_df.toDF(key_col, matches_col), key_col, "left"
    )
    return joined_df.withColumn("matches", coalesce(matches_col, array())).drop(
        key_col, matches_col
    )


@dataclass(frozen=True)
class ItemIndex:
    """Index of benchmark items, with one lookup table per window size."""

    item_ids: list[int | None]
    symbols: np.ndarray
    offsets: np.ndarray
    max_edits: np.ndarray
    tables: list[_WindowTable]

    @classmethod
    def of(
        cls, item_ids: list[int | None], texts: pa.Array, settings: MatchSettings
    ) -> ItemIndex:
        words = Words.plain(texts)
        max_edits = np.floor(settings.max_edit_share * words.counts + 1e-9).astype(
            np.int64
        )
        items_by_window_size = defaultdict(list)
        for item in np.flatnonzero(words.counts >= settings.min_item_words).tolist():
            items_by_window_size[
                _choose_window_size(words.offsets[item + 1] - words.offsets[item])
            ].append(item)
        tables = [
            _WindowTable.of(words, np.array(items), max_edits[items], size, settings)
            for size, items in items_by_window_size.items()
        ]
        return cls(item_ids, words.hashes, words.offsets, max_edits, tables)

    def matches(self, texts: pa.Array) -> list[list[tuple[int | None, int]]]:
        """Return each text's verified (item id, minimum edit distance) pairs, sorted by id."""
        words = Words.plain(texts)
        ngram_hashes = (words.gram_hashes(_NGRAM_SIZE) >> np.uint64(1)).view(np.int64)
        min_edits: list[dict] = [{} for _ in range(len(texts))]
        for table in self.tables:
            for row, item, first_start, last_start in table.collisions(
                words, ngram_hashes
            ):
                pattern = self.symbols[
                    self.offsets[item] : self.offsets[item + 1]
                ].tolist()
                margin = table.size + self.max_edits[item]
                start = max(words.offsets[row], first_start - margin)
                end = min(words.offsets[row + 1], last_start + len(pattern) + margin)
                edits = substring_edit_distance(
                    pattern, words.hashes[start:end].tolist()
                )
                if edits <= self.max_edits[item]:
                    item_id = self.item_ids[item]
                    min_edits[row][item_id] = min(
                        edits, min_edits[row].get(item_id, edits)
                    )
        return [
            sorted(row.items(), key=lambda m: (m[0] is not None, m))
            for row in min_edits
        ]


@dataclass(frozen=True)
class _WindowTable:
    """Sorted hash key lookup table for items split into windows (tiles) of ``size`` words."""

    size: int
    hashes: CgkHasher
    keys: np.ndarray
    key_tile: np.ndarray
    tile_item: np.ndarray
    tile_offset: np.ndarray
    known_grams: np.ndarray
    min_known_grams: int

    @classmethod
    def of(
        cls,
        words: Words,
        items: np.ndarray,
        max_edits: np.ndarray,
        size: int,
        settings: MatchSettings,
    ) -> _WindowTable:
        rng = np.random.default_rng([settings.seed, size])
        typical_edits = math.ceil(settings.max_edit_share * size)
        hasher = CgkHasher.for_recall(size, typical_edits, settings.target_recall, rng)

        lengths = words.counts[items]
        n_tiles = -(-lengths // size)
        tile_item = items.repeat(n_tiles)
        tile_offset = np.minimum(
            size * concat_ranges(0, n_tiles), lengths.repeat(n_tiles) - size
        )
        keys = hasher.keys(
            _extract_windows(words, words.offsets[tile_item] + tile_offset, size)
        ).ravel()
        order = np.argsort(keys)
        key_tile = (order % len(tile_item)).astype(np.int32)

        ngram_starts = concat_ranges(
            words.offsets[items], np.maximum(lengths - _NGRAM_SIZE + 1, 0)
        )
        ngram_hashes = words.gram_hashes(_NGRAM_SIZE)[ngram_starts] >> np.uint64(1)
        ngram_filter = np.zeros(1 << (32 * len(ngram_hashes)).bit_length(), bool)
        ngram_filter[ngram_hashes.view(np.int64) & (len(ngram_filter) - 1)] = True
        # Pigeonhole principle: one of an item's disjoint tiles has at most the average edit count.
        min_hits = (
            size
            - _NGRAM_SIZE
            + 1
            - _NGRAM_SIZE * int(np.max(max_edits // (lengths // size)))
        )
        return cls(
            size,
            hasher,
            keys[order],
            key_tile,
            tile_item,
            tile_offset,
            ngram_filter,
            min_hits,
        )

    def collisions(
        self, words: Words, ngram_hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, item, first start, last start) for each range of candidate match starts."""
        candidate_starts = self._viable_windows(words, ngram_hashes)
        batch_size = max(1, _KEY_BATCH_SIZE // self.hashes.repetitions)
        for batch_start in range(0, len(candidate_starts), batch_size):
            starts = candidate_starts[batch_start : batch_start + batch_size]
            keys = self.hashes.keys(_extract_windows(words, starts, self.size)).ravel()
            lower_bounds = np.searchsorted(self.keys, keys)
            hits = np.flatnonzero(self.keys.take(lower_bounds, mode="clip") == keys)
            counts = (
                np.searchsorted(self.keys, keys[hits], side="right")
                - lower_bounds[hits]
            )
            tiles = self.key_tile[concat_ranges(lower_bounds[hits], counts)]
            hit_starts = starts[hits % len(starts)].repeat(counts)

            candidates = (
                words.row_of(hit_starts),
                self.tile_item[tiles],
                hit_starts - self.tile_offset[tiles],
            )
            rows, items, match_starts = np.stack(candidates)[
                :, np.lexsort(candidates[::-1])
            ]
            is_first = mark_run_starts(rows, items) | (
                np.diff(match_starts, prepend=0) > self.size
            )
            ranges = (
                rows[is_first],
                items[is_first],
                match_starts[is_first],
                match_starts[np.roll(is_first, -1)],
            )
            yield from zip(*(values.tolist() for values in ranges))

    def _viable_windows(self, words: Words, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return the start positions of windows that pass the trigram count filter.

        An edit changes at most three trigrams, so windows with too few trigram hits cannot match.
        """
        n_ngrams = self.size - _NGRAM_SIZE + 1
        if self.min_known_grams <= 0:
            return np.arange(len(words))
        is_hit = self.known_grams.take(ngram_hashes & (len(self.known_grams) - 1))
        prefix_sums = counts_to_offsets(np.append(is_hit, np.zeros(n_ngrams - 1, bool)))
        starts = np.flatnonzero(
            prefix_sums[n_ngrams:] - prefix_sums[:-n_ngrams] >= self.min_known_grams
        )
        ngram_limits = words.offsets[words.row_of(starts) + 1] - _NGRAM_SIZE + 1
        ends = np.clip(ngram_limits, starts, starts + n_ngrams)
        return starts[prefix_sums[ends] - prefix_sums[starts] >= self.min_known_grams]


def _choose_window_size(n_words: int) -> int:
    """Return a window size within 25% of the item length, or a fixed size for long items.

    Long items are split into tiles because the random walks would diverge over a longer window.
    """
    if n_words >= 2 * _LONG_ITEM_WINDOW:
        return _LONG_ITEM_WINDOW
    return min(
        int(n_words),
        math.ceil(_WINDOW_SIZE_RATIO ** int(math.log(n_words, _WINDOW_SIZE_RATIO))),
    )


def _extract_windows(words: Words, starts: np.ndarray, size: int) -> np.ndarray:
    """Return ``size`` word hashes from each start position, zero-padded past the end of a text."""
    positions = starts[:, None] + np.arange(size)
    text_ends = words.offsets[words.row_of(starts) + 1]
    return words.hashes.take(positions, mode="clip") * (positions < text_ends[:, None])
