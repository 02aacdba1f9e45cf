"""Weighted MinHash signatures for multisets of word shingles (Ertl, "BagMinHash").

Each (shingle, level) pair, for levels 1, 2, 3, ..., has its own Poisson process, whose points are
assigned to random slots. A text uses the levels up to the shingle's count, and each slot keeps its
earliest point. The probability that two texts collide in a slot is exactly their weighted Jaccard
similarity.

The processes form a hierarchy: a process covering a range of levels is split in half only if its
first point is early enough to affect the signature, so the cost does not grow with the counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from swayrank.llm.arrays import (
    GOLDEN_GAMMA,
    sum_by_group,
    concat_ranges,
    mark_run_starts,
    mix64,
)
from swayrank.llm.kernels import CHUNK_ROWS
from swayrank.llm.words import Words

_SHINGLE_BITS = np.uint64(64 - (CHUNK_ROWS - 1).bit_length())
"""Number of low bits in a cell that hold the shingle hash. The high bits hold the row index."""


@dataclass(frozen=True)
class ShingleBags:
    """The distinct (row, shingle) ``cells`` of a chunk in ascending order, with their counts."""

    cells: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleBags:
        """Shingle each text. A text shorter than a shingle, even if empty, yields one shingle."""
        words = Words.of(texts)
        starts = words.gram_starts(shingle_words)
        short_rows = np.flatnonzero(words.counts < shingle_words)
        short_hashes = np.full(len(short_rows), GOLDEN_GAMMA)
        for i in range(shingle_words - 1):
            mask = words.counts[short_rows] > i
            short_hashes[mask] = mix64(
                short_hashes[mask] + words.hashes[words.offsets[short_rows[mask]] + i]
            )

        rows = np.concatenate((words.rows[starts], short_rows)).astype(np.uint64)
        hashes = np.concatenate(
            (words.gram_hashes(shingle_words)[starts], short_hashes)
        )
        cells = np.sort(rows << _SHINGLE_BITS | hashes >> (64 - _SHINGLE_BITS))
        run_starts = np.flatnonzero(mark_run_starts(cells))
        cells, counts = cells[run_starts], np.diff(run_starts, append=len(cells))
        row_starts = np.searchsorted(
            cells, np.arange(len(texts), dtype=np.uint64) << _SHINGLE_BITS
        )
        return cls(cells, counts, np.append(row_starts, len(cells)))

    @property
    def rows(self) -> np.ndarray:
        return (self.cells >> _SHINGLE_BITS).view(np.int64)

    @property
    def shingles(self) -> np.ndarray:
        return self.cells & ((np.uint64(1) << _SHINGLE_BITS) - np.uint64(1))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each row, including duplicates."""
        return sum_by_group(self.counts, self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return one hash per row. Equal multisets have equal hashes."""
        cell_hashes = mix64(mix64(self.shingles) + self.counts.astype(np.uint64))
        return sum_by_group(cell_hashes, self.offsets).view(np.int64)

    def similarity(self, other: ShingleBags) -> np.ndarray:
        """Compute the exact row-wise weighted Jaccard similarity with ``other``."""
        idx = np.minimum(np.searchsorted(other.cells, self.cells), len(other.cells) - 1)
        common = np.minimum(self.counts, other.counts[idx]) * (
            other.cells[idx] == self.cells
        )
        intersection = sum_by_group(common, self.offsets)
        return intersection / (self.sizes + other.sizes - intersection)

    def signatures(self, n_slots: int, seed: int = 0) -> np.ndarray:
        """Compute a signature of ``n_slots`` 32-bit values for each text.

        Points are sampled up to a time horizon by which all slots are likely to be filled. Texts
        with an empty slot are retried with the horizon doubled, so the result is the same as
        sampling every point.
        """
        empty = np.iinfo(np.uint64).max
        slots = np.full((len(self.offsets) - 1, n_slots), empty)
        horizons = n_slots * (math.log(n_slots) + 2) / self.sizes
        states = mix64(mix64(self.shingles) + np.uint64(seed))
        pending_rows = np.arange(len(slots))
        while pending_rows.size:
            cells = concat_ranges(
                self.offsets[pending_rows], np.diff(self.offsets)[pending_rows]
            )
            leaves = _expand_leaf_processes(
                self.rows[cells], states[cells], self.counts[cells], horizons
            )
            _run_processes(slots, *leaves, horizons)
            pending_rows = pending_rows[(slots[pending_rows] == empty).any(axis=1)]
            horizons *= 2
        return slots.astype(np.uint32)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive slots, seeded by band index to keep bands distinct."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.tile(np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA, (len(bands), 1))
    for slot in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, slot])
    return keys.view(np.int64)


def _expand_leaf_processes(
    rows: np.ndarray, states: np.ndarray, counts: np.ndarray, horizons: np.ndarray
):
    """Return the row, RNG state and first arrival time of each single-level process.

    The roots are level 1 and the ranges (1, 2], (2, 4], (4, 8] and so on. Ranges above the
    shingle's count or past the row's horizon are pruned. On a split, a random bit decides which
    child inherits the pending point, and its sibling samples a new waiting time from that point.
    """
    leaves = [(rows, states, _to_exponential_times(states))]
    repeated = np.flatnonzero(counts > 1)
    n_roots = np.frexp(counts[repeated] - 1)[1]
    cell, low = repeated.repeat(n_roots), 1 << concat_ranges(0, n_roots)
    width, state = low, mix64(states[cell] ^ low.astype(np.uint64))
    time = _to_exponential_times(state) / width
    while cell.size:
        is_active = (low < counts[cell]) & (time <= horizons[rows[cell]])
        is_leaf, to_split = is_active & (width == 1), is_active & (width > 1)
        leaves.append((rows[cell[is_leaf]], state[is_leaf], time[is_leaf]))

        cell, low, width, state, time = (
            a[to_split] for a in (cell, low, width // 2, state, time)
        )
        child = mix64(state ^ np.uint64(1))
        sibling = mix64(state ^ np.uint64(2))
        is_upper = (mix64(state ^ np.uint64(3)) & np.uint64(1)).view(np.int64)
        low = np.concatenate((low + is_upper * width, low + (1 - is_upper) * width))
        time = np.concatenate((time, time + _to_exponential_times(sibling) / width))
        cell, width, state = (
            np.tile(cell, 2),
            np.tile(width, 2),
            np.concatenate((child, sibling)),
        )
    return map(np.concatenate, zip(*leaves))


def _run_processes(slots, rows, states, times, horizons) -> None:
    """Sample each process in growing batches and update its row's slot minima in place."""
    n_slots, n_drawn = slots.shape[1], 0
    while (active := np.flatnonzero(times <= horizons[rows])).size:
        rows = rows[active]
        states = states[active]
        times = times[active]
        batch_size = 1 + n_drawn // 3
        counters = (
            np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        draws = mix64(states + counters[:, None])
        wait_times = _to_exponential_times(draws)
        arrivals = (
            times + np.cumsum(wait_times, axis=0)
            if batch_size > 1
            else times + wait_times
        )
        points = np.concatenate((times[None], arrivals[:-1]))

        # Pack the time into the high 32 bits and the point ID into the low 32 to order by time.
        point_ids = draws & np.uint64(0xFFFFFFFF)
        values = points.astype(np.float32).view(np.uint32).astype(
            np.uint64
        ) << np.uint64(32)
        values |= point_ids
        values[points > horizons[rows]] = np.iinfo(np.uint64).max
        slot = (point_ids * np.uint64(n_slots) >> np.uint64(32)).view(np.int64)
        np.minimum.at(slots.ravel(), (rows * n_slots + slot).ravel(), values.ravel())
        times = arrivals[-1]
        n_drawn = n_drawn + batch_size


def _to_exponential_times(draws: np.ndarray) -> np.ndarray:
    """Convert the high 32 bits of random values to exponential waiting times with mean 1."""
    return -np.log(((draws >> np.uint64(32)).view(np.int64) + 0.5) / 2**32)
