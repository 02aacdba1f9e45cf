"""FM-index over sequences of integer symbols, with vectorized multi-pattern search.

The Burrows-Wheeler transform is stored in a wavelet tree using slightly more than log2(alphabet
size) bits per symbol; the text and its suffix array are discarded. A second tree stores the owner
id of every suffix, so a search can find a match's minimum owner id without locating its
occurrences.
"""

import numpy as np

from swayrank.llm.arrays import counts_to_offsets

_LOW_BIT_MASKS = np.array([(1 << n) - 1 for n in range(64)], np.uint64)


class BitVector:
    """Packed bit vector with constant-time rank queries (number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = counts_to_offsets(np.bitwise_count(self._blocks))
        self.n_zeros = len(bits) - int(self._ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block_indices = positions >> 6
        masked_blocks = self._blocks.take(block_indices) & _LOW_BIT_MASKS.take(
            positions & 63
        )
        return self._ones_before.take(block_indices) + np.bitwise_count(masked_blocks)


class WaveletTree:
    """A wavelet tree stored level by level (Claude and Navarro, "The Wavelet Matrix").

    Ranges are two-row arrays of inclusive starts and exclusive ends.
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        values = values.astype(np.int32)
        for shift in reversed(range(int(values.max()).bit_length())):
            bits = values & (1 << shift) != 0
            self._levels.append((shift, BitVector(bits)))
            values = np.concatenate((values.compress(~bits), values.compress(bits)))

    def follow(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Map positions to the leaves of ``values``, giving their rank plus a per-value offset."""
        for shift, bits in self._levels:
            positions = _descend(
                bits, positions, bits.rank(positions), (values >> shift) & 1
            )
        return positions

    def minimum(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum value in each non-empty range."""
        min_values = np.zeros(ranges.shape[1], np.int64)
        for _, bits in self._levels:
            rank1 = bits.rank(ranges)
            all_ones = (rank1[1] - rank1[0] == ranges[1] - ranges[0]).astype(np.int64)
            ranges = _descend(bits, ranges, rank1, all_ones)
            min_values = 2 * min_values + all_ones
        return min_values


def _descend(
    bits: BitVector, positions: np.ndarray, rank1: np.ndarray, branch: np.ndarray
):
    rank0 = positions - rank1
    return rank0 + branch * (bits.n_zeros + rank1 - rank0)


class FmIndex:
    """FM-index over sequences of symbols >= 1, delimited by ``offsets``, each with an owner id."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray):
        text = np.insert(symbols, offsets[1:], 0)
        lengths = np.diff(offsets) + 1
        suffix_array = _sort_suffixes(text, depth=lengths.max())
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._owners = WaveletTree(np.repeat(owner_ids, lengths)[suffix_array])
        symbol_offsets = counts_to_offsets(np.bincount(text))[:-1]
        alphabet = np.arange(len(symbol_offsets))
        self._leaf_to_row = symbol_offsets - self._preceding.follow(
            np.zeros_like(alphabet), alphabet
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        owner_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``symbols[start:end]`` in the index.

        Only occurrences with an owner id below the query's entry in ``owner_limits`` count. Symbols
        must belong to the index's alphabet. The backward search is vectorized across all queries.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(starts < ends)
        ranges = np.repeat([[0], [self._size]], len(active), axis=1)
        while active.size:
            positions = ends[active] - lengths[active] - 1
            ranges = (
                self._preceding.follow(ranges, symbols[positions])
                + self._leaf_to_row[symbols[positions]]
            )
            is_match = (ranges[0] < ranges[1]) & (
                self._owners.minimum(ranges) < owner_limits[active]
            )
            lengths[active] += is_match
            can_extend = is_match & (positions > starts[active])
            active = active.compress(can_extend)
            ranges = ranges.compress(can_extend, axis=1)
        return lengths


def _sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first ``depth`` symbols of each suffix.

    Each iteration packs as many prefix ranks as fit into an int64 sort key.
    """
    keys, prefix_length = text, 1
    while prefix_length < depth:
        ranks = text if prefix_length == 1 else np.unique(keys, return_inverse=True)[1]
        rank_bits = max(1, int(ranks.max()).bit_length())
        keys = np.zeros(len(text), np.int64)
        for shift in range(0, prefix_length * (63 // rank_bits), prefix_length):
            keys <<= rank_bits
            keys[: max(0, len(text) - shift)] |= ranks[shift:]
        prefix_length *= 63 // rank_bits
    return np.argsort(keys)
