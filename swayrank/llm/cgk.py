"""Locality-sensitive hashing for edit distance, plus exact edit distance for verification.

The Chakraborty-Goldenberg-Koucky (CGK) embedding is a random walk over a sequence. Each step emits
the current symbol, and a random bit determined by that symbol and the step decides whether to
advance. Walks over similar sequences diverge at an edit and soon resynchronize, so edit distance
maps to Hamming distance, for which a few sampled positions form a locality-sensitive hash.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from swayrank.llm.arrays import mix64

_SAMPLED_STEPS = 3
_TRIALS = 600
_MAX_REPETITIONS = 4_096


@dataclass(frozen=True)
class CgkHasher:
    """Independent repetitions of the CGK embedding.

    For each step and repetition, ``coins`` holds a random hash multiplier and ``sampled`` flags
    whether the step contributes to the key.
    """

    coins: np.ndarray
    sampled: np.ndarray

    @classmethod
    def draw(cls, length: int, repetitions: int, rng: np.random.Generator) -> CgkHasher:
        """Create a random hasher that samples one step from each third of the walk.

        A walk advances every other step on average, so it takes about ``2 * length`` steps.
        """
        n_steps = max(2 * length, _SAMPLED_STEPS)
        coins = rng.integers(
            2**64, size=(n_steps, repetitions), dtype=np.uint64
        ) | np.uint64(1)
        sampled = np.zeros(coins.shape, bool)
        for segment in np.array_split(np.arange(n_steps), _SAMPLED_STEPS):
            sampled[rng.choice(segment, repetitions), np.arange(repetitions)] = True
        return cls(coins, sampled)

    @classmethod
    def for_recall(
        cls, length: int, n_edits: int, recall: float, rng: np.random.Generator
    ) -> CgkHasher:
        """Create a hasher with the fewest repetitions that reach the target ``recall``.

        Recall is estimated as the collision rate of simulated pairs that are ``n_edits`` apart.
        """
        originals, edited = _sample_edited_pairs(length, n_edits, rng)
        repetitions = 32
        while repetitions <= _MAX_REPETITIONS:
            hasher = cls.draw(length, repetitions, rng)
            collided = np.logical_or.accumulate(
                hasher.keys(originals) == hasher.keys(edited)
            )
            n_required = np.count_nonzero(collided.mean(axis=1) < recall) + 1
            if n_required <= repetitions:
                return cls(hasher.coins[:, :n_required], hasher.sampled[:, :n_required])
            repetitions *= 2
        raise ValueError(
            f"{n_edits} edits in {length} words are too many for recall {recall}"
        )

    @property
    def repetitions(self) -> int:
        return self.coins.shape[1]

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute an LSH key per repetition and row of 64-bit symbols. Symbol 0 halts the walk."""
        padded = np.pad(windows, ((0, 0), (0, 1)))
        positions = np.tile(
            np.arange(len(padded)) * padded.shape[1], (self.repetitions, 1)
        )
        keys = np.tile(self.coins[0][:, None], len(padded))
        for coins, sampled in zip(self.coins, self.sampled):
            symbols = padded.take(positions)
            keys[sampled] = mix64(keys[sampled] + symbols[sampled])
            positions += (symbols * coins[:, None] >> np.uint64(63)).view(np.int64)
        return keys


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses Myers's bit-vector algorithm, which tracks positive and negative vertical (``v_*``) and
    horizontal (``h_*``) deltas of the distance matrix.
    """
    match_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        matches = match_masks.get(symbol, 0)
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance


def _sample_edited_pairs(length: int, n_edits: int, rng: np.random.Generator):
    """Generate random windows and the windows at the same positions after random edits."""
    originals = rng.integers(
        1, 2**64, size=(_TRIALS, length + n_edits), dtype=np.uint64
    )
    edited = originals.tolist()
    for row in edited:
        positions = np.sort(rng.choice(length, n_edits, replace=False))[::-1].tolist()
        for pos, edit_type in zip(positions, rng.integers(3, size=n_edits).tolist()):
            new_symbol = row[pos] ^ 0x5555555555555555
            row[pos : pos + 1] = ([], [new_symbol], [new_symbol, row[pos]])[edit_type]
    return originals[:, :length], np.array([row[:length] for row in edited], np.uint64)
