"""Deduplication of long passages using a sparse suffix array."""

import numpy as np
from pyspark.sql import DataFrame

from swayrank.llm.arrays import mark_run_starts, mix64
from swayrank.llm.passages import Shard, WindowSettings, remove_duplicate_passages

LONG_REPEATS = WindowSettings(min_words=50, anchor_words=16)


def remove_repeated_passages(
    docs: DataFrame, settings: WindowSettings = LONG_REPEATS
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Only suffixes that start at an anchor (see :mod:`swayrank.llm.passages`) are indexed, about one
    in eighteen by default. All copies of a long passage have an anchor at the same offset, so
    sorting the suffixes, comparing neighbours and extending both ways gives exact results.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (code point offsets into
    the original ``text``), replacing columns with the same names. Other columns pass through. Null
    or empty text is unchanged and has 0 words. Rows sharing an id, even identical rows, are not
    deduplicated against each other, and null ids sort last. Empty input produces empty output.
    """
    return remove_duplicate_passages(docs, settings, extended_matches)


def extended_matches(
    shard: Shard, settings: WindowSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans of windows around anchors that also occur in an earlier document.

    Adjacent sorted suffixes share the longest right context, but not always the longest left
    context. Matches are therefore extended left one word at a time, and suffixes with a long enough
    common prefix are re-sorted by left context so that matching windows become adjacent.
    """
    words = shard.words
    order, lcp = _sort_suffixes(shard, settings.min_words)
    anchors = shard.anchor_at[order]
    owners = shard.owners[order]
    n_left = anchors - words.offsets[order]
    n_right = words.offsets[order + 1] - anchors

    starts = []
    context_hashes = np.zeros(len(order), np.uint64)
    for left in range(settings.n_anchor_places):
        right = settings.min_words - left
        run_ids = np.cumsum(lcp < right)
        candidates = np.flatnonzero((n_left >= left) & (n_right >= right))
        candidates = candidates[
            np.lexsort(
                (owners[candidates], context_hashes[candidates], run_ids[candidates])
            )
        ]
        is_first = mark_run_starts(run_ids[candidates], context_hashes[candidates])
        earliest_owners = owners[candidates[is_first]][np.cumsum(is_first) - 1]
        starts.append(anchors[candidates[owners[candidates] > earliest_owners]] - left)
        context_hashes = mix64(context_hashes) + words.hashes.take(
            anchors - left - 1, mode="clip"
        )
    starts = np.concatenate(starts)
    return starts, starts + settings.min_words


def _sort_suffixes(shard: Shard, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return segment indices in suffix order and the longest common prefix (LCP) array in words."""
    positions = shard.anchor_at[:, None] + np.arange(depth)
    in_bounds = positions < shard.words.offsets[1:, None]
    suffixes = shard.words.hashes.take(positions, mode="clip") * in_bounds
    order = np.argsort(suffixes.view(f"S{suffixes.itemsize * depth}").ravel())
    matches_previous = (suffixes[order[1:]] == suffixes[order[:-1]]) & in_bounds[
        order[1:]
    ]
    return order, np.append(
        0, np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)
    )
