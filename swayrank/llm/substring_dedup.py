"""Word-level substring deduplication using one compressed FM-index per shard."""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from swayrank.llm.arrays import concat_ranges
from swayrank.llm.fm_index import FmIndex
from swayrank.llm.passages import Shard, WindowSettings, remove_duplicate_passages

SHORT_REPEATS = WindowSettings(min_words=13, anchor_words=5)


def remove_repeated_substrings(
    docs: DataFrame, settings: WindowSettings = SHORT_REPEATS
) -> DataFrame:
    """Remove substrings of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Each shard (see :mod:`swayrank.llm.passages`) is indexed, and its document segments are matched
    against the index by backward search. This gives the longest earlier match ending at each word,
    and those that reach the threshold are removed from ``text``. Matching uses the original input.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (code point offsets into
    the original text), replacing columns with the same names. Other columns pass through. Null or
    empty text is unchanged and has 0 words. Rows sharing an id, even identical rows, are not
    deduplicated against each other, and null ids sort last. Empty input produces empty output.
    """
    return remove_duplicate_passages(docs, settings, long_matches)


def long_matches(
    shard: Shard, settings: WindowSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end positions of matches at least ``min_words`` long."""
    words, owners = shard.words, shard.owners
    symbols = 1 + pc.dictionary_encode(words.hashes).indices.to_numpy().astype(np.int64)
    index = FmIndex(symbols, words.offsets, owners)
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    suffix_lengths = index.matching_statistics(symbols, starts, ends, owners)

    # Skip inner positions when the whole segment matches, since that match already covers them.
    n_inner = np.where(
        suffix_lengths < words.counts, words.counts - settings.min_words, 0
    )
    inner_ends = concat_ranges(starts + settings.min_words, n_inner)
    inner_lengths = index.matching_statistics(
        symbols, starts.repeat(n_inner), inner_ends, owners.repeat(n_inner)
    )
    ends = np.concatenate((ends, inner_ends))
    lengths = np.concatenate((suffix_lengths, inner_lengths))
    is_long = lengths >= settings.min_words
    return (ends - lengths)[is_long], ends[is_long]
