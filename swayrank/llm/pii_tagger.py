"""A character-level PII tagger that uses sliding windows to handle texts of any length."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from swayrank.llm.arrays import counts_to_offsets, concat_ranges, mark_run_starts
from swayrank.llm.bilstm_crf import BiLstmCrf
from swayrank.llm.pii_patterns import PII_KINDS, Span

CORE, MARGIN = 208, 24
"""Each window tags ``CORE`` characters, with ``MARGIN`` characters of context on each side."""

N_SYMBOLS = 129
N_TAGS = 1 + 2 * len(PII_KINDS)
"""BIO tagging: 0 is outside, and kind k uses 2k + 1 for beginning and 2k + 2 for inside."""

_WINDOW_BATCH_SIZE = 1_024
_SYMBOL_LOOKUP = np.array(
    [ord("0") if chr(c).isdigit() else ord(chr(c).lower()) for c in range(N_SYMBOLS)],
    np.uint8,
)


def encode_text(text: str) -> np.ndarray:
    """Encode each code point as a lowercased symbol, mapping digits to "0" and non-ASCII to 128."""
    return _SYMBOL_LOOKUP.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )


def spans_to_tags(length: int, spans: list[Span]) -> np.ndarray:
    """Convert spans to per-character BIO tags, clipping any that extend beyond the text."""
    tags = np.zeros(length, np.int8)
    for kind, start, end in spans:
        tags[max(start, 0) : max(end, 0)] = 2 * PII_KINDS.index(kind) + 2
        if 0 <= start < min(end, length):
            tags[start] -= 1
    return tags


def allowed_transitions() -> np.ndarray:
    """Return the BIO transition mask: an I tag may only follow a B or I tag of the same kind."""
    prev_tag, next_tag = np.ogrid[:N_TAGS, :N_TAGS]
    return (
        (next_tag == 0)
        | (next_tag % 2 == 1)
        | (prev_tag == next_tag)
        | (prev_tag == next_tag - 1)
    )


@dataclass(frozen=True)
class PiiTagger:
    """Predicts PII spans with a trained network. Returns no spans if ``network`` is None."""

    network: BiLstmCrf | None = None

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Return the predicted spans for each text, sorted by start.

        Each text is split into overlapping windows that are decoded independently. Each run of
        adjacent windows with detections is then decoded again as one sequence from the emission
        scores of their cores, so predictions are consistent and spans can cross window boundaries.
        """
        predictions: list[list[Span]] = [[] for _ in texts]
        lengths = np.array([len(text) for text in texts], np.int64)
        n_windows = -(-lengths // CORE)
        if self.network is None or not n_windows.any():
            return predictions
        rows = np.repeat(np.arange(len(texts)), n_windows)
        core_offsets = CORE * concat_ranges(0, n_windows)
        paddings = (
            "\0" * pad_length
            for pad_length in (CORE * n_windows - lengths + MARGIN).tolist()
        )
        symbols = encode_text(
            "\0" * MARGIN
            + "".join(text + padding for text, padding in zip(texts, paddings))
        )
        starts = counts_to_offsets(CORE * n_windows + MARGIN)[rows] + core_offsets

        active_idx, scores = self._active_windows(symbols, starts)
        for window_idx, tags in self._decode_stretches(
            active_idx, rows[active_idx], scores
        ):
            row = rows[window_idx]
            offset = int(core_offsets[window_idx])
            predictions[row] += _tags_to_spans(tags[: lengths[row] - offset], offset)
        return [sorted(spans, key=lambda span: span.start) for spans in predictions]

    def _active_windows(self, symbols: np.ndarray, starts: np.ndarray):
        """Return the indices and core emission scores of windows whose best path has a span."""
        windows = np.lib.stride_tricks.sliding_window_view(symbols, CORE + 2 * MARGIN)
        active_idx, scores = [], []
        for batch in np.array_split(
            np.arange(len(starts)), -(-len(starts) // _WINDOW_BATCH_SIZE)
        ):
            emissions = self.network.emissions(
                windows[starts[batch]].T.astype(np.intp, order="C")
            )
            tagged_idx = np.flatnonzero(self.network.decode(emissions).any(axis=0))
            active_idx.append(batch[tagged_idx])
            scores.append(emissions[MARGIN:-MARGIN].take(tagged_idx, axis=2))
        return np.concatenate(active_idx), np.concatenate(scores, axis=2)

    def _decode_stretches(
        self, active_idx, rows, scores
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the first window index and decoded tags for each run of adjacent windows.

        Runs of equal length are decoded in one batch.
        """
        run_starts = np.flatnonzero(
            mark_run_starts(rows, active_idx - np.arange(len(active_idx)))
        )
        run_lengths = np.diff(run_starts, append=len(active_idx))
        for run_length in np.unique(run_lengths).tolist():
            batch = run_starts[run_lengths == run_length]
            run_scores = np.concatenate(
                [scores.take(batch + i, axis=2) for i in range(run_length)]
            )
            yield from zip(
                active_idx[batch].tolist(), self.network.decode(run_scores).T
            )


def _tags_to_spans(tags: np.ndarray, offset: int) -> list[Span]:
    kinds = (tags + 1) // 2
    bounds = [
        *np.flatnonzero(mark_run_starts(kinds) | (tags % 2 == 1)).tolist(),
        len(tags),
    ]
    return [
        Span(PII_KINDS[kinds[start] - 1], offset + start, offset + end)
        for start, end in zip(bounds, bounds[1:])
        if kinds[start]
    ]
