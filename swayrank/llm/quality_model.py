"""Quality classifier using a factorisation machine over words, text statistics and metadata.

Each feature has a linear weight and a latent vector, and each pairwise interaction is the dot
product of two vectors. The interactions sum to half of (square of the sum - sum of the squares),
so scoring takes time linear in the text length (Rendle, "Factorization Machines").
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, xxhash64

from swayrank.llm import text_stats as stats
from swayrank.llm.arrays import sum_by_group, counts_to_offsets, concat_ranges
from swayrank.llm.kernels import annotate, iter_chunks, sanitize_utf8
from swayrank.llm.training import SampleLimit, sample_labelled_docs, sigmoid
from swayrank.llm.words import Words

N_STATISTICS = 12
HASH_BUCKETS = 1 << 16

_METADATA_VALUE = 0.25
_BATCH_SIZE = 32
_STEPS = 500
_LEARNING_RATE = 0.15
_WEIGHT_DECAY = 0.1


@dataclass(frozen=True)
class SparseFeatures:
    """Feature matrix in CSR format: the ids and values of row ``r`` start at ``offsets[r]``."""

    offsets: np.ndarray
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, metadata: pa.ListArray) -> SparseFeatures:
        """Extract features. Text statistics take the lowest ids, then hashed words and metadata."""
        words = Words.of(texts)
        row_ids = np.arange(len(texts))
        buckets = (words.hashes % np.uint64(HASH_BUCKETS)).astype(np.int64)
        keys, counts = np.unique(
            words.rows * HASH_BUCKETS + buckets, return_counts=True
        )
        word_rows, word_ids = np.divmod(keys, HASH_BUCKETS)
        statistics = _compute_text_statistics(
            words, np.bincount(word_rows, minlength=len(texts))
        )
        meta_ids = metadata.flatten().to_numpy() % HASH_BUCKETS

        meta_rows = row_ids.repeat(len(meta_ids) // len(texts))
        rows = np.concatenate((row_ids.repeat(N_STATISTICS), word_rows, meta_rows))
        hashed_ids = N_STATISTICS + np.concatenate((word_ids, meta_ids))
        ids = np.concatenate(
            (np.tile(np.arange(N_STATISTICS), len(texts)), hashed_ids), dtype=np.int32
        )
        frequencies = np.sqrt(counts / words.counts[word_rows])
        meta_values = np.full(len(meta_ids), _METADATA_VALUE)
        values = np.concatenate(
            (statistics.ravel(), frequencies, meta_values), dtype=np.float32
        )
        order = np.argsort(rows, kind="stable")
        return cls(counts_to_offsets(np.bincount(rows)), ids[order], values[order])

    @classmethod
    def stacked(cls, parts: Sequence[SparseFeatures]) -> SparseFeatures:
        columns = zip(
            *((np.diff(part.offsets), part.ids, part.values) for part in parts)
        )
        counts, ids, values = map(np.concatenate, columns)
        return cls(counts_to_offsets(counts), ids, values)

    def take(self, rows: np.ndarray) -> SparseFeatures:
        counts = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], counts)
        return SparseFeatures(
            counts_to_offsets(counts), self.ids[indices], self.values[indices]
        )


@dataclass
class FactorisationMachine:
    """Row ``i`` of ``table`` holds the linear weight of feature ``i``, then its latent vector."""

    bias: float
    table: np.ndarray

    def logits(self, features: SparseFeatures) -> np.ndarray:
        return self._forward(features)[0]

    def fit(
        self, features: SparseFeatures, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise the logistic loss with Adagrad, updating only the features in each batch."""
        squared_grad_sums = np.full_like(self.table, 1.0)
        for _ in range(max(_STEPS, 2 * len(labels) // _BATCH_SIZE)):
            rows = rng.integers(len(labels), size=_BATCH_SIZE)
            ids, gradient, bias_grad = self.gradient(features.take(rows), labels[rows])
            gradient += _WEIGHT_DECAY * (ids >= N_STATISTICS)[:, None] * self.table[ids]
            squared_grad_sums[ids] += gradient * gradient
            self.table[ids] -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[ids])
            )
            self.bias -= _LEARNING_RATE * bias_grad / _BATCH_SIZE

    def gradient(self, features: SparseFeatures, labels: np.ndarray):
        """Return the active feature ids and the loss gradients of their table rows and the bias."""
        logits, terms, sums = self._forward(features)
        errors = (sigmoid(logits) - labels).astype(self.table.dtype)
        counts = np.diff(features.offsets)
        term_grad = np.repeat(sums, counts, axis=0) - terms
        term_grad[:, 0] = 1
        term_grad *= (np.repeat(errors, counts) * features.values)[:, None]
        ids, inverse = np.unique(features.ids, return_inverse=True)
        gradient = np.stack(
            [np.bincount(inverse, column) for column in term_grad.T], axis=1
        )
        return ids, gradient.astype(self.table.dtype), float(errors.sum())

    def _forward(self, features: SparseFeatures):
        terms = self.table.take(features.ids, axis=0) * features.values[:, None]
        sums = sum_by_group(terms, features.offsets)
        sum_squares = sum_by_group(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), features.offsets
        )
        interactions = 0.5 * (np.square(sums[:, 1:]).sum(axis=1) - sum_squares)
        return self.bias + sums[:, 0].astype(np.float64) + interactions, terms, sums


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the categorical columns it uses alongside the text."""

    machine: FactorisationMachine
    metadata: Sequence[Column | str]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is high quality.

        Null text is scored as empty, and null metadata is a separate category. Rows are scored
        independently. Other columns pass through, and an existing ``score`` is replaced.
        """
        machine = self.machine

        def score_chunk(texts, metadata):
            return (sigmoid(machine.logits(SparseFeatures.of(texts, metadata))),)

        return annotate(
            docs,
            score_chunk,
            "score double",
            sanitize_utf8(),
            _hash_metadata(self.metadata),
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    rank: int = 7,
    bound: SampleLimit = SampleLimit(max_documents=8_000, max_bytes=24 << 20),
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on a sample of labelled documents, limited by ``bound``.

    ``labels`` has columns ``doc_id`` and ``label``. Null labels are ignored and conflicting labels
    are averaged. If no documents are labelled, every text scores 0.5.
    """
    sample = sample_labelled_docs(
        docs, labels, bound, _hash_metadata(metadata).alias("metadata")
    )
    table = np.zeros((N_STATISTICS + HASH_BUCKETS, 1 + rank), np.float32)
    machine = FactorisationMachine(0.0, table)
    if sample.num_rows:
        rng = np.random.default_rng(seed)
        table[:, 1:] = rng.normal(0, 0.02, (len(table), rank))
        parts = [
            SparseFeatures.of(*chunk)
            for chunk in iter_chunks(sample["text"], sample["metadata"])
        ]
        machine.fit(SparseFeatures.stacked(parts), sample["label"].to_numpy(), rng)
    return QualityModel(machine, metadata)


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    hashes = (xxhash64(lit(index), column) for index, column in enumerate(metadata))
    return array(*hashes).cast("array<long>")


def _compute_text_statistics(words: Words, n_distinct: np.ndarray) -> np.ndarray:
    """Return one row of ratios and log lengths per text, each scaled to roughly [0, 3]."""
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(stats.word_chars(words), 1)
    n_lines = np.maximum(stats.lines(words), 1)
    ratios = (
        1 - n_distinct / n_words,
        stats.repeated_words(words) / n_words,
        stats.duplicate_lines(words) / n_lines,
        stats.count_consecutive_duplicate_words(words) / n_words,
        stats.symbols(words) / n_words,
        stats.count_characters(words, "!?") / n_words,
        stats.count_characters(words, ".,;:") / n_words,
        stats.letterless_words(words) / n_words,
        stats.count_uppercase(words) / n_chars,
        stats.count_digits(words) / n_chars,
    )
    log_lengths = np.log1p(words.counts) / 4, np.log1p(n_chars / n_words) / 2
    return np.column_stack(
        (*(3 * np.minimum(ratio, 1) for ratio in ratios), *log_lengths)
    )
