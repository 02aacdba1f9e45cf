"""Sentence-level toxicity scoring from document labels, using multiple-instance learning.

A logistic model over words and their stems scores each sentence, and a document is toxic if any of
its sentences is (noisy-OR). Training on document labels therefore identifies the toxic sentences
without any sentence-level labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from swayrank.llm.arrays import (
    LOW_BYTE_MASKS,
    sum_by_group,
    read_leading_bytes,
    group_records_by_row,
    mark_run_starts,
    mix64,
)
from swayrank.llm.kernels import annotate, iter_chunks, sanitize_utf8
from swayrank.llm.training import Adam, SampleLimit, sample_labelled_docs, sigmoid
from swayrank.llm.words import Words

_SENTENCE_TERMINATORS = b".!?\n"
_STEM_BYTES = np.arange(4, 9)
_CLEAN_LOGIT, _FIRST_LOGIT = -30.0, -5.0
_STEPS = 300
_LEARNING_RATE = 0.3

_MIN_EVIDENCE = 8.0
"""Minimum log-likelihood ratio for a term's association with toxic documents to be significant."""

_MIN_ODDS_RATIO = 10.0
"""Minimum odds ratio for a term. In large samples, even weak associations appear significant."""

_BACKGROUND_HAZARD = 0.02
"""Background rate of toxic labels. Prevents label noise from being attributed to words."""

_MISS_RATE = 0.3
"""Probability that a toxic sentence did not contribute to its document's toxic label.

No single sentence can fully explain a label, so the model also learns toxic terms that mostly
co-occur with others.
"""


@dataclass(frozen=True)
class ToxicityModel:
    """The words and stems that increase a sentence's log-odds of toxicity, with their weights."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, sentence_threshold: float = 0.3) -> DataFrame:
        """Add a ``score`` from 0 to 1 for the full ``text``, and its ``toxic_sentences``.

        Each sentence that reaches the threshold is listed with its ``start`` and exclusive ``end``
        in code points and its ``score``. Text that is null or has no words scores 0. Rows are
        scored independently. Columns with the output names are replaced; others pass through.
        """
        schema = "score double, toxic_sentences array<struct<start: int, end: int, score: double>>"
        return annotate(
            docs, lambda t: self._score(t, sentence_threshold), schema, sanitize_utf8()
        )

    def _score(self, texts: pa.Array, threshold: float):
        words = Words.plain(texts)
        bounds = _sentence_bounds(words)
        term_ids, sentence_ids = _find_occurrences(words, bounds, self.terms)
        logits = self.bias + np.bincount(
            sentence_ids, self.weights[term_ids], len(bounds) - 1
        )
        hazard = sum_by_group(
            np.logaddexp(0, logits), np.searchsorted(bounds, words.offsets)
        )

        scores = sigmoid(logits)
        toxic_ids = np.flatnonzero(scores >= threshold)
        rows = words.row_of(bounds[toxic_ids])
        return -np.expm1(-hazard), group_records_by_row(
            len(texts),
            rows,
            start=words.code_points(rows, words.starts[bounds[toxic_ids]]),
            end=words.code_points(rows, words.ends[bounds[toxic_ids + 1] - 1]),
            score=scores[toxic_ids],
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimit = SampleLimit(),
    l2_penalty: float = 0.003,
) -> ToxicityModel:
    """Fit a toxicity model on a sample of labelled documents, limited by ``bound``.

    Weights are regularised by ``l2_penalty`` and are non-negative, so benign padding cannot lower
    a score. ``labels`` has columns ``doc_id`` and ``label``. Null labels are ignored and
    conflicting labels are averaged. Without toxic examples, the model scores every text as clean.
    """
    sample = sample_labelled_docs(docs, labels, bound)
    targets = sample["label"].to_numpy()
    if not targets.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), _CLEAN_LOGIT)
    candidates = _select_candidate_terms(sample)
    weights, bias = _maximise_likelihood(
        _SentenceBags.of(sample["text"], candidates), targets, l2_penalty
    )
    return ToxicityModel(candidates[weights > 0], weights[weights > 0], bias)


def _sentence_bounds(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    terminators = np.flatnonzero(
        np.logical_or.reduce([words.data == byte for byte in _SENTENCE_TERMINATORS])
    )
    is_start = np.zeros(len(words) + 1, bool)
    is_start[np.searchsorted(words.starts, terminators)] = is_start[words.offsets] = (
        True
    )
    return np.flatnonzero(is_start)


def _term_hashes(words: Words) -> np.ndarray:
    """Return one row per word: its hash, then each stem (0 unless shorter than the word)."""
    lengths = words.ends - words.starts
    stems = (
        read_leading_bytes(words.data, words.starts, lengths)[:, None]
        & LOW_BYTE_MASKS[_STEM_BYTES]
    )
    return np.column_stack((words.hashes, stems * (lengths[:, None] > _STEM_BYTES)))


def _find_occurrences(words: Words, bounds: np.ndarray, vocabulary: np.ndarray):
    """Return the term index and sentence index of each ``vocabulary`` match, in text order."""
    terms = _term_hashes(words)
    term_ids = pc.index_in(terms.ravel(), pa.array(vocabulary)).fill_null(-1).to_numpy()
    matches = np.flatnonzero(term_ids >= 0)
    sentence_ids = np.searchsorted(bounds, matches // terms.shape[1], side="right") - 1
    return term_ids[matches].astype(np.int64), sentence_ids


def _select_candidate_terms(sample: pa.RecordBatch) -> np.ndarray:
    """Select terms that are strongly overrepresented in toxic documents.

    Words are deduplicated within each document, so repeating a word adds no evidence, while a stem
    is counted once for each distinct word that extends it.
    """
    term_counts = np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
    for texts, labels in iter_chunks(sample["text"], sample["label"]):
        words = Words.plain(texts)
        doc_word_keys = words.hashes + mix64(words.rows.view(np.uint64))
        first_indices = np.unique(doc_word_keys, return_index=True)[1]
        terms = _term_hashes(words)[first_indices]
        toxic = labels.to_numpy()[words.rows[first_indices]].repeat(terms.shape[1])
        term_counts = _sum_by_key(
            *map(np.concatenate, zip(term_counts, (terms.ravel(), toxic, 1 - toxic)))
        )
    vocabulary, toxic, clean = term_counts
    prior = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    observed = np.clip(toxic / (toxic + clean), 1e-9, 1 - 1e-9)
    evidence = toxic * np.log(observed / prior) + clean * np.log(
        (1 - observed) / (1 - prior)
    )
    meets_odds_ratio = observed * (1 - prior) >= _MIN_ODDS_RATIO * prior * (
        1 - observed
    )
    return vocabulary[
        meets_odds_ratio & (evidence >= _MIN_EVIDENCE) & (vocabulary != 0)
    ]


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, *(
        np.bincount(inverse, column, len(unique_keys)) for column in columns
    )


@dataclass(frozen=True)
class _SentenceBags:
    """Documents as bags of sentences.

    Sentences without a candidate term all score the same, so only their count is stored.
    """

    n_suspects: int
    token_term: np.ndarray
    token_sentence: np.ndarray
    sentence_doc: np.ndarray
    n_other_sentences: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, candidates: np.ndarray):
        parts, n_docs = [], 0
        for (chunk,) in iter_chunks(texts):
            words = Words.plain(chunk)
            bounds = _sentence_bounds(words)
            term_ids, sentence_ids = _find_occurrences(words, bounds, candidates)
            is_first = mark_run_starts(sentence_ids)
            rows = words.row_of(bounds[sentence_ids[is_first]])
            n_sentences = np.diff(np.searchsorted(bounds, words.offsets))
            n_other = n_sentences - np.bincount(rows, minlength=len(chunk))
            parts.append((term_ids, is_first, n_docs + rows, n_other))
            n_docs += len(chunk)
        term_ids, is_first, doc_rows, n_other = map(np.concatenate, zip(*parts))
        return cls(
            len(candidates), term_ids, np.cumsum(is_first) - 1, doc_rows, n_other
        )


def _maximise_likelihood(bags: _SentenceBags, toxic: np.ndarray, l2_penalty: float):
    """Fit the term weights and bias by maximising the penalised noisy-OR likelihood.

    A text is clean with probability exp(-hazard), where a sentence with toxicity probability p adds
    -log(1 - p), the softplus of its logit. In toxic texts p is discounted by ``_MISS_RATE``, which
    gives a difference of two softplus terms.
    """
    weights = np.zeros(bags.n_suspects)
    bias = np.array(_FIRST_LOGIT)
    optimiser = Adam([weights, bias], decays=(0.8, 0.9))
    doc_rows, clean = bags.sentence_doc, 1 - toxic
    for learning_rate in np.linspace(_LEARNING_RATE, 0, _STEPS, endpoint=False):
        logits = bias + np.bincount(bags.token_sentence, weights[bags.token_term])
        miss_logits = logits + np.log(_MISS_RATE)
        sentence_hazard = np.logaddexp(0, logits) - np.logaddexp(0, miss_logits)
        hazard = bags.n_other_sentences * np.logaddexp(0, bias) + _BACKGROUND_HAZARD
        hazard += np.bincount(doc_rows, sentence_hazard, len(toxic))
        toxic_grad = toxic / np.expm1(np.minimum(hazard, 50))
        logit_grad = (clean - toxic_grad)[doc_rows] * sigmoid(logits) + toxic_grad[
            doc_rows
        ] * sigmoid(miss_logits)
        weight_grad = np.bincount(
            bags.token_term, logit_grad[bags.token_sentence], len(weights)
        )
        bias_grad = logit_grad.sum() + (
            clean - toxic_grad
        ) @ bags.n_other_sentences * sigmoid(bias)
        optimiser.step([weight_grad + l2_penalty * weights, bias_grad], learning_rate)
        np.maximum(weights, 0, out=weights)
    return weights, float(bias)
