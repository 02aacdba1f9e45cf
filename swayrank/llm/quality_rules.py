"""Rule-based quality filtering as a short-circuit cascade.

Rules are profiled on a sample to estimate their cost and rejection rate. They then run in
descending order of rejections per unit cost, each only on documents that passed all earlier rules.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from swayrank.llm import text_stats as stats
from swayrank.llm.kernels import annotate, flat_map_chunks, sanitize_utf8
from swayrank.llm.words import Words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """A named filter. ``rejects`` checks each text independently and returns a failure mask."""

    name: str
    rejects: Callable[[Words], np.ndarray]


def _has_abnormal_word_length(words: Words) -> np.ndarray:
    n_chars = stats.word_chars(words)
    return (n_chars < 2 * words.counts) | (n_chars > 15 * words.counts)


DEFAULT_RULES = (
    Rule("too_short", lambda w: w.counts < MIN_WORDS),
    Rule(
        "repeats",
        lambda w: 100 * stats.repeated_words(w) > MAX_REPEATED_PERCENT * w.counts,
    ),
    Rule("duplicate_lines", lambda w: stats.duplicate_lines(w) > 0.7 * stats.lines(w)),
    Rule("symbols", lambda w: stats.symbols(w) > 0.1 * w.counts),
    Rule("exclamations", lambda w: stats.count_characters(w, "!") > 0.3 * w.counts),
    Rule("capitals", lambda w: stats.count_uppercase(w) > 0.4 * stats.word_chars(w)),
    Rule("digits", lambda w: stats.count_digits(w) > 0.4 * stats.word_chars(w)),
    Rule("letterless_words", lambda w: stats.letterless_words(w) > 0.3 * w.counts),
    Rule("word_length", _has_abnormal_word_length),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's CPU time per document and its rejection rate on the documents that reach it."""

    rule: Rule
    seconds: float
    selectivity: float

    @property
    def rejections_per_second(self) -> float:
        return self.selectivity / max(self.seconds, 1e-12)


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_size: int = 5_000
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the name of the first rule that ``text`` failed.

    Rule order depends on measured timings. It can affect ``rejected_by`` for a text that fails
    several rules, but never affects ``kept``.

    Null text is treated as empty, which the default rules reject. Rows are evaluated independently
    and without truncation, and empty input produces empty output. Existing columns with the output
    names are replaced, and all others pass through.
    """
    ordered_rules = [
        estimate.rule for estimate in plan_cascade(docs, rules, sample_size)
    ]
    schema = "kept boolean, rejected_by string"
    return annotate(
        docs, lambda texts: run_cascade(ordered_rules, texts), schema, sanitize_utf8()
    )


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_size: int = 5_000
) -> list[RuleEstimate]:
    """Order the rules by profiling them on about ``sample_size`` documents.

    Greedily picks the rule with the most rejections per second on the remaining documents, so
    redundant rules move to the end. Ties preserve the input order.
    """
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    profiles = flat_map_chunks(
        docs.sample(fraction=fraction, seed=0).select(sanitize_utf8()),
        lambda texts: _profile_rules(rules, texts),
        "failed array<boolean>, n_docs long, seconds array<double>",
    )
    seconds_by_rule = array(*(F.sum(col("seconds")[i]) for i in range(len(rules))))
    outcomes = (
        profiles.groupBy("failed").agg(F.sum("n_docs"), seconds_by_rule).collect()
    )
    if not outcomes:
        return [RuleEstimate(rule, 0.0, 0.0) for rule in rules]

    failed, n_remaining, seconds = map(np.array, zip(*outcomes))
    cost = seconds.sum(axis=0) / n_remaining.sum()
    plan, pending = [], list(range(len(rules)))
    while pending:
        selectivity = n_remaining @ failed / max(n_remaining.sum(), 1)
        estimates = {
            i: RuleEstimate(rules[i], cost[i], selectivity[i]) for i in pending
        }
        best = max(pending, key=lambda i: estimates[i].rejections_per_second)
        plan.append(estimates[best])
        pending.remove(best)
        n_remaining = n_remaining * ~failed[:, best]
    return plan


def run_cascade(
    rules: Sequence[Rule], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each text passes all rules and the name of its first failed rule, if any."""
    words = Words.of(texts)
    active_rows = np.arange(len(texts))
    rejected_by = np.full(len(texts), None, object)
    for rule in rules:
        if not active_rows.size:
            break
        failed = rule.rejects(words)
        rejected_by[active_rows[failed]] = rule.name
        words = words.select(~failed)
        active_rows = active_rows[~failed]
    return np.isin(np.arange(len(texts)), active_rows), rejected_by


def _profile_rules(rules: Sequence[Rule], texts: pa.Array):
    """Return each distinct combination of rule results with its count and prorated CPU times."""
    words = Words.of(texts)
    results = np.zeros((len(texts), len(rules)), bool)
    seconds = np.zeros(len(rules))
    for i, rule in enumerate(rules):
        start_time = time.thread_time()
        results[:, i] = rule.rejects(words)
        seconds[i] = time.thread_time() - start_time
    failed, n_docs = np.unique(results, axis=0, return_counts=True)
    return failed.tolist(), n_docs, np.outer(n_docs / len(texts), seconds).tolist()
