"""Tests for the quality rule cascade: filtering, rule ordering and short-circuit evaluation."""

import time

import pyarrow as pa

from swayrank.llm import queries, queries_sql
from swayrank.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    apply_quality_rules,
    plan_cascade,
    run_cascade,
)
from tests.llm import support
from tests.llm.support import documents, generate_text

CLEAN_TEXT = generate_text(100, seed=1)
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(49, seed=2),
    "repeats": " ".join([generate_text(30, seed=3)] * 3),
    "duplicate_lines": CLEAN_TEXT + "\nmore" * 9,
    "symbols": CLEAN_TEXT.replace(" ", "### "),
    "exclamations": CLEAN_TEXT.replace(" ", "! "),
    "capitals": CLEAN_TEXT.upper(),
    "digits": " ".join(f"n{number}" for number in range(1_000, 1_100)),
    "letterless_words": CLEAN_TEXT.replace(" ", " - "),
    "word_length": generate_text(1_000, seed=4).replace(" ", "").replace(".", " "),
}


def test_each_rule_rejects_matching_text_regardless_of_order():
    texts = pa.array([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()])
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        keep_mask, rejected_by = run_cascade(rules, texts)
        assert keep_mask.tolist() == [True] + [False] * len(LOW_QUALITY_TEXTS)
        assert rejected_by.tolist() == [None, *LOW_QUALITY_TEXTS]


def test_later_rules_skip_rejected_texts():
    seen_counts = []

    def record_counts(words):
        seen_counts.extend(words.counts.tolist())
        return words.counts > 2

    rules = [
        Rule("one", lambda words: words.counts == 1),
        Rule("record", record_counts),
    ]
    assert run_cascade(rules, pa.array(["a", "a b", "c", "a b c"]))[0].tolist() == [
        0,
        1,
        0,
        0,
    ]
    assert seen_counts == [2, 3]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def make_predicate(cpu_seconds, limit):
        def should_reject(words):
            deadline = time.thread_time() + cpu_seconds
            while time.thread_time() < deadline:
                pass
            return words.counts <= limit

        return should_reject

    rules = [
        Rule("redundant", make_predicate(0.02, limit=10)),
        Rule("slow", make_predicate(0.2, limit=90)),
        Rule("quick", make_predicate(0.02, limit=40)),
    ]
    plan = plan_cascade(
        documents(spark, [generate_text(n, seed=n) for n in range(1, 101)]), rules
    )
    assert [step.rule.name for step in plan] == ["quick", "slow", "redundant"]
    assert [step.selectivity for step in plan] == [40 / 100, 50 / 60, 0]


def test_handles_edge_cases_and_empty_input(spark):
    result = apply_quality_rules(
        support.create_edge_case_documents(spark, "KEPT", "rejected_by")
    )
    support.assert_rows_pass_through(result)
    assert {
        i for i, is_kept in support.collect_by_doc_id(result, "kept").items() if is_kept
    } == {4, 5, 6, None}
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, data_root):
    folder = data_root / "sf0.01"
    result = queries.evaluate_quality_rules(spark, str(folder))
    support.assert_matches_sql(result, queries_sql.RULE_VERDICTS, folder)
