"""Tests for PII patterns, the BiLSTM-CRF and masking. All addresses and numbers are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64

from swayrank.llm import pii_training, queries
from swayrank.llm.bilstm_crf import BiLstmCrf
from swayrank.llm.pii import find_pii, mask_pii
from swayrank.llm.pii_patterns import PII_KINDS, find_pattern_spans
from swayrank.llm.pii_tagger import CORE, PiiTagger
from swayrank.llm.pii_training import fit_pii_tagger
from tests.llm import support
from tests.llm.support import documents

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [*"a@.1 -+(é", "b.c", "25.", "256", "0.0", "4111", "1111" * 3]
FILLER = "and then the other one is at the end of it "


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        return (
            kind == "email"
            or (kind == "ip" and max(map(int, value.split("."))) <= 255)
            or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
            or (kind == "phone" and 8 <= len(digits) <= 15)
        )

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, data_root) -> PiiTagger:
    docs = queries.read_table(spark, str(data_root / "sf0.1"), "documents")
    return fit_pii_tagger(docs.where("doc_id % 4 > 0"))


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
@settings(deadline=None, max_examples=1_000)
def test_linear_time_patterns_match_reference(text):
    assert list(find_pattern_spans(text)) == find_reference_spans(text)


def test_patterns_avoid_excessive_backtracking_on_long_runs():
    assert (
        list(find_pattern_spans("a" * 500_000 + " @ " + "9" * 500_000 + ".1.1.1 ."))
        == []
    )


def test_crf_decoding_likelihood_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    shapes = [
        p.shape for p in BiLstmCrf.untrained(5, np.ones((3, 3), bool), rng).parameters
    ]
    network = BiLstmCrf(
        *(rng.normal(0, 0.7, shape) for shape in shapes), np.ones((3, 3), bool)
    )
    symbols = rng.integers(5, size=(4, 1))
    paths = [np.array(path)[:, None] for path in product(range(3), repeat=4)]
    losses = np.array([network.loss_and_gradients(symbols, path)[0] for path in paths])
    assert np.exp(-losses).sum() == pytest.approx(1)
    assert np.array_equal(
        network.decode(network.emissions(symbols)), paths[losses.argmin()]
    )

    biased_emissions = rng.normal(size=(4, 3, 500)) + [[2], [0], [0]]
    scores = [
        biased_emissions[range(4), path[:, 0]].sum(0)
        + network.transitions[path[:-1], path[1:]].sum()
        for path in paths
    ]
    assert np.array_equal(
        network.decode(biased_emissions), np.hstack(paths)[:, np.argmax(scores, 0)]
    )

    for index, parameter in enumerate(network.parameters):
        initial_loss, gradients = network.loss_and_gradients(symbols, paths[11])
        perturbation = 1e-7 * rng.normal(size=parameter.shape)
        parameter += perturbation
        loss_delta = network.loss_and_gradients(symbols, paths[11])[0] - initial_loss
        assert loss_delta == pytest.approx(
            (gradients[index] * perturbation).sum(), rel=1e-3
        )


def test_tagger_meets_exact_span_precision_and_recall_on_held_out_docs(
    spark, data_root, tagger
):
    docs = queries.read_table(spark, str(data_root / "sf0.1"), "documents")
    texts = [row.text for row in docs.where("doc_id % 4 = 0").collect()]
    predicted = {
        (i, span) for i, spans in enumerate(tagger.spans(texts)) for span in spans
    }
    expected = {
        (i, span)
        for i, text in enumerate(texts)
        for span in find_pattern_spans(text, False)
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected)) > 100


def test_span_is_detected_once_across_window_boundaries(tagger):
    value = "+1 (202) 555-0143"
    starts = range(CORE - 40, 2 * CORE + 40)
    texts = [f"{(FILLER * 20)[-start:]}{value} {FILLER}" for start in starts]
    assert tagger.spans(texts) == [
        [("phone", start, start + len(value))] for start in starts
    ]


def test_masks_alternate_formats_and_preserves_non_pii_numbers(spark, tagger):
    masks = {
        "(202) 555-0143": "[PHONE]",
        "202-555-0143": "[PHONE]",
        "ann.lee[at]example.com": "[EMAIL]",
        "4111.1111.1111.1111": "[CARD]",
        "+1 (202) 555-0143 192.0.2.117": "[PHONE] [IP]",
        "😀 root@192.0.2.1.example": "😀 [EMAIL]",
    }
    masks |= {
        value: value
        for value in ("2024-01-15", "1,250,000.00", "4111111111111112", "3.14.1")
    }
    masked_df = mask_pii(
        documents(spark, [f"{FILLER}{value} {FILLER}" for value in masks]), tagger
    )
    texts = [row.text for row in masked_df.orderBy("doc_id").collect()]
    assert texts == [f"{FILLER}{mask} {FILLER}" for mask in masks.values()]


def test_tagger_learns_new_format_from_manual_labels(spark):
    def build_text(seed):
        return f"{support.generate_text(30, seed)} 0555/0100/143 {support.generate_text(30, -seed)}"

    def build_span(seed):
        return (
            "phone",
            build_text(seed).index("0555"),
            build_text(seed).index("0555") + 13,
        )

    rows = [
        (build_text(seed), [build_span(seed), None, ("name", 0, 2)])
        for seed in range(60)
    ]
    schema = "text string, marks array<struct<kind: string, start: int, end: int>>"
    labelled_df = spark.createDataFrame(
        [*rows, (None, [build_span(0)]), ("no labels", None)], schema
    )
    assert fit_pii_tagger(labelled_df, "marks", steps=200).spans([build_text(99)]) == [
        [build_span(99)]
    ]


def test_handles_edge_cases_and_empty_input(spark, tagger):
    docs = support.create_edge_case_documents(spark, "spans")
    result = find_pii(docs, tagger)
    support.assert_rows_pass_through(result)
    assert [row.spans for row in result.collect()] == [[]] * len(
        support.edge_case_documents()
    )
    assert mask_pii(docs, tagger).collect() == docs.collect()
    assert fit_pii_tagger(docs).network is None
    empty_df = documents(spark, [])
    assert find_pii(empty_df, fit_pii_tagger(empty_df)).collect() == []


def test_query_reports_every_pattern_span(spark, data_root):
    folder = str(data_root / "sf0.01")
    texts = support.collect_by_doc_id(
        queries.read_table(spark, folder, "documents"), "text"
    )
    rows = queries.summarize_pii(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_stratified_sample_selects_lowest_hashes_regardless_of_duplicates(spark):
    text_expr = "string(if(id < 3000, id, id % 50)) AS text"
    excerpts = spark.range(30_000).selectExpr(
        "if(id < 7, 'rare', 'common') AS stratum", text_expr
    )
    sorted_rows = (
        excerpts.distinct().orderBy(xxhash64(lit(0), "stratum", "text")).collect()
    )
    strata = pii_training._sample_strata(excerpts, size=100, seed=0)
    assert {name: [row.text for row in rows] for name, rows in strata.items()} == {
        name: [row.text for row in sorted_rows if row.stratum == name][:100]
        for name in ("rare", "common")
    }
