"""Tests for the toxicity and quality models: scoring, training samples and held-out accuracy."""

import zlib
from itertools import combinations

import numpy as np
import pytest

from swayrank.llm import queries
from swayrank.llm.quality_model import FactorisationMachine, SparseFeatures, fit_quality
from swayrank.llm.toxicity import fit_toxicity
from swayrank.llm.training import SampleLimit, sample_labelled_docs
from tests.llm import support
from tests.llm.support import documents, generate_text

LABEL_SCHEMA = "doc_id long, label int"

# Synthetic insults that share a stem.
TOXIC_TEXTS = ["Du zorblax", "Such ZORBLAXES", "Très zorblaxy"]


def test_locates_toxic_sentences_from_document_labels(spark):
    def build_text(i, middle):
        return f"{generate_text(10 * (i % 7), seed=i)} {middle}! {generate_text(30, seed=-i)}"

    texts = [
        build_text(i, TOXIC_TEXTS[i % 3] if i % 5 == 0 else "Du such très")
        for i in range(300)
    ]
    labels = spark.createDataFrame(
        [(i, int(i % 5 == 0)) for i in range(300)], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, texts), labels)

    unseen_texts = [
        build_text(1_000, "😀 Née zorblaxing"),
        generate_text(5_000, seed=1_001),
    ]
    toxic, clean = (
        model.score(documents(spark, unseen_texts)).orderBy("doc_id").collect()
    )
    flagged_sentences = [
        toxic.text[start:end] for start, end, _ in toxic.toxic_sentences
    ]
    assert flagged_sentences == ["😀 Née zorblaxing"]
    assert toxic.score > 0.7 and clean.score < 0.1 and clean.toxic_sentences == []

    unfiltered = model.score(
        documents(spark, unseen_texts), sentence_threshold=0
    ).first()
    assert unfiltered.score == pytest.approx(
        1 - np.prod([1 - s.score for s in unfiltered.toxic_sentences])
    )


def test_detects_cooccurring_insult_in_isolation(spark):
    def build_text(i):
        insults = ["Du zorblax."] * (i % 5 == 0) + ["Du quenk."] * (i % 10 == 0)
        return " ".join([generate_text(30, seed=i), "Du.", *insults])

    labels = spark.createDataFrame(
        [(i, int(i % 5 == 0)) for i in range(600)], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, map(build_text, range(600))), labels)
    row = model.score(
        documents(spark, [f"{generate_text(30, seed=-1)} Du quenk."])
    ).first()
    assert [row.text[start:end] for start, end, _ in row.toxic_sentences] == [
        "Du quenk"
    ]


def test_learns_stem_from_inflections_in_two_documents(spark):
    texts = [generate_text(40, seed=i) + " Quenk." * (i % 8 == 0) for i in range(200)]
    texts[1] += " Zorblaxa. Zorblaxes. Zorblaxy."
    texts[2] += " Zorblaxo. Zorblaxum. Zorblaxling."
    rows = [(i, int(i % 8 == 0 or i < 3)) for i in range(200)]
    model = fit_toxicity(
        documents(spark, texts), spark.createDataFrame(rows, LABEL_SCHEMA)
    )
    assert (
        model.score(documents(spark, [f"{generate_text(40, seed=999)} Zorblaxing."]))
        .first()
        .score
        > 0.5
    )


def test_linear_time_logits_and_gradient_match_pairwise_reference():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=(6, 4)))
    ids = np.array([0, 2, 3, 5])
    values = rng.normal(size=4)
    features = SparseFeatures(np.array([0, 4]), ids, values)

    def reference_logit():
        terms = model.table[ids] * values[:, None]
        return (
            0.3
            + terms[:, 0].sum()
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )

    assert model.logits(features) == pytest.approx(reference_logit())
    _, gradient, _ = model.gradient(features, np.zeros(1))
    initial_loss = np.logaddexp(0, reference_logit())
    perturbation = 1e-6 * rng.normal(size=gradient.shape)
    model.table[ids] += perturbation
    assert np.logaddexp(0, reference_logit()) - initial_loss == pytest.approx(
        (gradient * perturbation).sum(), rel=1e-3
    )


def test_quality_model_learns_feature_interactions(spark):
    docs = documents(
        spark, ["code", "code", "poem", "poem"] * 50, lambda i: f"site {i % 2}"
    )
    labels = spark.createDataFrame(
        [(i, int(i % 4 in (0, 3))) for i in range(200)], LABEL_SCHEMA
    )
    scores = support.collect_by_doc_id(
        fit_quality(docs, labels, metadata=["source"]).score(docs), "score"
    )
    assert [round(scores[i]) for i in range(4)] == [1, 0, 0, 1]


def test_sample_respects_row_and_size_limits_without_truncating_texts(spark):
    docs = documents(spark, [(i % 50, f"{i % 50:0100d}") for i in range(100)])
    rows = [(i, label) for i in range(-500, 50) for label in (1, 1, 1, 0, None, 7)]
    labels = spark.createDataFrame(rows, LABEL_SCHEMA)
    for limit, n_rows in ((SampleLimit(20, 10**6), 20), (SampleLimit(20, 750), 7)):
        sample = sample_labelled_docs(docs, labels, limit).to_pydict()
        assert len(set(sample["text"])) == n_rows and set(map(len, sample["text"])) == {
            100
        }
        assert sample["label"] == [0.75] * n_rows


@pytest.mark.parametrize("fit, untrained", [(fit_toxicity, 0.0), (fit_quality, 0.5)])
def test_handles_edge_cases_and_empty_input(spark, fit, untrained):
    docs = support.create_edge_case_documents(spark, "score")
    rows = [(1, 1), (2, 0), (4, 0), (5, 1), (5, 0), (6, None), (None, 1), (9, 1)]
    labels = spark.createDataFrame(rows, LABEL_SCHEMA)
    scored_df = fit(docs, labels).score(docs)
    support.assert_rows_pass_through(scored_df)
    scores = support.collect_by_doc_id(scored_df, "score")
    assert all(0 <= score <= 1 for score in scores.values()) and scores[1] == scores[2]

    empty_df = documents(spark, [])
    model = fit(empty_df, labels)
    assert model.score(empty_df).collect() == []
    assert all(abs(row.score - untrained) < 1e-6 for row in model.score(docs).collect())


@pytest.mark.parametrize(
    "query, label, fold, n_folds, least_f1",
    [
        (queries.toxicity_scores, "toxic", 2, 4, 0.9),
        (queries.quality_scores, "quality", 0, 5, 0.99),
    ],
    ids=["toxicity", "quality"],
)
def test_held_out_f1_meets_threshold(
    spark, data_root, query, label, fold, n_folds, least_f1
):
    folder = str(data_root / "sf0.1")
    labels = queries.read_table(spark, folder, "labels")
    rows = query(spark, folder).join(labels, "doc_id").collect()
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % n_folds == fold) for r in rows
    )
    held_out = np.array([(row[label], row.predicted) for row in rows if row.held_out])
    assert 2 * held_out.all(axis=1).sum() / held_out.sum() >= least_f1
