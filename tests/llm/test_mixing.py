"""Tests that source mixing meets its entropy targets and token budgets."""

import math
from collections import Counter

import numpy as np
import pytest

from swayrank.llm import mixing, queries
from swayrank.llm.mixing import MixSettings, SourceSizeHistogram, mix_sources
from tests.llm import support
from tests.llm.support import documents, generate_text

SOURCE_SIZES = SourceSizeHistogram(
    tokens=np.array([100.0, 1_000, 100_000]), n_sources=np.array([1.0, 2, 1])
)


def create_skewed_documents(spark):
    texts = [generate_text(5 + i % 20, seed=i) for i in range(1_000)]
    return documents(
        spark, texts, lambda i: None if i < 40 else "books" if i < 200 else "web"
    )


def test_exponent_meets_target_entropy():
    exponent = SOURCE_SIZES.exponent_for(1_000, MixSettings(target_entropy=0.7))
    weights = np.array([100, 1_000, 1_000, 100_000]) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.7 * math.log(4))
    assert SOURCE_SIZES.exponent_for(1_000, MixSettings(target_entropy=0.01)) == 1


def test_max_epochs_overrides_target_entropy():
    exponent = SOURCE_SIZES.exponent_for(
        50_000, MixSettings(target_entropy=1, max_epochs=3)
    )
    assert 50_000 * SOURCE_SIZES.weights(exponent)[0] / 100 == pytest.approx(3)


def test_fills_source_quotas_epoch_by_epoch(spark):
    settings = MixSettings(target_entropy=0.9, budget_tokens=9_000, block_tokens=100)
    mixture = mix_sources(create_skewed_documents(spark), settings)
    sampled_rows = mixture.documents.collect()
    sources = mixture.sources.collect()
    assert sum(source.quota for source in sources) == pytest.approx(9_000, abs=3)
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    for source in sources:
        rows = [row for row in sampled_rows if row.source == source.source]
        assert 0 <= source.quota - sum(len(row.text.split()) for row in rows) < 24
        full_epochs = source.quota // source.tokens
        assert set(Counter(row.doc_id for row in rows).values()) <= {
            full_epochs,
            full_epochs + 1,
        }
        assert 0.25 < np.mean([row.position < 0.5 for row in rows]) < 0.75

    sorted_rows = sorted(
        (row for row in sampled_rows if row.source is None),
        key=lambda row: row.position,
    )
    epoch0_ids, epoch1_ids = (
        [row.doc_id for row in sorted_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert epoch0_ids != epoch1_ids and sorted(epoch0_ids) == sorted(
        epoch1_ids
    ) == list(range(40))


def test_sample_depends_on_seed_but_not_on_execution_plan(spark, monkeypatch, request):
    def collect_sample(docs, seed):
        mixture = mix_sources(docs, MixSettings(block_tokens=100, seed=seed))
        return set(mixture.documents.select("doc_id", "epoch").collect())

    docs = create_skewed_documents(spark)
    baseline = collect_sample(docs, seed=0)
    assert collect_sample(docs, seed=1) != baseline
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 1)
    request.getfixturevalue("low_hot_threshold")
    assert collect_sample(docs.repartition(5), seed=0) == baseline


def test_token_count_column_overrides_word_counts(spark):
    docs = documents(spark, ["a"] * 100).selectExpr(
        "*", "if(doc_id < 50, 10, null) AS pieces"
    )
    sampled_rows = mix_sources(
        docs, MixSettings(budget_tokens=205), "pieces"
    ).documents.collect()
    assert [row.pieces for row in sampled_rows] == [10] * 20


def test_handles_edge_cases_and_empty_input(spark):
    docs = support.create_edge_case_documents(
        spark, "epoch", "position", "tokens", "draw"
    )
    sampled_df = mix_sources(docs, MixSettings(budget_share=9, max_epochs=2)).documents
    assert sampled_df.columns == docs.columns
    expected = [
        (i, epoch, "extra") for i in (4, 5, 5, 6, 6, None, 9) for epoch in (0, 1)
    ]
    assert Counter(sampled_df.select("doc_id", "epoch", "tokens").collect()) == Counter(
        expected
    )
    assert mix_sources(documents(spark, [])).documents.collect() == []
    assert mix_sources(documents(spark, [None, " "])).documents.collect() == []


def test_query_samples_80_percent_of_tokens(spark, data_root):
    folder = str(data_root / "sf0.1")
    texts = support.collect_by_doc_id(
        queries.read_table(spark, folder, "documents"), "text"
    )
    token_counts = {doc_id: len(text.split()) for doc_id, text in texts.items()}
    sampled_tokens = sum(
        token_counts[row.doc_id]
        for row in queries.build_source_mixture(spark, folder).collect()
    )
    assert 0.78 < sampled_tokens / sum(token_counts.values()) <= 0.8
