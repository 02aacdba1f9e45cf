"""End-to-end and per-stage tests for the corpus pipeline. All data is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import support
from tests.llm.support import documents, apply_random_edits, generate_text

BENCHMARK_TEXT = generate_text(25, seed=500)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_filters_deduplicates_decontaminates_masks_and_mixes(spark, folder):
    rare_texts = [
        "too short",
        generate_text(200, seed=501),
        apply_random_edits(generate_text(200, seed=501), 1, seed=0),
        f"{generate_text(90, seed=502)} {BENCHMARK_TEXT}",
        f"{generate_text(90, seed=503)} ann@example.com",
    ]
    texts = rare_texts + [generate_text(100, seed) for seed in range(60)]
    docs = documents(spark, texts, lambda i: "rare" if i < len(rare_texts) else "web")
    docs.write.parquet(f"{folder}/documents.parquet")

    corpus_pipeline.main([folder, f"{folder}/mixture"])
    rows = spark.read.parquet(f"{folder}/mixture").collect()
    assert {(row.doc_id, row.text) for row in rows if row.source == "rare"} == {
        (1, rare_texts[1]),
        (4, f"{generate_text(90, seed=503)} [EMAIL]"),
    }
    assert all(row.n_chars == len(row.text) for row in rows)
    source_counts = Counter(row.source for row in rows)
    assert source_counts["rare"] >= 7 and source_counts["web"] < 45


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [4, 5, 5, 6, 6, None]),
        ("near_dedup", [1, 4, 5, 6, 6, None, 9]),
        ("decontamination", [1, 2, 3, 4, 5, 5, 6, 6, None, 9]),
        ("pii", [1, 2, 3, 4, 5, 5, 6, 6, None, 9]),
    ],
)
def test_stages_handle_edge_cases(spark, folder, name, ids):
    docs = support.create_edge_case_documents(spark, "kept", "contaminated", "spans")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert result.dtypes == documents(spark, []).dtypes
    assert Counter(row.doc_id for row in result.collect()) == Counter(ids)


def test_mixing_handles_edge_cases(spark, folder):
    mixed_df = corpus_pipeline.mix(
        spark, support.create_edge_case_documents(spark, "epoch"), folder
    )
    assert mixed_df.columns == [*corpus_pipeline.DOCUMENT_COLUMNS, "epoch", "position"]
    assert {row.doc_id for row in mixed_df.collect()} <= {5, 6, None, 9}


def test_empty_input_produces_empty_output(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
