"""Tests that benchmark decontamination meets its recall target with no false positives."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swayrank.llm import queries
from swayrank.llm.cgk import substring_edit_distance
from swayrank.llm.decontamination import ItemIndex, MatchSettings, find_contamination
from tests.llm import support
from tests.llm.support import documents, apply_random_edits, generate_text

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def plain(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.casefold())


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
@settings(deadline=None)
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_meets_recall_at_edit_limit_and_rejects_matches_beyond_it():
    items = [generate_text(length, seed=length) for length in (*range(4, 70), 130, 400)]
    index = ItemIndex.of(list(range(len(items))), pa.array(items), MatchSettings())
    n_expected = n_found = 0
    for trial in range(12):
        edit_limits = [int(0.15 * len(item.split()) + 1e-9) for item in items]
        variants = [
            apply_random_edits(item, limit + trial // 9, trial)
            for item, limit in zip(items, edit_limits)
        ]
        padding = generate_text(40 * (trial % 2), seed=1_000 + trial)
        texts = [f"{padding} {variant} {padding}" for variant in variants]
        for item_id, (text, matches) in enumerate(
            zip(texts, index.matches(pa.array(texts)))
        ):
            edits = reference_edit_distance(plain(items[item_id]), plain(text))
            should_match = edits <= edit_limits[item_id]
            assert matches in ([(item_id, edits)] * should_match, [] if edits else None)
            n_expected = n_expected + should_match
            n_found = n_found + len(matches)
    assert n_expected > 600 and n_found >= 0.98 * n_expected


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 400], ids=["one block", "several blocks"]
)
def test_matches_ignore_case_and_punctuation(spark, block_bytes):
    first, second, third = (generate_text(30, seed) for seed in (1, 2, 3))
    rows = [
        (1, first),
        (1, first),
        (2, second),
        (None, third),
        (4, None),
        (5, ""),
        (6, "ka lo"),
    ]
    texts = [
        f"{generate_text(99, 9)} {second.upper().replace(' ', ', ')} {apply_random_edits(first, 9, 0)} {first}",
        third.replace(third.split()[7], "other", 1),
        "ka lo " + " ".join(first.split()[:15]),
        " ".join(first.split()[15:]),
    ]
    benchmark = spark.createDataFrame(rows, ITEM_SCHEMA)
    match_settings = MatchSettings(block_bytes=block_bytes)
    result = find_contamination(documents(spark, texts), benchmark, match_settings)
    assert support.collect_by_doc_id(result, "matches") == {
        0: [(1, 0), (2, 0)],
        1: [(None, 1)],
        2: [],
        3: [],
    }


def test_handles_edge_cases_and_empty_input(spark):
    docs = support.create_edge_case_documents(spark, "matches", "contaminated")
    suffix = " ".join(dict(support.edge_case_documents())[4].split()[-20:])
    benchmark = spark.createDataFrame([(1, suffix)], ITEM_SCHEMA)
    result = find_contamination(docs, benchmark)
    support.assert_rows_pass_through(result)
    assert [row.doc_id for row in result.where("contaminated").collect()] == [4]
    assert (
        find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    )
    assert find_contamination(documents(spark, []), benchmark).collect() == []


def test_query_finds_every_verbatim_item(spark, data_root):
    folder = str(data_root / "sf0.01")
    texts, items = (
        {row[0]: f" {' '.join(plain(row.text))} " for row in df.collect()}
        for df in (
            queries.read_table(spark, folder, name)
            for name in ("documents", "benchmark")
        )
    )
    expected = {
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    }
    rows = queries.find_benchmark_contamination(spark, folder).collect()
    exact_matches = {
        (row.doc_id, m.item_id) for row in rows for m in row.matches if not m.edits
    }
    assert exact_matches == expected != set()
