"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

import duckdb

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ka lo mi né ru sa ti vo wen dra ßu ol".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of ten synthetic words. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (index % 10 == 9) for index, word in enumerate(words))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        new_word = f"x{rng.randrange(10**9)}"
        words[index : index + 1] = rng.choice(
            ([], [new_word], [new_word, words[index]])
        )
    return " ".join(words)


def documents(spark, texts, source=lambda doc_id: "web"):
    """Create a documents DataFrame from texts or (id, text) pairs, in up to three partitions."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        (i, text, "xx", source(i), None if text is None else len(text))
        for i, text in pairs
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, empty and very long texts, a duplicate row, a duplicate id and a null id."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, generate_text(200_000, seed=4)),
        (5, generate_text(80, seed=5)),
        (5, generate_text(80, seed=5)),
        (6, generate_text(80, seed=6)),
        (6, generate_text(80, seed=7)),
        (None, generate_text(80, seed=8)),
        (9, "😀" * 3_000),
    ]


def create_edge_case_documents(spark, *conflicting_cols: str):
    """Create the edge-case documents with null metadata and extra string columns.

    The extra columns are ``conflicting_cols`` plus names likely to collide or need quoting.
    """
    extra_cols = [*conflicting_cols, "doc", "key", "label", "a.b"]
    rows = [
        (i, text, None, None, None, *["extra"] * len(extra_cols))
        for i, text in edge_case_documents()
    ]
    schema = ", ".join([DOCUMENT_SCHEMA, *(f"`{name}` string" for name in extra_cols)])
    return spark.createDataFrame(rows, schema).coalesce(3)


def assert_rows_pass_through(result) -> None:
    """Assert that all edge-case rows and extra columns are preserved, with no duplicate columns."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    actual = Counter(
        map(tuple, result.select("doc_id", "doc", "key", "label", "`a.b`").collect())
    )
    assert actual == Counter((i, *["extra"] * 4) for i, _ in edge_case_documents())


def collect_by_doc_id(result, column: str) -> dict:
    return dict(result.select("doc_id", column).collect())


def assert_matches_sql(result, sql: str, data_dir) -> None:
    """Assert that the rows and column names match DuckDB's result on the same documents."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert Counter(map(tuple, result.collect())) == Counter(expected.fetchall())
