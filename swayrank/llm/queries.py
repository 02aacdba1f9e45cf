"""Corpus queries with production settings. Each takes ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    floor,
    length,
    lit,
    log2,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from swayrank.llm.decontamination import find_contamination
from swayrank.llm.main_text import extract_main_text
from swayrank.llm.mixing import mix_sources
from swayrank.llm.near_dedup import cluster_near_duplicates
from swayrank.llm.pii import find_pii
from swayrank.llm.pii_patterns import PII_KINDS
from swayrank.llm.pii_training import fit_pii_tagger
from swayrank.llm.quality_model import fit_quality
from swayrank.llm.quality_rules import (
    MAX_REPEATED_PERCENT,
    MIN_WORDS,
    apply_quality_rules,
)
from swayrank.llm.substring_dedup import remove_repeated_substrings
from swayrank.llm.suffix_dedup import remove_repeated_passages
from swayrank.llm.text_stats import with_text_stats
from swayrank.llm.toxicity import fit_toxicity

DECISION_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences, holding out 25% from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_toxicity(docs, _labels(spark, data_dir, "toxic").where(~held_out))
    return model.score(docs).select(*_prediction_columns(held_out), "toxic_sentences")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out 20% from training.

    Recorded size is the only metadata feature, to avoid scoring directly on language or source.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = _labels(spark, data_dir, "quality").where(~held_out)
    model = fit_quality(docs, labels, metadata=[floor(log2("n_chars"))])
    return model.score(docs).select(*_prediction_columns(held_out))


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text statistics, ``base_failed`` (too short or repetitive) and ``kept`` per document."""
    evaluated = with_text_stats(
        apply_quality_rules(read_table(spark, data_dir, "documents"))
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, base_failed.alias("base_failed"), "kept"
    )


def build_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training data mixture, with one row for each use of a document."""
    mixture = mix_sources(read_table(spark, data_dir, "documents"))
    return mixture.documents.select("doc_id", "source", "epoch", "position")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text and its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal stats for substrings of 13+ words seen in an earlier document."""
    cleaned = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", _text_digest())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal stats for passages of 50+ words seen in an earlier document."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", _text_digest())


def find_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_matches"),
        "matches",
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def summarize_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document pattern span counts and digest, plus combined pattern and tagger spans."""
    docs = read_table(spark, data_dir, "documents")
    tagged_docs = find_pii(docs, fit_pii_tagger(docs))
    count_columns = (
        expr(
            f"bigint(size(filter(pattern_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in PII_KINDS
    )
    digest = sha2(_format_spans("pattern_spans"), 256).alias("base_sha256")
    return tagged_docs.select(
        "doc_id", *count_columns, digest, _format_spans("spans").alias("spans")
    )


def _labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(column).alias("label")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _prediction_columns(held_out: Column) -> list[Column | str]:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]


def _text_digest() -> Column:
    """Return the SHA-256 of ``text`` after collapsing and trimming whitespace."""
    normalised = regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    return sha2(trim(normalised), 256).alias("kept_sha256")


def _format_spans(column: str) -> Column:
    entries = transform(
        column, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")
