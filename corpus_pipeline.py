"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, mask and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the other input tables. All
stages but the last return exactly ``DOCUMENT_COLUMNS``; extra columns are dropped regardless of
name. Every stage processes the full text, accepts nulls in any column, and returns an empty
DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from swayrank.llm.decontamination import find_contamination
from swayrank.llm.kernels import stage
from swayrank.llm.mixing import mix_sources
from swayrank.llm.near_dedup import drop_near_duplicates
from swayrank.llm.pii import mask_pii
from swayrank.llm.pii_training import fit_pii_tagger
from swayrank.llm.quality_rules import apply_quality_rules
from swayrank.llm.queries import read_table
from swayrank.plans.workspace import scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return apply_quality_rules(docs).where("kept").select(DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    flagged = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged.where("NOT contaminated").select(DOCUMENT_COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every row and recompute ``n_chars``. Null text stays null."""
    masked = mask_pii(docs, fit_pii_tagger(docs))
    return masked.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mixture, with its ``epoch`` and ``position``.

    Documents with no words are dropped.
    """
    return mix_sources(docs.select(DOCUMENT_COLUMNS)).documents


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, staging each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the mixture as Parquet files, in reading order by file name."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mixture")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    with scratch_scope(spark):
        run(spark, args.input).orderBy("position", "doc_id").write.parquet(args.output)


if __name__ == "__main__":
    main()
