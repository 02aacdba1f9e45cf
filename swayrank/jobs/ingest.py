"""Batch ingestion of edge list files."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when

from swayrank.functions.lines import normalize_line
from swayrank.sources.edge_files import parse_lines, read_lines, write_lines
from swayrank.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

_LOAD_SCHEMA = "file_name string, src long, dst long, line_text string, status string"


class LoadResult(NamedTuple):
    """The valid ``edges`` and ``rejected`` lines of a load, both with their source file name."""

    edges: DataFrame
    rejected: DataFrame


class ConversionResult(NamedTuple):
    """The converted ``lines``, their output ``folder`` and the number of invalid lines dropped."""

    lines: DataFrame
    folder: str
    n_dropped: int


def load_edge_files(
    spark: SparkSession, path: str, table_path: str, *, strict: bool = False
) -> LoadResult:
    """Validate lines under ``path`` and write edges and rejects to separate partitions in one scan.

    Each load overwrites the table, so reruns are idempotent. In strict mode, an invalid line fails
    the load and leaves the previous version in place.
    """
    is_invalid = isnull("src")
    parsed = parse_lines(read_lines(spark, path), strict=strict).withColumns(
        {
            "line_text": when(is_invalid, col("line_text")),
            "status": when(is_invalid, "rejected").otherwise("edge"),
        }
    )
    with VersionedFolder(spark, table_path).commit(source=path) as folder:
        parsed.write.partitionBy("status").parquet(folder)
    return read_load(spark, table_path)


def read_load(spark: SparkSession, table_path: str) -> LoadResult:
    """Read the output of the latest :func:`load_edge_files` run."""
    df = spark.read.schema(_LOAD_SCHEMA).parquet(
        VersionedFolder(spark, table_path).current().folder
    )
    return LoadResult(
        edges=df.where(col("status") == "edge").select("file_name", "src", "dst"),
        rejected=df.where(col("status") == "rejected").select("file_name", "line_text"),
    )


def convert_dumps(lines: DataFrame, output: str) -> ConversionResult:
    """Normalize lines with tabs, commas or padding and write files that pass strict validation.

    In the returned lines, ``line_text`` is replaced by ``clean_line`` and a ``changed`` flag.
    """
    converted = lines.withColumn("clean_line", normalize_line(col("line_text")))
    is_valid = isnotnull("clean_line")
    dropped_metrics = Observation()
    observed = converted.observe(dropped_metrics, count_if(~is_valid).alias("n"))
    with VersionedFolder(lines.sparkSession, output).commit() as folder:
        write_lines(
            observed.where(is_valid).withColumn("line_text", col("clean_line")), folder
        )
    n_dropped = dropped_metrics.get["n"]
    logger.info("converted edge dumps into %s and dropped %d lines", folder, n_dropped)
    is_changed = col("clean_line") != col("line_text")
    valid_lines = (
        converted.where(is_valid).withColumn("changed", is_changed).drop("line_text")
    )
    return ConversionResult(valid_lines, folder, n_dropped)
