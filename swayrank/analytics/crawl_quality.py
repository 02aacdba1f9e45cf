"""Data quality checks on raw edge list rows of ``file_name``, ``line_no`` and ``line_text``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from swayrank.functions.lines import is_valid_edge, rejection_reason
from swayrank.plans.workspace import materialize
from swayrank.sources.edge_files import parse_lines


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that would fail a strict load, unchanged, with a rejection ``reason``."""
    line = col("line_text")
    return lines.where(~is_valid_edge(line)).withColumn(
        "reason", rejection_reason(line)
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines, invalid lines, distinct edges and edges found in no other file."""
    is_invalid = isnull("src")
    # A file's invalid lines form one group with null src and dst, so one scan gives both counts.
    edge_counts = (
        parse_lines(lines, strict=False)
        .groupBy("file_name", "src", "dst")
        .agg(count("*").alias("n_lines"), F.min("line_no").alias("first_line"))
    )
    edge_counts = materialize(edge_counts)
    per_file = edge_counts.groupBy("file_name").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum(when(is_invalid, col("n_lines")).otherwise(0)).alias("n_bad"),
        F.min(when(is_invalid, col("first_line"))).alias("first_bad_line"),
        count("src").alias("n_distinct_edges"),
    )
    exclusive_counts = (
        edge_counts.where(~is_invalid)
        .groupBy("src", "dst")
        .agg(count("*").alias("n_files"), F.min("file_name").alias("file_name"))
        .where(col("n_files") == 1)
        .groupBy("file_name")
        .agg(count("*").alias("n_exclusive_edges"))
    )
    return per_file.join(exclusive_counts, "file_name", "left").fillna(
        0, ["n_exclusive_edges"]
    )


def estimate_sizes(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Count valid lines and estimate distinct nodes and edges, at 'file' and 'all' scope.

    One scan builds HyperLogLog sketches per file, which are merged for the total. Only sketches are
    shuffled. The standard error is ``1.04 / sqrt(2 ** precision)``.
    """
    edge_hash = when(isnotnull("src"), xxhash64("src", "dst"))
    src_sketch, dst_sketch = (
        hll_sketch_agg(column, precision) for column in ("src", "dst")
    )
    per_file = (
        parse_lines(lines, strict=False)
        .groupBy("file_name")
        .agg(
            lit("file").alias("scope"),
            count("src").alias("n_edges"),
            hll_union(src_sketch, dst_sketch).alias("nodes"),
            hll_sketch_agg(edge_hash, precision).alias("pairs"),
        )
    )
    overall = per_file.agg(
        lit("").alias("file_name"),
        lit("all").alias("scope"),
        zeroifnull(F.sum("n_edges")).alias("n_edges"),
        hll_union_agg("nodes").alias("nodes"),
        hll_union_agg("pairs").alias("pairs"),
    )
    return per_file.unionByName(overall).select(
        "scope",
        "file_name",
        "n_edges",
        hll_sketch_estimate("nodes").alias("approx_nodes"),
        hll_sketch_estimate("pairs").alias("approx_distinct_edges"),
    )
