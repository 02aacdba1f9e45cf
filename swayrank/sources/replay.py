"""Replay stored tables as streams to backfill the tables of a streaming job."""

import math

from pyspark.sql import DataFrame

from swayrank.plans.workspace import new_scratch_path
from swayrank.sources.edge_files import stream_lines, write_lines
from swayrank.sources.event_files import stream_events
from swayrank.sources.filesystem import SharedPath


def replay_events(change_log: DataFrame, n_batches: int = 3) -> DataFrame:
    """Stream all rows of a stored change log, unchanged, in about ``n_batches`` micro-batches."""
    spark = change_log.sparkSession
    landing_path = new_scratch_path(spark, "events")
    n_files = max(n_batches, spark.sparkContext.defaultParallelism)
    change_log.repartitionByRange(n_files, "logged_at", "event_id").write.parquet(
        landing_path
    )
    files = SharedPath(spark, landing_path).children("part-*")
    return stream_events(spark, landing_path, _files_per_batch(files, n_batches))


def replay_lines(lines: DataFrame, n_batches: int = 3) -> DataFrame:
    """Stream the files of a stored crawl, unchanged, in about ``n_batches`` micro-batches."""
    spark = lines.sparkSession
    landing_path = new_scratch_path(spark, "crawl")
    write_lines(lines, landing_path)
    files = SharedPath(spark, landing_path).children("*/part-*")
    return stream_lines(spark, landing_path, _files_per_batch(files, n_batches))


def _files_per_batch(files: list[str], n_batches: int) -> int:
    return max(1, math.ceil(len(files) / n_batches))
