"""Streaming source for change log Parquet files in a landing directory."""

from pyspark.sql import DataFrame, SparkSession

EVENT_SCHEMA = "event_id long, src long, dst long, kind string, happened_at timestamp, logged_at timestamp"


def stream_events(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream change log rows from a directory as files arrive."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
