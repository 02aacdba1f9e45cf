"""Spark session settings for performance tuning. None of them affects results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the Spark session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


HOT_KEY_ROWS = Setting("spark.swayrank.hotKeyRows", 100_000)
"""Row count at which a key is considered hot and is never sent to a single task."""

ROWS_PER_TASK = Setting("spark.swayrank.rowsPerTask", 4_000_000)
"""Target maximum number of rows per task in a loop or a many-to-many join."""

ROWS_PER_BUCKET = Setting("spark.swayrank.rowsPerBucket", 1_000_000)
"""Number of rows per bucket of a stored table, and of keys that one lookup broadcasts to it."""

MIN_EDGES_TO_REPARTITION = Setting("spark.swayrank.regroupedEdges", 1_000_000)
"""Minimum edge count at which a long loop first repartitions to co-locate neighbouring nodes."""

_MIN_ROWS_PER_TASK = 40_000


def choose_partition_count(spark: SparkSession, n_rows: float) -> int:
    """Choose a partition count: use all cores once there are enough rows, then scale by size."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return int(max(2, parallelism, n_rows // ROWS_PER_TASK.get(spark) + 1))


@contextmanager
def overridden(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
