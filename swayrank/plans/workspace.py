"""Intermediate results stored in the cluster's shared directory, so they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from swayrank.sources.filesystem import SharedPath

CHECKPOINT_DIR = "spark.checkpoint.dir"

_MAX_ESTIMATE_DIGITS = 3_000

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a folder that goes at exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_folder())
    return sc.getCheckpointDir()


def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="swayrank-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_persistent_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that an enclosing :func:`scratch_scope` will delete."""
    return _register_for_cleanup(new_persistent_path(spark, prefix))


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so later plans get pruning and accurate sizes."""
    path = path or new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer eliminates from any plan that uses it."""
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories and checkpoints created within the context.

    Results are lazy and may read those files, so write or collect them before the context exits.
    """
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            SharedPath(spark, path).remove()


class Checkpoint:
    """A DataFrame checkpointed with its partitioning, plus metrics observed during the write.

    The metrics are observed in the final stage of the write, where Spark counts each
    partition once even if its task is retried, so they are exact and need no extra pass.

    Spark loses the partitioning if the partition key is aliased to its existing name.
    """

    def __init__(self, df: DataFrame, *metrics: Column):
        get_shared_folder(df.sparkSession)
        observation = Observation()
        self.rows = df.observe(
            observation, expr("count(1) AS n_rows"), *metrics
        ).checkpoint()
        self.measured: dict[str, Any] = observation.get
        self.n_rows: int = self.measured.pop("n_rows")

        logical_plan = self.rows._jdf.queryExecution().logical()
        self._folders = [
            _register_for_cleanup(logical_plan.rdd().getCheckpointFile().get())
        ]
        # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop
        # the estimate soon has millions of digits and stalls planning; materializing resets it.
        if (
            _parse_size_exponent(logical_plan.stats().simpleString())
            > _MAX_ESTIMATE_DIGITS
        ):
            self._folders.append(new_scratch_path(df.sparkSession, "table"))
            self.rows = materialize(self.rows, self._folders[-1])

    def discard(self) -> None:
        """Delete this checkpoint's files. Its rows can no longer be read afterwards."""
        for path in self._folders:
            SharedPath(self.rows.sparkSession, path).remove()


def _parse_size_exponent(statistics: str) -> int:
    """Parse the exponent from plan statistics like ``sizeInBytes=1.25E+40 B``; 0 if absent."""
    match = re.search(r"E\+([0-9]+)", statistics)
    return int(match[1]) if match else 0


def _register_for_cleanup(path: str) -> str:
    paths = _scoped_paths.get()
    if paths is not None:
        paths.append(path)
    return path
