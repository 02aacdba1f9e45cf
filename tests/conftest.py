"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from swayrank.plans.settings import HOT_KEY_ROWS, ROWS_PER_BUCKET, overridden
from tests.datasets import write_with_edge_cases
from tests.support import get_executed_plan

_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Small queries run faster without the optimising JIT compiler or large memory pages.
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A zone with DST and a half-hour offset exposes results that depend on the time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dataset(data_root, tmp_path_factory) -> str:
    """Copy the smallest sample dataset, adding edge-case rows to every table."""
    return write_with_edge_cases(data_root / "sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture
def low_hot_threshold(spark):
    """Lower the hot key threshold so that small inputs use the skew-handling plans."""
    with overridden(spark, {HOT_KEY_ROWS.key: 5}):
        yield


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_plan(request):
    """Run a test once with the default plans and once with the skew-handling plans."""
    if request.param == "hot keys":
        request.getfixturevalue("low_hot_threshold")


@pytest.fixture
def small_buckets(spark):
    """Lower the bucket size so that small stored tables are split into multiple buckets."""
    with overridden(spark, {ROWS_PER_BUCKET.key: 10}):
        yield


@pytest.fixture
def saved_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is written as Parquet or checkpointed."""
    plans = []

    def with_plan_capture(method, get_df):
        def wrapper(self, *args, **kwargs):
            plans.append(get_executed_plan(get_df(self)))
            return method(self, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    patched_parquet = with_plan_capture(
        DataFrameWriter.parquet, lambda writer: writer._df
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", patched_parquet)
    monkeypatch.setattr(
        df_class, "checkpoint", with_plan_capture(df_class.checkpoint, lambda df: df)
    )
    return plans
