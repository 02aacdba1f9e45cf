"""Fixtures for measuring the shuffle volume of iterative jobs."""

from collections.abc import Iterator
from typing import NamedTuple

import pytest

from swayrank.plans.parcels import BlockExecutor
from swayrank.plans.settings import (
    HOT_KEY_ROWS,
    MIN_EDGES_TO_REPARTITION,
    ROWS_PER_TASK,
    overridden,
)
from swayrank.plans.workspace import Checkpoint


class ShuffleMetrics(NamedTuple):
    n_rows: int
    n_bytes: int


def _iter_shuffle_metrics(plan) -> Iterator[ShuffleMetrics]:
    if plan.nodeName() == "Exchange":
        metrics = plan.metrics()
        yield ShuffleMetrics(
            *(
                metrics.apply(name).value()
                for name in ("shuffleRecordsWritten", "dataSize")
            )
        )
    children = plan.children()
    for index in range(children.size()):
        yield from _iter_shuffle_metrics(children.apply(index))


@pytest.fixture
def shuffles(spark, monkeypatch) -> list[list[ShuffleMetrics]]:
    """Record shuffle metrics for each checkpointed DataFrame. Sizes are before compression."""
    step_metrics = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        step_metrics.append(
            list(_iter_shuffle_metrics(df._jdf.queryExecution().executedPlan()))
        )
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return step_metrics


@pytest.fixture
def several_blocks(spark):
    """Lower the size thresholds so a few thousand edges are partitioned like a large graph."""
    settings = {
        HOT_KEY_ROWS.key: 100,
        ROWS_PER_TASK.key: 2_000,
        MIN_EDGES_TO_REPARTITION.key: 1_000,
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def rows_shuffled(spark, shuffles):
    """Provide a function that returns a DataFrame's row count per shuffle, largest first.

    The DataFrame is evaluated as in a loop, with AQE and automatic broadcast joins disabled.
    """
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }

    def measure_shuffle_rows(df) -> list[int]:
        with overridden(spark, settings):
            Checkpoint(df).discard()
        return sorted((shuffle.n_rows for shuffle in shuffles[-1]), reverse=True)

    return measure_shuffle_rows


@pytest.fixture
def listings(monkeypatch, rows_shuffled) -> list[int]:
    """Record the row count of the largest shuffle each time a loop builds its node list."""
    row_counts = []
    original_gather = BlockExecutor.gather

    def gather_spy(executor, task, df):
        if "other" not in df.columns:
            row_counts.append(rows_shuffled(df)[0])
        return original_gather(executor, task, df)

    monkeypatch.setattr(BlockExecutor, "gather", gather_spy)
    return row_counts
