"""Shared training utilities: size-limited sampling of labelled documents and an Adam optimiser."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from swayrank.llm.kernels import doc_key, sanitize_utf8
from swayrank.plans.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text size in bytes for a training sample."""

    max_documents: int = 12_000
    max_bytes: int = 32 << 20


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, bound: SampleLimit, *extra_columns: Column
) -> pa.RecordBatch:
    """Sample labelled documents by hash, returning full ``text``, ``label`` and ``extra_columns``.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, multiple
    labels for a document are averaged, and duplicate rows in ``docs`` count once.
    """
    sampled_labels = (
        labels.select("doc_id", col("label").cast("double"))
        .where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(bound.max_documents)
    )
    texts = docs.select(
        "doc_id", doc_key().alias("key"), sanitize_utf8(), *extra_columns
    )
    n_bytes = coalesce(octet_length("text"), lit(0))
    with scratch_scope(docs.sparkSession):
        labelled = texts.join(broadcast(sampled_labels), "doc_id").drop("doc_id")
        candidates = materialize(labelled.dropDuplicates(["key"])).where(
            n_bytes <= bound.max_bytes
        )
        size_rows = (
            candidates.select("key", n_bytes.alias("size"))
            .orderBy("key")
            .take(bound.max_documents)
        )
        n_sampled = np.count_nonzero(
            np.cumsum([row.size for row in size_rows]) <= bound.max_bytes
        )
        in_sample = (
            col("key") <= size_rows[n_sampled - 1].key if n_sampled else lit(False)
        )
        sample = (
            candidates.where(in_sample).toArrow().sort_by("key").drop_columns("key")
        )
    return pa.record_batch(
        [c.combine_chunks() for c in sample.columns], names=sample.column_names
    )


class Adam:
    """Adam optimiser (Kingma and Ba). Updates the parameter arrays in place."""

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        decays: tuple[float, float] = (0.9, 0.99),
    ):
        self._parameters = parameters
        self._decays = decays
        self._moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        beta1, beta2 = self._decays
        learning_rate *= (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        for parameter, gradient, (mean, mean_sq) in zip(
            self._parameters, gradients, self._moments
        ):
            mean += (1 - beta1) * (gradient - mean)
            mean_sq += (1 - beta2) * (gradient * gradient - mean_sq)
            parameter -= learning_rate * mean / (np.sqrt(mean_sq) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
