"""Tests for model accuracy on held-out data and absence of data leakage."""

import random

import numpy as np
import pandas as pd
import pytest

from swayrank.learning.classifier import area_under_roc, predict, train
from swayrank.learning.spam import get_latest_labels
from swayrank.operators.changes import extract_edge_changes
from swayrank.sources.dataset import TABLE_SCHEMAS, Dataset
from tests.support import timestamp_at, create_dataframe, collect_sorted_rows


@pytest.fixture
def data(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.01"))


def _compute_auc(positives, negatives) -> float:
    positive_ranks = pd.Series([*positives, *negatives]).rank()[: len(positives)]
    return (positive_ranks.mean() - (len(positives) + 1) / 2) / len(negatives)


def test_latest_labels_ignore_nulls_and_resolve_ties_as_spam(spark):
    reviews = [
        (1, True, timestamp_at(0)),
        (1, False, timestamp_at(1)),
        (1, None, timestamp_at(2)),
        (2, False, timestamp_at(0)),
        (2, True, timestamp_at(0)),
        (3, None, timestamp_at(0)),
    ]
    labels_df = get_latest_labels(
        create_dataframe(spark, reviews, TABLE_SCHEMAS["spam_reviews"])
    )
    assert collect_sorted_rows(labels_df) == [(1, False), (2, True)]


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([False, False], 0.25)])
def test_model_predicts_constant_probability_when_a_class_is_missing(
    spark, tmp_path, labels, expected
):
    schema = "id long, label boolean, size double"
    train_df = create_dataframe(
        spark, [(index, label, 1.0) for index, label in enumerate(labels)], schema
    )
    train(train_df, "id", ["size"], str(tmp_path))
    predictions_df = predict(
        create_dataframe(spark, [(1, True, None)], schema), str(tmp_path)
    )
    assert predictions_df.first().probability == expected
    assert area_under_roc(predictions_df) is None
