"""Train, save and apply a binary random forest classifier on numeric feature columns."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit

from swayrank.plans.settings import choose_partition_count
from swayrank.plans.workspace import materialize
from swayrank.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

MISSING_VALUE = -1.0
"""Sentinel for null features. Real features are never negative, so trees can split it off."""


def train(
    examples: DataFrame, key: str, features: Sequence[str], model_folder: str
) -> None:
    """Fit a model to the boolean ``label`` and publish it as a new version of ``model_folder``.

    Examples are partitioned and sorted by their unique ``key`` to make training deterministic.
    Unless both classes are present, the model is a constant: the smoothed positive rate.
    """
    spark = examples.sparkSession
    examples = materialize(examples.select(key, "label", *features))
    n_examples, n_positive = examples.agg(count("*"), count_if("label")).first()
    constant = (
        None if 0 < n_positive < n_examples else (n_positive + 1) / (n_examples + 2)
    )
    models = VersionedFolder(spark, model_folder)
    with models.commit(features=features, constant=constant) as folder:
        if constant is not None:
            logger.warning(
                "%d of %d labels are true: nothing to learn", n_positive, n_examples
            )
            return
        training_df = (
            examples.repartition(
                choose_partition_count(spark, n_examples * len(features)), key
            )
            .sortWithinPartitions(key)
            .select(
                col("label").cast("double"),
                _assemble_feature_vector(features).alias("features"),
            )
        )
        forest = RandomForestClassifier(
            numTrees=48, maxDepth=7, minInstancesPerNode=5, seed=1
        )
        forest.fit(training_df).save(folder)


def predict(df: DataFrame, model_folder: str) -> DataFrame:
    """Add a ``probability`` column predicted by the latest model in ``model_folder``."""
    version = VersionedFolder(df.sparkSession, model_folder).current()
    if version.notes["constant"] is not None:
        return df.withColumn("probability", lit(version.notes["constant"]))
    model = RandomForestClassificationModel.load(version.folder)
    scored = model.transform(
        df.withColumn("features", _assemble_feature_vector(version.notes["features"]))
    )
    positive_probability = vector_to_array(col("probability"))[1]
    return scored.select(*df.columns, positive_probability.alias("probability"))


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of ``probability`` against ``label``, or None if a class is missing."""
    if scored.select("label").distinct().count() < 2:
        return None
    predictions = scored.select("probability", col("label").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        predictions
    )


def _assemble_feature_vector(features: Sequence[str]) -> Column:
    # Casting to float drops the low-order digits of averages, which vary with summation order.
    values = (
        coalesce(col(name).cast("float"), lit(MISSING_VALUE)) for name in features
    )
    return array_to_vector(array(*values))
