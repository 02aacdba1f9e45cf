"""Spam scoring with a classifier trained on moderator verdicts."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct

from swayrank.graph import Graph
from swayrank.learning.classifier import area_under_roc, predict, train
from swayrank.learning.features import (
    GRAPH_FEATURES,
    PROFILE_FEATURES,
    build_node_features,
)
from swayrank.operators.edges import reverse_edges, simple_edges
from swayrank.plans.workspace import materialize

logger = logging.getLogger(__name__)

_ACCOUNT_FEATURES = [*GRAPH_FEATURES, *PROFILE_FEATURES]

# Features that are also averaged over a node's followers and over the accounts it follows.
_NEIGHBOUR_FEATURES = [*GRAPH_FEATURES, "joined_day", "label"]


class SpamScores(NamedTuple):
    """``node``, ``held_out`` and ``spam_probability`` per account, and the held-out ROC AUC."""

    scores: DataFrame
    held_out_auc: float | None


def get_latest_labels(verdicts: DataFrame) -> DataFrame:
    """Return each node's latest non-null verdict as ``label``. Timestamp ties resolve to spam."""
    latest = F.max(struct("reviewed_at", "is_spam")).is_spam
    return verdicts.dropna(subset="is_spam").groupBy("node").agg(latest.alias("label"))


def predict_spam(
    graph: Graph,
    accounts: DataFrame,
    verdicts: DataFrame,
    model_folder: str,
    hold_out_every: int = 5,
) -> SpamScores:
    """Train and save a model, then score every account with the saved model.

    Verdicts on nodes whose id is divisible by ``hold_out_every`` are held out for evaluation.
    """
    held_out = col("node") % hold_out_every == 0
    labels = get_latest_labels(verdicts)
    features_df = materialize(
        _build_account_features(graph, accounts, labels.where(~held_out))
    )
    feature_cols = features_df.drop("node", "label").columns
    train(features_df.dropna(subset="label"), "node", feature_cols, model_folder)

    scored = materialize(
        predict(features_df, model_folder).select("node", "probability")
    )
    auc = area_under_roc(scored.join(labels.where(held_out), "node"))
    logger.info("spam model: held-out area under the ROC curve is %s", auc)
    probability = col("probability").alias("spam_probability")
    return SpamScores(
        scored.select("node", held_out.alias("held_out"), probability), auc
    )


def _build_account_features(
    graph: Graph, accounts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each account's ``label``, its own features and the mean features of its neighbours."""
    graph = simple_edges(graph).materialized()
    nodes = materialize(
        build_node_features(graph, accounts).join(labels, "node", "left")
    )
    features_df = nodes.where("has_account").select("node", "label", *_ACCOUNT_FEATURES)
    for relation, oriented_graph in (
        ("followed", graph),
        ("followers", reverse_edges(graph)),
    ):
        neighbour_means = (
            oriented_graph.attach(nodes.select("node", *_NEIGHBOUR_FEATURES), "dst")
            .edges.groupBy(col("src").alias("node"))
            .agg(
                *(
                    _mean(name).alias(f"{name}_of_{relation}")
                    for name in _NEIGHBOUR_FEATURES
                )
            )
        )
        features_df = features_df.join(neighbour_means, "node", "left")
    return features_df


def _mean(name: str) -> Column:
    return avg(col(name).cast("double"))
