"""Predict the probability that a follow will be reciprocated."""

import logging
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide

from swayrank.analytics.activity import FOLLOW_BACK_WINDOW, find_follow_backs
from swayrank.functions.clock import shift_timestamp
from swayrank.graph import Graph
from swayrank.learning.classifier import area_under_roc, predict, train
from swayrank.learning.features import GRAPH_FEATURES, build_node_features
from swayrank.operators.changes import filter_non_self_follows
from swayrank.operators.edges import both_directions
from swayrank.plans.skew import lookup_join, profile_keys
from swayrank.plans.workspace import materialize

logger = logging.getLogger(__name__)

_ENDPOINT_FEATURES = [*GRAPH_FEATURES, "joined_day"]
_FEATURES = [
    *(
        f"{endpoint}_{name}"
        for endpoint in ("src", "dst")
        for name in _ENDPOINT_FEATURES
    ),
    "same_area",
    "already_follows",
    "already_followed",
    "return_rate",
]


class FollowBackPredictions(NamedTuple):
    """``event_id``, ``src``, ``dst`` and ``probability`` per follow, and the ROC AUC."""

    odds: DataFrame
    auc: float | None


def predict_follow_backs(
    graph: Graph,
    changes: DataFrame,
    accounts: DataFrame,
    cutoff: datetime,
    model_folder: str,
    window: timedelta = FOLLOW_BACK_WINDOW,
) -> FollowBackPredictions:
    """Train on follows before ``cutoff`` and score those at or after it.

    Training uses only follows whose follow-back window ends before the cutoff. Later outcomes are
    used only for evaluation and do not affect the predicted probabilities.
    """
    follows = materialize(filter_non_self_follows(changes).distinct())
    positives = find_follow_backs(follows, window).select(
        "event_id", lit(True).alias("label")
    )
    labelled = follows.join(positives, "event_id", "left").fillna(False, ["label"])
    is_train = shift_timestamp("happened_at", window) < cutoff
    is_test = col("happened_at") >= cutoff
    events = materialize(
        labelled.where(is_train | is_test).withColumn("is_example", is_train)
    )

    features_df = materialize(_build_follow_features(events, graph, accounts))
    train(features_df.where("is_example"), "event_id", _FEATURES, model_folder)
    scored = predict(features_df.where("NOT is_example"), model_folder)
    scored = materialize(
        scored.select("event_id", "src", "dst", "probability", "label")
    )
    auc = area_under_roc(scored)
    logger.info(
        "follow-back model: area under the ROC curve from %s on is %s", cutoff, auc
    )
    return FollowBackPredictions(scored.drop("label"), auc)


def _build_follow_features(
    events: DataFrame, graph: Graph, accounts: DataFrame
) -> DataFrame:
    nodes = materialize(build_node_features(graph, accounts))
    is_reciprocated = col("is_example") & col("label")
    dst_stats = events.groupBy(col("dst").alias("node")).agg(
        count_if("is_example").alias("n_received"),
        count_if(is_reciprocated).alias("n_returned"),
    )
    endpoint_features = nodes.select("node", "area", *_ENDPOINT_FEATURES)
    enriched = (
        Graph(events)
        .attach(dst_stats, "dst")
        .attach_to_both_ends(endpoint_features, "left")
    )

    known_pairs = (
        both_directions(graph, marker="along")
        .edges.groupBy("src", "dst")
        .agg(
            F.max("along").alias("already_follows"),
            (~F.min("along")).alias("already_followed"),
        )
    )
    keys = ["src", "dst"]
    joined = lookup_join(
        enriched.edges, known_pairs, keys, "left", profile_keys(events, keys)
    )

    # Leave each example's own outcome out of its destination's counts to avoid target leakage:
    # the outcome is unknown at scoring time.
    n_returned = col("n_returned") - is_reciprocated.cast("int")
    n_received = col("n_received") - col("is_example").cast("int")
    return joined.withColumns(
        {
            "same_area": col("src_area") == col("dst_area"),
            "return_rate": try_divide(n_returned, n_received),
        }
    )
