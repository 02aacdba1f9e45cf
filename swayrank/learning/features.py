"""Node features derived from graph structure and account profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    floor,
    length,
    lit,
    log1p,
    regexp_count,
    try_divide,
    unix_seconds,
    zeroifnull,
)

from swayrank.analytics.degrees import count_mutual_follows
from swayrank.functions.labels import clean_label, clean_labels
from swayrank.graph import Graph
from swayrank.operators.edges import drop_self_loops
from swayrank.operators.nodes import node_degrees

GRAPH_FEATURES = [
    "log_following",
    "log_followers",
    "share_returned",
    "share_followed_back",
]
PROFILE_FEATURES = [
    "joined_day",
    "is_active",
    "n_topics",
    "bio_length",
    "handle_digits",
]


def build_node_features(graph: Graph, accounts: DataFrame) -> DataFrame:
    """Return features, ``area`` and ``has_account`` for every node with an edge or an account."""
    n_mutual = zeroifnull("n_mutual")
    profiles = accounts.select(
        "node",
        lit(True).alias("has_account"),
        clean_label("home_area").alias("area"),
        floor(unix_seconds("joined_at") / 86_400).alias("joined_day"),
        (col("standing") == "active").alias("is_active"),
        array_size(clean_labels("topics")).alias("n_topics"),
        length("bio").alias("bio_length"),
        regexp_count("handle", lit("[0-9]")).alias("handle_digits"),
    )
    return (
        node_degrees(drop_self_loops(graph))
        .join(count_mutual_follows(graph).select("node", "n_mutual"), "node", "left")
        .join(profiles, "node", "full")
        .select(
            *profiles.columns,
            log1p(zeroifnull("n_following")).alias("log_following"),
            log1p(zeroifnull("n_followers")).alias("log_followers"),
            try_divide(n_mutual, "n_following").alias("share_returned"),
            try_divide(n_mutual, "n_followers").alias("share_followed_back"),
        )
    )
