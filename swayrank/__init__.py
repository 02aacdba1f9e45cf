"""Influence ranking and analysis of large follower graphs on Apache Spark."""

import sys

from pyspark import cloudpickle

from swayrank.graph import Graph
from swayrank.operators.iteration import NoCommonNodes, StopRule
from swayrank.operators.leaderboards import top_k
from swayrank.operators.pagerank import (
    LEAKY,
    MULTIGRAPH,
    SIMPLE,
    RankResult,
    RankSettings,
    pagerank,
)
from swayrank.sources.edge_files import read_edge_list

# Pickle by value to ship array code with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "LEAKY",
    "MULTIGRAPH",
    "SIMPLE",
    "Graph",
    "NoCommonNodes",
    "RankResult",
    "RankSettings",
    "StopRule",
    "pagerank",
    "read_edge_list",
    "top_k",
]
