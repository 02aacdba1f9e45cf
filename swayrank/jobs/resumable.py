"""A ranking job that checkpoints its progress so that another process can resume it."""

from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from swayrank.graph import Graph
from swayrank.operators.iteration import IterationStats, rank_lanes
from swayrank.operators.pagerank import SIMPLE, RankSettings
from swayrank.sources.records import RANK_SCHEMA, read_records, write_ranks
from swayrank.sources.versions import VersionedFolder


class RankingProgress(NamedTuple):
    """The checkpointed ``ranks``, completed ``iterations`` and whether the ranking has finished."""

    ranks: DataFrame
    iterations: int
    finished: bool


class ResumableRanking:
    """Checkpoints the ranks after every iteration, using the iteration as the version number."""

    def __init__(self, graph: Graph, folder: str, settings: RankSettings = SIMPLE):
        self._graph = graph
        self._settings = settings
        self._versions = VersionedFolder(graph.spark, folder)
        self._identity = {
            "settings": asdict(settings),
            "edges": _compute_graph_fingerprint(graph),
        }

    def progress(self) -> RankingProgress | None:
        """Load the latest committed checkpoint, or return None if there is none.

        Raises:
            ValueError: If the checkpoint was written for different settings or a different graph.
        """
        latest = self._versions.latest()
        if latest is None:
            return None
        if latest.notes["identity"] != self._identity:
            raise ValueError(
                f"{self._versions.path} holds a ranking of {latest.notes['identity']}, "
                f"not of {self._identity}"
            )
        ranks = read_records(self._graph.spark, latest.folder, RANK_SCHEMA, "parquet")
        return RankingProgress(ranks, latest.number, latest.notes["finished"])

    def run(self, pause_after: int | None = None) -> RankingProgress:
        """Run or resume to completion, or until iteration ``pause_after`` is checkpointed."""
        stop = self._settings.stop
        if pause_after is not None:
            stop = replace(stop, max_iterations=min(pause_after, stop.max_iterations))
        checkpoint = self.progress()
        if checkpoint and (
            checkpoint.finished or checkpoint.iterations >= stop.max_iterations
        ):
            return checkpoint
        lane = self._settings.lane(start=col("rank") if checkpoint else None)
        rank_lanes(
            self._settings.prepare(self._graph),
            [lane],
            stop,
            node_values=checkpoint.ranks if checkpoint else None,
            iterations_done=checkpoint.iterations if checkpoint else 0,
            after_iteration=lambda ranks, stats: self._store(ranks, stats[lane.name]),
        )
        return self.progress()

    def _store(self, ranks: DataFrame, stats: IterationStats) -> None:
        stop = self._settings.stop
        finished = (
            stop.is_met_by(stats.max_delta) or stats.iteration == stop.max_iterations
        )
        metadata = {"identity": self._identity, "finished": finished}
        with self._versions.commit(stats.iteration, **metadata) as folder:
            write_ranks(ranks.dropna(subset="rank"), folder, "parquet")


def _compute_graph_fingerprint(graph: Graph) -> str:
    """Return an order-independent fingerprint made of the edge count and a checksum."""
    checksum = F.sum(xxhash64("src", "dst").cast("decimal(38, 0)") * graph.copies)
    n_edges, total = graph.edges.agg(F.sum(graph.copies), checksum).first()
    return f"{n_edges}:{total}"
