"""Streaming ingestion of edge list files into a table of distinct edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from swayrank.analytics.crawl_quality import find_invalid_lines
from swayrank.plans.workspace import materialize
from swayrank.sources.edge_files import parse_lines
from swayrank.sources.stored_tables import KeyedTable, LogTable
from swayrank.streaming.job import StreamJob


class EdgeFileIngest(StreamJob):
    """Counts the lines and files containing each edge, and quarantines invalid lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "src long, dst long, copies long, n_files long"
        self.edges = KeyedTable(spark, f"{folder}/edges", schema, ["src", "dst"])
        self.rejected = LogTable(
            spark,
            f"{folder}/rejected",
            "file_name string, line_text string, reason string",
        )
        # The parts of one file may arrive in different batches and must count as one file.
        schema = "file_name string, src long, dst long, copies long"
        self._sightings = LogTable(
            spark, f"{folder}/sightings", schema, lookup_keys=["file_name"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["file_name", "src", "dst"]
        self.rejected.append(batch_id, find_invalid_lines(batch_df))
        valid = parse_lines(batch_df, strict=False).dropna(subset="src")
        self._sightings.append(
            batch_id, valid.groupBy(*keys).agg(count("*").alias("copies"))
        )

        incoming = self._sightings.written_by(batch_id)
        existing = self._sightings.matching(incoming, before=batch_id).join(
            incoming, keys, "semi"
        )
        per_file = (
            incoming.unionByName(existing.select(*keys), allowMissingColumns=True)
            .groupBy(*keys)
            .agg(F.sum("copies").alias("copies"), (count("*") == 1).alias("is_first"))
        )
        deltas = per_file.groupBy("src", "dst").agg(
            F.sum("copies").alias("copies"), count_if("is_first").alias("n_files")
        )
        self.edges.increment(batch_id, materialize(deltas))
