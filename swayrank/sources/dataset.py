"""Access to a directory of social network tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from swayrank.graph import Graph
from swayrank.plans.workspace import new_scratch_path
from swayrank.sources.edge_files import write_lines
from swayrank.sources.event_files import EVENT_SCHEMA
from swayrank.sources.records import EDGE_SCHEMA

TABLE_SCHEMAS = {
    "edge_lines": "file_name string, line_no long, line_text string",
    "follow_edges": EDGE_SCHEMA,
    "follow_events": EVENT_SCHEMA,
    "past_scores": "run_date date, node long, score double",
    "accounts": (
        "node long, handle string, home_area string, standing string, joined_at timestamp, "
        "topics array<string>, bio string"
    ),
    "spam_reviews": "node long, is_spam boolean, reviewed_at timestamp",
    "curated_lists": "list_name string, node long",
}


@dataclass(frozen=True)
class Dataset:
    """Table reader that applies the schemas in ``TABLE_SCHEMAS``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def follow_graph(self) -> Graph:
        """Load ``follow_edges`` as a graph, keeping duplicates but dropping edges with null IDs."""
        return Graph.from_table(self.table("follow_edges"), strict=False)

    def unpack_crawl(self) -> str:
        """Restore the text files archived in ``edge_lines`` and return their directory."""
        output_dir = new_scratch_path(self.spark, "crawl")
        write_lines(self.table("edge_lines"), output_dir, compressed=True)
        return output_dir
