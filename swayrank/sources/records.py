"""Read and write ranks and edges as space-separated text or any Spark table format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from swayrank.graph import Graph

RANK_SCHEMA = "node long, rank double"
EDGE_SCHEMA = "src long, dst long"


def write_records(
    df: DataFrame, path: str, file_format: str = "text", folder_per: str | None = None
) -> None:
    """Write rows to a new directory, optionally partitioned by the column ``folder_per``.

    Text output has no header, and doubles keep full precision. Sort order is preserved when the
    files are read in name order.
    """
    partition_cols = [folder_per] if folder_per else []
    if file_format == "text":
        data_cols = [column for column in df.columns if column != folder_per]
        df = df.select(*partition_cols, concat_ws(" ", *data_cols))
    df.write.partitionBy(partition_cols).format(file_format).save(path)


def read_records(
    spark: SparkSession, path: str, schema: str, file_format: str = "text"
) -> DataFrame:
    """Read the output of :func:`write_records`, failing on malformed lines."""
    reader = spark.read.schema(schema)
    if file_format == "text":
        return reader.csv(path, sep=" ", mode="FAILFAST")
    return reader.format(file_format).load(path)


def write_ranks(ranks: DataFrame, path: str, file_format: str = "text") -> None:
    """Write ``node rank`` records."""
    write_records(ranks.select("node", "rank"), path, file_format)


def write_edges(graph: Graph, path: str, file_format: str = "text") -> None:
    """Write ``src dst`` records, followed by any other edge columns."""
    extra_cols = graph.edges.drop("src", "dst").columns
    write_records(graph.edges.select("src", "dst", *extra_cols), path, file_format)
