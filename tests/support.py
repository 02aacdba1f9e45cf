"""Helpers for building test inputs and comparing results."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swayrank.graph import Graph
from swayrank.sources.dataset import TABLE_SCHEMAS
from swayrank.sources.records import EDGE_SCHEMA

Edges = list[tuple[int, int]]

# Five nodes, of which 4 is the only sink.
SAMPLE_EDGES = [(1, 2), (1, 3), (2, 4), (3, 1), (3, 4), (3, 5), (5, 1), (5, 4)]


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_graph(spark: SparkSession, edges: Edges) -> Graph:
    return Graph(create_dataframe(spark, edges, EDGE_SCHEMA))


def random_edges(seed: int, n_nodes: int, n_edges: int) -> Edges:
    """Generate random edges with duplicates, self-loops, negative IDs and skewed in-degrees."""
    rng = random.Random(seed)
    nodes = rng.sample(range(-10 * n_nodes, 10 * n_nodes), n_nodes)
    weights = [1 / (rank + 1) for rank in range(n_nodes)]
    destinations = rng.choices(nodes, weights, k=n_edges)
    return [(rng.choice(nodes), dst) for dst in destinations]


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    table = df.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_edge_file(folder: Path, edges: Edges, filename: str = "edges.txt") -> str:
    """Write edges to a text file with no trailing newline and return its folder."""
    folder.mkdir(exist_ok=True)
    (folder / filename).write_text("\n".join(f"{src} {dst}" for src, dst in edges))
    return str(folder)


def read_output_lines(folder: str) -> list[str]:
    """Read all lines from the Spark part files in a folder, in filename order."""
    files = sorted(Path(folder).glob("part-*"))
    return [line for file in files for line in file.read_text().splitlines()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a dataset folder."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(folder: str | Path, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def read_follow_edges(folder: str | Path) -> Edges:
    return fetch_sql_rows(
        folder, "FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL"
    )


def assert_matches_sql(df: DataFrame, folder: str | Path, sql: str) -> None:
    """Assert that df matches the SQL result in any row order, with doubles equal to ten digits."""
    actual = _normalize_for_comparison(df.toArrow())
    expected = _normalize_for_comparison(run_sql(folder, sql))
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-10, atol=1e-12)


def _normalize_for_comparison(table: pa.Table) -> pd.DataFrame:
    tz_naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    non_float_columns = [
        field.name for field in tz_naive_fields if not pa.types.is_floating(field.type)
    ]
    pdf = table.cast(pa.schema(tz_naive_fields)).to_pandas(integer_object_nulls=True)
    # Cast IDs and counts to strings so they are compared exactly, without the float tolerance.
    return (
        pdf.astype(dict.fromkeys(non_float_columns, "string"))
        .sort_values(non_float_columns)
        .reset_index(drop=True)
    )
