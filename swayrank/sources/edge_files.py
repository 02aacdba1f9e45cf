"""Read and write edge list text files with one ``src dst`` pair per line.

Directories are read recursively. They may contain plain files and ``file_name=<name>`` partition
directories, which let many tasks write one large logical file as multiple part files.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_join,
    assert_true,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    format_string,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from swayrank.functions.lines import is_valid_edge, parse_node_id
from swayrank.graph import Graph

_LINE_SCHEMA = "line_text string"
_PARTITION_PREFIX = "file_name="
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BOM = "\ufeff"
_LINES_PER_BOM_PART = 4_096
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Gzip is not splittable, so each compressed part file is read by a single task.
_LINES_PER_COMPRESSED_PART = 2_000_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of a file or directory as ``file_name`` and ``line_text``."""
    return _with_file_name(
        spark.read.schema(_LINE_SCHEMA).text(path, recursiveFileLookup=True)
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive, with the same schema as :func:`read_lines`."""
    reader = spark.readStream.schema(_LINE_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_name(reader.text(path, recursiveFileLookup=True))


def write_lines(lines: DataFrame, path: str, *, compressed: bool = False) -> None:
    """Write ``line_text`` losslessly to a new directory, partitioned by ``file_name``.

    Readers strip a U+FEFF at the start of a file as a UTF-8 byte order mark (BOM). Lines starting
    with one therefore go to separate part files prefixed with a real BOM. Only those lines are
    shuffled. With ``compressed``, the other part files are gzipped, which :func:`read_lines`
    handles transparently.
    """
    lines = lines.select("file_name", coalesce("line_text", lit("")).alias("line_text"))
    starts_with_bom = col("line_text").startswith(_BOM)
    bom_observation = Observation()
    observed = lines.observe(bom_observation, count_if(starts_with_bom).alias("n"))
    options = (
        _FAST_GZIP_OPTIONS | {"maxRecordsPerFile": _LINES_PER_COMPRESSED_PART}
        if compressed
        else {}
    )
    observed.where(~starts_with_bom).write.partitionBy("file_name").options(
        **options
    ).text(path)
    if bom_observation.get.get("n"):
        part_id = floor(monotonically_increasing_id() / _LINES_PER_BOM_PART)
        content = concat(lit(_BOM), array_join(collect_list("line_text"), "\n"))
        parts = (
            lines.where(starts_with_bom)
            .withColumn("part", part_id)
            .groupBy("file_name", "part")
        )
        writer = (
            parts.agg(content.alias("line_text"))
            .drop("part")
            .write.partitionBy("file_name")
        )
        writer.option("maxRecordsPerFile", 1).mode("append").text(path)


def parse_lines(lines: DataFrame, *, strict: bool = True) -> DataFrame:
    """Add ``src`` and ``dst`` columns parsed from ``line_text``.

    An invalid line fails the job if ``strict`` is set; otherwise both columns are null.
    """
    line = col("line_text")
    ids = {"src": parse_node_id(line, 1), "dst": parse_node_id(line, 2)}
    if not strict:
        return lines.withColumns(
            {name: when(is_valid_edge(line), node) for name, node in ids.items()}
        )
    source = col("file_name") if "file_name" in lines.columns else lit("the input")
    error_message = format_string("bad edge line in %s: '%s'", source, line)
    # Validate in a filter so the check still runs when both id columns are pruned.
    return lines.where(
        assert_true(is_valid_edge(line), error_message).isNull()
    ).withColumns(ids)


def parse_edges(lines: DataFrame, *, strict: bool = True) -> Graph:
    """Build a graph with one edge per valid ``line_text``."""
    edges = parse_lines(lines, strict=strict).select("src", "dst")
    return Graph(edges if strict else edges.where(col("src").isNotNull()))


def read_edge_list(spark: SparkSession, path: str, *, strict: bool = True) -> Graph:
    """Read a file or directory into a graph with one edge per valid line."""
    return parse_edges(read_lines(spark, path), strict=strict)


def _with_file_name(lines: DataFrame) -> DataFrame:
    parent_dir = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    # Decode twice: Spark escapes the partition value, then URL-encodes the reported file path.
    partition_value = _percent_decode(
        _percent_decode(substr(parent_dir, lit(len(_PARTITION_PREFIX) + 1)))
    )
    name = (
        when(
            ~parent_dir.startswith(_PARTITION_PREFIX),
            _percent_decode(col("_metadata.file_name")),
        )
        .when(parent_dir == _PARTITION_PREFIX + _HIVE_DEFAULT_PARTITION, "")
        .otherwise(partition_value)
    )
    return lines.select(name.alias("file_name"), "line_text")


def _percent_decode(name: Column) -> Column:
    """Decode percent escapes, preserving plus signs because they are literal in paths."""
    decoded = try_url_decode(replace(name, lit("+"), lit("%2B")))
    return coalesce(when(name.contains("%"), decoded), name)
