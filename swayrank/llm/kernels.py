"""Apply array kernels to the text columns of a DataFrame in size-bounded chunks.

A kernel takes one Arrow array per input column and returns one array or list per output column.
Null texts are passed as empty strings, and a kernel is never called with an empty chunk.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swayrank.llm.arrays import counts_to_offsets
from swayrank.plans.settings import overridden
from swayrank.plans.workspace import materialize

Kernel = Callable[..., Sequence]

CHUNK_BYTES = 1 << 20
"""Maximum bytes of text per chunk. A row that exceeds the limit gets its own chunk."""

CHUNK_ROWS = 4_096

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


def annotate(
    df: DataFrame, kernel: Kernel, schema: str, *input_cols: Column | str
) -> DataFrame:
    """Add the kernel's per-row output as the columns in ``schema``, overwriting any that exist."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(kernel(*chunk), arrow_schema)
            for chunk in iter_chunks(*columns)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    kernel_udf = arrow_udf(apply_kernel, schema).asNondeterministic()
    result_col = temp_column_name()
    fields = {name: col(result_col)[name] for name in arrow_schema.names}
    return (
        df.withColumn(result_col, kernel_udf(*input_cols))
        .withColumns(fields)
        .drop(result_col)
    )


def flat_map_chunks(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply a kernel to all columns of ``df``, emitting zero or more ``schema`` rows per chunk."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(*batch.columns):
                yield _to_record_batch(kernel(*chunk), arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def flat_map_groups(
    df: DataFrame, key_col: str, kernel: Kernel, schema: str
) -> DataFrame:
    """Like :func:`flat_map_chunks`, but apply the kernel to the non-key columns of each group.

    Groups are not chunked, so the caller must bound their size.
    """
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply_kernel(group: pa.Table) -> pa.Table:
        columns = [
            column.combine_chunks() for column in group.drop_columns(key_col).columns
        ]
        return pa.Table.from_batches([_to_record_batch(kernel(*columns), arrow_schema)])

    return df.groupBy(key_col).applyInArrow(apply_kernel, schema)


def iter_chunks(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Split equal-length arrays into chunks bounded by ``CHUNK_BYTES`` and ``CHUNK_ROWS``."""
    columns = [
        column.fill_null("") if _is_text(column) else column for column in columns
    ]
    offsets = counts_to_offsets(
        sum(pc.binary_length(c).to_numpy() for c in columns if _is_text(c))
    )
    start = 0
    while start < len(columns[0]):
        max_rows = (
            np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right")
            - 1
            - start
        )
        n_rows = int(np.clip(max_rows, 1, CHUNK_ROWS))
        yield [column.slice(start, n_rows) for column in columns]
        start += n_rows


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and eagerly delete its corpus-sized shuffle files."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, path)


def sanitize_utf8(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD so kernels can decode it."""
    return make_valid_utf8(col(column).cast("string")).alias(column)


def doc_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a document key that tolerates null or duplicate ids.

    Duplicate rows get the same key.
    """
    return xxhash64(col("doc_id").cast("long"), col("text").cast("string"))


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _is_text(column: pa.Array) -> bool:
    return pa.types.is_string(column.type) or pa.types.is_large_string(column.type)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
