"""Message passing between blocks of nodes, with state and messages stored as serialized arrays.

Each step is an aggregation grouped by block, so Spark knows the output is still partitioned by
block. A block's local state is therefore never shuffled; only messages to other blocks are.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, lit, pmod, struct, when

Vectors = dict[str, np.ndarray]

_METRICS_PART = "figures"
_FIELDS = {
    "peer": ("long", pa.int64()),
    "serial": ("long", pa.int64()),
    "part": ("string", pa.string()),
    "name": ("string", pa.string()),
    "dtype": ("string", pa.string()),
    "length": ("long", pa.int64()),
    "full_size": ("long", pa.int64()),
    "data": ("binary", pa.binary()),
    "figure": ("double", pa.float64()),
}
_ARROW_ROW_TYPE = pa.struct(
    [(name, arrow_type) for name, (_, arrow_type) in _FIELDS.items()]
)
_SPARK_ROWS_TYPE = "array<struct<{}>>".format(
    ", ".join(f"{x}: {sql_type}" for x, (sql_type, _) in _FIELDS.items())
)

_MIN_COMPRESSED_BYTES = 1_024


class Message(NamedTuple):
    """Named arrays addressed to a block. Compressed if sent to another block or ``lasting``."""

    to: int
    part: str
    vectors: Vectors
    lasting: bool = False


class Inbox:
    """The messages received by one block, ordered by sender."""

    def __init__(self, rows: Iterable[dict], block_by_label: Mapping[int, int]):
        self._parts = defaultdict(lambda: defaultdict(dict))
        for row in rows:
            self._parts[row["part"]][block_by_label[row["peer"]], row["serial"]][
                row["name"]
            ] = row

    def each(self, part: str) -> Iterator[tuple[int, Vectors]]:
        """Yield ``(sender, vectors)`` for each message in ``part``."""
        for (sender, _), rows in sorted(self._parts[part].items()):
            yield sender, {name: _deserialize_array(row) for name, row in rows.items()}

    def joined(self, part: str) -> Vectors:
        """Concatenate the arrays of all messages in ``part``, by name."""
        chunks = defaultdict(list)
        for _, vectors in self.each(part):
            for name, array in vectors.items():
                chunks[name].append(array)
        return {name: np.concatenate(arrays) for name, arrays in chunks.items()}


class BlockExecutor:
    """Runs one task per block. Blocks are indexed from 0; the ``block`` column holds labels."""

    def __init__(self, labels: list[int]):
        self._labels = labels
        self._block_of = {label: block for block, label in enumerate(labels)}
        self.n_blocks = len(labels)

    def home(self, node_col: str) -> Column:
        """Return the index of the block that a node hashes to."""
        return pmod(F.hash(node_col), lit(self.n_blocks))

    def label(self, block: Column) -> Column:
        return lit(self._labels).cast("array<long>")[block].alias("block")

    def gather(
        self, task: Callable[[int, Vectors], Iterable[Message]], df: DataFrame
    ) -> DataFrame:
        """Run ``task`` on each ``block``'s rows to produce messages. Null doubles become NaN."""

        def run_task(block: int, group: pa.StructArray) -> Iterable[Message]:
            names = [field.name for field in group.type if field.name != "block"]
            return task(
                block, {x: group.field(x).to_numpy(zero_copy_only=False) for x in names}
            )

        return self._per_block(run_task, df)

    def exchange(
        self, task: Callable[[int, Inbox], Iterable[Message]], *message_dfs: DataFrame
    ) -> DataFrame:
        """Run ``task`` on messages already routed to their receivers to produce new messages."""
        block_by_label = self._block_of
        return self._per_block(
            lambda block, group: task(block, Inbox(group.to_pylist(), block_by_label)),
            reduce(DataFrame.unionByName, message_dfs),
        )

    def _per_block(self, task: Callable, df: DataFrame) -> DataFrame:
        labels = self._labels
        block_by_label = self._block_of

        @arrow_udf(_SPARK_ROWS_TYPE)
        def process_block(group: pa.Array) -> pa.Scalar:
            block = block_by_label[group.field("block")[0].as_py()]
            serialized = pa.array(
                list(_serialize_messages(task(block, group), block, labels)),
                _ARROW_ROW_TYPE,
            )
            return pa.ListArray.from_arrays([0, len(serialized)], serialized)[0]

        grouped = df.groupBy("block").agg(process_block(struct("*")).alias("parcels"))
        return grouped.selectExpr("block", "inline(parcels)")


def route_messages(messages: DataFrame) -> DataFrame:
    """Route saved messages to their receiving blocks. In the result, ``peer`` is the sender."""
    messages = messages.where(col("part") != _METRICS_PART)
    payload_cols = ", ".join(name for name in _FIELDS if name != "peer")
    remote_messages = (
        messages.where("peer != block")
        .selectExpr(
            "peer AS receiver", f"struct(block AS peer, {payload_cols}) AS parcel"
        )
        .groupBy("receiver")
        .agg(collect_list("parcel").alias("parcels"))
        .selectExpr("receiver AS block", "inline(parcels)")
    )
    return messages.where("peer = block").unionByName(remote_messages)


def filter_parts(messages: DataFrame, *parts: str) -> DataFrame:
    """Filter messages to the given parts."""
    return messages.where(col("part").isin(*parts))


def messages_to_rows(messages: DataFrame, *names: str) -> DataFrame:
    """Expand the named double arrays of saved messages (one per block) to one row per ``node``."""

    def deserialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        # Relies on the arrays of a message being saved in consecutive rows.
        vectors = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            vectors[row["name"]] = _deserialize_array(row)
            if len(vectors) > len(names):
                yield pa.record_batch(
                    {
                        x: pa.array(vectors.pop(x), from_pandas=True)
                        for x in ("node", *names)
                    }
                )

    return messages.where(col("name").isin("node", *names)).mapInArrow(
        deserialize_batches, _node_schema(names)
    )


def join_states(states: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Combine the double array ``name`` from saved states of the same blocks, one column per state.

    Returns one row per ``node``. The states are co-partitioned, so no shuffle is needed.
    """
    columns = list(states)

    def deserialize_block(block: pa.Table) -> pa.Table:
        vectors = {row["name"]: _deserialize_array(row) for row in block.to_pylist()}
        return pa.table(
            {x: pa.array(vectors[x], from_pandas=True) for x in ("node", *columns)}
        )

    arrays = states[columns[0]].where(col("name") == "node")
    for column, state in states.items():
        renamed = state.where(col("name") == name).withColumn("name", lit(column))
        arrays = arrays.unionByName(renamed)
    return arrays.groupBy("block").applyInArrow(
        deserialize_block, _node_schema(columns)
    )


def report_metrics(block: int, metrics: Mapping[str, float | None]) -> Message:
    """Build a block's metrics message, aggregated via :func:`metric_column` as a step is saved."""
    return Message(block, _METRICS_PART, dict(metrics))


def metric_column(name: str) -> Column:
    """Return a column with the values reported for metric ``name``, null in all other rows."""
    return when(col("name") == name, col("figure"))


def split_by(keys: np.ndarray, vectors: Vectors) -> Iterator[tuple[int, Vectors]]:
    """Group the vectors' elements by key and yield ``(key, vectors)`` for each distinct key."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    sizes = np.bincount(keys)
    for key, indices in enumerate(np.split(order, np.cumsum(sizes))):
        if len(indices):
            yield key, {name: array[indices] for name, array in vectors.items()}


def _node_schema(names: Iterable[str]) -> str:
    return ", ".join(["node long", *(f"`{name}` double" for name in names)])


def _deserialize_array(row: dict) -> np.ndarray:
    dtype = np.dtype(row["dtype"])
    if row["full_size"] is None:
        return np.frombuffer(row["data"], dtype)
    planes = np.frombuffer(
        pa.decompress(row["data"], row["full_size"], "zstd"), np.uint8
    )
    if dtype != np.float64:
        return _unshuffle_bytes(planes, dtype)
    value_tags, planes = np.split(planes, [row["length"]])
    array = np.where(value_tags == 1, np.nan, 0.0)
    array[value_tags == 0] = _unshuffle_bytes(planes, dtype)
    return array


def _serialize_array(array: np.ndarray, compress: bool) -> dict:
    """Serialize an array. Compression is lossless: a byte shuffle, then zstd on each byte plane."""
    row = {"dtype": array.dtype.str, "length": len(array)}
    if not compress or array.nbytes < _MIN_COMPRESSED_BYTES:
        return row | {"data": array.tobytes()}
    planes = []
    if array.dtype == np.float64:
        value_tags = np.isnan(array) + np.uint8(2) * (array == 0)
        planes, array = [value_tags], array[value_tags == 0]
    planes += list(
        np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
    )
    codec = pa.Codec("zstd")
    data = b"".join(codec.compress(plane.copy(), asbytes=True) for plane in planes)
    return row | {"data": data, "full_size": sum(map(len, planes))}


def _unshuffle_bytes(planes: np.ndarray, dtype: np.dtype) -> np.ndarray:
    return np.stack(np.split(planes, dtype.itemsize), axis=1).ravel().view(dtype)


def _serialize_messages(
    messages: Iterable[Message], block: int, labels: list[int]
) -> Iterator[dict]:
    for seq_no, message in enumerate(messages):
        header = {"peer": labels[message.to], "serial": seq_no, "part": message.part}
        for name, value in message.vectors.items():
            if message.part == _METRICS_PART:
                payload = {"figure": None if value is None else float(value)}
            else:
                payload = _serialize_array(
                    value, message.lasting or message.to != block
                )
            yield header | {"name": name} | payload
