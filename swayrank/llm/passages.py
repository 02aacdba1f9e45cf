"""Passage-level deduplication over bounded shards that can be searched independently.

Every window of ``min_words`` words has an *anchor*: its n-gram of ``anchor_words`` words with the
lowest hash (its minimiser). Identical windows have the same anchor regardless of position.
Consecutive windows that share an anchor form a *segment*. Segments are partitioned into shards by
anchor, so each shard can be searched independently without missing duplicates. Segments whose
anchor occurs in only one document cannot be duplicates and are never shuffled.

A hot anchor is salted across several partition keys (*routes*). For each of its windows, a route
also receives a replica of the earliest segment containing that window, which keeps the search
exact and the shard size bounded.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    size,
    struct,
)

from swayrank.llm.arrays import (
    GOLDEN_GAMMA,
    mark_intervals,
    sum_by_group,
    counts_to_offsets,
    concat_ranges,
    group_records_by_row,
    mark_run_starts,
    mix64,
)
from swayrank.llm.kernels import (
    annotate,
    doc_key,
    flat_map_chunks,
    flat_map_groups,
    stage,
    sanitize_utf8,
    temp_column_name,
)
from swayrank.llm.words import Words
from swayrank.plans.skew import lookup_join
from swayrank.plans.workspace import new_scratch_path, scratch_scope

_MAX_DOC_ID = 2**63 - 1


@dataclass(frozen=True)
class WindowSettings:
    """Minimum duplicate length, anchor length and shard size, all in words."""

    min_words: int
    anchor_words: int
    shard_words: int = 200_000

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must lie between 1 and min_words")

    @property
    def n_anchor_places(self) -> int:
        return self.min_words - self.anchor_words + 1

    @property
    def segments_per_route(self) -> int:
        """Number of maximum-length segments that fit in a quarter of a shard."""
        return max(1, self.shard_words // (8 * self.min_words))


@dataclass(frozen=True)
class Shard:
    """Tokenised segments, each with its anchor's word index and the rank of its document id."""

    words: Words
    anchor_at: np.ndarray
    owners: np.ndarray


SearchFunction = Callable[[Shard, WindowSettings], tuple[np.ndarray, np.ndarray]]
"""Returns the word intervals in a shard that also occur in a segment of an earlier document."""


def remove_duplicate_passages(
    docs: DataFrame, settings: WindowSettings, search_fn: SearchFunction
) -> DataFrame:
    """Remove the passages found by ``search_fn`` from ``text`` and add columns describing them."""
    spark = docs.sparkSession
    texts = docs.select(
        doc_key().alias("doc"),
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc_id"),
        sanitize_utf8(),
    )
    scratch_path = new_scratch_path(spark, "repeats")
    with scratch_scope(spark):
        shared_anchors = stage(
            _find_shared_anchors(texts, settings), f"{scratch_path}/anchors"
        )
    with scratch_scope(spark):
        segments = stage(
            _build_segments(
                texts.dropDuplicates(["doc"]).join(shared_anchors, "doc"), settings
            )
        )
        duplicates = stage(
            _search_shards(segments, settings, search_fn), f"{scratch_path}/intervals"
        )

    key_col = temp_column_name()
    intervals_col = temp_column_name()
    joined = docs.withColumn(key_col, doc_key()).join(
        duplicates.toDF(key_col, intervals_col), key_col, "left"
    )
    schema = (
        "text string, n_words long, n_removed long, "
        "removed_spans array<struct<start: int, end: int>>"
    )
    input_cols = sanitize_utf8(), col("text").isNull(), intervals_col
    return annotate(joined, _remove_intervals, schema, *input_cols).drop(
        key_col, intervals_col
    )


def _find_shared_anchors(texts: DataFrame, settings: WindowSettings) -> DataFrame:
    """For each ``doc``, collect the ``anchors`` shared with another row and their route counts."""
    anchors = stage(
        flat_map_chunks(
            texts.select("doc", "text"),
            partial(_count_anchors, settings),
            "doc long, anchor long, n_segments int",
        )
    )
    n_routes = ceil(F.sum("n_segments") / settings.segments_per_route)
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(count("*").alias("n_docs"), n_routes.alias("n_routes"))
        .where("n_docs > 1")
    )
    doc_anchors = lookup_join(anchors, shared_anchors, ["anchor"])
    return doc_anchors.groupBy("doc").agg(
        collect_set(struct("anchor", "n_routes")).alias("anchors")
    )


def _build_segments(texts: DataFrame, settings: WindowSettings) -> DataFrame:
    schema = (
        "route long, doc long, doc_id long, start int, anchor_at int, passage string, "
        "n_words int, salted_windows array<long>"
    )
    return flat_map_chunks(texts, partial(_cut_segments, settings), schema)


def _search_shards(
    segments: DataFrame, settings: WindowSettings, search_fn: SearchFunction
) -> DataFrame:
    """For each ``doc``, collect the word ``intervals`` that also occur in an earlier document."""
    n_shards = math.ceil(
        (segments.agg(F.sum("n_words")).first()[0] or 1) / settings.shard_words
    )
    sharded_segments = segments.unionByName(
        _replicate_earliest_segments(segments)
    ).select(
        pmod("route", lit(n_shards)).alias("shard"),
        "doc",
        "doc_id",
        "start",
        "anchor_at",
        "passage",
    )
    kernel = partial(_search_shard, settings, search_fn)
    duplicates = flat_map_groups(
        sharded_segments, "shard", kernel, "doc long, start int, end int"
    )
    return duplicates.groupBy("doc").agg(
        collect_set(struct("start", "end")).alias("intervals")
    )


def _replicate_earliest_segments(segments: DataFrame) -> DataFrame:
    """Replicate each salted window's earliest segment to the other routes with that window."""
    salted_segments = segments.where(size("salted_windows") > 0)
    # A hot anchor mostly consists of copies of a few segments, so deduplicate before exploding.
    occurrences = (
        salted_segments.groupBy("route", "salted_windows")
        .agg(F.min(struct("doc_id", "doc", "start")).alias("segment"))
        .select(explode("salted_windows").alias("window"), "route", "segment")
    )
    earliest_per_route = stage(
        occurrences.groupBy("window", "route").agg(F.min("segment").alias("segment"))
    )
    earliest_overall = (
        earliest_per_route.groupBy("window")
        .agg(F.min("segment").alias("earliest"), count("*").alias("n_routes"))
        .where("n_routes > 1")
    )
    replica_keys = (
        earliest_per_route.join(earliest_overall, "window")
        .where("segment != earliest")
        .select("earliest.doc", "earliest.start", "route")
        .distinct()
    )
    return replica_keys.join(salted_segments.drop("route"), ["doc", "start"])


def _locate_segments(words: Words, settings: WindowSettings):
    """Return each segment's first word index, window count, anchor word index and anchor hash."""
    ngram_hashes = words.gram_hashes(settings.anchor_words)
    position_mask = np.uint64(0xFFFFFFFF)
    # Pack the position into the low bits so the minimum also gives the argmin (leftmost on ties).
    rolling_min = ngram_hashes & ~position_mask | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    while width < settings.n_anchor_places:
        step = min(width, settings.n_anchor_places - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step

    starts = words.gram_starts(settings.min_words)
    anchor_at = (rolling_min[starts] & position_mask).view(np.int64)
    run_starts = np.flatnonzero(mark_run_starts(anchor_at))
    n_windows = np.diff(run_starts, append=len(starts))
    return (
        starts[run_starts],
        n_windows,
        anchor_at[run_starts],
        ngram_hashes[anchor_at[run_starts]],
    )


def _count_anchors(settings: WindowSettings, doc_keys: pa.Array, texts: pa.Array):
    words = Words.of(texts)
    starts, _, _, anchors = _locate_segments(words, settings)
    rows = words.row_of(starts)
    keys = anchors + rows.astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    run_starts = np.flatnonzero(mark_run_starts(keys[order]))
    counts = np.zeros(len(keys), np.int32)
    counts[order[run_starts]] = np.diff(run_starts, append=len(keys))
    has_count = counts > 0
    return (
        doc_keys.take(rows[has_count]),
        anchors[has_count].view(np.int64),
        counts[has_count],
    )


def _cut_segments(
    settings: WindowSettings, doc_keys, doc_ids, texts, shared_anchors: pa.ListArray
):
    words = Words.of(texts)
    segments = _locate_segments(words, settings)
    shared_hashes, route_counts = shared_anchors.flatten().flatten()
    lookup_idx = (
        pc.index_in(segments[-1].view(np.int64), shared_hashes).fill_null(-1).to_numpy()
    )
    starts, n_windows, anchor_at, anchors = (
        values[lookup_idx >= 0] for values in segments
    )
    n_routes = route_counts.to_numpy().astype(np.uint64)[lookup_idx[lookup_idx >= 0]]

    rows = words.row_of(starts)
    starts_in_doc = starts - words.offsets[rows]
    salts = (
        mix64((doc_keys.to_numpy()[rows] + starts_in_doc).view(np.uint64)) % n_routes
    )
    n_salted = np.where(n_routes > 1, n_windows, 0)
    salted_windows = words.gram_hashes(settings.min_words)[
        concat_ranges(starts, n_salted)
    ]

    n_words = n_windows + settings.min_words - 1
    data = words.data.tobytes()
    byte_spans = zip(
        words.starts[starts].tolist(), words.ends[starts + n_words - 1].tolist()
    )
    return (
        mix64(anchors + salts).view(np.int64),
        doc_keys.take(rows),
        doc_ids.take(rows),
        starts_in_doc,
        anchor_at - starts,
        [data[start:end] for start, end in byte_spans],
        n_words,
        pa.ListArray.from_arrays(
            counts_to_offsets(n_salted).astype(np.int32), salted_windows.view(np.int64)
        ),
    )


def _search_shard(
    settings: WindowSettings,
    search_fn: SearchFunction,
    doc_keys,
    doc_ids,
    starts_in_doc,
    anchor_at,
    passages,
):
    """Return at most one duplicate word interval per segment in the shard.

    All matches in a segment contain its anchor, so they merge into a single interval.
    """
    doc_ranks = np.unique(doc_ids.to_numpy(), return_inverse=True)[1]
    unique_idx, inverse_idx = _deduplicate_segments(passages, doc_ranks)
    words = Words.of(passages.take(unique_idx))
    segment_offsets = words.offsets[:-1]
    shard = Shard(
        words, segment_offsets + anchor_at.to_numpy()[unique_idx], doc_ranks[unique_idx]
    )
    starts, ends = search_fn(shard, settings)

    segment_idx = words.row_of(starts)
    merged_starts, merged_ends = words.counts, np.zeros_like(segment_offsets)
    np.minimum.at(merged_starts, segment_idx, starts - segment_offsets[segment_idx])
    np.maximum.at(merged_ends, segment_idx, ends - segment_offsets[segment_idx])
    merged_starts, merged_ends = (
        starts_in_doc.to_numpy() + bound[inverse_idx]
        for bound in (merged_starts, merged_ends)
    )
    matched_idx = np.flatnonzero(merged_starts < merged_ends)
    return (
        doc_keys.take(matched_idx),
        merged_starts[matched_idx],
        merged_ends[matched_idx],
    )


def _deduplicate_segments(
    passages: pa.Array, doc_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the segments to search and the inverse mapping.

    Identical segments are reduced to the earliest one plus one representing all later documents.
    """
    passage_ids = pc.dictionary_encode(passages).indices.to_numpy()
    earliest_rank = np.full(len(passage_ids), len(doc_ranks))
    np.minimum.at(earliest_rank, passage_ids, doc_ranks)
    dedup_keys = 2 * passage_ids + (doc_ranks > earliest_rank[passage_ids])
    return np.unique(dedup_keys, return_index=True, return_inverse=True)[1:]


def _remove_intervals(texts: pa.Array, is_null: pa.Array, intervals: pa.ListArray):
    """Remove the given word intervals from each text, including their trailing whitespace."""
    words = Words.of(texts)
    row_offsets = words.offsets[pc.list_parent_indices(intervals).to_numpy()]
    starts, ends = (
        row_offsets + field.to_numpy() for field in intervals.flatten().flatten()
    )
    is_removed = mark_intervals(len(words), starts, ends)

    bounds = np.append(
        np.flatnonzero(mark_run_starts(is_removed, words.rows)), len(words)
    )
    is_removed_run = is_removed[bounds[:-1]]
    run_starts = bounds[:-1][is_removed_run]
    run_ends = bounds[1:][is_removed_run]
    rows = words.row_of(run_starts)
    byte_starts = words.starts[run_starts]
    next_word_starts = np.append(words.starts, len(words.data))[run_ends]
    byte_ends = np.minimum(next_word_starts, words.byte_offsets[rows + 1])

    slice_lengths = np.diff(
        np.column_stack((byte_starts, byte_ends)).ravel(),
        prepend=0,
        append=len(words.data),
    )
    data = words.data[np.repeat(np.arange(len(slice_lengths)) % 2 == 0, slice_lengths)]
    offset_shifts = counts_to_offsets(byte_ends - byte_starts)[
        np.searchsorted(rows, np.arange(len(texts) + 1))
    ]
    buffers = pa.py_buffer(words.byte_offsets - offset_shifts), pa.py_buffer(data)
    cleaned_texts = pc.if_else(
        is_null, None, pa.LargeStringArray.from_buffers(len(texts), *buffers)
    )
    removed_spans = group_records_by_row(
        len(texts),
        rows,
        start=words.code_points(rows, byte_starts),
        end=words.code_points(rows, words.ends[run_ends - 1]),
    )
    return (
        cleaned_texts,
        words.counts,
        sum_by_group(is_removed, words.offsets),
        removed_spans,
    )
