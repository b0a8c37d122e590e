"""Partition a corpus into small groups of passages so that identical byte windows always land in the same group.

A window's anchor is its minimizer (Roberts et al., 2004): a substring selected by content alone. A phrase is a run of
consecutive windows with the same anchor. Windows whose anchor occurs in only one row are pruned. Every other anchor
is assigned a canonical region, a short byte range in one of the rows containing it, and adjacent phrases with the same
canonical region are merged into a passage. Duplicate texts therefore split at the same boundaries, and each region
groups all copies of one segment.

Hash collisions only add candidate passages to a group; window equality is not checked here.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.expressions import aliased_columns
from tallyworks.llm.bagminhash import splitmix64
from tallyworks.llm.run_length_index import concat_ranges
from tallyworks.llm.workers import (
    binary_array,
    flatten_bytes,
    slice_batches,
    rebatch_by_key,
)

MAX_FREQUENT_ANCHORS = 1 << 18

_PHRASES_PER_BUCKET = 1 << 20
_PHRASES_PER_SLAB = 1 << 19
_CHUNK_FREQUENCY_THRESHOLD = 4
_HOME_BYTES, _PASSAGE_WINDOWS = 512, 640
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HIGH_HALF = np.uint64(0xFFFFFFFF00000000)


class Phrases(NamedTuple):
    """Runs of `windows` windows starting at byte `start` of `row`. `label` is the anchor hash, or later a region ID."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    label: np.ndarray

    def take(self, indexer: np.ndarray) -> "Phrases":
        """Select phrases by index array or boolean mask."""
        return Phrases(*(column[indexer] for column in self))

    def regions(self) -> np.ndarray:
        """Return the ID of the region each phrase starts in, a candidate canonical region for its anchor."""
        return (
            splitmix64(
                self.row.view(np.uint64) + (self.start // _HOME_BYTES).astype(np.uint64)
            )
            >> 1
        ).view(np.int64)


# Each task packs its phrases into one row per bucket for the shuffle, in a columnar layout that compresses well.
_PACKED_SCHEMA = "bucket int, row binary, start binary, windows binary, label binary"
_PHRASE_DTYPES = (np.int64, np.int32, np.uint16)
_PASSAGES_SCHEMA = (
    "row long, passages array<struct<start: int, windows: int, home: long>>"
)


def extract_phrases(texts: pa.Array, width: int, anchor_bytes: int) -> Phrases:
    """Extract the phrases covering every window in `texts`, using each text's 0-based index as its row."""
    data, offsets = flatten_bytes(texts)
    words = np.ndarray(
        len(data) + width, "<u8", np.pad(data, (0, width + 8)), strides=1
    )
    minimizers = words * _MULTIPLIER
    minimizers &= _HIGH_HALF
    minimizers |= np.arange(len(words), dtype=np.uint64)
    span, num_candidates = 1, width - anchor_bytes + 1
    while step := min(span, num_candidates - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    minimizers = minimizers[: len(data) + 1]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:] = minimizers[1:] != minimizers[:-1]
    tail_starts = np.maximum(offsets[:-1], offsets[1:] - width + 1)
    is_window = np.ones(len(data), bool)
    is_boundary[offsets] = is_boundary[tail_starts] = True
    is_window[concat_ranges(tail_starts, offsets[1:] - tail_starts)] = False
    bounds = np.flatnonzero(is_boundary)
    starts, windows = (
        values[is_window[bounds[:-1]]] for values in (bounds[:-1], np.diff(bounds))
    )
    anchor_offsets = (minimizers[starts] & ~_HIGH_HALF).view(np.int64)
    anchors = np.zeros(len(starts), np.uint64)
    for step in (*range(0, anchor_bytes - 8, 8), anchor_bytes - 8):
        anchors = splitmix64(anchors + words[anchor_offsets + step])
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    return Phrases(
        rows,
        (starts - offsets[rows]).astype(np.int32),
        windows.astype(np.uint16),
        anchors.view(np.int64),
    )


def find_shared_passages(texts: DataFrame, width: int, anchor_bytes: int) -> DataFrame:
    """Return `passages` (start, windows, home) for each row of `texts` (row, text) that may share a window.

    `home` is the canonical region ID. The text itself is never shuffled: phrases are partitioned by anchor into evenly
    sized buckets, then those shared across rows are repartitioned by row. To avoid skew, the regions of the most
    frequent anchors are broadcast and their phrases are spread across buckets.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = 1 + math.ceil(
        total_bytes * 2 / (width - anchor_bytes + 2) / _PHRASES_PER_BUCKET
    )
    frequent_anchors = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_anchors(texts, width, anchor_bytes)
    )

    def bucket_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, region_ids = frequent_anchors.value
        for phrases in _iter_phrase_chunks(batches, width, anchor_bytes):
            indices = np.searchsorted(anchors[:-1], phrases.label)
            is_frequent = anchors[indices] == phrases.label
            assigned = _merge_adjacent_phrases(
                phrases._replace(label=region_ids[indices]).take(is_frequent)
            )
            yield _pack_phrases(assigned, -1 - assigned.row % num_buckets)
            # The anchor's high 32 bits determine the bucket, so only the low 32 bits are shuffled.
            rare = phrases.take(~is_frequent)
            yield _pack_phrases(
                rare._replace(label=rare.label.astype(np.uint32)),
                (rare.label >> 32) % num_buckets,
            )

    def bucket_by_row(bucket: pa.RecordBatch) -> pa.RecordBatch:
        is_assigned = bucket["bucket"][0].as_py() < 0
        assigned = (
            _unpack_phrases(bucket, np.int64)
            if is_assigned
            else _assign_canonical_regions(_unpack_phrases(bucket, np.uint32))
        )
        return _pack_phrases(assigned, assigned.row % num_buckets)

    shared = _map_buckets(
        texts.mapInArrow(bucket_by_anchor, _PACKED_SCHEMA),
        num_buckets,
        bucket_by_row,
        _PACKED_SCHEMA,
    )
    return _map_buckets(shared, num_buckets, _build_passages, _PASSAGES_SCHEMA)


def _find_frequent_anchors(
    texts: DataFrame, width: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `MAX_FREQUENT_ANCHORS` sorted anchors followed by a max-int64 sentinel, and their region IDs."""

    def count_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases in _iter_phrase_chunks(batches, width, anchor_bytes):
            anchors, first_indices, counts = np.unique(
                phrases.label, return_index=True, return_counts=True
            )
            is_frequent = counts >= _CHUNK_FREQUENCY_THRESHOLD
            region_ids = phrases.take(first_indices[is_frequent]).regions()
            yield pa.record_batch(
                {
                    "anchor": anchors[is_frequent],
                    "home": region_ids,
                    "uses": counts[is_frequent],
                }
            )

    partial_counts = texts.mapInArrow(
        count_anchors, "anchor long, home long, uses long"
    )
    totals = partial_counts.groupBy("anchor").agg(
        *aliased_columns(home="min(home)", uses="sum(uses)")
    )
    top = (
        totals.orderBy(F.desc("uses"), "anchor")
        .limit(MAX_FREQUENT_ANCHORS)
        .toArrow()
        .sort_by("anchor")
    )
    return np.append(top["anchor"].to_numpy(), np.iinfo(np.int64).max), np.append(
        top["home"].to_numpy(), 0
    )


def _iter_phrase_chunks(
    batches: Iterable[pa.RecordBatch], width: int, anchor_bytes: int
) -> Iterator[Phrases]:
    """Yield phrases in chunks, each covering a few megabytes of text."""
    buffer = []
    for batch in slice_batches(batches):
        rows, first_indices = np.unique(batch["row"].to_numpy(), return_index=True)
        phrases = extract_phrases(
            batch["text"].take(first_indices), width, anchor_bytes
        )
        buffer.append(phrases._replace(row=rows[phrases.row]))
        if sum(len(part.row) for part in buffer) >= _PHRASES_PER_SLAB:
            yield Phrases(*map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield Phrases(*map(np.concatenate, zip(*buffer)))


def _assign_canonical_regions(phrases: Phrases) -> Phrases:
    """Keep phrases whose anchor occurs in multiple rows, labeled with the anchor's first region in its lowest row."""
    sorted_keys = np.sort(
        phrases.label.astype(np.uint64) << 32
        | np.arange(len(phrases.label), dtype=np.uint64)
    )
    same_anchor = sorted_keys[1:] >> 32 == sorted_keys[:-1] >> 32
    phrases = phrases.take(
        sorted_keys[
            np.append(same_anchor, False) | np.append(False, same_anchor)
        ].astype(np.uint32)
    )
    group_starts = np.flatnonzero(np.diff(phrases.label.astype(np.int64), prepend=-1))

    def reduce_by_anchor(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(
            ufunc.reduceat(values, group_starts),
            np.diff(group_starts, append=len(values)),
        )

    min_rows = reduce_by_anchor(np.minimum, phrases.row)
    min_starts = reduce_by_anchor(
        np.minimum,
        np.where(phrases.row == min_rows, phrases.start, np.iinfo(np.int32).max),
    )
    region_ids = phrases._replace(row=min_rows, start=min_starts).regions()
    return phrases._replace(label=region_ids).take(
        min_rows != reduce_by_anchor(np.maximum, phrases.row)
    )


def _merge_adjacent_phrases(phrases: Phrases) -> Phrases:
    """Merge adjacent phrases with the same row and canonical region, capping their length to keep streaming fast."""
    row, start, windows, region = phrases
    is_boundary = np.ones(len(row), bool)
    is_boundary[1:] = (
        (row[1:] != row[:-1])
        | (region[1:] != region[:-1])
        | (start[1:] != start[:-1] + windows[:-1])
    )
    segment = (
        start - start[np.maximum.accumulate(np.arange(len(row)) * is_boundary)]
    ) // _PASSAGE_WINDOWS
    group_starts = np.flatnonzero(is_boundary | (np.diff(segment, prepend=0) != 0))
    return phrases.take(group_starts)._replace(
        windows=np.add.reduceat(windows, group_starts, dtype=np.uint16)
    )


def _build_passages(bucket: pa.RecordBatch) -> pa.RecordBatch:
    phrases = _unpack_phrases(bucket, np.int64)
    row, start, windows, region = _merge_adjacent_phrases(
        phrases.take(np.lexsort((phrases.start, phrases.row)))
    )
    rows, offsets = np.unique(row, return_index=True)
    passages = pa.StructArray.from_arrays(
        [start, windows.astype(np.int32), region], ["start", "windows", "home"]
    )
    return pa.record_batch(
        {
            "row": rows,
            "passages": pa.ListArray.from_arrays(
                np.append(offsets, len(row)), passages
            ),
        }
    )


def _map_buckets(
    packed: DataFrame,
    num_partitions: int,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    partitioned = packed.repartition(num_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )
    return partitioned.mapInArrow(
        lambda batches: map(func, rebatch_by_key(batches, "bucket")), schema
    )


def _pack_phrases(phrases: Phrases, buckets: np.ndarray) -> pa.RecordBatch:
    keys = np.sort(buckets << 32 | np.arange(len(buckets)))
    bucket_ids, offsets = np.unique(keys >> 32, return_index=True)
    columns = (
        binary_array(column, np.append(offsets, len(buckets)))
        for column in phrases.take(keys & 0xFFFFFFFF)
    )
    return pa.record_batch(
        [
            bucket_ids.astype(np.int32),
            *(column.cast(pa.binary()) for column in columns),
        ],
        ["bucket", *Phrases._fields],
    )


def _unpack_phrases(packed: pa.RecordBatch, label_dtype: type) -> Phrases:
    field_dtypes = zip(Phrases._fields, (*_PHRASE_DTYPES, label_dtype))
    return Phrases(
        *(flatten_bytes(packed[name])[0].view(dtype) for name, dtype in field_dtypes)
    )
