"""Parallel record reader for delimited files whose quoted values may contain newlines.

Spark splits a text file into blocks of whole lines, but a task cannot tell whether its block starts inside quotes.
Quotes always come in pairs, including escaped ones, so this depends only on the parity of the quote count in the
preceding blocks. A first pass computes that parity. In a second pass, each task joins its lines into records, and
only the few records that span a block boundary are shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.expressions import summarize
from tallyworks.sources.paths import literal_path
from tallyworks.sources.tables import create_local_table

_FRAGMENT_SCHEMA = "record string, is_first boolean, begun_in long, start long"


class _Block(NamedTuple):
    """A file block at byte offset `start`. If it starts inside quotes, `begun_in` is that record's first block."""

    start: int
    begun_in: int | None
    ends_in_quotes: bool


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each `record` of a file or folder without its line ending. `is_first` flags each file's first record.

    Per RFC 4180, quotes may appear only in and around quoted values. Raises ValueError if a file ends inside quotes.
    """
    lines_df = _with_fixed_blocks(
        spark.read.text(literal_path(path), lineSep="\n").selectExpr(
            "value AS line",
            """(octet_length(value) - octet_length(replace(value, '"', ''))) % 2 AS toggles""",
            "xxhash64(_metadata.file_path) AS file",
            "_metadata.file_block_start AS start",
            "xxhash64(file, start) AS block",
        )
    )
    blocks = _compute_quote_states(lines_df, path)
    broadcast_blocks = spark.sparkContext.broadcast(blocks)

    def extract_fragments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, block_batches in groupby(
            _split_by_block(batches), lambda batch: batch["block"][0].as_py()
        ):
            yield from _extract_record_fragments(
                block_batches, block_id, broadcast_blocks.value[block_id]
            )

    records_df = (
        lines_df.mapInArrow(extract_fragments, _FRAGMENT_SCHEMA)
        .where("begun_in IS NULL")
        .select("record", "is_first")
    )
    if boundary_blocks := [
        (block_id,)
        for block_id, block in blocks.items()
        if block.begun_in is not None or block.ends_in_quotes
    ]:
        boundary_df = lines_df.join(
            create_local_table(spark, boundary_blocks, "block long").hint("broadcast"),
            "block",
            "left_semi",
        )
        reassembled_df = summarize(
            boundary_df.mapInArrow(extract_fragments, _FRAGMENT_SCHEMA).where(
                "begun_in IS NOT NULL"
            ),
            ["begun_in"],
            record="array_join(sort_array(collect_list(struct(start, record))).record, '\\n')",
            is_first="bool_or(is_first)",
        )
        records_df = records_df.union(reassembled_df.drop("begun_in"))
    return records_df.selectExpr(
        "TRIM(TRAILING '\\r' FROM record) AS record", "is_first"
    )


def _with_fixed_blocks(lines_df: DataFrame) -> DataFrame:
    """Pin block boundaries across scans. Spark otherwise resizes blocks per job based on the available cores."""
    spark = lines_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            lines_df._jdf.rdd(), lines_df._jdf.schema()
        ),
        spark,
    )


def _compute_quote_states(lines_df: DataFrame, path: str) -> dict[int, _Block]:
    """Return the quote state of each non-empty block. The collected result is no larger than Spark's own split list."""
    toggle_counts = summarize(
        lines_df, ["file", "start", "block"], toggles="sum(toggles)"
    ).collect()
    blocks = {}
    for _, file_blocks in groupby(sorted(toggle_counts), lambda row: row.file):
        begun_in = None
        for _, start, block_id, toggles in file_blocks:
            blocks[block_id] = _Block(
                start, begun_in, (toggles + (begun_in is not None)) % 2 == 1
            )
            if toggles:
                begun_in = block_id if blocks[block_id].ends_in_quotes else None
        if begun_in is not None:
            raise ValueError(f"a file of {path} ends inside quotes")
    return blocks


def _split_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        bounds = [0, *(np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1), len(batch)]
        yield from (
            batch[start:stop] for start, stop in zip(bounds, bounds[1:]) if start < stop
        )


def _extract_record_fragments(
    batches: Iterable[pa.RecordBatch], block_id: int, block: _Block
) -> Iterator[pa.RecordBatch]:
    """Yield a block's complete records, plus boundary fragments tagged with the block where their record starts."""

    def build_batch(
        records: pa.Array, is_block_start: bool, begun_in: int | None
    ) -> pa.RecordBatch:
        metadata = (
            pa.scalar(is_block_start and block.start == 0),
            pa.scalar(begun_in, pa.int64()),
            pa.scalar(block.start),
        )
        columns = [records, *(pa.repeat(value, len(records)) for value in metadata)]
        return pa.record_batch(columns, ["record", "is_first", "begun_in", "start"])

    def join_lines(lines: pa.Array, end_offsets: Iterable[int]) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, end_offsets), lines),
            pa.scalar("\n", lines.type),
        )

    pending = []
    in_quotes = block.begun_in is not None
    at_start = True
    for batch in batches:
        quote_parity = (np.cumsum(batch["toggles"].to_numpy()) + in_quotes) % 2
        lines, in_quotes = pa.concat_arrays([*pending, batch["line"]]), quote_parity[-1]
        end_offsets = np.flatnonzero(quote_parity == 0) + 1 + len(lines) - len(batch)
        records, pending = join_lines(lines, end_offsets), [
            lines[end_offsets.max(initial=0) :]
        ]
        if at_start and len(records):
            yield build_batch(records[:1], True, block.begun_in)
            records, at_start = records[1:], False
        yield build_batch(records, False, None)
    if in_quotes:
        spans_block = at_start and block.begun_in is not None
        yield build_batch(
            join_lines(*pending, [len(*pending)]),
            at_start,
            block.begun_in if spans_block else block_id,
        )
