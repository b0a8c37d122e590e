"""Parallel external k-way merge of sorted runs of text lines, without loading whole runs into memory.

Runs are stored as blocks. The key space is range-partitioned, and each task merges its range of every run with a loser
tree. Each block is keyed by the preceding line in its run, which determines when the merge needs it (Knuth's
forecasting). Spark delivers the blocks sorted by that key, so a task buffers only one block per run.
"""

import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyworks.functions.expressions import aliased_columns
from tallyworks.llm.workers import slice_batches
from tallyworks.operators.running import (
    group_sum,
    sum_preceding,
    with_window_aggregates,
)
from tallyworks.sources.folders import estimate_task_count

BLOCK_SCHEMA = "run string, after string, sample string, lines string"
BLOCK_LINES = 64

_OUTPUT_BATCH_LINES = 4096


def build_run_blocks(run_id: str, lines: Iterable[str]) -> list[dict]:
    """Sort lines into the blocks of one run. Lines must be non-empty, free of line feeds and unique across all runs."""
    blocks, prev_line = [], ""
    for block in batched(sorted(lines), BLOCK_LINES):
        sample = block[zlib.crc32(block[0].encode()) % len(block)]
        blocks.append(
            {
                "run": run_id,
                "after": prev_line,
                "sample": sample,
                "lines": "\n".join(block),
            }
        )
        prev_line = block[-1]
    return blocks


def merge_runs(blocks: DataFrame) -> DataFrame:
    """Merge stored `build_run_blocks` output into (part, place, line) rows, sorted by `part` and zero-based `place`.

    Produces at most `spark.sql.shuffle.partitions` partitions of similar size; only the range bounds are broadcast.
    """
    spark = blocks.sparkSession
    bounds = _compute_range_bounds(
        blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    broadcast_bounds = spark.sparkContext.broadcast(bounds)
    split_blocks = blocks.mapInArrow(
        lambda batches: _partition_blocks(batches, broadcast_bounds.value),
        "part long, run string, after string, lines string",
    )
    partitioned = split_blocks.repartitionById(
        len(bounds) + 1, split_blocks.part.cast("int")
    ).sortWithinPartitions("after")
    return partitioned.mapInArrow(
        _merge_partition, "part long, place long, line string"
    )


def loser_tree_merge[Item](runs: Iterable[Iterator[Item]]) -> Iterator[Item]:
    """Merge k ascending runs with log2(k) comparisons per item. Each run is primed before the next run is requested.

    Each internal node of the tournament tree stores the run that lost there, so the winner's next item is compared
    only with the losers on its path to the root.
    """
    primed_runs = [(run, next(run, None)) for run in runs]
    if not primed_runs:
        return
    heads = [head for _, head in primed_runs]
    k = len(primed_runs)

    def has_smaller_head(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if has_smaller_head(right, left) else (left, right)
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(primed_runs[winner][0], None)
        node = (winner + k) // 2
        while node:
            if has_smaller_head(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _compute_range_bounds(blocks: DataFrame, num_partitions: int) -> list[str]:
    """Return the lower bound of every partition except the first, using one sampled line per block."""
    samples = blocks.select("sample")
    ranked = with_window_aggregates(
        samples,
        [],
        ["sample"],
        estimate_task_count(samples),
        place=sum_preceding("1"),
        total=group_sum("1"),
    )
    lower_bounds = ranked.groupBy(
        *aliased_columns(part=f"place * {num_partitions} div total")
    ).agg(*aliased_columns(first="min(sample)"))
    return sorted(row.first for row in lower_bounds.collect())[1:]


def _partition_blocks(
    batches: Iterable[pa.RecordBatch], bounds: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "lines"):
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "part": partition_id,
                    "run": block["run"],
                    "after": block["after"],
                    "lines": "\n".join(lines),
                }
                for block in batch.to_pylist()
                for partition_id, lines in groupby(
                    block["lines"].split("\n"), lambda line: bisect_right(bounds, line)
                )
            ]
        )


def _merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    blocks = (
        block
        for batch in slice_batches(batches, "lines")
        for block in batch.to_pylist()
    )
    for lines in batched(loser_tree_merge(_forecast_runs(blocks)), _OUTPUT_BATCH_LINES):
        yield pa.record_batch(
            {
                "part": [partition_id] * len(lines),
                "place": range(offset, offset + len(lines)),
                "line": lines,
            }
        )
        offset += len(lines)


def _forecast_runs(blocks: Iterator[dict]) -> Iterator[Iterator[str]]:
    """Yield one line iterator per run. Blocks must arrive in forecast order, starting with every run's first block."""
    next_block, started_runs = next(blocks, None), set()

    def iter_run_lines(run_id: str) -> Iterator[str]:
        nonlocal next_block
        while next_block and next_block["run"] == run_id:
            block, next_block = next_block, next(blocks, None)
            yield from block["lines"].split("\n")

    while next_block and next_block["run"] not in started_runs:
        started_runs.add(next_block["run"])
        yield iter_run_lines(next_block["run"])
