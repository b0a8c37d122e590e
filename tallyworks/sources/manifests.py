"""Batch table metadata, stored as numbered manifests in `_manifests/`. The highest number is the current version.

A manifest records the table's current parts and every applied batch, so reads need neither directory listings nor
replaced parts. It is committed atomically after its data is written, so an interrupted write leaves the table unchanged.
"""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallyworks.sources import paths


class Part(NamedTuple):
    """A folder of Parquet files. `level` is the number of times its rows have been compacted.

    `rows` is the row count, or None if it was not recorded at write time.
    """

    name: str
    level: int
    files: int
    size: int
    rows: int | None = None


@dataclass(frozen=True)
class Manifest:
    """A table's parts, oldest first, and its applied batch IDs as inclusive ranges (a single range for a stream).

    `names` lists the table's published catalog views, and `key_folders` is the number of partitions per part.
    """

    number: int = 0
    parts: tuple[Part, ...] = ()
    batches: tuple[tuple[int, int], ...] = ()
    names: tuple[str, ...] = ()
    key_folders: int = 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been applied."""
        return any(first <= batch_id <= last for first, last in self.batches)

    def with_batch(self, batch_id: int) -> "Manifest":
        """Return a copy with `batch_id` marked as applied, merging adjacent ranges."""
        ranges = []
        for first, last in sorted([*self.batches, (batch_id, batch_id)]):
            is_adjacent = ranges and ranges[-1][1] + 1 == first
            ranges.append((ranges.pop()[0] if is_adjacent else first, last))
        return replace(self, batches=tuple(ranges))


def latest(spark: SparkSession, table: str) -> Manifest:
    """Return the latest manifest, or an empty one for a new table. Uses binary search, as numbers are contiguous."""

    def is_missing(number: int) -> bool:
        return not paths.exists(spark, _manifest_path(table, number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    number = (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )
    if not number:
        return Manifest()
    payload = json.loads(paths.read_text(spark, _manifest_path(table, number)))
    parts = tuple(Part(*part) for part in payload["parts"])
    batches = tuple(map(tuple, payload["batches"]))
    return Manifest(
        number, parts, batches, tuple(payload["names"]), payload["key_folders"]
    )


def commit(spark: SparkSession, table: str, changed: Manifest) -> Manifest:
    """Commit a modified copy of the latest manifest as the next version."""
    next_manifest = replace(changed, number=changed.number + 1)
    paths.write_text(
        spark,
        _manifest_path(table, next_manifest.number),
        json.dumps(asdict(next_manifest)),
    )
    return next_manifest


def _manifest_path(table: str, number: int) -> str:
    return f"{table}/_manifests/{number:012d}.json"
