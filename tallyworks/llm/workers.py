"""Helpers for Python workers: per-worker state, size-bounded batches and shared file system access."""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import batched
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.paths import exists, qualify_path

SLICE_BYTES = 1 << 20
_ROWS_PER_BATCH = 1_000

_URI = re.compile(
    r"(?P<scheme>[a-z0-9]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)


def broadcast_worker_state[State](
    spark: SparkSession, factory: Callable[..., State], *args
) -> Callable[[], State]:
    """Broadcast picklable `args` and return a getter that lazily builds `factory(*args)` once per worker."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_state() -> State:
        cache = broadcast.value
        if "state" not in cache:
            cache["state"] = factory(*cache["data"])
        return cache["state"]

    return get_state


class BoundedCache(dict):
    """Memoizes `compute(key)` for keys up to `LONGEST_KEY` in length, evicting all entries when full."""

    LONGEST_KEY = 64

    def __init__(self, compute: Callable, capacity: int = 500_000):
        super().__init__()
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the size of `column` in each exceeds `SLICE_BYTES` by at most one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in find_key_runs((np.cumsum(sizes) - sizes) // SLICE_BYTES):
            yield batch.slice(start, stop - start)


def find_key_runs(keys: np.ndarray) -> list[tuple[int, int]]:
    """Return the (start, stop) indices of each run of consecutive equal keys."""
    bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return list(zip(bounds, bounds[1:])) if len(keys) else []


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition as an iterator of plain tuples, using Arrow batches for serialization."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*map(_as_list, batch.columns)))
        for chunk in batched(func(rows), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric `key`, ending each batch at the first key change after `min_bytes`."""
    buffered, buffered_bytes, prev_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        offset = 0
        row_bytes = batch.nbytes / max(1, len(batch))
        for start, stop in find_key_runs(keys):
            if keys[start] != prev_key and buffered_bytes > min_bytes:
                yield pa.concat_batches([*buffered, batch[offset:start]])
                buffered, buffered_bytes, offset = [], 0, start
            buffered_bytes = buffered_bytes + (stop - start) * row_bytes
            prev_key = keys[start]
        buffered.append(batch[offset:])
    if buffered_bytes:
        yield pa.concat_batches(buffered)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, with their start offsets and the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `values` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def resolve_new_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of `folder` for use by workers. Raises FileExistsError if it already exists."""
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already; give each run a new folder")
    return qualify_path(spark, folder)


def task_attempt_file_name(file_index: int) -> str:
    """Return a file name that is unique to this task attempt and sorts by partition, then `file_index`.

    Tasks report these names in a table that Spark commits, so files from failed attempts are never listed or read.
    """
    context = TaskContext.get()
    return f"{context.partitionId():07d}-{file_index:05d}-{context.taskAttemptId()}"


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a new file for writing on a local, HDFS, S3, GCS or Azure file system."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=SLICE_BYTES
    ) as file:
        yield file


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _as_list(values: pa.Array) -> list:
    """Convert to a list via NumPy, which is several times faster, unless there are nulls it could turn into NaN."""
    return (
        values.to_pylist()
        if values.null_count
        else values.to_numpy(zero_copy_only=False).tolist()
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _URI.fullmatch(uri).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )
