"""Job output folders and scratch storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.paths import get_fs_and_path
from tallyworks.sources.tables import store

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_OUTPUT_SETTING = "spark.tallyworks.output.dir"

_ROWS_PER_TASK = 50_000


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver JVM."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a single-process session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tallyworks-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Where a job writes: the caller's choice, or else a new folder in `spark.tallyworks.output.dir`.

    With neither, nobody has asked to keep the output, so it goes to the working space.
    """
    return output or _unique_folder_path(
        spark.conf.get(_OUTPUT_SETTING, None) or get_shared_folder(spark)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate a suitable task count for tables about the size of `rows`. Triggers a count."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        rows.count() // _ROWS_PER_TASK,
    )


def limit_partitions(tasks: int | None, rows: DataFrame) -> DataFrame:
    """Coalesce `rows` to at most `tasks` partitions, so a small table is not spread over every shuffle partition."""
    return rows.coalesce(tasks) if tasks else rows


def materialize(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Materialize `rows` like `checkpoint`, but as Parquet for compact storage, column pruning and size statistics."""
    return Materializer(get_shared_folder(rows.sparkSession), tasks)(rows)


@dataclass(frozen=True)
class Materializer:
    """Writes a DataFrame to a new subfolder of `folder`, using at most `tasks` tasks, and returns the stored copy."""

    folder: str
    tasks: int | None

    def __call__(self, rows: DataFrame) -> DataFrame:
        return store(
            limit_partitions(self.tasks, rows), _unique_folder_path(self.folder)
        )


@contextmanager
def working_tables(
    spark: SparkSession, tasks: int | None = None
) -> Iterator[Materializer]:
    """Yield a `Materializer` that writes to a temporary folder, which is deleted on exit."""
    folder = _unique_folder_path(get_shared_folder(spark))
    try:
        yield Materializer(folder, tasks)
    finally:
        fs, hadoop_path = get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def _unique_folder_path(parent: str) -> str:
    return f"{parent.rstrip('/')}/tallyworks-{uuid.uuid4().hex}"
