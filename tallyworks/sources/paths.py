"""Path utilities for the session's Hadoop file system. Paths are always literal, never glob patterns."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def literal_path(path: str) -> str:
    """Escape glob characters in `path` so that Spark's readers treat it literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, with the scheme and authority that Spark would use."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def get_file_count_and_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of data files in a Spark output folder and their total size in bytes."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return (
        summary.getFileCount() - exists(spark, f"{folder}/_SUCCESS"),
        summary.getLength(),
    )


def has_file_larger_than(spark: SparkSession, path: str, size: int) -> bool:
    """Return whether a file, or any data file in a folder, is larger than `size` bytes."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if (
        not fs.exists(hadoop_path)
        or fs.getContentSummary(hadoop_path).getLength() <= size
    ):
        return False
    return (
        not spark.read.format("binaryFile")
        .load(literal_path(path))
        .where(f"length > {size}")
        .isEmpty()
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    fs, target_path = get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(
            f"could not move {source} to {target}; is another job writing there?"
        )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
