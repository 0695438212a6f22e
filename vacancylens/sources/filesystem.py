"""File operations used by the jobs, on any Hadoop-compatible file system that Spark can access.

This module never deletes data. An overwritten output is moved to a sibling ``_replaced`` folder.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Marks a fully written output that is about to replace an existing one.
READY_PREFIX = "_ready-"


class FileEntry(NamedTuple):
    path: str
    is_file: bool

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)


def join_path(folder: str, *names: str) -> str:
    return posixpath.join(folder, *names)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that paths can be compared."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a fingerprint made of the absolute path, size and modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getPath().toString()} ({status.getLen()} bytes, modified {status.getModificationTime()})"


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find(spark: SparkSession, folder: str, pattern: str) -> list[FileEntry]:
    """Return the entries under a folder that match a glob pattern, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, join_path(escape_glob(folder), pattern)
    )
    return [
        FileEntry(status.getPath().toString(), status.isFile())
        for status in fs.globStatus(hadoop_path) or ()
    ]


def iter_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, int]]:
    """Yield the name, modification time in microseconds and size of each top-level file, using a paginated listing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if (status := entries.next()).isFile():
            yield status.getPath().getName(), 1000 * status.getModificationTime(), status.getLen()


def finished_folders(spark: SparkSession, folder: str, pattern: str) -> list[FileEntry]:
    """Return the matching subfolders that contain a ``_SUCCESS`` marker."""
    markers = find(spark, folder, join_path(pattern, SUCCESS_MARKER))
    return [
        FileEntry(posixpath.dirname(marker.path), is_file=False) for marker in markers
    ]


def is_unfinished_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path) and not exists(
        spark, join_path(path, SUCCESS_MARKER)
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, so that readers never see partial content."""

    def write(target: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(spark, target)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    _write_and_swap(spark, path, write)


def publish(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Save to ``path`` with a configured writer. Any existing output stays in place until the new one is complete."""
    save = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save
    if exists(spark, path):
        _write_and_swap(spark, path, save)
    else:
        save(path)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Publish the DataFrame as a Parquet table and read it back."""
    publish(df.sparkSession, df.write.format("parquet"), path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def recover_interrupted_swaps(spark: SparkSession, folder: str) -> None:
    """Complete any swap interrupted between archiving the old output and moving the new one into place."""
    for ready_entry in find(spark, folder, f"{READY_PREFIX}*"):
        path = join_path(folder, ready_entry.name.removeprefix(READY_PREFIX))
        if not exists(spark, path):
            move(spark, ready_entry.path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Does not raise if a concurrent job has already made the same move."""
    fs, destination = _resolve_hadoop_path(spark, target)
    fs.mkdirs(destination.getParent())
    moved = exists(spark, source) and fs.rename(
        _resolve_hadoop_path(spark, source)[1], destination
    )
    if not moved and (exists(spark, source) or not exists(spark, target)):
        raise OSError(f"Could not move {source} to {target}")


def _write_and_swap(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    folder, name = posixpath.split(path.rstrip("/"))
    write_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = join_path(folder, f"_incoming-{write_id}-{name}")
    ready_path = join_path(folder, READY_PREFIX + name)
    write(staging_path)
    rename_sequence = (
        [staging_path, ready_path, join_path(folder, name)]
        if exists(spark, path)
        else [staging_path, join_path(folder, name)]
    )
    for source, target in pairwise(rename_sequence):
        if exists(spark, target):
            move(
                spark,
                target,
                join_path(
                    folder, "_replaced", f"{write_id}-{posixpath.basename(target)}"
                ),
            )
        move(spark, source, target)
