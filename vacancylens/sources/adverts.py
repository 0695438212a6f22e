"""Read saved advert pages from a flat folder of files or from a page table.

Spark's built-in file scan holds every filename on the driver, skips empty and underscore-prefixed files and fails on
names containing a colon. This module instead lists the folder into a DataFrame, then reads the files in parallel.
"""

import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import batched, chain
from statistics import median

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vacancylens.distributed.joins import get_shuffle_partitions
from vacancylens.distributed.workers import map_batches, to_record_batch
from vacancylens.functions.text import is_advert_file
from vacancylens.sources.filesystem import escape_glob, qualify_path
from vacancylens.sources.flat_folders import FlatFolder, MountedFolder, folder_at
from vacancylens.sources.listing import LISTING_SCHEMA, list_files

PageSource = DataFrame | str

FILES_PER_BATCH = 10_000
BYTES_PER_BATCH = 16 * 2**20

# Concurrent reads per task, since fetching small files is I/O-bound. A boto3 client pools ten connections.
READS_PER_TASK = 10

# Reads faster than this did not block on the network or a slow disk, so threading them would only add overhead.
FAST_READ_THRESHOLD_SECONDS = 0.00025

# Maximum size of a single Spark value.
LONGEST_VALUE_BYTES = 2**31 - 2**10

# Values of ``read_fault``: the reason a requested file could not be read.
VANISHED, FORBIDDEN, TOO_LARGE = READ_FAULTS = ("vanished", "forbidden", "too_large")

_FILE_CONTENTS_SCHEMA = pa.schema(
    [*LISTING_SCHEMA, ("html", pa.binary()), ("read_fault", pa.string())]
)


def read_pages(
    spark: SparkSession, source: PageSource, read_strays: bool = False
) -> DataFrame:
    """Read pages from a DataFrame, a page table (a path ending in ``.parquet``) or the files in a folder."""
    return load_page_contents(list_pages(spark, source), source, read_strays)


def scan_advert_folder(
    spark: SparkSession, folder: FlatFolder | str, include_hidden: bool = False
) -> DataFrame:
    """Return one ``(filename, saved_at, file_bytes, is_advert, html, read_fault)`` row per top-level file.

    Only dotfiles are skipped, unless ``include_hidden`` is set. ``html`` holds an advert's raw bytes; non-advert files
    are not opened. See ``load_page_contents`` for how unreadable adverts are handled.
    """
    folder = _open_folder(spark, folder) if isinstance(folder, str) else folder
    listing_df = list_files(spark, folder)
    return _read_files(
        (
            listing_df
            if include_hidden
            else listing_df.filter(~col("filename").startswith("."))
        ),
        folder,
        False,
    )


def list_pages(spark: SparkSession, source: PageSource) -> DataFrame:
    """Return one row per page with ``filename`` and ``saved_at``. Filter these, then call ``load_page_contents``."""
    if _is_folder(source):
        return list_files(spark, _open_folder(spark, source))
    return (
        spark.read.parquet(escape_glob(source)) if isinstance(source, str) else source
    )


def load_page_contents(
    listing_df: DataFrame, source: PageSource, read_strays: bool = False
) -> DataFrame:
    """Load ``html`` for the given ``list_pages`` rows only. Non-advert files are opened only if ``read_strays`` is set.

    A file that is missing, denies read access or exceeds 2 GB keeps its row, with a null ``html`` and the reason in
    ``read_fault``. Any other error fails the task so that Spark retries it.
    """
    return (
        _read_files(
            listing_df, _open_folder(listing_df.sparkSession, source), read_strays
        )
        if _is_folder(source)
        else listing_df
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, matching the type of ``saved_at``."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def _read_files(
    listing_df: DataFrame, folder: FlatFolder, read_strays: bool
) -> DataFrame:
    def read_content(name: bytes, size: int) -> tuple[bytes | None, str | None]:
        try:
            return (
                (folder.read(name), None)
                if size <= LONGEST_VALUE_BYTES
                else (None, TOO_LARGE)
            )
        except FileNotFoundError:
            return None, VANISHED
        except PermissionError:
            return None, FORBIDDEN

    def load_row(file: dict) -> tuple:
        read_result = (
            read_content(file["filename"], file["file_bytes"])
            if file["wanted"]
            else (None, None)
        )
        return *map(file.get, LISTING_SCHEMA.names), *read_result

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(READS_PER_TASK) as pool:
            for files in _batch_files_by_size(
                chain.from_iterable(batch.to_pylist() for batch in batches)
            ):
                folder.open()
                files_to_read = [file for file in files if file["wanted"]]
                rows = (
                    _read_sequentially_until_slow(load_row, files_to_read)
                    if isinstance(folder, MountedFolder)
                    else []
                )
                rows += pool.map(load_row, files_to_read[len(rows) :])
                rows += (load_row(file) for file in files if not file["wanted"])
                yield to_record_batch(rows, _FILE_CONTENTS_SCHEMA)

    filename, html = (col(column).cast("string") for column in ("filename", "html"))
    should_read = (is_advert_file(filename) | read_strays).alias("wanted")
    requests_df = listing_df.select(
        filename.cast("binary").alias("filename"), "saved_at", "file_bytes", should_read
    )
    contents_df = map_batches(
        requests_df.repartition(get_shuffle_partitions(requests_df)),
        read_partition,
        _FILE_CONTENTS_SCHEMA,
    )
    return contents_df.select(
        filename,
        "saved_at",
        "file_bytes",
        is_advert_file(filename).alias("is_advert"),
        html,
        "read_fault",
    )


def _read_sequentially_until_slow(
    read_file: Callable[[dict], tuple], files: list[dict]
) -> list[tuple]:
    """Read files in order, stopping after the first batch whose median latency exceeds the fast-read threshold.

    Threads do not help when there is no I/O wait to overlap, and they contend for the GIL on every system call.
    """
    rows = []
    for batch in batched(files, READS_PER_TASK):
        latencies = []
        for file in batch:
            start_time = time.perf_counter()
            rows.append(read_file(file))
            latencies.append(time.perf_counter() - start_time)
        if median(latencies) > FAST_READ_THRESHOLD_SECONDS:
            break
    return rows


def _batch_files_by_size(files: Iterable[dict]) -> Iterator[list[dict]]:
    """Group files into batches by listed size and file count. Only one batch is read at a time."""
    batch, batch_bytes = [], 0
    for file in files:
        batch.append(file)
        batch_bytes += file["file_bytes"] if file["wanted"] else 0
        if batch_bytes >= BYTES_PER_BATCH or len(batch) == FILES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _open_folder(spark: SparkSession, path: str) -> FlatFolder:
    return folder_at(qualify_path(spark, path))


def _is_folder(source: PageSource) -> bool:
    return isinstance(source, str) and not source.rstrip("/").endswith(".parquet")
