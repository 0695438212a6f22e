"""List an arbitrarily large flat folder into a DataFrame. No process holds more than one page of results in memory.

- S3 folders are split into key ranges that are listed in parallel. The key distribution is unknown up front, so a
  task whose range is too large lists the first page and uses those keys to split the remainder for the next round.
- For mounted folders, one task streams the filenames and many tasks stat the files, which is the slow part.
- Other stores only support sequential listing. Hadoop paginates through them, and each page is written as it arrives.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, islice, pairwise, takewhile
from os.path import commonprefix

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from vacancylens.distributed.joins import get_shuffle_partitions
from vacancylens.distributed.workers import map_batches, to_record_batch
from vacancylens.sources.filesystem import (
    join_path,
    escape_glob,
    iter_files,
    write_bytes,
)
from vacancylens.sources.flat_folders import FlatFolder, MountedFolder, S3Folder
from vacancylens.sources.scratch import new_scratch_path, staged

FILES_PER_PAGE = 50_000

# Maximum number of split points per character position in a name. Each empty range still costs one request.
SPLIT_POINTS_PER_CHARACTER = 16

LISTING_SCHEMA = pa.schema(
    {"filename": pa.binary(), "saved_at": pa.timestamp("us"), "file_bytes": pa.int64()}
)
_FILENAME_SCHEMA = pa.schema({"filename": pa.binary()})
_FILES_AND_RANGES_SCHEMA = pa.schema(
    [*LISTING_SCHEMA, ("after", pa.string()), ("through", pa.string())]
)


def list_files(
    spark: SparkSession, folder: FlatFolder, page_size: int = FILES_PER_PAGE
) -> DataFrame:
    """Eagerly list the folder's top-level files as ``(filename, saved_at, file_bytes)``. Timestamps are UTC."""
    if isinstance(folder, S3Folder):
        files_df = _list_by_name_ranges(spark, folder, page_size)
    elif isinstance(folder, MountedFolder):
        files_df = _list_names_then_stat(spark, folder, page_size)
    else:
        files_df = _list_sequentially(spark, folder, page_size)
    return files_df.withColumn("filename", col("filename").cast("string"))


def _list_by_name_ranges(
    spark: SparkSession, folder: S3Folder, page_size: int
) -> DataFrame:
    """List ``(after, through]`` key ranges in parallel, staging each round. ``through`` is null for the last range."""

    def list_first_page(after: str, through: str | None) -> Iterator[tuple]:
        files = takewhile(
            lambda file: through is None or file.name.decode() <= through,
            folder.files_after(after),
        )
        page = list(islice(files, page_size))
        yield from ((*file, None, None) for file in page)
        if len(page) == page_size:
            names = [file.name.decode() for file in page]
            split_points = [
                point
                for point in compute_split_points(names)
                if through is None or point < through
            ]
            yield from (
                (None, None, None, *bounds)
                for bounds in pairwise([names[-1], *split_points, through])
            )

    listings = []
    ranges = _single_row_df(spark).select(
        lit("").alias("after"), lit(None).cast("string").alias("through")
    )
    while n_ranges := ranges.count():
        repartitioned = ranges.repartition(
            min(n_ranges, get_shuffle_partitions(ranges))
        )
        files_and_ranges = staged(
            _flat_map_rows(
                repartitioned, list_first_page, _FILES_AND_RANGES_SCHEMA, page_size
            )
        )
        listings.append(
            files_and_ranges.where(col("after").isNull()).select(*LISTING_SCHEMA.names)
        )
        ranges = files_and_ranges.where(col("after").isNotNull()).select(
            *ranges.columns
        )
    return reduce(DataFrame.union, listings)


def compute_split_points(names: Sequence[str]) -> list[str]:
    """Return ascending split points for the key space that follows the given sorted names.

    Varying the first character after the common prefix gives ranges about the size of the sample. Varying earlier
    ones gives progressively larger ranges, which are split again if needed, so a long common prefix is harmless.
    """
    last_name = names[-1]
    alphabet = sorted(set("".join(names)))
    points = []
    for pos in range(len(commonprefix([names[0], last_name])), -1, -1):
        next_chars = [char for char in alphabet if char > last_name[pos : pos + 1]]
        points += [
            last_name[:pos] + char
            for char in next_chars[
                :: math.ceil(len(next_chars) / SPLIT_POINTS_PER_CHARACTER) or 1
            ]
        ]
    return points


def _list_names_then_stat(
    spark: SparkSession, folder: MountedFolder, page_size: int
) -> DataFrame:
    # Stage the filenames so that a retried task sees the same listing even if the folder has since changed.
    names = staged(
        _flat_map_rows(
            _single_row_df(spark),
            lambda _: zip(folder.names()),
            _FILENAME_SCHEMA,
            page_size,
        )
    )
    repartitioned = names.repartition(get_shuffle_partitions(names))
    return staged(
        _flat_map_rows(
            repartitioned,
            lambda name: filter(None, [folder.describe(name)]),
            LISTING_SCHEMA,
            page_size,
        )
    )


def _list_sequentially(
    spark: SparkSession, folder: FlatFolder, page_size: int
) -> DataFrame:
    staging_path = new_scratch_path(spark, "listing")
    n_pages = 0
    for n_pages, files in enumerate(
        batched(iter_files(spark, folder.location), page_size), 1
    ):
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.table(to_record_batch(files, LISTING_SCHEMA)), buffer)
        write_bytes(
            spark,
            join_path(staging_path, f"page-{n_pages}.parquet"),
            buffer.getvalue().to_pybytes(),
        )
    reader = spark.read.schema(
        from_arrow_schema(LISTING_SCHEMA, prefer_timestamp_ntz=True)
    )
    return reader.parquet(escape_glob(staging_path)) if n_pages else reader.parquet()


def _flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: pa.Schema,
    page_size: int,
) -> DataFrame:
    """Flat-map ``func`` over each row's values, emitting the output in batches of at most ``page_size`` rows."""

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            output_row
            for batch in batches
            for row in batch.to_pylist()
            for output_row in func(*row.values())
        )
        return (
            to_record_batch(page, schema) for page in batched(output_rows, page_size)
        )

    return map_batches(df, flat_map_batches, schema)


def _single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)
