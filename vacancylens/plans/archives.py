"""Import archives, each a single large CSV file, into a typed table that tracks each record's source and position."""

import posixpath
import re
from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from vacancylens.plans.running import run_concurrently
from vacancylens.schemas import (
    BOOLEAN,
    JOB_COLUMNS,
    JOBS_SCHEMA,
    LONG,
    TEXT,
    build_schema,
)
from vacancylens.sources.filesystem import (
    join_path,
    escape_glob,
    recover_interrupted_swaps,
    finished_folders,
    publish,
)
from vacancylens.sources.jobs_csv import read_header, read_single_file_records

IMPORTED_RECORDS_SCHEMA = build_schema(
    [
        *build_schema(snapshot_name=TEXT, record_no=LONG, is_rejected=BOOLEAN),
        *JOBS_SCHEMA,
    ],
    rejected_record=TEXT,
)


def import_archive_files(
    spark: SparkSession, paths: Sequence[str], table_folder: str
) -> DataFrame:
    """Write each file's records, numbered from 1, to a partition keyed by its base name and return the full table.

    Records with more fields than the header are quarantined in the ``is_rejected=true`` partition, with their raw text
    and null job columns. Re-importing a file overwrites only that file's partition.
    """
    paths_by_name = {posixpath.basename(path): path for path in paths}
    if len(paths_by_name) < len(set(paths)):
        raise ValueError("Two of the files have the same name")

    def import_file(name: str, path: str) -> None:
        is_rejected = col("rejected_record").isNotNull()
        records = read_single_file_records(
            spark, [path], read_header(spark, path)
        ).select(
            "record_no",
            is_rejected.alias("is_rejected"),
            *(when(~is_rejected, col(column)).alias(column) for column in JOB_COLUMNS),
            "rejected_record",
        )
        escaped_name = re.sub("[%=:]", lambda match: quote(match[0]), name)
        writer = records.write.format("parquet").partitionBy("is_rejected")
        publish(spark, writer, join_path(table_folder, f"snapshot_name={escaped_name}"))

    run_concurrently(
        spark,
        *(partial(import_file, name, path) for name, path in paths_by_name.items()),
    )
    return read_imported_records(spark, table_folder)


def read_imported_records(spark: SparkSession, table_folder: str) -> DataFrame:
    """Read the records of all fully imported files."""
    recover_interrupted_swaps(spark, table_folder)
    partition_paths = [
        escape_glob(entry.path)
        for entry in finished_folders(spark, table_folder, "snapshot_name=*")
    ]
    options = {"basePath": table_folder} if partition_paths else {}
    return (
        spark.read.schema(IMPORTED_RECORDS_SCHEMA)
        .options(**options)
        .parquet(*partition_paths)
        .select(*IMPORTED_RECORDS_SCHEMA.names)
    )
