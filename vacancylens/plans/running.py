"""Shared job utilities for run logging, input loading and concurrent Spark actions."""

import json
import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from vacancylens.schemas import JOBS_SCHEMA, conform_to_schema
from vacancylens.sources.adverts import READ_FAULTS
from vacancylens.sources.filesystem import join_path, publish_table, write_text
from vacancylens.sources.jobs_csv import (
    JobSource,
    is_csv,
    get_valid_records,
    read_job_records,
    read_jobs,
    get_rejected_records,
)
from vacancylens.sources.scratch import staged

MAX_CONCURRENT_ACTIONS = 8

logger = logging.getLogger("vacancylens")


@contextmanager
def run_log(spark: SparkSession, results_folder: str, name: str) -> Iterator[dict]:
    """Yield a dict for run metrics. On success, log the metrics and write them to ``logs/<name>.json``."""
    start_time = time.monotonic()
    metrics = {"started_at": datetime.now(timezone.utc).isoformat(timespec="seconds")}
    yield metrics
    metrics["seconds"] = round(time.monotonic() - start_time, 1)
    logger.info("%s: %s", name, json.dumps(metrics, default=str))
    write_text(
        spark,
        join_path(results_folder, "logs", f"{name}.json"),
        json.dumps(metrics, default=str, indent=2),
    )


@contextmanager
def counting_unread(pages: DataFrame, log: dict) -> Iterator[DataFrame]:
    """Log, by reason, the files of a folder that could not be read.

    The block must store what it makes of the pages before any shuffle, as Spark drops the counts of an empty one.
    """
    if "read_fault" not in pages.columns:
        yield pages
        return
    observation = Observation()
    yield pages.observe(
        observation,
        *(
            count_if(col("read_fault") == reason).alias(reason)
            for reason in READ_FAULTS
        ),
    )
    log["files_unread"] = observation.get
    if any(log["files_unread"].values()):
        logger.warning(
            "Some files could not be read: %s", json.dumps(log["files_unread"])
        )


def collect_single_row(df: DataFrame) -> dict:
    """Collect a single-row DataFrame as a dict."""
    (row,) = df.collect()
    return row.asDict()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that their small final stages do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def quarantine_rejected_records(
    records: DataFrame, results_folder: str, name: str
) -> DataFrame:
    """Parse CSV records once, write those with too many fields to ``rejected_records/<name>`` and return the rest."""
    records = staged(records)
    publish_table(
        get_rejected_records(records),
        join_path(results_folder, "rejected_records", f"{name}.parquet"),
    )
    return get_valid_records(records)


def load_jobs(
    spark: SparkSession, source: JobSource, results_folder: str, name: str
) -> DataFrame:
    """Load a jobs source as a DataFrame that is cheap to scan repeatedly."""
    if not is_csv(source):
        return read_jobs(spark, source)
    return conform_to_schema(
        quarantine_rejected_records(
            read_job_records(spark, source), results_folder, name
        ),
        JOBS_SCHEMA,
    )


def describe(source: DataFrame | str) -> str:
    """Return the log label for an input: its path, or "DataFrame"."""
    return source if isinstance(source, str) else "DataFrame"
