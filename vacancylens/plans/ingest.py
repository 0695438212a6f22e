"""Ingestion jobs that parse saved advert pages into jobs tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, octet_length, sha2, when

from vacancylens.distributed.joins import join_small_lookup
from vacancylens.functions.salary import (
    DEFAULT_RATES,
    DEFAULT_SALARY_LIMITS,
    Rates,
    SalaryLimits,
)
from vacancylens.functions.snapshot_names import Snapshot
from vacancylens.functions.text import is_advert_file
from vacancylens.operators.extraction import parse_adverts
from vacancylens.operators.quality import ingest_total_aggs
from vacancylens.plans.running import (
    counting_unread,
    describe,
    collect_single_row,
    run_log,
)
from vacancylens.schemas import ADVERTS_SCHEMA, JOBS_SCHEMA, conform_to_schema
from vacancylens.sources.adverts import (
    PageSource,
    timestamp_ntz_literal,
    list_pages,
    read_pages,
    load_page_contents,
)
from vacancylens.sources.filesystem import join_path, publish_table
from vacancylens.sources.scratch import checkpoint_reliably
from vacancylens.sources.snapshots import SnapshotFolder
from vacancylens.sources.stored_table import StoredTable


def ingest_advert_folder(
    spark: SparkSession,
    adverts: PageSource,
    results_folder: str,
    run_date: date,
    rates: Rates = DEFAULT_RATES,
    limits: SalaryLimits = DEFAULT_SALARY_LIMITS,
    typed_copy: str | None = None,
) -> DataFrame:
    """Parse every page once, write the unmerged snapshot for ``run_date`` and return its rows.

    If ``typed_copy`` is set, the rows are also written to that path as a Parquet table.
    """
    with run_log(spark, results_folder, f"ingest_{run_date}") as log:
        with counting_unread(read_pages(spark, adverts), log) as pages:
            parsed_jobs = parse_adverts(pages, rates, limits)
            jobs = (
                publish_table(parsed_jobs, typed_copy)
                if typed_copy
                else checkpoint_reliably(parsed_jobs)
            )
        snapshot = Snapshot(is_merged=False, day=run_date)
        observation = Observation()
        SnapshotFolder(spark, results_folder).write(
            jobs.observe(observation, *ingest_total_aggs()), snapshot
        )
        log.update(
            input=describe(adverts),
            snapshot=snapshot.name,
            salary_limits=limits._asdict(),
            **observation.get,
        )
    return jobs


def ingest_new_files(
    spark: SparkSession,
    adverts: PageSource,
    results_folder: str,
    rates: Rates = DEFAULT_RATES,
    limits: SalaryLimits = DEFAULT_SALARY_LIMITS,
) -> DataFrame:
    """Incrementally ingest new files into ``parsed_jobs`` and return the table with each row's ``run_no``.

    New files are detected by filename only, and pages saved before the oldest new file are not read. The table
    is unchanged if the run finds no new files or is interrupted.
    """
    pages = list_pages(spark, adverts)
    table = StoredTable(spark, join_path(results_folder, "parsed_jobs"), JOBS_SCHEMA)
    last_run_no = table.last_commit() or 0
    with run_log(spark, results_folder, f"ingest_new_files_{last_run_no + 1}") as log:
        ingested_files = table.read().select("filename", lit(True).alias("is_stored"))
        listing = checkpoint_reliably(
            pages.select("filename", "saved_at").join(
                ingested_files, "filename", "left"
            )
        )
        is_new = col("is_stored").isNull()
        file_stats = collect_single_row(
            listing.agg(
                count("*").alias("files_seen"),
                count("is_stored").alias("files_skipped"),
                count_if(is_new).alias("files_added"),
                F.min(when(is_new, col("saved_at"))).alias("oldest_added"),
            )
        )
        if file_stats["files_added"] and file_stats["files_skipped"]:
            min_saved_at = timestamp_ntz_literal(
                file_stats["oldest_added"] or datetime.max
            )
            recent_pages = pages.filter(
                col("saved_at").isNull() | (col("saved_at") >= min_saved_at)
            )
            pages = join_small_lookup(
                recent_pages,
                listing.filter(is_new).select("filename"),
                ["filename"],
                "left_semi",
            )
        if file_stats["files_added"] or last_run_no == 0:
            with counting_unread(load_page_contents(pages, adverts), log) as new_pages:
                table.add(parse_adverts(new_pages, rates, limits), last_run_no + 1)
        log.update(
            input=describe(adverts), salary_limits=limits._asdict(), **file_stats
        )
    return table.read_with_commits().withColumnRenamed("commit_no", "run_no")


def compact_advert_folder(
    spark: SparkSession, adverts: PageSource, results_folder: str
) -> DataFrame:
    """Store every file unchanged in the page table ``adverts.parquet``, and describe what was stored."""
    with run_log(spark, results_folder, "compact_advert_folder") as log:
        observation = Observation()
        with counting_unread(
            read_pages(spark, adverts, read_strays=True), log
        ) as pages:
            observed_pages = conform_to_schema(pages, ADVERTS_SCHEMA).observe(
                observation, count("*").alias("files_stored")
            )
            compacted_pages = publish_table(
                observed_pages, join_path(results_folder, "adverts.parquet")
            )
        log.update(input=describe(adverts), **observation.get)
    return compacted_pages.select(
        "filename",
        is_advert_file(col("filename")).alias("is_advert"),
        "saved_at",
        octet_length("html").cast("long").alias("html_bytes"),
        sha2(col("html").cast("binary"), 256).alias("html_sha256"),
    )
