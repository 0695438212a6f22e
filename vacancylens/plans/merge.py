"""Merge jobs tables into snapshots and upsert batches into the stored jobs table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from vacancylens.functions.snapshot_names import Snapshot
from vacancylens.operators import history, reconcile
from vacancylens.operators.periods import fill_gaps
from vacancylens.operators.selection import drop_incomplete
from vacancylens.plans.running import (
    describe,
    load_jobs,
    collect_single_row,
    run_log,
    quarantine_rejected_records,
    run_concurrently,
)
from vacancylens.schemas import JOB_COLUMNS, JOBS_SCHEMA, TEXT, build_schema
from vacancylens.sources.filesystem import join_path, publish_table
from vacancylens.sources.jobs_csv import JobSource, write_report
from vacancylens.sources.scratch import checkpoint_reliably
from vacancylens.sources.snapshots import SnapshotArchive, SnapshotFolder
from vacancylens.sources.stored_table import StoredTable

CHANGE_KINDS = ("inserted", "replaced", "kept")


def merge_job_snapshots(
    spark: SparkSession,
    inputs: Sequence[JobSource],
    results_folder: str,
    run_date: date,
    typed_copy: str | None = None,
) -> DataFrame:
    """Merge two jobs tables, write the merged snapshot and a diff report, and return the merged rows.

    The first table takes precedence. If ``typed_copy`` is set, the rows are also written to that path as Parquet.
    """
    folder = SnapshotFolder(spark, results_folder)
    snapshot = Snapshot(is_merged=True, day=run_date)
    with run_log(spark, results_folder, f"merge_{run_date}") as log:
        first, second = _load_merge_inputs(inputs, folder, snapshot)
        # Build the report first so the merge can reuse its key counts instead of scanning for skewed filenames.
        diff_report = checkpoint_reliably(reconcile.build_diff_report(first, second))
        overall_diff = diff_report.filter(col("job_year").isNull())
        key_counts = overall_diff.select("filename", "key_rows")

        def write_merged_snapshot() -> DataFrame:
            if typed_copy:
                merged = publish_table(
                    reconcile.merge_jobs(first, second, key_counts), typed_copy
                )
            else:
                merged = drop_incomplete(first).unionByName(
                    checkpoint_reliably(
                        reconcile.find_new_jobs(first, second, key_counts)
                    )
                )
            folder.write(merged, snapshot)
            return merged

        def write_diff_report() -> dict:
            diff_columns = "only_first", "only_second"
            yearly_diff = fill_gaps(
                diff_report.dropna(subset="job_year").select("job_year", *diff_columns),
                "job_year",
            )
            write_report(
                yearly_diff,
                join_path(results_folder, f"diff_by_year_{run_date}.csv"),
                ["job_year"],
            )
            totals = collect_single_row(
                overall_diff.agg(
                    *(
                        F.sum(name).alias(name)
                        for name in (*diff_columns, "merged_rows")
                    )
                )
            )
            return {name: total or 0 for name, total in totals.items()}

        merged, counts = run_concurrently(
            spark, write_merged_snapshot, write_diff_report
        )
        log.update(inputs=list(map(describe, inputs)), snapshot=snapshot.name, **counts)
    return merged


def merge_without_duplicates(
    spark: SparkSession,
    inputs: Sequence[JobSource],
    results_folder: str,
    run_date: date,
) -> DataFrame:
    """Write a merged snapshot deduplicated by filename, and return its rows with how each was selected."""
    folder = SnapshotFolder(spark, results_folder)
    snapshot = Snapshot(is_merged=True, day=run_date)
    with run_log(spark, results_folder, f"merge_{run_date}") as log:
        merged = checkpoint_reliably(
            reconcile.merge_and_deduplicate(
                *_load_merge_inputs(inputs, folder, snapshot)
            )
        )
        duplicate_count = coalesce(F.sum(col("candidate_rows") - 1), lit(0)).alias(
            "repeated_rows_removed"
        )
        observation = Observation()
        folder.write(
            merged.observe(
                observation, count("*").alias("merged_rows"), duplicate_count
            ),
            snapshot,
        )
        log.update(
            inputs=list(map(describe, inputs)),
            snapshot=snapshot.name,
            **observation.get,
        )
    return merged


def _load_merge_inputs(
    inputs: Sequence[JobSource], folder: SnapshotFolder, output: Snapshot
) -> list[DataFrame]:
    if isinstance(inputs, (str, DataFrame)) or len(inputs) != 2:
        raise ValueError("A merge takes exactly two jobs tables")
    if any(
        isinstance(source, str) and folder.holds_at(output, source) for source in inputs
    ):
        raise ValueError(
            f"{output.name} is one of the inputs; choose another run date or results folder"
        )
    return [
        load_jobs(folder.spark, source, folder.folder, f"merge_{output.day}_{side}")
        for side, source in zip((reconcile.FIRST, reconcile.SECOND), inputs)
    ]


def merge_snapshot_history(
    spark: SparkSession,
    results_folder: str,
    run_date: date,
    archive: SnapshotArchive | None = None,
) -> DataFrame:
    """Merge all snapshots in the results folder, or in ``archive`` if given, into a new merged snapshot.

    Returns the merged rows, each with the name of its source snapshot.
    """
    folder = SnapshotFolder(spark, results_folder)
    snapshot = Snapshot(is_merged=True, day=run_date)
    if snapshot in folder.snapshots():
        raise ValueError(
            f"{snapshot.name} exists and would be replaced; choose another run date"
        )
    run_name = f"merge_history_{run_date}"
    with run_log(spark, results_folder, run_name) as log:
        valid_records = quarantine_rejected_records(
            (archive or folder).records(), results_folder, run_name
        )
        merged = checkpoint_reliably(history.merge_history(valid_records))
        _, snapshot_counts = run_concurrently(
            spark,
            lambda: folder.write(merged, snapshot),
            merged.groupBy("snapshot_name").count().collect,
        )
        log.update(
            snapshot=snapshot.name, rows_by_snapshot=dict(sorted(snapshot_counts))
        )
    return merged


def get_jobs_table(spark: SparkSession, results_folder: str) -> StoredTable:
    """Return the stored jobs table of a results folder. ``change_kind`` marks each row as inserted or replaced."""
    return StoredTable(
        spark,
        join_path(results_folder, "jobs"),
        build_schema(JOBS_SCHEMA, change_kind=TEXT),
        key=["filename"],
    )


def create_jobs_table(
    spark: SparkSession, jobs: JobSource, results_folder: str
) -> None:
    """Initialise the stored jobs table with the complete rows of ``jobs``. An existing table is left unchanged."""
    complete_jobs = drop_incomplete(
        load_jobs(spark, jobs, results_folder, "create_jobs_table")
    )
    get_jobs_table(spark, results_folder).replace(
        complete_jobs.withColumn("change_kind", lit("inserted")), 0
    )


def upsert_jobs_table(
    spark: SparkSession, batch: JobSource, results_folder: str
) -> DataFrame:
    """Upsert a batch into the stored jobs table, replacing all existing rows with a matching filename.

    Only the batch is written. Returns the full table, with ``change_kind`` showing how this batch affected each row.
    """
    table = get_jobs_table(spark, results_folder)
    commit_no = (table.last_commit() or 0) + 1
    run_name = f"upsert_{commit_no}"
    with run_log(spark, results_folder, run_name) as log:
        batch_jobs = load_jobs(spark, batch, results_folder, run_name)
        table.add(
            reconcile.classify_changes(table.read_all_versions(), batch_jobs), commit_no
        )
        change_kind = when(col("commit_no") == commit_no, col("change_kind")).otherwise(
            "kept"
        )
        current_jobs = table.read_with_commits().select(
            *JOB_COLUMNS, change_kind.alias("change_kind")
        )
        count_aggs = (
            count_if(col("change_kind") == kind).alias(f"rows_{kind}")
            for kind in CHANGE_KINDS
        )
        log.update(
            input=describe(batch), **collect_single_row(current_jobs.agg(*count_aggs))
        )
    return current_jobs
