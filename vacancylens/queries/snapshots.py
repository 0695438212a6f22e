"""Queries that read, write and compare the CSV snapshots of past runs, stored in the ``snapshot_files`` table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vacancylens.functions.snapshot_names import Snapshot, snapshot_date
from vacancylens.operators import history
from vacancylens.plans import analyse, merge
from vacancylens.plans.running import quarantine_rejected_records
from vacancylens.schemas import JOB_COLUMNS
from vacancylens.sources.scratch import new_scratch_path
from vacancylens.sources.snapshots import SnapshotFolder, SnapshotTable
from vacancylens.sources.tables import read_for_parsing, read_table


def read_archive(spark: SparkSession, data_folder: str) -> SnapshotTable:
    return SnapshotTable(read_for_parsing(spark, data_folder, "snapshot_files"))


def read_jobs_csv(
    spark: SparkSession, data_folder: str, results_folder: str | None = None
) -> DataFrame:
    """Read all snapshots into one typed table regardless of column order, quarantining records with too many fields."""
    records = read_archive(spark, data_folder).records()
    return quarantine_rejected_records(
        records, results_folder or new_scratch_path(spark, "results"), "all_snapshots"
    )


def latest_snapshot(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the jobs in the latest snapshot without parsing any other snapshot."""
    archive = read_archive(spark, data_folder)
    return archive.rows(archive.snapshots()[-1:])


def snapshot_catalogue(spark: SparkSession, data_folder: str) -> DataFrame:
    """List the snapshots with their type, date and size, and flag the one that the analysis would use."""
    archive = read_archive(spark, data_folder)
    return history.build_snapshot_catalogue(archive.chunk_counts(), archive.records())


def snapshot_changes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report the adverts added, removed and changed between consecutive ingest runs (unmerged snapshots)."""
    archive = read_archive(spark, data_folder)
    unmerged_snapshots = [
        snapshot for snapshot in archive.snapshots() if not snapshot.is_merged
    ]
    return history.diff_snapshots(archive.rows(unmerged_snapshots), unmerged_snapshots)


def write_snapshot(
    spark: SparkSession,
    data_folder: str,
    results_folder: str | None = None,
    first_date: date = date(2025, 3, 1),
    second_date: date = date(2025, 3, 2),
) -> DataFrame:
    """Write the two collectors' tables as dated snapshots, and return the rows read back from the files.

    The second table is written twice to simulate a rerun, which overwrites its snapshot and leaves the first unchanged.
    """
    folder = SnapshotFolder(spark, results_folder or new_scratch_path(spark, "results"))
    for table_name, run_date in (
        ("jobs", first_date),
        ("jobs_second", second_date),
        ("jobs_second", second_date),
    ):
        folder.write(
            read_table(spark, data_folder, table_name),
            Snapshot(is_merged=False, day=run_date),
        )
    return folder.rows().select(
        snapshot_date(col("snapshot_name")).alias("snapshot_date"), *JOB_COLUMNS
    )


def merge_snapshot_history(
    spark: SparkSession,
    data_folder: str,
    results_folder: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Merge all snapshots into a new one, so that adverts found only in older runs are not lost."""
    results_folder = results_folder or new_scratch_path(spark, "results")
    return merge.merge_snapshot_history(
        spark,
        results_folder,
        run_date or date.today(),
        read_archive(spark, data_folder),
    )


def analyse_latest_snapshot(
    spark: SparkSession, data_folder: str, results_folder: str | None = None
) -> DataFrame:
    """Run the full analysis on the latest snapshot, using its date as the run date, and return the yearly summary."""
    results_folder = results_folder or new_scratch_path(spark, "results")
    return analyse.analyse_latest_snapshot(
        spark, results_folder, archive=read_archive(spark, data_folder)
    )


def backfill_snapshot_summaries(
    spark: SparkSession, data_folder: str, results_folder: str | None = None
) -> DataFrame:
    """Recompute and write the yearly summary of every snapshot. Required after the term lists change."""
    results_folder = results_folder or new_scratch_path(spark, "results")
    return analyse.backfill_snapshot_summaries(
        spark, results_folder, archive=read_archive(spark, data_folder)
    )


def explain_indicator_revisions(
    spark: SparkSession, data_folder: str, results_folder: str | None = None
) -> DataFrame:
    """List the adverts that changed a yearly count of jobs of interest between consecutive releases, with the cause."""
    results_folder = results_folder or new_scratch_path(spark, "results")
    return analyse.explain_indicator_revisions(
        spark, results_folder, archive=read_archive(spark, data_folder)
    )
