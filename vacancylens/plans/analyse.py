"""Analyse a jobs table to produce flagged and identified jobs, yearly share, date histograms and salary trends."""

from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators import demand, revisions
from vacancylens.operators.demand import HISTOGRAM_BIN_DAYS, yearly_share
from vacancylens.operators.pay import compare_salaries
from vacancylens.operators.selection import (
    flag_title_terms,
    filter_jobs_of_interest,
    of_interest,
)
from vacancylens.plans.running import (
    describe,
    load_jobs,
    collect_single_row,
    run_log,
    quarantine_rejected_records,
    run_concurrently,
)
from vacancylens.sources.filesystem import join_path, escape_glob, publish_table
from vacancylens.sources.jobs_csv import JobSource, write_csv, write_report
from vacancylens.sources.scratch import checkpoint_reliably
from vacancylens.sources.snapshots import SnapshotArchive, SnapshotFolder

# Maps column names to summary CSV headers. RSE stands for research software engineer.
SUMMARY_HEADERS = {
    "job_year": "year",
    "all_jobs": "number all jobs",
    "matched_jobs": "number rse jobs",
    "matched_pct": "percentage rse jobs",
}

# Output filename prefixes, followed by the run date and ".csv".
FLAGGED_PREFIX = "2_named_processed_jobs_"
IDENTIFIED_PREFIX = "3_identified_jobs_"
SUMMARY_PREFIXES = ("4_summary_identified_jobs_", "jobs_by_year")
HISTOGRAM_PREFIX = "date_histogram_"
SALARIES_PREFIX = "salaries_by_year_"


def analyse_jobs(
    spark: SparkSession,
    source: JobSource,
    results_folder: str,
    run_date: date,
    rule: TitleRule = SOFTWARE_JOBS,
    bin_days: int = HISTOGRAM_BIN_DAYS,
    source_name: str | None = None,
    identified_copy: str | None = None,
    summary_copy: str | None = None,
) -> DataFrame:
    """Write all analysis outputs for ``run_date`` and return the yearly summary.

    The jobs are scanned four times: once for each of the two row-level outputs, once for salaries and once for all
    counts. If ``identified_copy`` and ``summary_copy`` are given, the jobs of interest and the summary are also written
    to those paths as Parquet tables. The indicators are derived from these two tables.
    """
    run_name = f"analysis_{run_date}"
    output_path = partial(_output_path, results_folder, run_date)
    with run_log(spark, results_folder, run_name) as log:
        jobs = load_jobs(spark, source, results_folder, run_name)

        def write_counts() -> tuple[DataFrame, dict]:
            counts = checkpoint_reliably(
                demand.posting_counts(jobs, rule, within=["job_year"])
            )
            summary = demand.share_from_counts(counts)
            histogram = demand.histogram_from_counts(counts, bin_days)
            summary = publish_table(summary, summary_copy) if summary_copy else summary
            write_summary = partial(
                write_report, summary, order=["job_year"], headers=SUMMARY_HEADERS
            )
            funnel, *_ = run_concurrently(
                spark,
                lambda: collect_single_row(demand.funnel_from_counts(counts)),
                lambda: write_report(
                    histogram, output_path(HISTOGRAM_PREFIX), ["cohort", "bin_no"]
                ),
                *(
                    partial(write_summary, output_path(prefix))
                    for prefix in SUMMARY_PREFIXES
                ),
            )
            return summary, funnel

        def write_identified() -> None:
            candidates = (
                publish_table(jobs.filter(of_interest(rule)), identified_copy)
                if identified_copy
                else jobs
            )
            write_csv(
                filter_jobs_of_interest(candidates, rule),
                output_path(IDENTIFIED_PREFIX),
            )

        (summary, funnel), *_ = run_concurrently(
            spark,
            write_counts,
            lambda: write_csv(
                flag_title_terms(jobs, rule), output_path(FLAGGED_PREFIX)
            ),
            write_identified,
            lambda: write_report(
                compare_salaries(jobs, rule),
                output_path(SALARIES_PREFIX),
                ["cohort", "job_year"],
            ),
        )
        log.update(
            input=source_name or describe(source),
            **asdict(rule),
            bin_days=bin_days,
            **funnel,
        )
    return summary


def read_analysis_series(
    spark: SparkSession, results_folder: str, run_date: date
) -> DataFrame:
    """Read a completed run's salary series and histograms, unpivoted to ``(cohort, measure, period_no, figure)``."""

    def read_unpivoted(prefix: str, period_col: str) -> DataFrame:
        series = spark.read.csv(
            escape_glob(_output_path(results_folder, run_date, prefix)), header=True
        ).drop("bin_start")
        return series.unpivot(["cohort", period_col], None, "measure", "figure").select(
            "cohort",
            "measure",
            col(period_col).cast("int").alias("period_no"),
            col("figure").cast("double"),
        )

    return read_unpivoted(SALARIES_PREFIX, "job_year").union(
        read_unpivoted(HISTOGRAM_PREFIX, "bin_no")
    )


def _output_path(results_folder: str, run_date: date, prefix: str) -> str:
    return join_path(results_folder, f"{prefix}{run_date}.csv")


def analyse_latest_snapshot(
    spark: SparkSession,
    results_folder: str,
    rule: TitleRule = SOFTWARE_JOBS,
    bin_days: int = HISTOGRAM_BIN_DAYS,
    archive: SnapshotArchive | None = None,
) -> DataFrame:
    """Analyse the latest snapshot in ``archive`` (by default the results folder), using its date as the run date.

    Returns the yearly summary with the snapshot's name and date, or an empty DataFrame if there is no snapshot.
    """
    archive = archive or SnapshotFolder(spark, results_folder)
    latest = archive.latest()
    if latest is None:
        snapshot_name = None
        snapshot_date = None
        summary = yearly_share(archive.rows([]), rule)
    else:
        snapshot_name = latest.name
        snapshot_date = latest.day
        jobs = quarantine_rejected_records(
            archive.records([latest]), results_folder, f"analysis_{snapshot_date}"
        )
        summary = analyse_jobs(
            spark,
            jobs,
            results_folder,
            snapshot_date,
            rule,
            bin_days,
            source_name=snapshot_name,
        )
    return summary.select(
        lit(snapshot_name).cast("string").alias("snapshot_name"),
        lit(snapshot_date).cast("date").alias("snapshot_date"),
        "*",
    )


def backfill_snapshot_summaries(
    spark: SparkSession,
    results_folder: str,
    rule: TitleRule = SOFTWARE_JOBS,
    archive: SnapshotArchive | None = None,
) -> DataFrame:
    """Recompute every snapshot's summary in one pass, as ``snapshot_summaries/snapshot_name=<name>``."""
    archive = archive or SnapshotFolder(spark, results_folder)
    with run_log(spark, results_folder, "backfill_snapshot_summaries") as log:
        summaries = checkpoint_reliably(
            yearly_share(archive.rows(), rule, within=["snapshot_name"])
        )
        sorted_summaries = summaries.repartition("snapshot_name").sortWithinPartitions(
            "snapshot_name", "job_year"
        )
        write_csv(
            sorted_summaries,
            join_path(results_folder, "snapshot_summaries"),
            SUMMARY_HEADERS,
            ["snapshot_name"],
        )
        log.update(include=rule.include, exclude=rule.exclude)
    return summaries


def explain_indicator_revisions(
    spark: SparkSession,
    results_folder: str,
    rule: TitleRule = SOFTWARE_JOBS,
    archive: SnapshotArchive | None = None,
) -> DataFrame:
    """Find the adverts that changed a yearly count between releases in ``archive`` (by default the results folder).

    Writes the adverts to ``indicator_revisions.parquet`` and their net change by cause to ``net_revisions.csv``.
    """
    archive = archive or SnapshotFolder(spark, results_folder)
    with run_log(spark, results_folder, "explain_indicator_revisions") as log:
        releases = revisions.select_releases(archive.snapshots())
        count_revisions = revisions.find_count_revisions(
            archive.rows(releases), releases, rule
        )
        count_revisions = publish_table(
            count_revisions, join_path(results_folder, "indicator_revisions.parquet")
        )
        net_changes = revisions.net_revisions(count_revisions)
        write_report(
            net_changes,
            join_path(results_folder, "net_revisions.csv"),
            ["snapshot_name", "job_year", "cause"],
        )
        log.update(releases=[release.name for release in releases], **asdict(rule))
    return count_revisions
