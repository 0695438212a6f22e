"""Publish the two yearly indicators: software jobs advertised and the employers that advertised them."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators.demand import aggregate_by_employer, yearly_indicators
from vacancylens.operators.intervals import BootstrapConfig, indicator_intervals
from vacancylens.plans.analyse import SUMMARY_HEADERS
from vacancylens.plans.running import describe, load_jobs, run_log, run_concurrently
from vacancylens.sources.filesystem import join_path, publish_table
from vacancylens.sources.jobs_csv import JobSource, write_csv, write_report
from vacancylens.sources.scratch import checkpoint_reliably


def publish_yearly_indicators(
    spark: SparkSession,
    source: JobSource,
    results_folder: str,
    run_date: date,
    rule: TitleRule = SOFTWARE_JOBS,
    typed_copy: str | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Write both indicators and the yearly employer list from a single scan of the jobs, and return the indicators.

    If ``typed_copy`` is set, the indicators are also written to that path as a Parquet table. If ``summary`` from an
    analysis with the same rule is given, it supplies the yearly totals and ``source`` only needs the matched jobs.
    """
    run_name = f"indicators_{run_date}"

    def build_output_path(stem: str) -> str:
        return join_path(results_folder, f"{stem}_{run_date}.csv")

    with run_log(spark, results_folder, run_name) as log:
        employer_stats = checkpoint_reliably(
            aggregate_by_employer(
                load_jobs(spark, source, results_folder, run_name), rule
            )
        )
        if summary is not None:
            yearly_totals = summary.select("job_year", "all_jobs")
            employer_stats = employer_stats.drop("all_jobs").unionByName(
                yearly_totals, allowMissingColumns=True
            )
        indicators = yearly_indicators(employer_stats)
        indicators = publish_table(indicators, typed_copy) if typed_copy else indicators
        job_counts = indicators.select(*SUMMARY_HEADERS)
        employer_counts = indicators.select("job_year", "employers")
        observation = Observation()
        employers_by_year = (
            employer_stats.filter(col("employer").isNotNull())
            .select("job_year", "employer", "matched_jobs")
            .orderBy("job_year", "employer")
            .observe(observation, count("*").alias("employer_years"))
        )
        run_concurrently(
            spark,
            lambda: write_report(
                job_counts,
                build_output_path("indicator_advertised_jobs"),
                ["job_year"],
                SUMMARY_HEADERS,
            ),
            lambda: write_report(
                employer_counts,
                build_output_path("indicator_employers"),
                ["job_year"],
                SUMMARY_HEADERS,
            ),
            lambda: write_csv(
                employers_by_year,
                build_output_path("employers_by_year"),
                SUMMARY_HEADERS,
            ),
        )
        log.update(input=describe(source), **observation.get)
    return indicators


def publish_confidence_intervals(
    spark: SparkSession,
    source: JobSource,
    results_folder: str,
    rule: TitleRule = SOFTWARE_JOBS,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Write the yearly share and salary of matched jobs with confidence intervals to ``indicator_intervals.parquet``."""
    run_name = "indicator_intervals"
    with run_log(spark, results_folder, run_name) as log:
        intervals = indicator_intervals(
            load_jobs(spark, source, results_folder, run_name), rule, bootstrap
        )
        published = publish_table(
            intervals, join_path(results_folder, f"{run_name}.parquet")
        )
        log.update(input=describe(source), **asdict(bootstrap))
    return published
