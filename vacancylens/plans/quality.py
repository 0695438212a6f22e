"""Data quality jobs that quarantine the rows and pages that downstream stages cannot use."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from vacancylens.operators.quality import (
    JOB_RULES,
    PAGE_FAILURE_REASONS,
    find_invalid_pages,
    reason_count_aggs,
    with_rule_violations,
)
from vacancylens.plans.running import (
    counting_unread,
    describe,
    load_jobs,
    run_log,
    run_concurrently,
)
from vacancylens.sources.adverts import PageSource, read_pages
from vacancylens.sources.filesystem import join_path, publish_table
from vacancylens.sources.jobs_csv import JobSource, require_all_columns
from vacancylens.sources.scratch import checkpoint_reliably


def validate_jobs(
    spark: SparkSession, source: JobSource, results_folder: str
) -> DataFrame:
    """Split a jobs table into ``clean_jobs.parquet`` and ``quarantined_jobs.parquet``, and return the latter.

    An input that lacks any of the eight columns is refused.
    """
    require_all_columns(spark, source)
    with run_log(spark, results_folder, "validate_jobs") as log:
        checked_jobs = checkpoint_reliably(
            with_rule_violations(
                load_jobs(spark, source, results_folder, "validate_jobs")
            )
        )
        is_valid = col("reasons").isNull()
        valid_observation = Observation()
        invalid_observation = Observation()
        valid_jobs = (
            checked_jobs.filter(is_valid)
            .drop("reasons")
            .observe(valid_observation, count("*").alias("clean_rows"))
        )
        invalid_jobs = checked_jobs.filter(~is_valid).observe(
            invalid_observation,
            count("*").alias("quarantined_rows"),
            *reason_count_aggs("reasons", JOB_RULES)
        )
        _, quarantined = run_concurrently(
            spark,
            lambda: publish_table(
                valid_jobs, join_path(results_folder, "clean_jobs.parquet")
            ),
            lambda: publish_table(
                invalid_jobs, join_path(results_folder, "quarantined_jobs.parquet")
            ),
        )
        log.update(
            input=describe(source), **valid_observation.get, **invalid_observation.get
        )
    return quarantined


def quarantine_adverts(
    spark: SparkSession, adverts: PageSource, results_folder: str
) -> DataFrame:
    """Write the pages that a merge would drop, with content and reason, to ``quarantined_adverts.parquet``."""
    with run_log(spark, results_folder, "quarantine_adverts") as log:
        observation = Observation()
        with counting_unread(
            read_pages(spark, adverts, read_strays=True), log
        ) as pages:
            invalid_pages = find_invalid_pages(pages).observe(
                observation, *reason_count_aggs("reason", PAGE_FAILURE_REASONS)
            )
            quarantined = publish_table(
                invalid_pages, join_path(results_folder, "quarantined_adverts.parquet")
            )
        log.update(input=describe(adverts), **observation.get)
    return quarantined
