"""Sketch-based estimates of quartiles, distinct counts, overlaps and frequent titles, plus confidence intervals."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators import sketches
from vacancylens.operators.intervals import BootstrapConfig
from vacancylens.plans.publish import publish_confidence_intervals
from vacancylens.queries.snapshots import read_archive
from vacancylens.sources.filesystem import join_path, publish_table
from vacancylens.sources.scratch import new_scratch_path
from vacancylens.sources.tables import read_table


def approx_salary_quartiles(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Estimate yearly salary quartiles and the interquartile mean without sorting or shuffling salary rows."""
    return sketches.approx_salary_quartiles(
        read_table(spark, data_folder, "jobs"), rule
    )


def approx_distinct_employers(
    spark: SparkSession, data_folder: str, results_folder: str | None = None
) -> DataFrame:
    """Estimate yearly and cumulative distinct counts of employers and adverts.

    The yearly sketches are written to ``yearly_sketches.parquet`` so that ``distinct_counts_between`` can query
    any year range without rescanning the jobs table.
    """
    path = join_path(
        results_folder or new_scratch_path(spark, "results"), "yearly_sketches.parquet"
    )
    sketches_df = publish_table(
        sketches.yearly_sketches(read_table(spark, data_folder, "jobs")), path
    )
    return sketches.distinct_counts_by_year(sketches_df)


def approx_snapshot_overlap(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate the advert overlap of each snapshot pair, to find merge candidates without a row-level comparison."""
    return sketches.approx_snapshot_overlap(read_archive(spark, data_folder).rows())


def approx_frequent_titles(
    spark: SparkSession, data_folder: str, share: float = sketches.MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find the most frequent job titles per year without maintaining a count for every rare title."""
    return sketches.approx_frequent_titles(
        read_table(spark, data_folder, "jobs"), share
    )


def indicator_confidence_intervals(
    spark: SparkSession,
    data_folder: str,
    results_folder: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap 95% confidence intervals for the yearly share and pay of jobs of interest, to tell trends from noise."""
    jobs = read_table(spark, data_folder, "jobs")
    results_folder = results_folder or new_scratch_path(spark, "results")
    return publish_confidence_intervals(
        spark, jobs, results_folder, bootstrap=BootstrapConfig(seed=seed)
    )
