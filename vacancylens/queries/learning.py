"""Prediction, forecasting and clustering queries on the data folder. Holdout metrics are written to the run log."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.models import (
    forecast,
    pay_index,
    roles,
    salaries,
    software_titles,
    term_expansion,
    title_families,
)
from vacancylens.plans.learning import fit_and_report
from vacancylens.queries.terms import read_topics
from vacancylens.sources.scratch import new_scratch_path
from vacancylens.sources.tables import read_for_parsing, read_table


def classify_software_titles(
    spark: SparkSession, data_folder: str, results_folder: str | None = None
) -> DataFrame:
    """Train a classifier for software and data job titles on manually labelled examples, and score every title."""
    reviews = read_table(spark, data_folder, "title_reviews")
    jobs = read_table(spark, data_folder, "jobs")
    results_folder = results_folder or new_scratch_path(spark, "results")
    return fit_and_report(
        spark,
        results_folder,
        "classify_software_titles",
        lambda: software_titles.classify_titles(reviews, jobs),
    )


def predict_missing_role(
    spark: SparkSession, data_folder: str, results_folder: str | None = None
) -> DataFrame:
    """Train on adverts with a known job family, and predict the family of every job with a title."""
    jobs = read_table(spark, data_folder, "jobs")
    results_folder = results_folder or new_scratch_path(spark, "results")
    return fit_and_report(
        spark, results_folder, "predict_missing_role", lambda: roles.predict_roles(jobs)
    )


def estimate_missing_salary(
    spark: SparkSession, data_folder: str, results_folder: str | None = None
) -> DataFrame:
    """Train on adverts with a known salary, and estimate the salary of every job with a title."""
    jobs = read_for_parsing(spark, data_folder, "jobs")
    results_folder = results_folder or new_scratch_path(spark, "results")
    return fit_and_report(
        spark,
        results_folder,
        "estimate_missing_salary",
        lambda: salaries.estimate_salaries(jobs),
    )


def forecast_monthly_jobs(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Forecast next year's monthly counts of jobs of interest, and backtest on the last observed year."""
    return forecast.forecast_monthly_jobs(read_table(spark, data_folder, "jobs"), rule)


def like_for_like_pay_index(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute pay growth for the same title and employer, controlling for changes in the mix of advertised jobs."""
    return pay_index.compute_like_for_like_index(read_table(spark, data_folder, "jobs"))


def cluster_job_titles(
    spark: SparkSession,
    data_folder: str,
    num_families: int = title_families.NUM_FAMILIES,
) -> DataFrame:
    """Cluster similar titles into families and report the search term coverage of each family."""
    return title_families.cluster_titles(
        read_table(spark, data_folder, "jobs"), num_families
    )


def expand_search_terms(spark: SparkSession, data_folder: str) -> DataFrame:
    """Expand each topic's terms with title phrases from adverts whose descriptions are similar to existing matches."""
    return term_expansion.expand_terms(
        read_for_parsing(spark, data_folder, "adverts"), read_topics(spark, data_folder)
    )
