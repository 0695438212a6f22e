"""Queries that expose the intermediate analysis steps on the ``jobs`` table: filtering, date parsing and flagging."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators import selection
from vacancylens.queries import sql_parts as sql
from vacancylens.sources.tables import read_table


def drop_untitled(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the jobs with a non-null title, which are the input to the analysis."""
    return selection.drop_untitled(read_table(spark, data_folder, "jobs"))


TITLED_JOBS_SQL = "SELECT * FROM jobs WHERE job_title IS NOT NULL"


def drop_incomplete(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the jobs eligible for merging: those with a non-null filename, title and year."""
    return selection.drop_incomplete(read_table(spark, data_folder, "jobs"))


COMPLETE_JOBS_SQL = f"SELECT * FROM {sql.FIRST}"


def parse_mixed_date(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse each job's posting date from any supported format, and flag whether it matches the stored year."""
    return selection.check_years(read_table(spark, data_folder, "jobs"))


PARSE_MIXED_DATE_SQL = f"""
SELECT filename, date_text, job_year, {sql.PLACED_ON} AS placed_on, year(placed_on) = job_year AS year_agrees
FROM jobs"""


def sort_by_date(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign row numbers to all jobs in posting date order, with null dates last."""
    return selection.sort_by_date(read_table(spark, data_folder, "jobs"))


def flag_title_terms(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Return the jobs that have a title, with the parsed date and one flag column per include term."""
    return selection.flag_title_terms(read_table(spark, data_folder, "jobs"), rule)


_TERM_FLAGS = ", ".join(
    f"contains(job_title, '{term}') AS {term.replace(' ', '_')}"
    for term in SOFTWARE_JOBS.include
)
FLAG_TITLE_TERMS_SQL = (
    f"SELECT *, {sql.PLACED_ON} AS placed_on, {_TERM_FLAGS} FROM ({TITLED_JOBS_SQL})"
)


def flag_any_term(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Return the flagged jobs with columns for any include match, any exclude match and whether the job is kept."""
    return selection.flag_any_term(read_table(spark, data_folder, "jobs"), rule)


FLAG_ANY_TERM_SQL = f"""
SELECT *, {sql.HAS_INCLUDE_TERM} AS any_job, {sql.HAS_EXCLUDE_TERM} AS not_job, {sql.IS_MATCHED} AS keep_job
FROM ({FLAG_TITLE_TERMS_SQL})"""


def identify_jobs(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Return the jobs of interest: those whose title contains an include term and no exclude term."""
    return selection.filter_jobs_of_interest(
        read_table(spark, data_folder, "jobs"), rule
    )


IDENTIFY_JOBS_SQL = f"SELECT * FROM ({FLAG_ANY_TERM_SQL}) WHERE keep_job"
