"""Data quality checks for page parsing and the jobs tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vacancylens.functions import text
from vacancylens.operators import quality
from vacancylens.plans import quality as quarantining
from vacancylens.queries import sql_parts as sql
from vacancylens.sources.scratch import new_scratch_path
from vacancylens.sources.tables import read_for_parsing, read_table


def is_advert_file(spark: SparkSession, data_folder: str) -> DataFrame:
    """Flag whether each saved file's name matches the advert filename pattern, without reading page content."""
    is_advert = text.is_advert_file(col("filename")).alias("is_advert")
    return read_table(spark, data_folder, "adverts").select("filename", is_advert)


IS_ADVERT_FILE_SQL = f"SELECT filename, {sql.IS_ADVERT} AS is_advert FROM adverts"


def parse_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count an ingest run's input files, output rows, non-advert files and adverts that yielded no usable data."""
    return quality.audit_parsing(read_for_parsing(spark, data_folder, "adverts"))


def layout_drift_by_month(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report page layouts and field extraction rates by the month saved, to detect site redesigns."""
    return quality.layout_drift(read_for_parsing(spark, data_folder, "adverts"))


def quarantine_adverts(
    spark: SparkSession, data_folder: str, results_folder: str | None = None
) -> DataFrame:
    """Quarantine the files whose rows a merge would silently drop, and list them for refetching."""
    pages = read_for_parsing(spark, data_folder, "adverts")
    results_folder = results_folder or new_scratch_path(spark, "results")
    return quarantining.quarantine_adverts(spark, pages, results_folder).drop("html")


def validate_jobs(
    spark: SparkSession, data_folder: str, results_folder: str | None = None
) -> DataFrame:
    """Split the jobs into clean and quarantine tables, and return the invalid rows with their failure reasons."""
    jobs = read_table(spark, data_folder, "jobs")
    return quarantining.validate_jobs(
        spark, jobs, results_folder or new_scratch_path(spark, "results")
    )


INVALID_JOBS_SQL = f"""
SELECT *, concat_ws(',',
    CASE WHEN filename IS NULL THEN 'no_filename' END,
    CASE WHEN NOT {sql.IS_ADVERT} THEN 'not_advert' END,
    CASE WHEN job_title IS NULL THEN 'no_title' END,
    CASE WHEN job_year IS NULL THEN 'no_year' END,
    CASE WHEN date_text IS NOT NULL AND {sql.PLACED_ON} IS NULL THEN 'bad_date' END,
    CASE WHEN salary <= 12000 OR salary > 500000 THEN 'bad_salary' END,
    CASE WHEN count(filename) OVER (PARTITION BY filename) > 1 THEN 'repeated_filename' END) AS reasons
FROM jobs QUALIFY reasons <> ''"""


def field_coverage_by_year(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report the completeness of each field by collector and year."""
    return quality.field_coverage(
        {name: read_table(spark, data_folder, name) for name in ("jobs", "jobs_second")}
    )


FIELD_COVERAGE_BY_YEAR_SQL = f"""
SELECT source_table, job_year, count(*) AS row_count, count(DISTINCT filename) AS distinct_filenames,
       count(job_title) AS with_title, count(date_text) AS with_date, count({sql.FINITE_SALARY}) AS with_salary,
       count(job_role) AS with_role, count(organisation) AS with_organisation, count(job_location) AS with_location
FROM (SELECT 'jobs' AS source_table, * FROM jobs UNION ALL SELECT 'jobs_second', * FROM jobs_second)
GROUP BY ALL"""
