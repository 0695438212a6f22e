"""Employer queries over the ``jobs`` table and the saved adverts."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators import demand, employers
from vacancylens.plans import registers
from vacancylens.queries import sql_parts as sql
from vacancylens.sources.scratch import new_scratch_path
from vacancylens.sources.tables import read_for_parsing, read_rates, read_table

_ACTIVE_EMPLOYERS = f"""(
    SELECT job_year, {sql.EMPLOYER} AS employer, count(*) AS matched_jobs
    FROM jobs WHERE {sql.IS_MATCHED} AND job_year IS NOT NULL AND employer IS NOT NULL GROUP BY ALL)"""


def organisations_per_year(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Count the distinct employers that advertised matched jobs in each year."""
    employer_stats = demand.aggregate_by_employer(
        read_table(spark, data_folder, "jobs"), rule
    )
    return demand.yearly_indicators(employer_stats).select("job_year", "employers")


ORGANISATIONS_PER_YEAR_SQL = f"""
SELECT job_year, count(DISTINCT {sql.EMPLOYER}) AS employers
FROM jobs WHERE {sql.IS_MATCHED} AND job_year IS NOT NULL GROUP BY job_year"""


def top_employers_per_year(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Return each year's top ten employers by matched job count, with their market share."""
    return employers.top_employers(read_table(spark, data_folder, "jobs"), rule)


TOP_EMPLOYERS_PER_YEAR_SQL = f"""
SELECT *, (rank() OVER (PARTITION BY job_year ORDER BY matched_jobs DESC))::INT AS employer_rank,
       100 * matched_jobs / sum(matched_jobs) OVER (PARTITION BY job_year) AS share_pct
FROM {_ACTIVE_EMPLOYERS} QUALIFY employer_rank <= 10"""


def employer_turnover(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Count the new, continuing, returning and lapsed employers of matched jobs in each year."""
    return employers.employer_turnover(read_table(spark, data_folder, "jobs"), rule)


EMPLOYER_TURNOVER_SQL = f"""
SELECT job_year, count(*) FILTER (job_year IN years) AS active_employers,
       count(*) FILTER (job_year = first_year) AS new_employers,
       count(*) FILTER (job_year IN years AND job_year - 1 IN years) AS continuing_employers,
       active_employers - new_employers - continuing_employers AS returning_employers,
       count(*) FILTER (job_year NOT IN years AND job_year - 1 IN years) AS lapsed_employers,
       count(*) AS employers_so_far
FROM {sql.generate_year_range(_ACTIVE_EMPLOYERS)}
JOIN (SELECT min(job_year) AS first_year, list(job_year) AS years FROM {_ACTIVE_EMPLOYERS} GROUP BY employer)
    ON first_year <= job_year
GROUP BY job_year"""


def group_employer_spellings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster misspelt and variant employer names so that each employer is counted once."""
    return employers.group_spellings(read_table(spark, data_folder, "jobs"))


def grouped_employers_per_year(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Compare yearly employer counts before and after clustering names, to show how much misspellings inflate them."""
    return employers.grouped_employers_per_year(
        read_table(spark, data_folder, "jobs"), rule
    )


def build_employer_register(
    spark: SparkSession, data_folder: str, results_folder: str | None = None
) -> DataFrame:
    """Build the employer register from the saved adverts, classifying employers as UK or overseas by salary currency."""
    pages = read_for_parsing(spark, data_folder, "adverts")
    rates = read_rates(spark, data_folder)
    return registers.build_employer_register(
        spark, pages, results_folder or new_scratch_path(spark, "results"), rates=rates
    )
