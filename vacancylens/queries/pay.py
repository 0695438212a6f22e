"""Salary trends in the ``jobs`` table, for the jobs of interest and for all jobs."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators import pay
from vacancylens.queries import sql_parts as sql
from vacancylens.sources.tables import read_table

_MATCHED_YEAR_RANGE = sql.generate_year_range(f"jobs WHERE {sql.IS_MATCHED}")


def salaried_jobs_in_years(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Return the input rows for the salary comparison: salaried jobs in the year range of the jobs of interest."""
    jobs = read_table(spark, data_folder, "jobs")
    return pay.filter_salaried_in_years(jobs, pay.years_of_interest(jobs, rule))


SALARIED_JOBS_IN_YEARS_SQL = f"""
SELECT * FROM jobs WHERE job_title IS NOT NULL AND isfinite(salary) AND job_year IN {_MATCHED_YEAR_RANGE}"""


def salary_stats(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Compute the mean, maximum and minimum salary per cohort and year in a single aggregation."""
    return pay.salary_stats(read_table(spark, data_folder, "jobs"), rule)


SALARY_STATS_SQL = f"""
SELECT cohort, job_year, avg(salary) AS mean_salary, max(salary) AS max_salary, min(salary) AS min_salary
FROM {sql.SALARIED_COHORTS} GROUP BY ALL"""


def salary_quartiles(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Compute the exact lower and upper salary quartiles per cohort and year."""
    distribution = pay.salary_distribution(read_table(spark, data_folder, "jobs"), rule)
    return distribution.select(
        *pay.COHORT_YEAR_KEY, "salaried_jobs", "q1_salary", "q3_salary"
    )


SALARY_QUARTILES_SQL = f"""
SELECT cohort, job_year, count(*) AS salaried_jobs,
       quantile_cont(salary, 0.25) AS q1_salary, quantile_cont(salary, 0.75) AS q3_salary
FROM {sql.SALARIED_COHORTS} GROUP BY ALL"""
_SALARIES_WITH_QUARTILES = (
    f"{sql.SALARIED_COHORTS} JOIN ({SALARY_QUARTILES_SQL}) USING (cohort, job_year)"
)


def salary_clipped_mean(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Compute the interquartile mean salary per cohort and year, which is robust to outliers."""
    distribution = pay.salary_distribution(read_table(spark, data_folder, "jobs"), rule)
    return distribution.select(*pay.COHORT_YEAR_KEY, "clipped_mean_salary")


SALARY_CLIPPED_MEAN_SQL = f"""
SELECT cohort, job_year, avg(salary) FILTER (salary BETWEEN q1_salary AND q3_salary) AS clipped_mean_salary
FROM {_SALARIES_WITH_QUARTILES} GROUP BY ALL"""


def compare_salaries(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Compute the yearly mean, interquartile mean, maximum and minimum salary for jobs of interest and all jobs."""
    return pay.compare_salaries(read_table(spark, data_folder, "jobs"), rule)


COMPARE_SALARIES_SQL = f"""
SELECT cohort, job_year, mean_salary, clipped_mean_salary, max_salary, min_salary
FROM (SELECT job_year, unnest(['all', 'interest']) AS cohort FROM {_MATCHED_YEAR_RANGE})
LEFT JOIN ({SALARY_STATS_SQL}) USING (cohort, job_year)
LEFT JOIN ({SALARY_CLIPPED_MEAN_SQL}) USING (cohort, job_year)"""


def salary_quartile_bands(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Label each salaried job of interest as below, within or above the interquartile range of all jobs that year."""
    return pay.assign_quartile_bands(read_table(spark, data_folder, "jobs"), rule)


SALARY_QUARTILE_BANDS_SQL = f"""
SELECT filename, job_title, job_year, salary, q1_salary, q3_salary,
       CASE WHEN salary < q1_salary THEN 'below' WHEN salary > q3_salary THEN 'above' ELSE 'within' END AS band
FROM {_SALARIES_WITH_QUARTILES} WHERE cohort = 'all' AND {sql.IS_MATCHED}"""


def salary_extreme_jobs(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Return the adverts with each year's maximum and minimum salary, so that spikes in the series can be checked."""
    return pay.find_salary_extremes(read_table(spark, data_folder, "jobs"), rule)


SALARY_EXTREME_JOBS_SQL = " UNION ".join(
    f"""SELECT cohort, job_year, '{agg_func}' AS extreme, filename, job_title, organisation, salary
        FROM {sql.SALARIED_COHORTS} QUALIFY salary = {agg_func}(salary) OVER (PARTITION BY cohort, job_year)"""
    for agg_func in ("max", "min")
)


def salary_premium_within_employer(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Compare the median salary of jobs of interest with that of other jobs, per employer and year."""
    return pay.premium_within_employer(read_table(spark, data_folder, "jobs"), rule)


SALARY_PREMIUM_WITHIN_EMPLOYER_SQL = f"""
SELECT employer, job_year, count(*) FILTER (wanted) AS matched_jobs, count(*) FILTER (NOT wanted) AS other_jobs,
       median(salary) FILTER (wanted) AS matched_median, median(salary) FILTER (NOT wanted) AS other_median,
       matched_median / nullif(other_median, 0) AS pay_ratio
FROM (SELECT *, {sql.EMPLOYER} AS employer, {sql.IS_MATCHED} AS wanted FROM {sql.SALARIED_COHORTS})
WHERE cohort = 'all' AND employer IS NOT NULL
GROUP BY employer, job_year HAVING matched_jobs > 0 AND other_jobs > 0"""


def clip_salaries_until_stable(spark: SparkSession, data_folder: str) -> DataFrame:
    """Iteratively remove each year's salary outliers, for a robust mean using more data than the interquartile mean."""
    return pay.remove_outliers_iteratively(read_table(spark, data_folder, "jobs"))
