"""Queries for demand over time in the ``jobs`` table, and the analysis and indicators derived from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators import demand, history, periods
from vacancylens.plans import analyse, publish
from vacancylens.queries import sql_parts as sql
from vacancylens.sources.scratch import new_scratch_path
from vacancylens.sources.tables import read_table

_YEARLY_COUNTS = f"""(
    SELECT job_year, count(*) AS all_jobs, count(*) FILTER {sql.IS_MATCHED} AS matched_jobs,
           count(DISTINCT {sql.EMPLOYER}) FILTER {sql.IS_MATCHED} AS employers,
           avg({sql.FINITE_SALARY}) FILTER {sql.IS_MATCHED} AS mean_salary
    FROM jobs WHERE job_title IS NOT NULL AND job_year IS NOT NULL GROUP BY job_year)"""


def yearly_share(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Return the main summary table: the share of each year's adverts that match ``rule``, ordered by year."""
    return demand.yearly_share(read_table(spark, data_folder, "jobs"), rule).orderBy(
        "job_year"
    )


def analyse_jobs(
    spark: SparkSession,
    data_folder: str,
    results_folder: str | None = None,
    run_date: date | None = None,
    rule: TitleRule = SOFTWARE_JOBS,
) -> DataFrame:
    """Write the flagged and identified jobs, histograms and salary trends, and return the yearly share."""
    jobs = read_table(spark, data_folder, "jobs")
    results_folder = results_folder or new_scratch_path(spark, "results")
    return analyse.analyse_jobs(
        spark, jobs, results_folder, run_date or date.today(), rule
    )


YEARLY_SHARE_SQL = f"""
SELECT job_year, all_jobs, matched_jobs, {sql.MATCHED_PCT} FROM {_YEARLY_COUNTS} WHERE matched_jobs > 0"""


def publish_yearly_indicators(
    spark: SparkSession,
    data_folder: str,
    results_folder: str | None = None,
    run_date: date | None = None,
    rule: TitleRule = SOFTWARE_JOBS,
) -> DataFrame:
    """Write and return the two yearly indicators: matched jobs and the distinct employers that advertised them."""
    jobs = read_table(spark, data_folder, "jobs")
    results_folder = results_folder or new_scratch_path(spark, "results")
    indicators = publish.publish_yearly_indicators(
        spark, jobs, results_folder, run_date or date.today(), rule
    )
    return indicators.drop("mean_salary")


YEARLY_INDICATORS_SQL = f"""
SELECT job_year, all_jobs, matched_jobs, {sql.MATCHED_PCT}, employers, mean_salary
FROM {_YEARLY_COUNTS} WHERE matched_jobs > 0"""
PUBLISHED_INDICATORS_SQL = (
    f"SELECT * EXCLUDE (mean_salary) FROM ({YEARLY_INDICATORS_SQL})"
)


def fill_year_gaps(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Return gap-filled yearly counts of all and matched jobs for charts, as the summary omits years with no match."""
    return periods.fill_gaps(
        demand.yearly_counts(read_table(spark, data_folder, "jobs"), rule), "job_year"
    )


GAP_FILLED_YEARLY_COUNTS_SQL = f"""
SELECT job_year, coalesce(all_jobs, 0) AS all_jobs, coalesce(matched_jobs, 0) AS matched_jobs
FROM {sql.generate_year_range(_YEARLY_COUNTS)} LEFT JOIN {_YEARLY_COUNTS} USING (job_year)"""


def jobs_per_year(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count adverts with a title per year, including years in which no adverts were collected."""
    return demand.count_jobs_per_year(read_table(spark, data_folder, "jobs"))


JOBS_PER_YEAR_SQL = f"SELECT job_year, all_jobs FROM ({GAP_FILLED_YEARLY_COUNTS_SQL})"


def analysis_funnel(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Return the row count after each stage of the analysis and the date range covered."""
    return demand.analysis_funnel(read_table(spark, data_folder, "jobs"), rule)


ANALYSIS_FUNNEL_SQL = f"""
SELECT count(*) AS loaded_jobs, count(job_title) AS titled_jobs, count(*) FILTER {sql.IS_MATCHED} AS matched_jobs,
       min(placed_on) AS first_placed, max(placed_on) AS last_placed, (last_placed - first_placed)::INT AS span_days
FROM (SELECT job_title, CASE WHEN job_title IS NOT NULL THEN {sql.PLACED_ON} END AS placed_on FROM jobs)"""


def date_span(
    spark: SparkSession, data_folder: str, bin_days: int = demand.HISTOGRAM_BIN_DAYS
) -> DataFrame:
    """Return the first and last posting dates of jobs with a title, and the number of histogram bins between them."""
    span_days = col("span_days")
    num_bins = (
        when(span_days.isNotNull(), demand.bin_count(span_days, bin_days))
        .cast("int")
        .alias("bins")
    )
    return analysis_funnel(spark, data_folder).select(
        "first_placed", "last_placed", span_days, num_bins
    )


DATE_SPAN_SQL = f"""
SELECT first_placed, last_placed, span_days, if(span_days < 28, 1, span_days // 28) AS bins
FROM ({ANALYSIS_FUNNEL_SQL})"""


def date_histogram(
    spark: SparkSession,
    data_folder: str,
    rule: TitleRule = SOFTWARE_JOBS,
    bin_days: int = demand.HISTOGRAM_BIN_DAYS,
) -> DataFrame:
    """Count all jobs and matched jobs in equal-width date bins, about four weeks wide by default."""
    return demand.date_histogram(read_table(spark, data_folder, "jobs"), rule, bin_days)


DATE_HISTOGRAM_SQL = f"""
WITH dated AS (SELECT cohort, {sql.PLACED_ON} AS placed_on FROM {sql.COHORTS} WHERE placed_on IS NOT NULL),
spans AS (
    SELECT cohort, min(placed_on) AS first_day, max(placed_on) - min(placed_on) AS span,
           (SELECT bins FROM ({DATE_SPAN_SQL})) AS bins
    FROM dated GROUP BY cohort),
placed AS (
    SELECT cohort, placed_on, least(bins - 1, (placed_on - first_day) * bins // greatest(span, 1)) AS bin_no
    FROM dated JOIN spans USING (cohort))
SELECT cohort, bin_no::INT AS bin_no, first_day + ceil(bin_no * span / bins)::INT AS bin_start,
       count(placed_on) AS job_count
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM spans) LEFT JOIN placed USING (cohort, bin_no) GROUP BY ALL"""


def weekly_job_counts(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Count adverts per calendar week, with the rolling quarterly share of matched jobs."""
    return demand.weekly_counts(read_table(spark, data_folder, "jobs"), rule)


WEEKLY_JOB_COUNTS_SQL = f"""
WITH dated AS (
    SELECT job_title, date_trunc('week', {sql.PLACED_ON})::DATE AS week_start FROM jobs WHERE job_title IS NOT NULL),
weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start FROM dated),
counts AS (
    SELECT week_start, count(job_title) AS all_jobs, count(*) FILTER {sql.IS_MATCHED} AS matched_jobs
    FROM weeks LEFT JOIN dated USING (week_start) GROUP BY week_start)
SELECT *, 100 * sum(matched_jobs) OVER recent / nullif(sum(all_jobs) OVER recent, 0) AS rolling_pct
FROM counts WINDOW recent AS (ORDER BY week_start RANGE BETWEEN INTERVAL 84 DAY PRECEDING AND CURRENT ROW)"""


def role_location_breakdown(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Return job counts and the mean salary of matched jobs as a cube over year, role and location."""
    return demand.role_location_breakdown(read_table(spark, data_folder, "jobs"), rule)


ROLE_LOCATION_BREAKDOWN_SQL = f"""
SELECT ['year+role+location', 'year+role', 'year+location', 'year', 'role+location', 'role', 'location', 'total']
           [grouping(job_year, job_role, job_location) + 1] AS grouped_by,
       job_year, job_role, job_location, count(*) AS all_jobs, count(*) FILTER {sql.IS_MATCHED} AS matched_jobs,
       avg({sql.FINITE_SALARY}) FILTER {sql.IS_MATCHED} AS matched_mean_salary
FROM (SELECT * REPLACE ({sql.trim_to_null("job_role")} AS job_role,
                        {sql.trim_to_null("job_location")} AS job_location)
      FROM jobs WHERE job_title IS NOT NULL)
GROUP BY CUBE (job_year, job_role, job_location) HAVING count(*) > 0"""


def readvertised_jobs(
    spark: SparkSession,
    data_folder: str,
    max_gap_days: int = history.READVERTISING_GAP_DAYS,
) -> DataFrame:
    """Find jobs that an employer readvertised under new IDs, which a merge by ID counts as separate jobs."""
    return history.find_readvertised_jobs(
        read_table(spark, data_folder, "jobs"), max_gap_days
    )


READVERTISED_JOBS_SQL = f"""
WITH adverts AS (
    SELECT {sql.EMPLOYER} AS employer, {sql.trim_to_null("job_title")} AS job_title, filename,
           {sql.PLACED_ON} AS placed_on
    FROM jobs),
gaps AS (
    SELECT *, placed_on - lag(placed_on) OVER (PARTITION BY employer, job_title ORDER BY placed_on) AS gap
    FROM adverts WHERE COLUMNS(*) IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY employer, job_title ORDER BY placed_on) AS series
    FROM gaps)
SELECT employer, job_title, min(placed_on) AS first_placed, max(placed_on) AS last_placed,
       count(DISTINCT filename) AS advert_count
FROM numbered GROUP BY employer, job_title, series HAVING advert_count > 1"""
