"""Queries that compare and merge two collectors' tables: ``jobs`` (first) and ``jobs_second`` (second)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vacancylens.operators import periods, reconcile
from vacancylens.plans import merge, registers
from vacancylens.queries import sql_parts as sql
from vacancylens.schemas import JOB_FIELDS
from vacancylens.sources.scratch import new_scratch_path
from vacancylens.sources.tables import read_for_parsing, read_table

_COMBINED_JOBS = f"(SELECT *, 'first' AS side FROM {sql.FIRST} UNION ALL SELECT *, 'second' FROM {sql.SECOND})"


def new_jobs(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the full rows that a merge would add from the second table to the first."""
    return reconcile.find_new_jobs(*_read_collector_tables(spark, data_folder))


NEW_JOBS_SQL = f"SELECT * FROM {sql.SECOND} WHERE filename NOT IN (SELECT filename FROM {sql.FIRST})"


def merge_snapshots(spark: SparkSession, data_folder: str) -> DataFrame:
    """Merge the two tables, giving precedence to the first, without writing a snapshot."""
    return reconcile.merge_jobs(*_read_collector_tables(spark, data_folder))


def merge_job_snapshots(
    spark: SparkSession,
    data_folder: str,
    results_folder: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write the merged snapshot and a diff report for the two tables, and return the merged rows."""
    results_folder = results_folder or new_scratch_path(spark, "results")
    return merge.merge_job_snapshots(
        spark,
        _read_collector_tables(spark, data_folder),
        results_folder,
        run_date or date.today(),
    )


MERGED_JOBS_SQL = f"SELECT * FROM {sql.FIRST} UNION ALL {NEW_JOBS_SQL}"


def merge_without_duplicates(
    spark: SparkSession,
    data_folder: str,
    results_folder: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write a merged snapshot deduplicated to one row per advert, and return its rows with their source."""
    results_folder = results_folder or new_scratch_path(spark, "results")
    return merge.merge_without_duplicates(
        spark,
        _read_collector_tables(spark, data_folder),
        results_folder,
        run_date or date.today(),
    )


MERGE_WITHOUT_DUPLICATES_SQL = f"""
WITH versions AS (
    SELECT *, count(*) AS copies
    FROM (SELECT * FROM {_COMBINED_JOBS} QUALIFY side = min(side) OVER (PARTITION BY filename)) GROUP BY ALL)
SELECT {sql.JOB_SELECT_LIST}, side AS taken_from,
       (sum(copies) OVER (PARTITION BY filename))::BIGINT AS candidate_rows,
       count(*) OVER (PARTITION BY filename) AS versions
FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY filename
    ORDER BY {" + ".join(f"({name} IS NULL)::INT" for name in JOB_FIELDS)}, copies DESC,
             {", ".join(f"{name} DESC NULLS LAST" for name in JOB_FIELDS)})"""


def upsert_jobs_table(
    spark: SparkSession, data_folder: str, results_folder: str | None = None
) -> DataFrame:
    """Write the first table, upsert the second into it as a newer batch, and return the rows with their change type."""
    target_df, updates_df = _read_collector_tables(spark, data_folder)
    results_folder = results_folder or new_scratch_path(spark, "results")
    merge.create_jobs_table(spark, target_df, results_folder)
    return merge.upsert_jobs_table(spark, updates_df, results_folder)


UPSERT_JOBS_TABLE_SQL = f"""
SELECT *, if(filename IN (SELECT filename FROM {sql.FIRST}), 'replaced', 'inserted') AS change_kind FROM {sql.SECOND}
UNION ALL
SELECT *, 'kept' FROM {sql.FIRST} WHERE filename NOT IN (SELECT filename FROM {sql.SECOND})"""


def key_differences(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the advert IDs present in only one collector's table, so that the other collector can fetch them."""
    return reconcile.find_unmatched_keys(*_read_collector_tables(spark, data_folder))


KEY_DIFFERENCES_SQL = f"""
SELECT filename, min(side) AS found_in FROM {_COMBINED_JOBS} GROUP BY filename HAVING count(DISTINCT side) = 1"""


def diff_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the adverts unique to each collector and the rows that a merge would produce."""
    return reconcile.diff_counts(*_read_collector_tables(spark, data_folder))


DIFF_COUNTS_SQL = f"""
SELECT count(*) FILTER (found_in = 'first') AS only_first, count(*) FILTER (found_in = 'second') AS only_second,
       (SELECT count(*) FROM ({MERGED_JOBS_SQL})) AS merged_rows
FROM ({KEY_DIFFERENCES_SQL})"""


def year_range(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return every year from the earliest to the latest across both collectors' tables."""
    return periods.year_range(
        reconcile.union_inputs(*_read_collector_tables(spark, data_folder))
    )


YEAR_RANGE_SQL = f"SELECT * FROM {sql.generate_year_range(_COMBINED_JOBS)}"


def diff_by_year(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the adverts unique to each collector per year."""
    return reconcile.diff_by_year(*_read_collector_tables(spark, data_folder))


DIFF_BY_YEAR_SQL = f"""
SELECT job_year, count(*) FILTER (holder = 'first') AS only_first, count(*) FILTER (holder = 'second') AS only_second
FROM ({YEAR_RANGE_SQL})
LEFT JOIN (SELECT job_year, min(side) AS holder FROM {_COMBINED_JOBS} GROUP BY job_year, filename
           HAVING count(DISTINCT side) = 1) USING (job_year)
GROUP BY job_year"""


def merge_field_conflicts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each advert's field conflicts between the collectors, showing what a first-wins merge discards."""
    return reconcile.find_field_conflicts(*_read_collector_tables(spark, data_folder))


_VALUE_SETS = " UNION ALL ".join(f"""SELECT filename, '{name}' AS field_name,
               list_sort(list_distinct(list({name}) FILTER (side = 'first')))::VARCHAR[] AS first_set,
               list_sort(list_distinct(list({name}) FILTER (side = 'second')))::VARCHAR[] AS second_set
        FROM (SELECT * REPLACE ({sql.FINITE_SALARY} + 0 AS salary) FROM {_COMBINED_JOBS})
        GROUP BY filename HAVING count(DISTINCT side) = 2""" for name in JOB_FIELDS)
MERGE_FIELD_CONFLICTS_SQL = f"""
SELECT filename, field_name,
       CASE 0 WHEN len(first_set) THEN 'first_missing' WHEN len(second_set) THEN 'second_missing'
              ELSE 'different' END AS conflict_kind,
       len(first_set)::INT AS first_values, len(second_set)::INT AS second_values
FROM ({_VALUE_SETS}) WHERE first_set <> second_set"""


def resolve_advert_identities(
    spark: SparkSession, data_folder: str, results_folder: str | None = None
) -> DataFrame:
    """Link records of the same advert across the saved pages and both collectors, even if their filenames differ."""
    pages = read_for_parsing(spark, data_folder, "adverts")
    archives = dict(
        zip(("jobs", "jobs_second"), _read_collector_tables(spark, data_folder))
    )
    return registers.resolve_advert_identities(
        spark, pages, archives, results_folder or new_scratch_path(spark, "results")
    )


def _read_collector_tables(
    spark: SparkSession, data_folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_folder, "jobs"), read_table(
        spark, data_folder, "jobs_second"
    )
