"""Streaming queries on the data folder's tables. Each processes all available data and returns its output table.

When rerun with the same ``table_folder``, a query processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.queries import sql_parts as sql
from vacancylens.queries.terms import read_topics
from vacancylens.schemas import TABLE_SCHEMAS
from vacancylens.sources.scratch import new_scratch_path
from vacancylens.sources.tables import read_rates, read_table, table_path
from vacancylens.streaming import collectors, downloads
from vacancylens.streaming.feed import read_parquet_stream


def stream_ingest_adverts(
    spark: SparkSession, data_folder: str, table_folder: str | None = None
) -> DataFrame:
    """Parse downloads as they arrive, and write each exactly once."""
    fetches = _read_table_stream(spark, data_folder, "advert_fetches")
    rates = read_rates(spark, data_folder)
    return downloads.ingest_adverts(
        fetches, table_folder or new_scratch_path(spark, "parsed_fetches"), rates
    ).finish()


def stream_upsert_latest_advert(
    spark: SparkSession, data_folder: str, table_folder: str | None = None
) -> DataFrame:
    """Upsert the latest row per advert. Late-arriving or closed-advert pages never overwrite a newer valid row."""
    fetches = _read_table_stream(spark, data_folder, "advert_fetches")
    rates = read_rates(spark, data_folder)
    return downloads.upsert_latest_advert(
        fetches, table_folder or new_scratch_path(spark, "latest_adverts"), rates
    ).finish()


def stream_topic_alerts(
    spark: SparkSession, data_folder: str, table_folder: str | None = None
) -> DataFrame:
    """Emit one alert per advert and topic as soon as a download's title matches the topic's terms."""
    fetches = _read_table_stream(spark, data_folder, "advert_fetches")
    topics = read_topics(spark, data_folder)
    return downloads.topic_alerts(
        fetches, table_folder or new_scratch_path(spark, "alerts"), topics
    ).finish()


def stream_parse_health(
    spark: SparkSession, data_folder: str, table_folder: str | None = None
) -> DataFrame:
    """Monitor the download stream by day for non-advert files, parse failures and late-arriving data."""
    fetches = _read_table_stream(spark, data_folder, "advert_fetches")
    return downloads.parse_health(
        fetches, table_folder or new_scratch_path(spark, "parse_health")
    ).finish()


def stream_yearly_indicators(
    spark: SparkSession, data_folder: str, table_folder: str | None = None
) -> DataFrame:
    """Update the yearly share, employer count and mean salary of jobs of interest as parsed adverts arrive."""
    jobs = _read_table_stream(spark, data_folder, "jobs")
    return collectors.yearly_indicators(
        jobs, table_folder or new_scratch_path(spark, "indicators")
    ).finish()


def stream_merge_first_wins(
    spark: SparkSession, data_folder: str, table_folder: str | None = None
) -> DataFrame:
    """Insert the second collector's rows into the archive as they arrive, leaving existing adverts unchanged."""
    archive = read_table(spark, data_folder, "jobs")
    incoming_jobs = _read_table_stream(spark, data_folder, "jobs_second")
    return collectors.merge_first_wins(
        archive, incoming_jobs, table_folder or new_scratch_path(spark, "archive")
    ).finish()


ARCHIVE_WITH_ARRIVALS_SQL = f"""
SELECT *, 'first' AS taken_from FROM {sql.FIRST}
UNION ALL
SELECT DISTINCT *, 'second' FROM {sql.SECOND} WHERE filename NOT IN (SELECT filename FROM {sql.FIRST})"""


def stream_collector_gaps(
    spark: SparkSession, data_folder: str, table_folder: str | None = None
) -> DataFrame:
    """Maintain a table of the adverts received from only one of the two collectors so far."""
    first_df = _read_table_stream(spark, data_folder, "jobs")
    second_df = _read_table_stream(spark, data_folder, "jobs_second")
    return collectors.collector_gaps(
        first_df, second_df, table_folder or new_scratch_path(spark, "collector_gaps")
    ).finish()


COLLECTOR_GAPS_SQL = f"""
SELECT filename, min(side) AS found_in, count(*) AS row_count, min(job_year) AS earliest_year
FROM (SELECT *, 'first' AS side FROM {sql.FIRST} UNION ALL SELECT *, 'second' FROM {sql.SECOND})
GROUP BY filename HAVING count(DISTINCT side) = 1"""


def _read_table_stream(
    spark: SparkSession, data_folder: str, table_name: str
) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_folder, table_name), TABLE_SCHEMAS[table_name]
    )
