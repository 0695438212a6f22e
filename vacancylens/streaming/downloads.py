"""Streaming jobs over downloaded pages. Pages are parsed before any shuffle, so only extracted fields are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, struct
from pyspark.sql.types import DateType

from vacancylens.functions.salary import DEFAULT_RATES, Rates
from vacancylens.operators.extraction import filter_advert_pages, extract_fields
from vacancylens.operators.quality import parse_failure_conditions
from vacancylens.operators.selection import drop_incomplete
from vacancylens.operators.topics import Topics
from vacancylens.schemas import (
    JOB_FIELDS,
    JOBS_SCHEMA,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from vacancylens.sources.stored_table import StoredTable
from vacancylens.streaming.feed import StreamJob, deduplicate_stream, start

LATE_AFTER_HOURS = 24

PARSED_FETCHES_SCHEMA = build_schema(
    [*build_schema(fetch_id=LONG, fetched_at=TIMESTAMP), *JOBS_SCHEMA]
)
LATEST_ADVERTS_SCHEMA = build_schema(JOBS_SCHEMA, fetch_id=LONG, fetched_at=TIMESTAMP)
ALERTS_SCHEMA = build_schema(filename=TEXT, topic=TEXT, fetch_id=LONG, job_title=TEXT)
DAILY_HEALTH_SCHEMA = build_schema(
    fetch_day=DateType(),
    fetch_count=LONG,
    non_adverts=LONG,
    invalid_adverts=LONG,
    late_fetches=LONG,
)


def ingest_adverts(
    fetches: DataFrame,
    folder: str,
    rates: Rates = DEFAULT_RATES,
    every: str | None = None,
) -> StreamJob:
    """Parse each download and append it to a stored table exactly once, even if it is redelivered or arrives late."""
    table = StoredTable(fetches.sparkSession, folder, PARSED_FETCHES_SCHEMA)
    return start(
        deduplicate_stream(_parse_fetches(fetches, rates), ["fetch_id"]),
        table,
        table.add,
        every,
    )


def upsert_latest_advert(
    fetches: DataFrame,
    folder: str,
    rates: Rates = DEFAULT_RATES,
    every: str | None = None,
) -> StreamJob:
    """Upsert each advert's latest download that has a title and a year. Stale and closed-advert pages are ignored."""
    table = StoredTable(
        fetches.sparkSession, folder, LATEST_ADVERTS_SCHEMA, key=["filename"]
    )
    latest_df = (
        drop_incomplete(_parse_fetches(filter_advert_pages(fetches), rates))
        .groupBy("filename")
        .agg(F.max(struct("fetched_at", "fetch_id", *JOB_FIELDS)).alias("latest"))
        .select("filename", "latest.*")
    )
    return start(latest_df, table, table.add, every)


def topic_alerts(
    fetches: DataFrame, folder: str, topics: Topics, every: str | None = None
) -> StreamJob:
    """Append one alert per advert and topic, as soon as any of its downloads has a title matching that topic."""
    table = StoredTable(fetches.sparkSession, folder, ALERTS_SCHEMA)
    titles = extract_fields(
        filter_advert_pages(fetches), ["job_title"], keep=["filename", "fetch_id"]
    )
    matches = topics.picked(titles).drop("term")
    return start(
        deduplicate_stream(matches, ["filename", "topic"]), table, table.add, every
    )


def parse_health(
    fetches: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain counts of downloads, non-advert files, unparsable pages and late arrivals per download date."""
    table = StoredTable(fetches.sparkSession, folder, DAILY_HEALTH_SCHEMA)
    passthrough_cols = ["fetch_id", "filename", "fetched_at", "arrived_at"]
    deadline = col("fetched_at") + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
    metrics = {
        "fetch_count": lit(True),
        **parse_failure_conditions(),
        "late_fetches": col("arrived_at") > deadline,
    }
    flags_df = extract_fields(
        fetches, ["job_title", "date_text"], passthrough_cols
    ).select(
        "fetch_id",
        col("fetched_at").cast("date").alias("fetch_day"),
        *(condition.cast("long").alias(name) for name, condition in metrics.items()),
    )

    def update_counts(new_fetches: DataFrame, commit_no: int) -> bool:
        by_day = (
            table.read().unionByName(new_fetches.drop("fetch_id")).groupBy("fetch_day")
        )
        return table.replace(
            by_day.agg(*(F.sum(name).alias(name) for name in metrics)), commit_no
        )

    # A redelivered download is an exact duplicate, so the whole row can serve as the deduplication key.
    return start(
        deduplicate_stream(flags_df, flags_df.columns), table, update_counts, every
    )


def _parse_fetches(fetches: DataFrame, rates: Rates) -> DataFrame:
    return extract_fields(
        fetches, JOB_FIELDS, keep=["fetch_id", "fetched_at", "filename"], rates=rates
    )
