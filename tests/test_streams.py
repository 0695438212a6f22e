"""Test streaming queries against batch results, both in a single run and across micro-batches with restarts."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.support.dom import is_advert
from tests.support.fetches import parsed_fetches
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    job,
    read_rows,
)
from vacancylens.queries import streams
from vacancylens.schemas import JOBS_SCHEMA
from vacancylens.streaming import collectors, downloads
from vacancylens.streaming.feed import STATE_STORE_SETTINGS, read_parquet_stream

SOURCE_TABLES_BY_STREAM = {
    streams.stream_ingest_adverts: ["advert_fetches"],
    streams.stream_upsert_latest_advert: ["advert_fetches"],
    streams.stream_topic_alerts: ["advert_fetches"],
    streams.stream_parse_health: ["advert_fetches"],
    streams.stream_yearly_indicators: ["jobs"],
    streams.stream_merge_first_wins: ["jobs_second"],
    streams.stream_collector_gaps: ["jobs", "jobs_second"],
}


def append_part_file(folder, name, rows):
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def test_ingest_stores_each_download_exactly_once(spark, folder):
    expected = [
        [row[name] for name in downloads.PARSED_FETCHES_SCHEMA.names]
        for row in parsed_fetches(spark, folder)
    ]
    assert_same_rows(streams.stream_ingest_adverts(spark, folder), expected)


def test_upsert_keeps_latest_valid_download(spark, folder):
    latest = {
        row["filename"]: row for row in parsed_fetches(spark, folder) if row["is_good"]
    }
    expected = [
        [row[name] for name in downloads.LATEST_ADVERTS_SCHEMA.names]
        for row in latest.values()
    ]
    assert_same_rows(streams.stream_upsert_latest_advert(spark, folder), expected)


def test_daily_parse_health_metrics(spark, folder):
    counts_by_day = defaultdict(Counter)
    for row in parsed_fetches(spark, folder):
        counts_by_day[row["fetched_at"].date()].update(
            fetches=1,
            strays=int(not is_advert(row["filename"])),
            invalid=int(
                is_advert(row["filename"])
                and not row["job_title"]
                and not row["date_text"]
            ),
            late=int(row["arrived_at"] - row["fetched_at"] > timedelta(hours=24)),
        )
    assert_same_rows(
        streams.stream_parse_health(spark, folder),
        [(day, *n.values()) for day, n in counts_by_day.items()],
    )


def test_emits_one_alert_per_advert_and_topic(spark, folder):
    topics = defaultdict(lambda: defaultdict(list))
    for row in read_rows(folder, "search_terms"):
        topics[row["topic"]][row["term_kind"]].append(row["term"])
    candidate_alerts = {
        (row["filename"], topic, row["fetch_id"], title)
        for row in parsed_fetches(spark, folder)
        for topic, rule in topics.items()
        if (title := row["job_title"])
        and any(term in title for term in rule["include"])
        and not any(term in title for term in rule["exclude"])
    }
    alerts = streams.stream_topic_alerts(spark, folder).collect()
    assert set(alerts) <= candidate_alerts
    assert_same_rows(
        [alert[:2] for alert in alerts], {alert[:2] for alert in candidate_alerts}
    )


@pytest.mark.parametrize("query", SOURCE_TABLES_BY_STREAM)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, odd_folder, tmp_path, query
):
    data_dir = tmp_path / "data"
    table_dir = tmp_path / "table"
    for name in {"currency_rates", "search_terms", "jobs"} - set(
        SOURCE_TABLES_BY_STREAM[query]
    ):
        append_part_file(data_dir, name, read_rows(odd_folder, name))
    for batch_id in range(3):
        for name in SOURCE_TABLES_BY_STREAM[query]:
            rows = read_rows(odd_folder, name)
            append_part_file(
                data_dir, name, random.Random(1).sample(rows, len(rows))[batch_id::3]
            )
        result = query(spark, str(data_dir), str(table_dir))
        if batch_id < 2:
            # Simulate a crash before the batch is recorded in the checkpoint's commit log.
            for commit_file in (table_dir / "_stream" / "commits").glob(
                f"*{batch_id}*"
            ):
                commit_file.unlink()
        if batch_id == 1:
            # For this batch, also simulate an incomplete write to the sink.
            next(table_dir.glob("000000002-*/_SUCCESS")).unlink()
    nondeterministic_columns = (
        ("fetch_id", "job_title") if query is streams.stream_topic_alerts else ()
    )
    assert_same_rows(
        result.drop(*nondeterministic_columns),
        query(spark, odd_folder).drop(*nondeterministic_columns),
    )


def test_later_micro_batch_processes_only_new_rows(spark, tmp_path):
    jobs = [
        job(f"AAA{n:03d}", "data scientist", 2020, organisation=f"employer {n}")
        for n in range(200)
    ]

    def run_and_collect_metrics():
        feed = read_parquet_stream(spark, str(tmp_path / "jobs.parquet"), JOBS_SCHEMA)
        merge_stream = collectors.merge_first_wins(
            make_df(spark, "jobs", jobs), feed, str(tmp_path / "merged")
        )
        active_streams = [
            merge_stream,
            collectors.yearly_indicators(feed, str(tmp_path / "indicators")),
        ]
        row_counts = [stream.finish().count() for stream in active_streams]
        reports = [stream.query.lastProgress for stream in active_streams]
        return row_counts, [
            (report.numInputRows, report.stateOperators[0].numRowsUpdated)
            for report in reports
        ]

    append_part_file(tmp_path, "jobs", jobs[:100])
    assert run_and_collect_metrics()[0] == [200, 1]
    append_part_file(tmp_path, "jobs", [jobs[150], job("BBB001", "porter", 2020)])
    assert run_and_collect_metrics() == ([201, 1], [(2, 4), (2, 2)])


def test_running_stream_updates_and_compacts_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("vacancylens.sources.stored_table.MIN_COMMITS_TO_COMPACT", 2)
    names = ("jobs", "jobs_second")
    for name in names:
        (tmp_path / f"{name}.parquet").mkdir()
    feeds = [
        read_parquet_stream(spark, str(tmp_path / f"{name}.parquet"), JOBS_SCHEMA)
        for name in names
    ]
    stream = collectors.collector_gaps(
        *feeds, str(tmp_path / "gaps"), every="100 milliseconds"
    )
    steps = [
        ("jobs", "AAA001", [("AAA001", "first", 1, 2020)]),
        (
            "jobs_second",
            "AAA002",
            [("AAA001", "first", 1, 2020), ("AAA002", "second", 1, 2020)],
        ),
        ("jobs_second", "AAA001", [("AAA002", "second", 1, 2020)]),
        ("jobs", "AAA001", [("AAA002", "second", 1, 2020)]),
    ]
    try:
        for name, filename, expected in steps:
            pq.write_table(
                make_arrow_table(name, [job(filename, "porter", 2020)]),
                tmp_path / "delivery",
            )
            feed_dir = tmp_path / f"{name}.parquet"
            (tmp_path / "delivery").rename(
                feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet"
            )
            stream.query.processAllAvailable()
            assert_same_rows(stream.read(), expected)
    finally:
        stream.query.stop()
    assert list((tmp_path / "gaps").glob("*-base"))
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)
