"""Test that downstream stages reuse intermediate results instead of rescanning all jobs."""

import json
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.odd_tables import make_simple_page
from tests.support.tables import (
    assert_same_rows,
    make_df,
    job,
    read_csv_parts,
    read_log,
    read_rows,
)
from vacancylens.operators import demand, reconcile
from vacancylens.plans import end_to_end, merge
from vacancylens.sources.jobs_csv import read_jobs

RUN_DATE = date(2025, 3, 1)

# Synthetic data covering duplicates, missing values, a year with no matching job and a match with no employer.
ARCHIVED_JOBS = [
    *[job("OLD001", "data engineer", 2019, salary=30000.0, organisation=" leeds")] * 3,
    job("OLD002", "data engineer", 2019, salary=float("nan"), organisation="leeds"),
    job("OLD003", "software developer", 2019, salary=50000.0),
    job("OLD004", "", 2019, salary=20000.0, organisation="york"),
    job("OLD005", "librarian", 2018),
    job("OLD006", None, 2019),
    job("OLD007", "data engineer", None),
    job(None, "data engineer", 2019),
    job("NEW001", "data engineer", 2017),
]


@pytest.mark.parametrize("archived", [ARCHIVED_JOBS, []])
def test_merge_reports_duplicates_and_scans_second_table_twice(
    spark, as_if_large, tmp_path, archived
):
    rows_read = spark.sparkContext.accumulator(0)
    first = make_df(spark, "jobs", [job("NEW001", "porter", 2017)])
    second = make_df(spark, "jobs", archived)
    instrumented_df = spark.createDataFrame(
        second.rdd.map(lambda row: rows_read.add(1) or row), second.schema
    )
    merged = merge.merge_job_snapshots(
        spark,
        [first, instrumented_df],
        str(tmp_path),
        RUN_DATE,
        str(tmp_path / "merged.parquet"),
    )
    assert rows_read.value == 2 * len(archived)
    assert_same_rows(merged, reconcile.merge_jobs(first, second))
    assert (
        reconcile.diff_counts(first, second).first().asDict().items()
        <= read_log(tmp_path, f"merge_{RUN_DATE}").items()
    )
    _, by_year = read_csv_parts(tmp_path / f"diff_by_year_{RUN_DATE}.csv")
    assert_same_rows(
        [tuple(map(int, row)) for row in by_year], reconcile.diff_by_year(first, second)
    )


def test_report_key_counts_spread_hot_key_across_partitions(spark, as_if_large):
    first = make_df(spark, "jobs", [job("NEW001", "porter", 2017)])
    second = make_df(
        spark, "jobs", [job("HOT001", f"title {i}", 2019) for i in range(4000)]
    )
    key_counts = (
        reconcile.build_diff_report(first, second)
        .filter("job_year IS NULL")
        .select("filename", "key_rows")
    )
    new_jobs = reconcile.find_new_jobs(first, second, key_counts)
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in new_jobs.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 1000


def test_publish_stage_reads_only_analysis_output(spark, tmp_path):
    pages = make_df(
        spark, "adverts", [{"filename": "NEW001", "html": make_simple_page("Porter")}]
    )
    archive = make_df(spark, "jobs", ARCHIVED_JOBS)
    stages_dir = tmp_path / "stages" / str(RUN_DATE)
    indicators = end_to_end.adverts_to_indicators(
        spark, pages, archive, str(tmp_path), RUN_DATE
    ).collect()
    assert read_log(tmp_path, f"indicators_{RUN_DATE}")["input"] == str(
        stages_dir / "identified.parquet"
    )
    assert sorted(row["filename"] for row in read_rows(stages_dir, "identified")) == [
        *["OLD001"] * 3,
        "OLD002",
        "OLD003",
    ]
    merged = read_jobs(spark, str(stages_dir / "merged.parquet"))
    assert_same_rows(
        indicators, demand.yearly_indicators(demand.aggregate_by_employer(merged))
    )
    assert read_csv_parts(tmp_path / f"employers_by_year_{RUN_DATE}.csv")[1] == [
        ["2019", "leeds", "4"]
    ]
    assert list(json.loads((stages_dir / "finished_stages.json").read_text())) == [
        "ingest",
        "merge",
        "analyse",
        "publish",
    ]
