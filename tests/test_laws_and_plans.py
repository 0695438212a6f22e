"""Tests for operator invariants and for query plans that must stay efficient on large tables."""

import math
import re

import pytest
from pyspark.sql.functions import col, rand

from tests.support.tables import assert_same_rows, make_df, job, get_physical_plan
from vacancylens.operators import extraction, history, reconcile
from vacancylens.operators.selection import drop_incomplete
from vacancylens.operators.terms import (
    exclusion_impact,
    topic_overlap,
    topic_yearly_share,
)
from vacancylens.operators.topics import Topics
from vacancylens.queries import (
    demand,
    employers,
    estimates,
    learning,
    merging,
    pay,
    terms,
)
from vacancylens.sources import tables
from vacancylens.sources.tables import read_table

EXPECTED_SCAN_COLUMNS = {
    demand.yearly_share: "job_title job_year",
    demand.jobs_per_year: "job_title job_year",
    demand.analysis_funnel: "job_title date_text",
    demand.date_histogram: "job_title date_text",
    demand.weekly_job_counts: "job_title date_text",
    demand.role_location_breakdown: "job_title job_year salary job_role job_location",
    pay.salary_stats: "job_title job_year salary",
    terms.term_trends: "job_title job_year salary",
    terms.topic_yearly_share: "job_title job_year salary",
    terms.topic_overlap: "job_title",
    terms.exclusion_impact: "job_title",
    employers.employer_turnover: "job_title job_year organisation",
    estimates.approx_frequent_titles: "job_title job_year",
    learning.forecast_monthly_jobs: "job_title date_text",
}


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return [" ".join(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.fixture
def first(spark, odd_folder):
    return read_table(spark, odd_folder, "jobs")


@pytest.fixture
def second(spark, odd_folder):
    return read_table(spark, odd_folder, "jobs_second")


@pytest.mark.parametrize("query", EXPECTED_SCAN_COLUMNS)
def test_summaries_use_single_scan_with_column_pruning(spark, sample_folder, query):
    assert get_scanned_columns(query(spark, sample_folder)) == [
        EXPECTED_SCAN_COLUMNS[query]
    ]


@pytest.mark.parametrize(
    "operator", [topic_yearly_share, topic_overlap, exclusion_impact]
)
def test_topic_plans_do_not_grow_with_term_count(spark, first, operator):
    def get_normalised_plan(n_terms):
        kind_expr = "if(id % 5 = 0, 'exclude', 'include') AS term_kind"
        topics = Topics(
            spark.range(n_terms).selectExpr(
                "id div 10 AS topic", kind_expr, "left(md5(hex(id)), 9) AS term"
            )
        )
        return re.sub(
            r"\d+",
            "",
            operator(first, topics)._jdf.queryExecution().optimizedPlan().toString(),
        )

    assert get_normalised_plan(50) == get_normalised_plan(20_000)


def test_diff_by_year_prunes_columns_and_avoids_join(spark, sample_folder):
    diff_df = merging.diff_by_year(spark, sample_folder)
    assert get_scanned_columns(diff_df) == ["filename job_title job_year"] * 2
    assert "IsNotNull(filename)" in get_physical_plan(
        diff_df
    ) and "Join" not in get_physical_plan(diff_df)


def test_self_merge_only_drops_incomplete_rows(first):
    assert_same_rows(reconcile.merge_jobs(first, first), drop_incomplete(first))
    assert reconcile.find_unmatched_keys(first, first).isEmpty()
    assert reconcile.find_field_conflicts(first, first).isEmpty()


def test_unmatched_keys_are_symmetric(first, second):
    opposite_side = reconcile.input_name(col("found_in") == reconcile.SECOND)
    swapped_df = reconcile.find_unmatched_keys(second, first).withColumn(
        "found_in", opposite_side
    )
    assert_same_rows(reconcile.find_unmatched_keys(first, second), swapped_df)


def test_deduplication_is_independent_of_row_order(first, second):
    shuffled_dfs = first.orderBy(rand(1)).coalesce(1), second.repartition(7)
    assert_same_rows(
        reconcile.merge_and_deduplicate(first, second),
        reconcile.merge_and_deduplicate(*shuffled_dfs),
    )


def test_merge_and_deduplicate_shuffles_and_sorts_once(first, second):
    plan = get_physical_plan(reconcile.merge_and_deduplicate(first, second))
    assert (plan.count("Exchange "), plan.count("Sort ["), plan.count("FileScan ")) == (
        1,
        1,
        2,
    )


@pytest.mark.parametrize("hot_from", [2, 5, 10_000])
def test_deduplication_is_independent_of_hot_key_threshold(
    spark, monkeypatch, hot_from
):
    monkeypatch.setattr("vacancylens.distributed.joins.MIN_HOT_KEY_ROWS", hot_from)
    # Synthetic data: each filename exercises a different rule for choosing which version to keep.
    first_rows = [
        *(job("FREQUENT", title, 2019) for title in "ababa"),
        *(job("FULLEST", "a", 2019, job_role=role) for role in (None, None, "")),
        *(
            job("GREATEST", "a", 2019, salary=salary)
            for salary in (1.0, math.nan, math.nan, 1.0)
        ),
        *(job("ZERO", "a", 2019, salary=salary) for salary in (-0.0, 0.0, -0.0)),
        *(
            job("INCOMPLETE", None, 2019),
            job("INCOMPLETE", "a", None),
            job(None, "a", 2019),
            job("", "", 2019),
        ),
    ]
    second_rows = [
        job("FREQUENT", "a", 2019),
        job("FULLEST", "z", 2020, salary=1.0),
        *[job("INCOMPLETE", "b", 2020)] * 2,
    ]
    merged_df = reconcile.merge_and_deduplicate(
        make_df(spark, "jobs", first_rows), make_df(spark, "jobs", second_rows)
    )
    columns = (
        "filename",
        "job_title",
        col("salary").cast("string"),
        "job_role",
        *merged_df.columns[-3:],
    )
    expected = [
        ("FREQUENT", "a", None, None, "first", 5, 2),
        ("FULLEST", "a", None, "", "first", 3, 2),
        ("GREATEST", "a", "NaN", None, "first", 4, 2),
        ("ZERO", "a", "0.0", None, "first", 3, 1),
        ("INCOMPLETE", "b", None, None, "second", 2, 1),
        ("", "", None, None, "first", 1, 1),
    ]
    assert_same_rows(merged_df.select(*columns), expected)
    assert ("HashAggregate" in get_physical_plan(merged_df)) == (hot_from < 10_000)


@pytest.mark.parametrize("max_gap_days", [0, 90])
def test_readvertised_jobs_ignore_duplicate_rows(first, max_gap_days):
    expected, actual = (
        history.find_readvertised_jobs(df, max_gap_days)
        for df in (first, first.unionByName(first))
    )
    assert_same_rows(expected, actual)


def test_clean_cell_texts_is_idempotent(spark, odd_folder):
    cleaned_df = extraction.clean_cell_texts(
        read_table(spark, odd_folder, "advert_cells")
    )
    recleaned_df = extraction.clean_cell_texts(
        cleaned_df.toDF("filename", "title_text", "employer_text", "location_text")
    )
    assert_same_rows(cleaned_df, recleaned_df)


def test_rejects_oversized_settings_table(spark, sample_folder, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SETTING_ROWS", 31)
    with pytest.raises(ValueError, match="at most 31 rows"):
        tables.read_rates(spark, sample_folder)
