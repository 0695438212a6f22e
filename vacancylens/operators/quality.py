"""Data quality checks for pages and jobs tables. Run them before relying on trends derived from the data."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    find_in_set,
    lit,
    trunc,
    when,
)

from vacancylens.distributed.evaluation import select_with_pushdown_barrier
from vacancylens.distributed.joins import join_group_aggregate
from vacancylens.functions.columns import finite_or_null
from vacancylens.functions.dates import parse_mixed_date
from vacancylens.functions.salary import DEFAULT_SALARY_LIMITS, SalaryLimits
from vacancylens.functions.text import is_advert_file, null_if_empty
from vacancylens.operators.extraction import filter_advert_pages, extract_fields
from vacancylens.schemas import JOB_COLUMNS, JOBS_SCHEMA, conform_to_schema

JOB_RULES = (
    "no_filename",
    "not_advert",
    "no_title",
    "no_year",
    "bad_date",
    "bad_salary",
    "repeated_filename",
)
PAGE_FAILURE_REASONS = (
    "not_advert",
    "no_content",
    "no_title_no_date",
    "no_title",
    "no_date",
    "no_year",
)


def parse_failure_conditions() -> dict[str, Column]:
    """Return predicates on parsed rows that flag non-advert files and adverts missing both title and date."""
    is_advert = is_advert_file(col("filename"))
    missing_title_and_date = col("job_title").isNull() & col("date_text").isNull()
    return {
        "non_adverts": ~is_advert,
        "invalid_adverts": is_advert & missing_title_and_date,
    }


def ingest_total_aggs() -> list[Column]:
    """Return aggregate expressions for the totals of an ingest run. Each file produces exactly one parsed row."""
    failure_counts = (
        count_if(condition).alias(name)
        for name, condition in parse_failure_conditions().items()
    )
    return [
        count("*").alias("files_seen"),
        count("*").alias("rows_made"),
        *failure_counts,
    ]


def audit_parsing(pages: DataFrame) -> DataFrame:
    """Return one row with the totals that ingesting the pages would produce."""
    return extract_fields(pages, ["job_title", "date_text"]).agg(*ingest_total_aggs())


def find_invalid_pages(pages: DataFrame) -> DataFrame:
    """Return the pages a merge would drop, with the first applicable ``PAGE_FAILURE_REASONS`` entry as ``reason``."""
    missing_title = col("job_title").isNull()
    missing_date = col("date_text").isNull()
    conditions = {
        "not_advert": ~is_advert_file(col("filename")),
        "no_content": null_if_empty(col("html")).isNull(),
        "no_title_no_date": missing_title & missing_date,
        "no_title": missing_title,
        "no_date": missing_date,
        "no_year": col("job_year").isNull(),
    }
    reason = coalesce(*(when(conditions[name], name) for name in PAGE_FAILURE_REASONS))
    parsed = extract_fields(
        pages, ["job_title", "date_text", "job_year"], keep=pages.columns
    )
    return parsed.select(*pages.columns, reason.alias("reason")).filter(
        col("reason").isNotNull()
    )


def layout_drift(pages: DataFrame) -> DataFrame:
    """Count adverts and the non-null values of each extracted field, by saved month and page layout."""
    count_aliases = {
        "job_title": "with_title",
        "job_year": "with_year",
        "job_role": "with_role",
        "salary_text": "with_salary_cell",
    }
    return (
        extract_fields(
            filter_advert_pages(pages),
            ["page_layout", *count_aliases],
            keep=["saved_at"],
        )
        .groupBy(
            trunc(col("saved_at").cast("date"), "month").alias("saved_month"),
            "page_layout",
        )
        .agg(
            count("*").alias("advert_count"),
            *(count(field).alias(name) for field, name in count_aliases.items()),
        )
    )


def with_rule_violations(
    jobs: DataFrame, limits: SalaryLimits = DEFAULT_SALARY_LIMITS
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the ``JOB_RULES`` each row violates, or null for valid rows."""
    jobs = conform_to_schema(jobs, JOBS_SCHEMA)
    filename = col("filename")
    date_text = col("date_text")
    flagged = join_group_aggregate(
        jobs, ["filename"], "is_repeated", when(count("*") > 1, True), "left"
    )
    violations = {
        "no_filename": filename.isNull(),
        "not_advert": ~is_advert_file(filename),
        "no_title": col("job_title").isNull(),
        "no_year": col("job_year").isNull(),
        "bad_date": date_text.isNotNull() & parse_mixed_date(date_text).isNull(),
        "bad_salary": ~limits.admit(col("salary")),
        "repeated_filename": col("is_repeated"),
    }
    reasons = concat_ws(",", *(when(violations[rule], rule) for rule in JOB_RULES))
    validated = select_with_pushdown_barrier(flagged, JOB_COLUMNS, {"reasons": reasons})
    return validated.withColumn("reasons", null_if_empty(col("reasons")))


def reason_count_aggs(column: str, reasons: Sequence[str]) -> list[Column]:
    """Return one aggregate expression per reason, counting the rows that list it in the comma-separated column."""
    return [
        count_if(find_in_set(lit(reason), column) > 0).alias(reason)
        for reason in reasons
    ]


def field_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct filenames and the non-null values of each field, by source table and year."""
    coverage_exprs = {
        "with_title": col("job_title"),
        "with_date": col("date_text"),
        "with_salary": finite_or_null(col("salary")),
        "with_role": col("job_role"),
        "with_organisation": col("organisation"),
        "with_location": col("job_location"),
    }
    tagged_dfs = (
        conform_to_schema(jobs, JOBS_SCHEMA).withColumn("source_table", lit(name))
        for name, jobs in tables.items()
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("source_table", "job_year")
        .agg(
            count("*").alias("row_count"),
            count_distinct("filename").alias("distinct_filenames"),
            *(count(expr).alias(name) for name, expr in coverage_exprs.items()),
        )
    )
