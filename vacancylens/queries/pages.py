"""Queries that ingest saved advert pages and extract individual fields from them."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vacancylens.functions import fields
from vacancylens.functions.cells import labelled_cell_text
from vacancylens.functions.salary import SalaryLimits
from vacancylens.functions.titles import SOFTWARE_JOBS
from vacancylens.operators import extraction, history, vacancies
from vacancylens.plans import end_to_end, ingest
from vacancylens.sources.adverts import timestamp_ntz_literal
from vacancylens.sources.scratch import new_scratch_path
from vacancylens.sources.tables import read_for_parsing, read_rates, read_table


def ingest_advert_folder(
    spark: SparkSession,
    data_folder: str,
    results_folder: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Parse the saved adverts into a dated jobs snapshot with salaries in GBP, and return its rows."""
    return ingest.ingest_advert_folder(
        spark,
        _read_advert_pages(spark, data_folder),
        results_folder or new_scratch_path(spark, "results"),
        run_date or date.today(),
        read_rates(spark, data_folder),
    )


def adverts_to_indicators(
    spark: SparkSession,
    data_folder: str,
    results_folder: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest the adverts, merge them with the ``jobs`` archive, analyse the result and publish the indicators."""
    return end_to_end.adverts_to_indicators(
        spark,
        _read_advert_pages(spark, data_folder),
        read_table(spark, data_folder, "jobs"),
        results_folder or new_scratch_path(spark, "results"),
        run_date or date.today(),
        rates=read_rates(spark, data_folder),
    )


def restate_analysis(
    spark: SparkSession,
    data_folder: str,
    results_folder: str | None = None,
    limits: SalaryLimits = SalaryLimits(20_000.0, 150_000.0),
    bin_days: int = 7,
) -> DataFrame:
    """Run the analysis with default settings, restate it with the given settings, and compare both runs' series."""
    results_folder = results_folder or new_scratch_path(spark, "results")
    run_date = date.today()
    pages = _read_advert_pages(spark, data_folder)
    rates = read_rates(spark, data_folder)
    run_pipeline = partial(
        end_to_end.adverts_to_indicators,
        spark,
        pages,
        None,
        results_folder,
        run_date,
        rates=rates,
    )
    run_pipeline()
    return end_to_end.restate(
        spark,
        results_folder,
        run_date,
        lambda: run_pipeline(limits=limits, bin_days=bin_days),
    )


def ingest_new_files(
    spark: SparkSession,
    data_folder: str,
    results_folder: str | None = None,
    backlog_until: datetime = datetime(2023, 1, 1),
) -> DataFrame:
    """Build the parsed jobs table in two runs: a backfill of older files, then an incremental load of new files."""
    pages = _read_advert_pages(spark, data_folder)
    rates = read_rates(spark, data_folder)
    results_folder = results_folder or new_scratch_path(spark, "results")
    backlog = pages.filter(col("saved_at") < timestamp_ntz_literal(backlog_until))
    ingest.ingest_new_files(spark, backlog, results_folder, rates)
    return ingest.ingest_new_files(spark, pages, results_folder, rates)


def compact_advert_folder(
    spark: SparkSession, data_folder: str, results_folder: str | None = None
) -> DataFrame:
    """Compact all saved files into one page table, and return each file's stored size and checksum."""
    pages = read_table(spark, data_folder, "adverts")
    return ingest.compact_advert_folder(
        spark, pages, results_folder or new_scratch_path(spark, "results")
    )


def parse_adverts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse the saved adverts into the eight-column jobs table without writing a snapshot."""
    return extraction.parse_adverts(
        _read_advert_pages(spark, data_folder), read_rates(spark, data_folder)
    )


def extract_title(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract each advert's job title."""
    return _extract_advert_fields(spark, data_folder, "job_title")


def extract_date(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract each advert's raw posting date and the year derived from it."""
    return _extract_advert_fields(spark, data_folder, "date_text", "job_year")


def extract_role(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract each advert's job family."""
    return _extract_advert_fields(spark, data_folder, "job_role")


def extract_organisation(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract each advert's employer."""
    return _extract_advert_fields(spark, data_folder, "organisation")


def extract_location(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract each advert's location."""
    return _extract_advert_fields(spark, data_folder, "job_location")


def extract_salary_text(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract each advert's raw salary text, so that the salary can be recomputed without rereading the page."""
    return _extract_advert_fields(spark, data_folder, "salary_text")


def extract_labelled_cell(
    spark: SparkSession, data_folder: str, tag: str = "th", label: str = "Closes:"
) -> DataFrame:
    """Extract each advert's cell value for the given label, which defaults to the closing date."""
    value = labelled_cell_text(col("cells"), tag, label)
    return _extract_advert_fields(spark, data_folder, "cells").select(
        "filename", value.alias("cell_text")
    )


def extract_labelled_cells(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract all label-value pairs from the adverts' HTML tables, including those not used in the jobs table."""
    return extraction.labelled_cells(_read_advert_pages(spark, data_folder))


def salvage_missed_cells(spark: SparkSession, data_folder: str) -> DataFrame:
    """Recover salaries, dates and locations missed by strict label matching, such as all legacy-layout salaries."""
    return extraction.recover_missed_cells(_read_advert_pages(spark, data_folder))


def search_advert_bodies(spark: SparkSession, data_folder: str) -> DataFrame:
    """Search the full advert text for include terms, to find software jobs whose titles do not match."""
    return extraction.search_bodies(
        _read_advert_pages(spark, data_folder), SOFTWARE_JOBS.include
    )


def extract_page_headings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Apply title extraction to ``pages`` crawled from other sites, which have no advert filenames."""
    pages = read_for_parsing(spark, data_folder, "pages")
    return pages.select(
        "page_id", "url", fields.job_title(col("html")).alias("heading")
    )


def advert_version_history(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build each advert's history of title, date and salary changes, with a validity interval per version."""
    fetches = read_for_parsing(spark, data_folder, "advert_fetches")
    return history.build_version_history(fetches, read_rates(spark, data_folder))


def open_vacancies_by_day(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return daily counts of open vacancies, open jobs of interest and employers hiring for jobs of interest."""
    return vacancies.count_open_vacancies_by_day(_read_advert_pages(spark, data_folder))


def _read_advert_pages(spark: SparkSession, data_folder: str) -> DataFrame:
    return read_for_parsing(spark, data_folder, "adverts")


def _extract_advert_fields(
    spark: SparkSession, data_folder: str, *field_names: str
) -> DataFrame:
    return extraction.extract_fields(
        extraction.filter_advert_pages(_read_advert_pages(spark, data_folder)),
        field_names,
    )
