"""Build the reference tables that map records to adverts and employers to countries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from vacancylens.functions.salary import DEFAULT_RATES, Rates
from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators.extraction import extract_fields
from vacancylens.operators.identities import summarize_identities, resolve_identities
from vacancylens.operators.register import (
    extract_advert_currencies,
    employer_register,
    employers_by_origin,
)
from vacancylens.plans.running import (
    counting_unread,
    describe,
    load_jobs,
    collect_single_row,
    run_log,
)
from vacancylens.sources.adverts import PageSource, read_pages
from vacancylens.sources.filesystem import join_path, publish_table
from vacancylens.sources.jobs_csv import JOB_HEADERS, JobSource, write_report
from vacancylens.sources.scratch import staged
from vacancylens.sources.stored_table import StoredTable

SAVED_ADVERTS_SOURCE = "adverts"


def resolve_advert_identities(
    spark: SparkSession,
    adverts: PageSource,
    archives: Mapping[str, JobSource],
    results_folder: str,
) -> DataFrame:
    """Write ``advert_identities.parquet``, which maps saved and archived records to their adverts.

    ``source_table`` is the archive name, or "adverts" for the saved pages.
    """
    if SAVED_ADVERTS_SOURCE in archives:
        raise ValueError(f"No archive may be named {SAVED_ADVERTS_SOURCE}")
    with run_log(spark, results_folder, "advert_identities") as log:
        archive_tables = {
            name: load_jobs(spark, source, results_folder, f"advert_identities_{index}")
            for index, (name, source) in enumerate(archives.items(), 1)
        }
        with counting_unread(read_pages(spark, adverts), log) as pages:
            saved_adverts = staged(
                extract_fields(
                    pages, ["job_title", "date_text", "job_year", "organisation"]
                )
            )
        identities = resolve_identities(
            {SAVED_ADVERTS_SOURCE: saved_adverts, **archive_tables}
        )
        identities = publish_table(
            identities, join_path(results_folder, "advert_identities.parquet")
        )
        log.update(
            input=describe(adverts),
            archives=list(archives),
            **collect_single_row(summarize_identities(identities)),
        )
    return identities


def build_employer_register(
    spark: SparkSession,
    adverts: PageSource,
    results_folder: str,
    rule: TitleRule = SOFTWARE_JOBS,
    rates: Rates = DEFAULT_RATES,
) -> DataFrame:
    """Replace the stored table ``employer_register``, write ``employers_by_origin.csv`` and return the register."""
    with run_log(spark, results_folder, "employer_register") as log:
        with counting_unread(read_pages(spark, adverts), log) as pages:
            register = employer_register(
                staged(extract_advert_currencies(pages, rule, rates))
            )
        table = StoredTable(
            spark, join_path(results_folder, "employer_register"), register.schema
        )
        table.replace(register, (table.last_commit() or 0) + 1)
        report_path = join_path(results_folder, "employers_by_origin.csv")
        write_report(
            employers_by_origin(table.read()), report_path, ["job_year"], JOB_HEADERS
        )
        log.update(input=describe(adverts), employers=table.read().count())
    return table.read()
