"""Filter and flag rows of a jobs table by completeness, title and cohort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, explode, lit, when, year

from vacancylens.distributed.ordering import with_row_numbers
from vacancylens.functions.columns import is_finite
from vacancylens.functions.dates import parse_mixed_date
from vacancylens.functions.text import trim_to_null
from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule

ALL_JOBS, JOBS_OF_INTEREST = "all", "interest"

# Sentinel value that some collectors write for a missing date.
NO_DATE_MARKER = "no_data"


def of_interest(rule: TitleRule) -> Column:
    """Return a boolean column that is true when ``job_title`` matches ``rule``."""
    return rule.matches(col("job_title"))


def employer() -> Column:
    """Return the trimmed ``organisation``, so that stray whitespace in stored values does not split an employer."""
    return trim_to_null(col("organisation"))


def drop_untitled(jobs: DataFrame) -> DataFrame:
    """Drop rows with a null title, which the analysis ignores. Blank titles are kept."""
    return jobs.filter(col("job_title").isNotNull())


def filter_titled_with_year(jobs: DataFrame) -> DataFrame:
    """Keep the rows used in yearly series: those with a non-null title and year."""
    return drop_untitled(jobs).filter(col("job_year").isNotNull())


def drop_incomplete(jobs: DataFrame) -> DataFrame:
    """Drop rows with a null filename, title or year, which are not eligible for a merge."""
    return filter_titled_with_year(jobs).filter(col("filename").isNotNull())


def filter_salaried(jobs: DataFrame) -> DataFrame:
    """Keep the rows used in salary series: those with a title, a year and a finite salary."""
    return filter_titled_with_year(jobs).filter(is_finite(col("salary")))


def explode_cohorts(jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS) -> DataFrame:
    """Emit each titled row with ``cohort`` "all", and again with "interest" if it matches ``rule``."""
    cohorts = when(of_interest(rule), lit([ALL_JOBS, JOBS_OF_INTEREST])).otherwise(
        lit([ALL_JOBS])
    )
    return drop_untitled(jobs).withColumn("cohort", explode(cohorts))


def with_placed_on(jobs: DataFrame) -> DataFrame:
    """Add ``placed_on``, the date parsed from ``date_text``."""
    return jobs.withColumn("placed_on", parse_mixed_date(col("date_text")))


def check_years(jobs: DataFrame) -> DataFrame:
    """Parse each row's date and flag whether its year matches the stored ``job_year``."""
    dated_jobs = with_placed_on(jobs.select("filename", "date_text", "job_year"))
    return dated_jobs.withColumn("year_agrees", year("placed_on") == col("job_year"))


def flag_title_terms(jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS) -> DataFrame:
    """Return titled rows with ``placed_on`` and one flag column per include term, named with underscores for spaces."""
    dated_jobs = with_placed_on(drop_untitled(jobs))
    flag_cols = [term.replace(" ", "_") for term in rule.include]
    column_names = [name.lower() for name in (*dated_jobs.columns, *flag_cols)]
    duplicate_names = sorted(
        {name for name in column_names if column_names.count(name) > 1}
    )
    if duplicate_names:
        raise ValueError(
            f"The search terms would give a second column named {', '.join(duplicate_names)}"
        )
    title = col("job_title")
    return dated_jobs.select(
        "*",
        *(
            rule.has_term(title, term).alias(flag_col)
            for term, flag_col in zip(rule.include, flag_cols)
        ),
    )


def flag_any_term(jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS) -> DataFrame:
    """Extend ``flag_title_terms`` with ``any_job`` (include match), ``not_job`` (exclude match) and ``keep_job``."""
    title = col("job_title")
    flagged_jobs = flag_title_terms(jobs, rule).withColumns(
        {"any_job": rule.wanted(title), "not_job": rule.unwanted(title)}
    )
    return flagged_jobs.withColumn("keep_job", col("any_job") & ~col("not_job"))


def filter_jobs_of_interest(
    jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Return the rows that match ``rule``, with their flag columns."""
    return flag_any_term(jobs, rule).filter("keep_job")


def sort_by_date(jobs: DataFrame) -> DataFrame:
    """Drop rows dated ``NO_DATE_MARKER`` and number the rest by posting date, with unparseable dates last."""
    dated_jobs = with_placed_on(
        jobs.filter(~col("date_text").eqNullSafe(NO_DATE_MARKER))
    )
    return with_row_numbers(
        dated_jobs.select("placed_on", *jobs.columns),
        [asc_nulls_last("placed_on")],
        "row_no",
    )
