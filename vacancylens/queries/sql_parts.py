"""Shared DuckDB SQL fragments used to build the SQL equivalents of the queries."""

from collections.abc import Iterable

from vacancylens.functions.text import WHITE_SPACE
from vacancylens.functions.titles import SOFTWARE_JOBS
from vacancylens.schemas import JOB_COLUMNS

JOB_SELECT_LIST = ", ".join(JOB_COLUMNS)
IS_ADVERT = r"regexp_matches(filename, '^[\pL\pN_]{3}\p{Nd}{3}')"
FINITE_SALARY = "CASE WHEN isfinite(salary) THEN salary END"


def trim_whitespace(expr: str) -> str:
    return f"trim({expr}, '{WHITE_SPACE}')"


def trim_to_null(expr: str) -> str:
    return f"nullif({trim_whitespace(expr)}, '')"


def collapse_whitespace(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '[{WHITE_SPACE}]+', ' ', 'g'), ' ')"


def replaced(expr: str, substrings: Iterable[str], replacement: str) -> str:
    for substring in substrings:
        expr = f"replace({expr}, '{substring}', '{replacement}')"
    return expr


def title_has_any(terms: Iterable[str]) -> str:
    return "(" + " OR ".join(f"contains(job_title, '{term}')" for term in terms) + ")"


INCLUDE_TERMS = f"(SELECT unnest({list(SOFTWARE_JOBS.include)}) AS term)"
HAS_INCLUDE_TERM = title_has_any(SOFTWARE_JOBS.include)
HAS_EXCLUDE_TERM = title_has_any(SOFTWARE_JOBS.exclude)
IS_MATCHED = f"({HAS_INCLUDE_TERM} AND NOT {HAS_EXCLUDE_TERM})"
EMPLOYER = trim_to_null("organisation")

_DATE_TEXT = trim_whitespace("date_text")
PLACED_ON = rf"""
    CASE WHEN regexp_full_match({_DATE_TEXT}, '\d\d?( [A-Za-z]+ |-[A-Za-z]{{3}}-|/\d\d?/)\d{{4}}|\d{{4}}-\d\d?-\d\d?')
              AND NOT contains(date_text, '0000')
    THEN try_strptime({_DATE_TEXT}, ['%d %B %Y', '%d %b %Y', '%Y-%m-%d', '%d-%b-%Y', '%m/%d/%Y', '%d/%m/%Y'])::DATE
    END"""

COHORTS = f"""(
    SELECT 'all' AS cohort, * FROM jobs WHERE job_title IS NOT NULL
    UNION ALL SELECT 'interest', * FROM jobs WHERE {IS_MATCHED})"""
SALARIED_COHORTS = (
    f"(SELECT * FROM {COHORTS} WHERE job_year IS NOT NULL AND isfinite(salary))"
)

MATCHED_PCT = (
    "round_even(matched_jobs::DOUBLE * 100000 / all_jobs, 0) / 1000 AS matched_pct"
)


def select_complete_jobs(table: str) -> str:
    """Build a subquery for the rows eligible for merging: those with a non-null filename, title and year."""
    return f"(SELECT * FROM {table} WHERE filename IS NOT NULL AND job_title IS NOT NULL AND job_year IS NOT NULL)"


def generate_year_range(relation: str) -> str:
    """Build a subquery that generates every year from the minimum to the maximum ``job_year`` in ``relation``."""
    return f"(SELECT unnest(generate_series(min(job_year), max(job_year)))::INT AS job_year FROM {relation})"


FIRST = select_complete_jobs("jobs")
SECOND = select_complete_jobs("jobs_second")
