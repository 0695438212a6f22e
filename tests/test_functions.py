"""Test column functions against hand-computed values."""

import sys
from datetime import date

import pytest
import regex
from pyspark.sql.functions import lit, struct

from tests.support.tables import evaluate_column_function, make_df, job
from vacancylens import DEFAULT_RATES, SOFTWARE_JOBS, SalaryLimits, TitleRule
from vacancylens.functions import dates, salary, text
from vacancylens.functions.columns import rounded_percentage
from vacancylens.operators.selection import flag_title_terms, filter_jobs_of_interest
from vacancylens.sources.tables import read_rates

EXPECTED_SALARIES = {
    "£30,000 to £40,000 per annum": 35000,
    "£30,000 - £40,000": 35000,
    "£30000-40000-50000": 35000,
    "£30000/40000": 35000,
    "£30000 / 40000": 30000,
    "£30k-40K": 35000,
    "£30-40k": 40000,
    "£35.5k": None,
    "£45,000pa+": 45000,
    "£30,000 plus £15,000 allowance": 22500,
    "£12,000": None,
    "£500,000": 500000,
    "£500,001": None,
    "£15.50 per hour": None,
    "Competitive": None,
    "€50,000 (£40,000)": 40000,
    "£500 bonus, €50,000": 42500,
    "40000 EUR": None,
    "SEK 500,000": 35000,
    "CHF 80,000": 72000,
    "MOP 500,000": 49000,
    "RMB 300,000": 33000,
    "JPY 6,000,000": 32400,
    "A$100,000": 51000,
    "CAD $90,000": 52200,
    "NZD 90,000": 42300,
    "S$80,000": 46400,
    "Col$100,000,000": 19000,
    "$80,000": 63200,
    "US$80,000": 46400,
    "DKK 400,000": 44000,
    "HKD 600,000": 60000,
    "USD 120,000": 94800,
}
EXPECTED_LEGACY_SALARIES = {
    **EXPECTED_SALARIES,
    "DKK 400,000": 28000,
    "HKD 600,000": 66000,
    "USD 120,000": 13200,
}


def assert_cases(spark, function, cases):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, list(cases))))
        == cases
    )


@pytest.mark.parametrize(
    "rates, prices",
    [
        (DEFAULT_RATES, EXPECTED_SALARIES),
        (salary.legacy_rates(), EXPECTED_LEGACY_SALARIES),
    ],
)
def test_parses_salary_text_to_gbp(spark, rates, prices):
    cases = {
        salary_text: amount and pytest.approx(amount)
        for salary_text, amount in prices.items()
    }
    assert_cases(
        spark, lambda salary_text: salary.salary_gbp(salary_text, rates), cases
    )


def test_custom_rates_and_limits(spark):
    rates = salary.build_rate_table([("US$", "USD", 0.8), (".*", "XXX", 2.0)])
    cases = {"US$50": 40.0, ".*30": 60.0, "x30": None, "£50": None}
    assert_cases(
        spark,
        lambda salary_text: salary.salary_gbp(salary_text, rates, SalaryLimits(0, 100)),
        cases,
    )


def test_default_rates_match_rates_table(spark, sample_folder):
    assert read_rates(spark, sample_folder) == DEFAULT_RATES


def test_parses_date_text_year_and_date(spark):
    def parse_date_fields(raw_text):
        date_text = dates.strip_ordinals(raw_text)
        return struct(
            date_text, dates.derive_year(date_text), dates.parse_mixed_date(date_text)
        )

    cases = {
        "1st August 2019": ("1 August 2019", 2019, date(2019, 8, 1)),
        "22nd MAY 2020": ("22 MAY 2020", 2020, date(2020, 5, 22)),
        "3rd Sep 2019": ("3 Sep 2019", 2019, date(2019, 9, 3)),
        "4th March 2019 ": ("4 March 2019 ", None, date(2019, 3, 4)),
        "2019-03-04": ("2019-03-04", 2019, date(2019, 3, 4)),
        "12-Mar-2019": ("12-Mar-2019", None, date(2019, 3, 12)),
        "04/03/2019": ("04/03/2019", 2019, date(2019, 4, 3)),
        "13/03/2019": ("13/03/2019", 2019, date(2019, 3, 13)),
        "10 October 1582": ("10 October 1582", 1582, date(1582, 10, 10)),
        "30th February 2019": ("30 February 2019", 2019, None),
        "month": ("mon", None, None),
        "th": (None, None, None),
    }
    assert_cases(spark, parse_date_fields, cases)


def test_whitespace_matches_unicode_definition(spark):
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert text.WHITE_SPACE == "".join(regex.findall(r"\p{White_Space}", all_chars))
    padded = [f"{space}a{space} b{space}" for space in text.WHITE_SPACE]
    assert set(
        evaluate_column_function(
            spark,
            lambda value: text.collapse_whitespace(text.trim_whitespace(value)),
            padded,
        )
    ) == {"a b"}


def test_phrases_returns_unigrams_and_bigrams(spark):
    cases = {
        "data - data (É)": ["data", "É", "data data", "data É"],
        "one": ["one"],
        "42": [],
        None: None,
    }
    assert_cases(spark, text.phrases, cases)


def test_default_title_rule(spark):
    cases = {
        "research software engineer": True,
        "data scientist / data engineer": True,
        "research fellow in bioinformatics": False,
        "professional software developer": False,
        "Data Scientist": False,
        "librarian": False,
    }
    assert_cases(spark, SOFTWARE_JOBS.matches, cases)


def test_terms_are_literal_unless_regex_is_enabled(spark):
    assert_cases(
        spark,
        TitleRule([".net"]).matches,
        {".net developer": True, "magnet technician": False},
    )
    assert_cases(
        spark,
        TitleRule([r"\bit\b"], regex=True).matches,
        {"it manager": True, "editor": False},
    )


def test_include_term_is_required_even_without_exclude_terms(spark):
    jobs_df = make_df(
        spark, "jobs", [job("AAA001", ".net developer"), job("AAA002", "librarian")]
    )
    assert [
        (row.filename, row[".net_dev"])
        for row in filter_jobs_of_interest(jobs_df, TitleRule([".net dev"])).collect()
    ] == [("AAA001", True)]
    assert filter_jobs_of_interest(jobs_df, TitleRule([])).isEmpty()


def test_rejects_invalid_term_lists(spark):
    with pytest.raises(TypeError):
        TitleRule("librar")
    with pytest.raises(ValueError, match="salary"):
        flag_title_terms(make_df(spark, "jobs", []), TitleRule(["salary"]))


def test_percentages_round_half_to_even(spark):
    fractions = [(1, 64), (3, 64), (1, 1600), (23, 320), (1, 8000)]
    row = (
        spark.range(1)
        .select(*(rounded_percentage(lit(a), lit(b)) for a, b in fractions))
        .first()
    )
    assert tuple(row) == (1.562, 4.688, 0.062, 7.188, 0.012)
