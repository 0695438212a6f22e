"""Normalize posting date strings, extract their year and parse them into dates."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring, try_to_date, when

from vacancylens.functions.text import null_if_empty, replace_each, trim_whitespace

# (search, replacement) pairs that strip ordinal suffixes, applied in order.
ORDINAL_REPLACEMENTS = (("th", ""), ("1st", "1"), ("2nd", "2"), ("3rd", "3"))

_YEAR_PATTERN = r"(?!0000)\d{4}"

# Supported date formats, as (full-match regex, Spark datetime pattern). The first matching regex is used,
# so a slash-separated date is parsed month first whenever its first number can be a month.
DATE_FORMATS = (
    (rf"\d\d? [A-Za-z]{{4,9}} {_YEAR_PATTERN}", "d MMMM yyyy"),
    (rf"{_YEAR_PATTERN}-\d\d?-\d\d?", "yyyy-M-d"),
    (rf"\d\d? [A-Za-z]{{3}} {_YEAR_PATTERN}", "d MMM yyyy"),
    (rf"\d\d?-[A-Za-z]{{3}}-{_YEAR_PATTERN}", "d-MMM-yyyy"),
    (rf"(?:0?\d|1[0-2])/\d\d?/{_YEAR_PATTERN}", "M/d/yyyy"),
    (rf"\d\d?/\d\d?/{_YEAR_PATTERN}", "d/M/yyyy"),
)


def strip_ordinals(text: Column) -> Column:
    """The stored date text: "21st August 2015" becomes "21 August 2015". Null if nothing is left."""
    return null_if_empty(replace_each(text, ORDINAL_REPLACEMENTS))


def derive_year(date_text: Column) -> Column:
    """Extract the year from the first four characters of a hyphenated date or the last four of any other.

    Returns null unless all four are digits. The date is not validated, so an invalid date still yields a year.
    """
    year_text = when(date_text.contains("-"), substring(date_text, 1, 4)).otherwise(
        substring(date_text, -4, 4)
    )
    return when(year_text.rlike(r"\d{4}"), year_text.cast("int"))


def parse_mixed_date(
    date_text: Column, forms: Sequence[tuple[str, str]] = DATE_FORMATS
) -> Column:
    """Parse a date using the first matching format. Returns null for unsupported formats and invalid dates.

    Checking the regex first means at most one parse per row; each failed parse would throw an exception inside Spark.
    """
    text = trim_whitespace(date_text)
    parsed_date = when(text == "", lit(None).cast("date"))
    for regex, date_format in forms:
        parsed_date = parsed_date.when(
            text.rlike(rf"\A(?:{regex})\z"), try_to_date(text, date_format)
        )
    return parsed_date
