"""Column functions for cleaning and tokenising plain text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_union,
    btrim,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring_index,
    zip_with,
)

from vacancylens.functions.columns import let

# Every code point with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# An advert's file name starts with three word characters and three digits, in any script.
ADVERT_NAME_PATTERN = r"\A[\p{L}\p{N}_]{3}\p{Nd}{3}"


def is_advert_file(filename: Column) -> Column:
    """Check whether the file name matches the advert pattern, to exclude unrelated files in the same folder."""
    return filename.rlike(ADVERT_NAME_PATTERN)


def replace_each(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal ``(old, new)`` replacements in order, each to the result of the previous one."""
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to one space. The regex skips single spaces, the common case."""
    return regexp_replace(text, r"(?U)\s(?:\s+|(?<! ))", " ")


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def trim_to_null(text: Column) -> Column:
    """Trim the text, returning null if the result is empty."""
    return null_if_empty(trim_whitespace(text))


def remove_newlines(text: Column) -> Column:
    return replace_each(text, [("\n", "")])


def clean_text(text: Column) -> Column:
    """Normalise a title or role for storage: lowercase, remove newlines and map empty to null. Does not trim."""
    return null_if_empty(lower(remove_newlines(text)))


def clean_organisation(heading: Column) -> Column:
    """Extract and normalise the employer from an "Employer - School" heading, up to the first hyphen."""
    return clean_text(substring_index(heading, "-", 1))


def clean_location(text: Column) -> Column:
    """Normalise a location for storage. This is the only text field that is also trimmed."""
    return trim_to_null(lower(remove_newlines(text)))


def words(text: Column) -> Column:
    """Tokenise the text into maximal runs of Unicode letters, preserving order and case."""
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def phrases(text: Column) -> Column:
    """Return the distinct unigrams and space-separated bigrams in the text."""

    def add_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, size(tokens))
        bigrams = zip_with(
            tokens, next_tokens, lambda left, right: concat(left, lit(" "), right)
        )
        return array_union(tokens, array_compact(bigrams))

    return let(words(text), add_bigrams)
