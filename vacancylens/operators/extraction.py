"""Field extraction from a table of ``(filename, html)`` pages. All operators are row-wise and need no shuffle."""

import re
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from vacancylens.distributed.evaluation import select_with_pushdown_barrier
from vacancylens.functions import fields
from vacancylens.functions.cells import label_value_pairs, table_cells
from vacancylens.functions.columns import let
from vacancylens.functions.dates import derive_year, strip_ordinals
from vacancylens.functions.salary import (
    DEFAULT_RATES,
    DEFAULT_SALARY_LIMITS,
    Rates,
    SalaryLimits,
    salary_gbp,
)
from vacancylens.functions.text import (
    clean_location,
    clean_organisation,
    clean_text,
    is_advert_file,
    trim_whitespace,
)
from vacancylens.schemas import JOB_FIELDS

_HTML_EXTRACTORS = {
    "job_title": fields.job_title,
    "job_role": fields.job_role,
    "organisation": fields.organisation,
    "page_text": fields.page_text,
    "description": fields.description,
    "cells": table_cells,
}
_CELL_EXTRACTORS = {
    "date_text": fields.date_text,
    "closing_text": fields.closing_text,
    "job_year": fields.job_year,
    "salary_text": fields.salary_text,
    "job_location": fields.job_location,
    "page_layout": fields.page_layout,
}

# Maps each normalized label to the strict extractor for which it is a fallback.
LOOSE_LABELS = {
    "salary": fields.salary_text,
    "placed on": fields.date_text,
    "location": fields.job_location,
}


def filter_advert_pages(pages: DataFrame) -> DataFrame:
    """Keep only the pages with an advert filename."""
    return pages.filter(is_advert_file(col("filename")))


def extract_fields(
    pages: DataFrame,
    field_names: Sequence[str],
    keep: Sequence[str] = ("filename",),
    rates: Rates = DEFAULT_RATES,
    limits: SalaryLimits = DEFAULT_SALARY_LIMITS,
) -> DataFrame:
    """Return one row per page with the ``keep`` columns and the requested fields. Non-advert files are not parsed.

    Valid ``field_names`` are the fields of the jobs table, ``salary_text``, ``closing_text``, ``page_layout``,
    ``page_text``, ``description`` and ``cells``.
    """
    spark, rates = pages.sparkSession, tuple(rates)
    adverts = pages.select(
        *keep, when(is_advert_file(col("filename")), col("html")).alias("advert_html")
    )
    if not _HTML_EXTRACTORS.keys() >= set(field_names):
        adverts = adverts.withColumn(
            "cells", _get_field_expression(spark, "cells", rates, limits)
        )
    return select_with_pushdown_barrier(
        adverts,
        keep,
        {
            name: _get_field_expression(spark, name, rates, limits)
            for name in field_names
        },
    )


@lru_cache(maxsize=64)
def _get_field_expression(
    spark: SparkSession, name: str, rates: Rates, limits: SalaryLimits
) -> Column:
    """Return the expression for a field. Cached per session because building it takes hundreds of JVM calls."""
    if name in _HTML_EXTRACTORS:
        return _HTML_EXTRACTORS[name](col("advert_html"))
    if name == "salary":
        return salary_gbp(fields.salary_text(col("cells")), rates, limits)
    return _CELL_EXTRACTORS[name](col("cells"))


def parse_adverts(
    pages: DataFrame,
    rates: Rates = DEFAULT_RATES,
    limits: SalaryLimits = DEFAULT_SALARY_LIMITS,
) -> DataFrame:
    """Parse pages into the eight-column jobs table, one row per page.

    For non-advert or unreadable files, only ``filename`` is populated.
    """
    return extract_fields(pages, JOB_FIELDS, rates=rates, limits=limits)


def labelled_cells(pages: DataFrame) -> DataFrame:
    """Extract label-value pairs from the adverts' tables. A label is a cell whose text ends with a colon.

    If a page repeats a label, only the first occurrence is kept.
    """

    def deduplicate_labels(labels: Column) -> Column:
        # After sorting by label and position, a duplicate has the same key as the preceding element.
        indexed_keys = transform(
            labels,
            lambda label, idx: struct(
                concat(label["label_tag"], label["label_text"]).alias("key"),
                idx.alias("at"),
            ),
        )
        first_occurrences = let(
            sort_array(indexed_keys),
            lambda keys: F.filter(
                keys,
                lambda entry, idx: ~entry["key"].eqNullSafe(get(keys, idx - 1)["key"]),
            ),
        )
        return transform(first_occurrences, lambda entry: labels[entry["at"]])

    labels = F.filter(
        label_value_pairs(col("cells")), lambda label: label["label_text"].endswith(":")
    )
    cells = extract_fields(filter_advert_pages(pages), ["cells"]).select(
        "filename", inline(let(labels, deduplicate_labels))
    )
    return cells.filter(col("cell_text").isNotNull())


def recover_missed_cells(pages: DataFrame) -> DataFrame:
    """Recover salary, date and location cells missed by strict label matching, ignoring tag, case and padding."""

    def normalize_label(label: Column) -> Column:
        name = regexp_replace(lower(trim_whitespace(label["label_text"])), r":\z", "")
        return struct(
            name.alias("field_name"),
            trim_whitespace(label["cell_text"]).alias("cell_text"),
        )

    def get_first_non_empty_cell(name: str) -> Column:
        return get(
            F.filter(
                "loose",
                lambda cell: (cell["field_name"] == name) & (cell["cell_text"] != ""),
            ),
            0,
        )

    cells, missed = col("cells"), col("missed")
    recovered_cells = [
        when(missed[idx], get_first_non_empty_cell(name))
        for idx, name in enumerate(LOOSE_LABELS)
    ]
    return (
        extract_fields(filter_advert_pages(pages), ["cells"])
        .withColumn(
            "missed",
            array(*(extractor(cells).isNull() for extractor in LOOSE_LABELS.values())),
        )
        .withColumn(
            "loose",
            when(
                array_max(missed), transform(label_value_pairs(cells), normalize_label)
            ),
        )
        .select("filename", inline(array_compact(array(*recovered_cells))))
    )


def search_bodies(pages: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Count occurrences of each lowercase term in each advert's full text, and flag whether the title contains it.

    A space in a term matches any run of whitespace in the text.
    """
    text = col("page_text")

    def build_match_struct(term: str) -> Column:
        tokens = term.split(" ")
        mentions = regexp_count(text, lit("(?U)" + r"\s+".join(map(re.escape, tokens))))
        return struct(
            lit(term).alias("term"),
            when(text.contains(max(tokens, key=len)), mentions).alias("mentions"),
            coalesce(col("job_title").contains(term), lit(False)).alias("in_title"),
        )

    texts = extract_fields(filter_advert_pages(pages), ["job_title", "page_text"])
    term_matches = array(*map(build_match_struct, dict.fromkeys(terms)))
    return texts.select("filename", inline(term_matches)).filter(col("mentions") > 0)


def clean_cell_texts(cells: DataFrame) -> DataFrame:
    """Normalize raw ``title_text``, ``employer_text`` and ``location_text`` to the format of the jobs table."""
    return cells.select(
        "filename",
        clean_text(col("title_text")).alias("job_title"),
        clean_organisation(col("employer_text")).alias("organisation"),
        clean_location(col("location_text")).alias("job_location"),
    )


def with_date_and_year(cells: DataFrame) -> DataFrame:
    """Derive ``date_text`` and ``job_year`` from raw ``placed_text``, in the format of the jobs table."""
    dated_cells = cells.withColumn("date_text", strip_ordinals(col("placed_text")))
    return dated_cells.withColumn("job_year", derive_year(col("date_text")))
