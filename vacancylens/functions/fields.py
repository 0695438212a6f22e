"""Extract job advert fields from HTML pages.

Functions that take ``cells`` expect the result of ``table_cells``, so that a page's tables are parsed
only once. Missing or empty fields are null, and malformed HTML never raises an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    get,
    lit,
    lower,
    transform,
    when,
)

from vacancylens.functions import markup
from vacancylens.functions.cells import has_label, labelled_cell_text
from vacancylens.functions.columns import let
from vacancylens.functions.dates import derive_year, strip_ordinals
from vacancylens.functions.text import (
    clean_location,
    clean_organisation,
    clean_text,
    remove_newlines,
    null_if_empty,
)

# Field labels on advert pages, as (tag, exact text). The older layout uses td labels and is tried first.
DATE_LABELS = (("td", "Placed on:"), ("th", "Placed On:"))
CLOSING_LABELS = (("td", "Closes:"), ("th", "Closes:"))
LOCATION_LABELS = (("td", "Location:"), ("th", "Location:"))
SALARY_LABEL = ("th", "Salary:")
ROLE_LABEL = "Type / Role:"
ROLE_BOX_CLASS = "j-form-input ie-11-width"


def job_title(html: Column) -> Column:
    """Extract the job title from the first ``h1``."""
    return let(markup.heading_text(html, "h1"), clean_text)


def organisation(html: Column) -> Column:
    """Extract the organisation from the first ``h3``, up to its first hyphen."""
    return let(markup.heading_text(html, "h3"), clean_organisation)


def date_text(cells: Column) -> Column:
    """Extract the posting date text, with ordinal suffixes removed."""
    return coalesce(
        *(
            let(labelled_cell_text(cells, *label), strip_ordinals)
            for label in DATE_LABELS
        )
    )


def closing_text(cells: Column) -> Column:
    """Extract the closing date text, with ordinal suffixes removed."""
    return coalesce(
        *(
            let(labelled_cell_text(cells, *label), strip_ordinals)
            for label in CLOSING_LABELS
        )
    )


def job_year(cells: Column) -> Column:
    """Extract the year from the posting date text."""
    return let(date_text(cells), derive_year)


def job_location(cells: Column) -> Column:
    """Extract the location from the first non-empty location cell. A whitespace-only cell counts as non-empty."""
    candidates = (
        let(labelled_cell_text(cells, *label), null_if_empty)
        for label in LOCATION_LABELS
    )
    return let(coalesce(*candidates), clean_location)


def salary_text(cells: Column) -> Column:
    """Extract the raw salary text. Only the newer layout is supported."""
    return let(labelled_cell_text(cells, *SALARY_LABEL), null_if_empty)


def page_layout(cells: Column) -> Column:
    """Detect the page layout from its date label: ``td``, ``th``, or ``unknown`` if neither label is present."""
    layouts = (when(has_label(cells, tag, text), tag) for tag, text in DATE_LABELS)
    return coalesce(*layouts, lit("unknown"))


def job_role(html: Column) -> Column:
    """Extract the job family from the first of four layouts that yields non-empty text.

    In priority order: the next paragraph after a paragraph label, the next link after a paragraph label, the role
    box's input value after a bold label, and the role box's input value after a paragraph label.
    """
    paragraph_label_pattern = markup.element_with_text_pattern(
        "p", ROLE_LABEL, markup.PARAGRAPH_END
    )
    bold_label_pattern = markup.element_with_text_pattern(
        "b", ROLE_LABEL, markup.closing("b")
    )

    def extract_candidates(html_from_label: Column) -> Column:
        return let(
            markup.slice_from_first(html_from_label, paragraph_label_pattern),
            lambda html_from_paragraph: array(
                when(
                    html_from_paragraph != "",
                    markup.next_sibling_paragraph(html_from_paragraph),
                ),
                markup.first_inner_html(
                    html_from_paragraph, "a", markup.tag_prefix_pattern("a")
                ),
                _extract_role_box_value(
                    markup.slice_from_first(html_from_label, bold_label_pattern)
                ),
                _extract_role_box_value(html_from_paragraph),
            ),
        )

    candidates = let(
        markup.slice_from_first(
            html, f"{paragraph_label_pattern}|{bold_label_pattern}"
        ),
        extract_candidates,
    )
    # Newline-only text counts as empty in the paragraph layout; in the other layouts it counts as a match.
    matches = F.filter(
        transform(candidates, markup.text_of),
        lambda text, layout_index: when(
            layout_index == 0, remove_newlines(text)
        ).otherwise(text)
        != "",
    )
    return let(get(matches, 0), clean_text)


def description(html: Column) -> Column:
    """Return the lowercased text of all paragraphs and list items, excluding the role label and its value."""

    def exclude_role(role: Column) -> Column:
        return F.filter(
            markup.extract_passages(html),
            lambda text: (text != ROLE_LABEL) & ~clean_text(text).eqNullSafe(role),
        )

    return lower(array_join(let(job_role(html), exclude_role), " "))


def page_text(html: Column) -> Column:
    """Return all text outside the page's ``head``, lowercased."""
    return lower(markup.body_text(html))


def _extract_role_box_value(html_from_label: Column) -> Column:
    html_from_box = markup.slice_from_first(
        html_from_label,
        markup.tag_with_attribute_pattern("div", "class", ROLE_BOX_CLASS),
    )
    return markup.first_attribute(html_from_box, "input", "value")
