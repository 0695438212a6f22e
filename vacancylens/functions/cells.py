"""Extract HTML table cells and look up values by their label cells.

``table_cells`` parses a page once; the other functions operate on its result.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from vacancylens.functions.columns import let
from vacancylens.functions.markup import (
    MARKUP_PATTERN,
    closing,
    start_tag_prefix_pattern,
    tag_prefix_pattern,
    start_tag_pattern,
    text_of,
    until_tag_pattern,
)

_CELL_START = start_tag_prefix_pattern("t[dh]")
_ROW_TAG = tag_prefix_pattern("t(?:r|able|body|head|foot)")
_TABLE_TAG = tag_prefix_pattern("t(?:[dhr]|able|body|head|foot)")

# Placeholder for the HTML of a cell that contains a nested table, since a regex cannot track nesting depth.
_NESTED_TABLE_MARKER = "<"


def table_cells(html: Column) -> Column:
    """Return the page's cells in order, each as its tag name plus its text, such as "thSalary:". Null marks a row end.

    A cell's text includes the text of nested tables at any depth. A cell without an end tag ends at the next cell,
    at the end of the row, or at an unclosed nested table.
    """
    start_pattern = start_tag_pattern("t[dh]")
    cell = rf"{start_pattern}{until_tag_pattern(_TABLE_TAG)}(?!{start_tag_prefix_pattern('table')})|(?={start_pattern}){_NESTED_TABLE_MARKER}"
    entry_pattern = rf"\G{until_tag_pattern(f'{_CELL_START}|{_ROW_TAG}')}(?:({cell})|{MARKUP_PATTERN}{until_tag_pattern(_CELL_START)})"

    def parse_cells(raw_cells: Column) -> Column:
        flat_cells = transform(
            raw_cells,
            lambda cell_html: when(
                cell_html != "", _prefix_with_tag(cell_html, text_of(cell_html))
            ),
        )
        steps = regexp_extract_all(
            html,
            lit(
                rf"\G{until_tag_pattern(_TABLE_TAG)}({MARKUP_PATTERN}{until_tag_pattern(_TABLE_TAG)})"
            ),
            1,
        )
        return when(
            array_contains(raw_cells, _NESTED_TABLE_MARKER),
            let(steps, _parse_nested_cells),
        ).otherwise(flat_cells)

    return let(regexp_extract_all(html, lit(entry_pattern), 1), parse_cells)


def _prefix_with_tag(cell_html: Column, text: Column) -> Column:
    return concat(
        when(substring(cell_html, 3, 1).isin("d", "D"), "td").otherwise("th"), text
    )


def _parse_nested_cells(steps: Column) -> Column:
    """Build the ``table_cells`` result for a page with nested tables.

    ``steps`` holds the page's segments: each is a table-related tag plus everything up to the next such tag.
    """

    def build_entries(non_empty_texts: Column, cumulative_counts: Column) -> Column:
        def build_entry(span: Column) -> Column:
            offset = coalesce(get(cumulative_counts, span["first"] - 1), lit(0))
            span_texts = transform(
                array_repeat(offset, cumulative_counts[span["last"]] - offset),
                lambda start, i: non_empty_texts[start + i],
            )
            segment = steps[span["first"]]
            return when(
                segment.rlike(rf"\A{start_tag_pattern('t[dh]')}"),
                _prefix_with_tag(segment, array_join(span_texts, "")),
            )

        spans = F.filter(
            _segment_spans(steps),
            lambda span: ~steps[span["first"]].rlike(rf"\A{closing('t[dh]')}"),
        )
        return transform(spans, build_entry)

    def assemble_cells(texts: Column) -> Column:
        running_counts = _running_count(texts, lambda text: text != "")
        return let(
            array_remove(texts, ""),
            lambda non_empty_texts: let(
                running_counts, lambda counts: build_entries(non_empty_texts, counts)
            ),
        )

    return let(transform(steps, text_of), assemble_cells)


def _segment_spans(steps: Column) -> Column:
    """Return ``(first, last)`` for each segment in order: its own index and that of its last nested table's end tag.

    After sorting the segments by the nesting depth of their text, each cell is directly followed by the end tags of
    its nested tables.
    """

    def count_tags(tag_pattern: str) -> Column:
        return _running_count(steps, lambda segment: segment.rlike(rf"\A{tag_pattern}"))

    def annotate_segment(depth: Column, index: Column) -> Column:
        is_table_end = steps[index].rlike(rf"\A{closing('table')}")
        return struct(
            depth.alias("depth"), index.alias("at"), is_table_end.alias("resumes")
        )

    def make_span(first: Column, last: Column) -> Column:
        return struct(first["at"].alias("first"), last["at"].alias("last"))

    def build_spans(sorted_segments: Column) -> Column:
        def rank_if_run_start(segment: Column, rank: Column) -> Column:
            return when(
                ~segment["resumes"]
                | ~segment["depth"].eqNullSafe(get(sorted_segments, rank - 1)["depth"]),
                rank,
            )

        def build_run_spans(run_starts: Column) -> Column:
            run_ends = array_append(
                F.slice(run_starts, 2, size(run_starts)), size(sorted_segments)
            )
            return zip_with(
                run_starts,
                run_ends,
                lambda start, end: make_span(
                    sorted_segments[start], sorted_segments[end - 1]
                ),
            )

        table_end_spans = transform(
            F.filter(sorted_segments, lambda segment: segment["resumes"]),
            lambda segment: make_span(segment, segment),
        )
        return sort_array(
            concat(
                let(
                    array_compact(transform(sorted_segments, rank_if_run_start)),
                    build_run_spans,
                ),
                table_end_spans,
            )
        )

    depths = zip_with(
        count_tags(start_tag_prefix_pattern("table")),
        count_tags(closing("table")),
        lambda opened, closed: opened - closed,
    )
    return let(sort_array(transform(depths, annotate_segment)), build_spans)


def _running_count(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the inclusive running count of ``predicate`` matches. Appending to an array in a fold would be quadratic."""
    encoded = array_join(
        transform(values, lambda value: when(predicate(value), ",x").otherwise("x")), ""
    )
    return flatten(
        transform(
            split(encoded, ","), lambda run, count: array_repeat(count, length(run))
        )
    )


def has_label(cells: Column, tag: str, text: str) -> Column:
    """Return whether any cell has exactly this tag and text."""
    return exists(cells, lambda cell: cell.eqNullSafe(tag + text))


def labelled_cell_text(cells: Column, tag: str, text: str) -> Column:
    """Return the text of the next ``td`` in the same row as the first cell with exactly this tag and text.

    Later cells with the same label are never used as a fallback.
    """

    def get_value_after(index: Column) -> Column:
        return _cell_text(
            get(
                F.filter(F.slice(cells, index + 2, size(cells)), _is_value_or_row_end),
                0,
            )
        )

    # Without codegen, array_position throws an exception internally on every match, which is slower than this search.
    return let(
        array_min(
            transform(cells, lambda cell, index: when(cell == tag + text, index))
        ),
        get_value_after,
    )


def label_value_pairs(cells: Column) -> Column:
    """Treat every cell as a label and return its ``label_tag``, ``label_text`` and associated ``cell_text``, if any."""
    # Encode each entry as one character to find runs of th cells. The entry that ends a run supplies their value.
    encoded = array_join(
        transform(
            cells, lambda cell: when(_is_value_or_row_end(cell), "-").otherwise("h")
        ),
        "",
    )
    run_values = zip_with(
        split(encoded, "-"),
        F.filter(cells, _is_value_or_row_end),
        lambda run, terminator: array_repeat(_cell_text(terminator), length(run) + 1),
    )

    def make_pair(cell: Column, value: Column) -> Column:
        fields = {
            "label_tag": substring(cell, 1, 2),
            "label_text": _cell_text(cell),
            "cell_text": value,
        }
        return when(
            cell.isNotNull(),
            struct(*(field.alias(name) for name, field in fields.items())),
        )

    return array_compact(
        zip_with(cells, F.slice(flatten(run_values), 2, size(cells)), make_pair)
    )


def _is_value_or_row_end(cell: Column) -> Column:
    return cell.isNull() | cell.startswith("td")


def _cell_text(cell: Column) -> Column:
    return substr(cell, lit(3))
