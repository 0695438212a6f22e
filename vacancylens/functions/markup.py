"""Find elements in an HTML column and extract their text, using regexes that run in the JVM.

Every search starts at the beginning of the page and skips whole tags, comments, scripts and styles, so markup
embedded in any of those is never mistaken for an element. The patterns do not backtrack: a search takes linear
time and constant stack space, even on long or malformed pages. Character runs use the atomic group
``(?>[^<]*)`` rather than the possessive ``[^<]*+``, which is equivalent but much slower in Java.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from vacancylens.functions.columns import let
from vacancylens.functions.entities import ENTITY_PATTERN, decode_entity, spellings_of
from vacancylens.functions.text import replace_each

_TAG_NAME_BOUNDARY = r"(?![^\s/>])"
_ATTRIBUTE_VALUE = r"""(?>"[^"]*"?|'[^']*'?|[^\s>]*)"""
_ATTRIBUTES = rf"(?>[^>=]*)(?:=\s*{_ATTRIBUTE_VALUE}[^>=]*)*+"
_COMMENT = r"!--(?:-?>|(?:[^-]+|-(?!-!?>))*+(?:--!?>)?)"


def _raw_text_element_pattern(tag_name: str) -> str:
    return rf"(?i:{tag_name}){_TAG_NAME_BOUNDARY}{_ATTRIBUTES}(?:[^<]+|<(?!/(?i:{tag_name})[\s/>]))*+[^>]*>?"


# Matches one non-text token: a tag, an entire script or style element, a comment or a declaration. Tags
# without attributes are tried first only because they are the most common.
MARKUP_PATTERN = (
    rf"<(?>[/a-rt-z][a-z0-9]*>|{_raw_text_element_pattern('script')}|{_raw_text_element_pattern('style')}"
    rf"|/?[a-zA-Z]{_ATTRIBUTES}>?|{_COMMENT}|[!?/][^>]*>?)"
)

# Tag names from the HTML standard: void elements, elements with an optional end tag, and block elements
# whose start or end tag implicitly closes an open paragraph.
_VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr"
_OPTIONAL_END_TAGS = "dd|dt|li|option|optgroup|tbody|td|tfoot|th|thead|tr|colgroup"
_BLOCK_TAGS = (
    "p|div|address|article|aside|blockquote|body|center|dd|details|dl|dt|fieldset|figure|footer|form|h[1-6]|"
    "header|hr|html|li|main|menu|nav|ol|pre|section|table|td|th|tr|ul"
)


def start_tag_prefix_pattern(tag_names: str) -> str:
    """Build a regex for the beginning of a start tag. ``tag_names`` is an alternation such as ``"td|th"``."""
    return rf"<(?i:{tag_names}){_TAG_NAME_BOUNDARY}"


def closing(tag_names: str) -> str:
    """Build a regex for the beginning of an end tag."""
    return rf"</(?i:{tag_names}){_TAG_NAME_BOUNDARY}"


def tag_prefix_pattern(tag_names: str) -> str:
    return rf"</?(?i:{tag_names}){_TAG_NAME_BOUNDARY}"


PARAGRAPH_END = tag_prefix_pattern(_BLOCK_TAGS)


def start_tag_pattern(tag_names: str) -> str:
    """Build a regex for a complete start tag, including its attributes."""
    return rf"{start_tag_prefix_pattern(tag_names)}{_ATTRIBUTES}>"


def until_tag_pattern(stop_pattern: str) -> str:
    """Build a regex for all text and markup up to the first tag matching ``stop_pattern``, or the end of the page."""
    return rf"(?>[^<]*)(?:(?!{stop_pattern})(?:{MARKUP_PATTERN}|<)[^<]*)*+"


def element_with_text_pattern(tag_name: str, text: str, end_pattern: str) -> str:
    """Build a regex for an element whose full text is ``text``, allowing inner tags and entity-encoded characters."""
    # Stop at the next element with the same tag name to avoid repeatedly rescanning a long run of unclosed elements.
    inner_markup = rf"(?:(?=<)(?!{end_pattern}|{start_tag_prefix_pattern(tag_name)}){MARKUP_PATTERN})*+"
    return (
        start_tag_pattern(tag_name)
        + inner_markup.join(["", *map(spellings_of, text), ""])
        + rf"(?={end_pattern}|\z)"
    )


def _attribute_prefix_pattern(attribute: str) -> str:
    other_attribute = rf"(?!(?i:{attribute})[\s/>=])[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
    return rf"(?:[\s/]++|{other_attribute})*+(?i:{attribute})\s*+=\s*+"


def tag_with_attribute_pattern(tag_name: str, attribute: str, value: str) -> str:
    """Build a regex for the beginning of a start tag whose attribute has exactly this quoted value."""
    value_pattern = "".join(map(spellings_of, value))
    return rf"""{start_tag_prefix_pattern(tag_name)}{_attribute_prefix_pattern(attribute)}(?:"{value_pattern}"|'{value_pattern}')"""


def _strip_prefix(html: Column, prefix_pattern: str) -> Column:
    """Remove a match of ``prefix_pattern`` from the start of the HTML."""
    return regexp_replace(html, rf"\A{prefix_pattern}", "")


def slice_from_first(html: Column, element_pattern: str) -> Column:
    """Return the HTML starting at the first tag that matches ``element_pattern``; empty if there is none."""
    return _strip_prefix(html, until_tag_pattern(element_pattern))


def first_inner_html(html: Column, tag_name: str, end_pattern: str) -> Column:
    """Return the inner HTML of the first ``tag_name`` element, up to ``end_pattern``; empty if there is none."""
    return regexp_extract(
        html,
        rf"\A{until_tag_pattern(start_tag_prefix_pattern(tag_name))}(?:{start_tag_pattern(tag_name)}({until_tag_pattern(end_pattern)}))?",
        1,
    )


def first_attribute(html: Column, tag_name: str, attribute: str) -> Column:
    """Return an attribute value of the first ``tag_name`` element, escaped for ``text_of``; empty if it is missing."""
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    tag_pattern = rf"(?={start_tag_pattern(tag_name)}){start_tag_prefix_pattern(tag_name)}{_attribute_prefix_pattern(attribute)}{value_pattern}"
    return replace_each(
        regexp_extract(
            html,
            rf"\A{until_tag_pattern(start_tag_prefix_pattern(tag_name))}(?:{tag_pattern})?",
            1,
        ),
        [("<", "&lt;")],
    )


def text_of(fragment: Column) -> Column:
    """Extract the text of an HTML fragment: strip markup, decode entities once and normalize CRLF and CR to LF.

    ``fragment`` is evaluated several times, so bind expensive expressions with ``let``.
    """
    normalized = when(
        fragment.contains("\r"), regexp_replace(fragment, r"\r\n?", "\n")
    ).otherwise(fragment)
    tokens = regexp_extract_all(
        normalized, lit(rf"(?:{MARKUP_PATTERN})*+([^<&]+|{ENTITY_PATTERN}|[<&]|\z)"), 1
    )
    decoded = array_join(transform(tokens, decode_entity), "")
    return when(fragment.contains("&"), decoded).otherwise(
        regexp_replace(normalized, MARKUP_PATTERN, "")
    )


def heading_text(html: Column, tag_name: str) -> Column:
    """Return the text of the first heading with the given tag, such as ``"h1"``; empty if there is none."""
    return let(first_inner_html(html, tag_name, closing(tag_name)), text_of)


def body_text(html: Column) -> Column:
    """Return all text outside the page's ``head``."""
    before_head_pattern = until_tag_pattern(start_tag_prefix_pattern("head|body"))
    head_pattern = start_tag_pattern("head") + until_tag_pattern(
        f"{closing('head')}|{start_tag_prefix_pattern('body')}"
    )
    return let(
        regexp_replace(html, rf"\A({before_head_pattern}){head_pattern}", "$1"), text_of
    )


def extract_passages(html: Column) -> Column:
    """Return the text of each paragraph and list item, in document order."""
    passage_pattern = rf"\G{until_tag_pattern(start_tag_prefix_pattern('p|li'))}{MARKUP_PATTERN}({until_tag_pattern(PARAGRAPH_END)})"
    return transform(regexp_extract_all(html, lit(passage_pattern), 1), text_of)


def next_sibling_paragraph(html_from_paragraph: Column) -> Column:
    """Given HTML that starts with a ``p``, return the inner HTML of that paragraph's next sibling ``p``."""
    remaining_html = _strip_prefix(
        html_from_paragraph, start_tag_pattern("p") + until_tag_pattern(PARAGRAPH_END)
    )
    segments = regexp_extract_all(
        remaining_html, lit(rf"(?:{MARKUP_PATTERN}|<)[^<]*"), 0
    )

    def slice_from_sibling(tags: Column) -> Column:
        position = _sibling_paragraph_position(tags)
        return let(
            position,
            lambda start: when(
                start > 0, array_join(F.slice(tags, start, size(tags)), "")
            ),
        )

    return first_inner_html(let(segments, slice_from_sibling), "p", PARAGRAPH_END)


def _sibling_paragraph_position(tags: Column) -> Column:
    """Return the 1-based position of the first non-nested ``p``; 0 or null if the parent element ends first.

    A regex cannot track nesting depth, so this folds over the tags with a depth counter.
    """
    non_nesting_tags = rf"p|script|style|{_VOID_TAGS}|{_OPTIONAL_END_TAGS}"

    def make_state(position: Column, depth: Column, match_position: Column) -> Column:
        return struct(
            position.alias("seen"), depth.alias("depth"), match_position.alias("found")
        )

    def update_state(acc: Column, tag: Column) -> Column:
        position, depth = acc["seen"] + 1, acc["depth"]
        changes_depth = tag.rlike(
            rf"\A(?!{tag_prefix_pattern(non_nesting_tags)})</?[a-zA-Z]{_ATTRIBUTES}(?<!/)>"
        )
        ends_parent = tag.rlike(
            rf"\A(?:(?!{closing(f'p|{_VOID_TAGS}')})</[a-zA-Z]|{start_tag_prefix_pattern(_OPTIONAL_END_TAGS)})"
        )
        match_position = when(
            depth == 0,
            when(tag.rlike(rf"\A{start_tag_prefix_pattern('p')}"), position).when(
                ends_parent, 0
            ),
        )
        depth_delta = (
            when(~changes_depth, 0).when(tag.startswith("</"), -1).otherwise(1)
        )
        return when(
            acc["found"].isNull(),
            make_state(position, depth + depth_delta, match_position),
        ).otherwise(acc)

    return aggregate(
        tags, make_state(lit(0), lit(0), lit(None).cast("int")), update_state
    )["found"]
