"""Decode HTML entities in the JVM, following the HTML standard."""

import html
import sys
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    decode,
    get,
    length,
    lit,
    lpad,
    regexp_extract,
    substr,
    try_element_at,
    unhex,
    when,
)

from vacancylens.functions.columns import typed_literal, let

ENTITY_PATTERN = r"&(?:#[0-9]++|#[xX][0-9a-fA-F]++|[a-zA-Z][a-zA-Z0-9]*+);?"

# Spark map lookups are linear scans; sorting by decoded character puts the most common entities first.
_NAMED_ENTITIES = {
    f"&{name}": text for name, text in sorted(html5.items(), key=lambda item: item[1])
}
_LEGACY_ENTITIES = {
    entity: text for entity, text in _NAMED_ENTITIES.items() if not entity.endswith(";")
}
_LEGACY_ENTITY_PATTERN = (
    rf"\A(?:{'|'.join(sorted(_LEGACY_ENTITIES, key=len, reverse=True))})"
)

# Low code points need a lookup table: 128 to 159 are decoded as Windows-1252 (so &#150; is an en dash), and
# control characters are dropped.
_LOW_CODE_POINT_CHARS = [html.unescape(f"&#{number};") for number in range(0xA0)]


def spellings_of(character: str) -> str:
    """Build a regex that matches an ASCII character, either literally or as any equivalent entity."""
    number = ord(character)
    entity_names = [
        entity[1:] for entity, text in _NAMED_ENTITIES.items() if text == character
    ]
    entity_patterns = [
        rf"#0*+{number}(?!\d);?+",
        rf"#(?i:x0*+{number:x})(?!\p{{XDigit}});?+",
        *entity_names,
    ]
    return rf"(?:\x{number:02x}|&(?:{'|'.join(entity_patterns)}))"


def decode_entity(token: Column) -> Column:
    """Decode one ``ENTITY_PATTERN`` match. Unknown entities and other tokens are returned unchanged."""
    return (
        when(~token.startswith("&"), token)
        .when(token.startswith("&#"), let(_parse_code_point(token), _decode_code_point))
        .otherwise(
            coalesce(_look_up(_NAMED_ENTITIES, token), _decode_prefix(token), token)
        )
    )


def _look_up(entity_map: dict[str, str], entity: Column) -> Column:
    return try_element_at(typed_literal(entity_map, "map<string, string>"), entity)


def _decode_prefix(token: Column) -> Column:
    """Decode a leading legacy entity, which needs no semicolon: "&pound30" becomes "£30"."""
    return let(
        regexp_extract(token, _LEGACY_ENTITY_PATTERN, 0),
        lambda entity: concat(
            _look_up(_LEGACY_ENTITIES, entity), substr(token, length(entity) + 1)
        ),
    )


def _parse_code_point(token: Column) -> Column:
    """Parse the code point of a numeric entity; null if it is zero or has too many digits to be valid."""
    digits = regexp_extract(token, r"\A&#[xX]?+0*+(\p{XDigit}{1,7});?\z", 1)
    is_hex = token.rlike("[xX]")
    return (
        when(is_hex, conv(digits, 16, 10)).otherwise(conv(digits, 10, 10)).cast("int")
    )


def _decode_code_point(number: Column) -> Column:
    is_encodable = (number <= sys.maxunicode) & ~number.between(0xD800, 0xDFFF)
    utf32_bytes = unhex(concat(lit("0000FEFF"), lpad(F.hex(number), 8, "0")))
    return (
        when(
            number < len(_LOW_CODE_POINT_CHARS),
            get(typed_literal(_LOW_CODE_POINT_CHARS, "array<string>"), number),
        )
        .when(is_encodable, decode(utf32_bytes, "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )
