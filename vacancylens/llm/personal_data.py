"""Detect and mask personal data (PII) using regex patterns, validators and context-based score adjustments."""

import bisect
import ipaddress
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from vacancylens.llm.text_functions import add_text_columns, apply_text_udf

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.25

# A random 20-character hex string has about 3.4 bits of entropy per character; placeholders such as "xxxx0000" have
# far less.
MIN_ENTROPY_BITS = 2.75

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}

SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)

_LETTERS = regex.compile(r"\p{L}+")
_NON_DIGITS = regex.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def is_card_number(found: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = _NON_DIGITS.sub("", found)
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def is_iban(found: str) -> bool:
    """Return whether the match has 15 to 34 alphanumeric characters and passes the ISO 13616 mod-97 check."""
    iban = found.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def is_ipv4(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(found: str) -> bool:
    try:
        return ipaddress.IPv6Address(found) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def is_phone_number(found: str) -> bool:
    return 9 <= len(_NON_DIGITS.sub("", found)) <= 15


def is_social_security_number(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def looks_random(found: str) -> bool:
    """Return whether the match contains both letters and digits and has the high entropy of a generated key."""
    entropy = -sum(
        count * math.log2(count / len(found)) for count in Counter(found).values()
    ) / len(found)
    return (
        entropy >= MIN_ENTROPY_BITS
        and any(map(str.isdigit, found))
        and any(map(str.isalpha, found))
    )


def _build_iban_pattern() -> str:
    """Build the IBAN regex, with exact lengths for known countries so a trailing ``EUR`` or ``BIC`` is not captured."""
    country_patterns = (
        f"(?<=(?:{countries.replace(' ', '|')})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    fallback_pattern = r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return (
        rf"\b[A-Z]{{2}}[0-9]{{2}}(?:{'|'.join(country_patterns)}|{fallback_pattern})\b"
    )


@dataclass(frozen=True)
class ContextWords:
    """Space-separated keywords that raise or lower the confidence score of a nearby match."""

    supporting: str = ""
    contradicting: str = ""

    def adjustment(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - CONTEXT_CHARACTERS) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
        words = set(_LETTERS.findall(context.lower()))
        supported, contradicted = (
            not words.isdisjoint(keywords.split())
            for keywords in (self.supporting, self.contradicting)
        )
        return CONTEXT_WEIGHT * (supported - contradicted)


@dataclass(frozen=True)
class Recognizer:
    """Detector for one kind of personal data.

    Matches are leftmost and non-overlapping. If a match fails validation, shorter matches are not tried. As a
    prefilter, the pattern only runs on texts containing at least one of the characters in ``needs``.
    """

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[str], bool] = bool
    context: ContextWords = ContextWords()
    needs: str = "0123456789"

    def find(self, text: str) -> Iterator[Span]:
        if any(character in text for character in self.needs):
            for match in regex.finditer(self.pattern, text):
                if self.is_valid(match[0]):
                    score = self.score + self.context.adjustment(text, *match.span())
                    yield Span(self.kind, *match.span(), min(max(score, 0.0), 1.0))


_EMAIL_CONTEXT = ContextWords(
    "email mail contact write correo courriel", "noreply placeholder"
)
_IP_CONTEXT = ContextWords(
    "ip address host client server login", "version release section chapter"
)
_CARD_CONTEXT = ContextWords(
    "card visa mastercard amex credit debit karte carte tarjeta",
    "isbn imei order tracking serial",
)
_PHONE_CONTEXT = ContextWords(
    "phone tel call mobile cell fax telefon téléphone teléfono",
    "isbn order invoice serial",
)
_SSN_CONTEXT = ContextWords("ssn social security")
_BANK_CONTEXT = ContextWords("iban account bank transfer konto compte cuenta")
_CREDENTIAL_CONTEXT = ContextWords(
    "token secret password passwd key apikey auth bearer credential",
    "checksum digest hash sha commit",
)

# The leading lookbehinds in some patterns only keep matching linear-time, by preventing retries inside a failed match.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.875,
        context=_EMAIL_CONTEXT,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.75,
        is_ipv4,
        _IP_CONTEXT,
    ),
    Recognizer(
        "card", r"[0-9]++(?:[ -][0-9]++)*+", 0.75, is_card_number, _CARD_CONTEXT
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        is_phone_number,
        _PHONE_CONTEXT,
        needs="+",
    ),
)

# Recognizers with a base score below MIN_SCORE need a supporting context word. The two formatted_* recognizers catch
# numbers that the core patterns miss because of adjacent digits.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer("iban", _build_iban_pattern(), 0.875, is_iban, _BANK_CONTEXT),
    Recognizer(
        "formatted_card",
        r"\b[2-6][0-9]{3}([ -]?)(?:[0-9]{4}\1){2}[0-9]{4}\b",
        0.625,
        is_card_number,
        _CARD_CONTEXT,
    ),
    Recognizer(
        "formatted_phone",
        r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}\b",
        0.625,
        is_phone_number,
        _PHONE_CONTEXT,
    ),
    Recognizer(
        "national_phone",
        r"\b[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,4}\b",
        0.375,
        is_phone_number,
        _PHONE_CONTEXT,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.375,
        is_social_security_number,
        _SSN_CONTEXT,
    ),
    Recognizer(
        "ipv6",
        r"(?i)(?<![\w:])[23][0-9a-f]{3}(?::[0-9a-f]{0,4}){2,7}\b",
        0.625,
        is_ipv6,
        _IP_CONTEXT,
        needs=":",
    ),
    Recognizer(
        "credential",
        r"""(?a)[:=] ?["']?(?:Bearer )?\K\w[\w+/-]{19,}+(?:\.[\w+/-]++)*+={0,2}""",
        0.375,
        looks_random,
        _CREDENTIAL_CONTEXT,
        needs=":=",
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end, score)`` ordered by recognizer, then by start offset.

    Offsets are zero-based code point indices, and ``end`` is exclusive. At the default ``min_score``, valid matches
    from the core recognizers are reported regardless of context, even if they overlap. Other matches are dropped if
    earlier spans fully cover them. A null or empty text has no spans. Rows are processed independently, without a
    shuffle. Other columns are preserved, but an existing ``spans`` column is overwritten. Empty input returns an
    empty DataFrame.
    """

    def find_batch_spans(texts: list[str]) -> list[tuple]:
        return [(find_spans(text, recognizers, min_score),) for text in texts]

    return add_text_columns(
        documents, find_batch_spans, pa.schema({"spans": pa.list_(SPAN_TYPE)})
    )


def mask_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each detected span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    All rows are kept, and a null text stays null. Overlapping spans are merged and use the kind of the first.
    """

    def mask_batch(texts: list[str]) -> list[tuple]:
        return [
            (_mask_text(text, find_spans(text, recognizers, min_score)),)
            for text in texts
        ]

    result = apply_text_udf(
        documents.sparkSession, mask_batch, pa.schema({"text": pa.string()})
    )
    return documents.withColumn("text", coalesce(result["text"], "text"))


def find_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    spans = []
    for recognizer in recognizers:
        candidates = [span for span in recognizer.find(text) if span.score >= min_score]
        merged_spans = (
            _merge_spans(spans)
            if candidates and recognizer not in CORE_RECOGNIZERS
            else []
        )
        spans += [span for span in candidates if not _is_contained(span, merged_spans)]
    return spans


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for span in sorted(spans, key=lambda span: span.start):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def _is_contained(span: Span, merged_spans: Sequence[Span]) -> bool:
    insertion_idx = bisect.bisect_right(
        merged_spans, span.start, key=lambda other: other.start
    )
    return insertion_idx > 0 and span.end <= merged_spans[insertion_idx - 1].end


def _mask_text(text: str, spans: Sequence[Span]) -> str | None:
    """Return the masked text, or None if there are no spans, to avoid serializing unchanged text back to the JVM."""
    parts, position = [], 0
    for span in _merge_spans(spans):
        parts += [text[position : span.start], f"<{span.kind.upper()}>"]
        position = span.end
    return "".join([*parts, text[position:]]) if spans else None
