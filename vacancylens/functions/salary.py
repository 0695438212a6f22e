"""Parse free-text salaries into annual GBP amounts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    flatten,
    get,
    lit,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from vacancylens.functions.columns import typed_literal, let
from vacancylens.functions.text import replace_each, trim_whitespace


class CurrencySymbol(NamedTuple):
    """A currency symbol and its GBP rate. Symbols are tried by ascending rank; the first with an amount is used."""

    symbol_rank: int
    symbol: str
    currency: str
    gbp_rate: float


Rates = Sequence[CurrencySymbol]


class SalaryLimits(NamedTuple):
    """The valid annual salary range, ``(low, high]``. The lower bound filters out pay grades and hourly rates."""

    low: float = 12_000.0
    high: float = 500_000.0

    def admit(self, amount_gbp: Column) -> Column:
        return (amount_gbp > self.low) & (amount_gbp <= self.high)


DEFAULT_SALARY_LIMITS = SalaryLimits()

# (currency, GBP rate as of September 2023, symbols). "$" comes last because other symbols contain it.
_CURRENCIES = (
    ("GBP", 1.0, ("£", "GBP")),
    ("EUR", 0.85, ("€", "EUR")),
    ("SEK", 0.07, ("SEK",)),
    ("DKK", 0.11, ("DKK",)),
    ("CHF", 0.90, ("CHF",)),
    ("MOP", 0.098, ("MOP",)),
    ("RMB", 0.11, ("RMB",)),
    ("JPY", 0.0054, ("JPY",)),
    ("AUD", 0.51, ("A$", "AUD$", "AUD $", "AUD")),
    ("CAD", 0.58, ("CAD$", "CAD $", "CAD")),
    ("HKD", 0.10, ("HKD$", "HK $", "HKD")),
    ("NZD", 0.47, ("NZD$", "NZD $", "NZD")),
    ("SGD", 0.58, ("S$", "SGD$", "SGD $", "SGD")),
    ("COP", 0.00019, ("Col$", "COP")),
    ("USD", 0.79, ("USD$", "USD", "$")),
)

# Currency codes that legacy snapshots matched by their individual letters.
LETTER_MATCHED_CODES = ("SEK", "DKK", "CHF", "MOP", "RMB", "JPY")

# Replacements that normalise formatting characters and range separators, applied in order.
_LAYOUT_REPLACEMENTS = (("\n", " "), ("\t", " "), (",", ""), ("(", " "), (")", " "))
_RANGE_SEPARATORS = (("- ", "-"), (" -", "-"), (" /", "-"), ("/ ", "-"), ("/", "-"))

# "Per annum" suffixes and footnote markers attached to an amount, removed in order.
_AMOUNT_SUFFIXES = ("pa", "PA", "p.a.", "per", "+", "*", ";")
_THOUSANDS_REPLACEMENTS = (("k", "000"), ("K", "000"))

UNSIGNED_DECIMAL = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?"

_SYMBOL_TYPE = (
    "struct<symbol_rank: bigint, symbol: string, currency: string, gbp_rate: double>"
)


def build_rate_table(entries: Sequence[tuple[str, str, float]]) -> Rates:
    """Build a rate table from ``(symbol, currency, gbp_rate)`` entries listed in priority order."""
    return tuple(
        CurrencySymbol(rank, *entry) for rank, entry in enumerate(entries, start=1)
    )


DEFAULT_RATES = build_rate_table(
    [(symbol, code, rate) for code, rate, symbols in _CURRENCIES for symbol in symbols]
)


def legacy_rates(rates: Rates = DEFAULT_RATES) -> Rates:
    """Return the rate table used by legacy snapshots, where "DKK 400000" was converted as SEK by matching its "K"."""
    return build_rate_table(
        [
            (symbol, entry.currency, entry.gbp_rate)
            for entry in sorted(rates)
            for symbol in (
                entry.symbol if entry.symbol in LETTER_MATCHED_CODES else [entry.symbol]
            )
        ]
    )


def normalise_salary_text(salary_text: Column) -> Column:
    """Put the text on one line, remove commas and parentheses, and rewrite ranges as ``low-high``."""
    return replace_each(salary_text, _LAYOUT_REPLACEMENTS + _RANGE_SEPARATORS)


def find_currency_symbols(normalised_text: Column, rates: Rates) -> Column:
    """Return the rate table entries whose symbol occurs in the normalised text, by ascending rank."""
    rate_table = typed_literal(
        [entry._asdict() for entry in sorted(rates)], f"array<{_SYMBOL_TYPE}>"
    )
    return F.filter(rate_table, lambda entry: normalised_text.contains(entry["symbol"]))


def extract_amounts(normalised_text: Column, symbol: Column) -> Column:
    """Extract every amount that follows the symbol in the normalised text, including both bounds of a range."""
    # Normalised text has no newlines, so replacing the symbol with one avoids having to split on it as a regex.
    pieces = split(replace(normalised_text, symbol, lit("\n")), "\n")
    tokens = flatten(
        transform(
            F.filter(pieces, lambda _, index: index > 0), _extract_leading_amounts
        )
    )
    numeric_tokens = F.filter(
        tokens, lambda token: token.rlike(rf"\A{UNSIGNED_DECIMAL}\z")
    )
    return numeric_tokens.cast("array<double>")


def _extract_leading_amounts(piece: Column) -> Column:
    """Extract the amount at the start of a piece of text, or both bounds if it is a range."""
    token = _strip_suffixes(substring_index(trim_whitespace(piece), " ", 1))
    bounds = split(replace_each(btrim(token, lit("-")), _THOUSANDS_REPLACEMENTS), "-")
    return transform(
        F.slice(bounds, 1, 2),
        lambda bound, index: trim_whitespace(
            when(index == 0, bound).otherwise(_strip_suffixes(bound))
        ),
    )


def _strip_suffixes(token: Column) -> Column:
    return replace_each(token, [(suffix, "") for suffix in _AMOUNT_SUFFIXES])


def parse_salary_candidates(
    salary_text: Column,
    rates: Rates = DEFAULT_RATES,
    limits: SalaryLimits = DEFAULT_SALARY_LIMITS,
) -> Column:
    """Return one salary candidate per currency symbol with an amount within ``limits``, by ascending rank.

    Each element has ``symbol_rank``, ``symbol``, ``currency``, ``amount_count`` and ``salary``, the mean in
    GBP of the symbol's valid amounts. The expression tree does not grow with the number of symbols.
    """

    def build_candidate(normalised_text: Column, entry: Column) -> Column:
        amounts_gbp = transform(
            extract_amounts(normalised_text, entry["symbol"]),
            lambda amount: amount * entry["gbp_rate"],
        )
        return let(
            F.filter(amounts_gbp, lambda amount: limits.admit(amount)),
            lambda valid_amounts: struct(
                *(
                    entry[name].alias(name)
                    for name in ("symbol_rank", "symbol", "currency")
                ),
                size(valid_amounts).alias("amount_count"),
                try_divide(
                    aggregate(valid_amounts, lit(0.0), lambda acc, x: acc + x),
                    size(valid_amounts),
                ).alias("salary"),
            ),
        )

    candidates = let(
        normalise_salary_text(salary_text),
        lambda text: transform(
            find_currency_symbols(text, rates),
            lambda entry: build_candidate(text, entry),
        ),
    )
    return F.filter(candidates, lambda candidate: candidate["amount_count"] > 0)


def best_salary_candidate(
    salary_text: Column,
    rates: Rates = DEFAULT_RATES,
    limits: SalaryLimits = DEFAULT_SALARY_LIMITS,
) -> Column:
    """Return the candidate with the highest-priority symbol, regardless of its position in the text, or null if none."""
    return get(parse_salary_candidates(salary_text, rates, limits), 0)


def salary_gbp(
    salary_text: Column,
    rates: Rates = DEFAULT_RATES,
    limits: SalaryLimits = DEFAULT_SALARY_LIMITS,
) -> Column:
    """Return the unrounded annual salary in GBP, or null if the text has no amount within ``limits``."""
    return best_salary_candidate(salary_text, rates, limits)["salary"]
