"""Heuristic quality rules (based on Rae et al., 2021), defined as a table of thresholds.

The rules compile to one expression of built-in functions, so evaluating a corpus takes a single scan and no shuffle.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from vacancylens.functions.columns import any_of, let
from vacancylens.llm.documents import sanitized_text, with_struct_fields

# In Java regexes, whitespace is the space character plus the characters from tab to carriage return.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

# Metrics available to rules, as (numerator, denominator). A denominator of None means a raw count.
QUALITY_METRICS = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "capital_runs_per_word": ("n_capital_runs", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive ``low`` and ``high`` bounds on a metric, applied to texts with at least ``from_words`` words."""

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def __post_init__(self):
        if self.measure not in QUALITY_METRICS:
            raise ValueError(
                f"Unknown measure {self.measure!r}; choose from {', '.join(QUALITY_METRICS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        numerator, denominator = QUALITY_METRICS[self.measure]
        value = (
            try_divide(counts[numerator], counts[denominator])
            if denominator
            else counts[numerator]
        )
        too_low = [] if self.low is None else [value < self.low]
        too_high = [] if self.high is None else [value > self.high]
        return any_of(too_low + too_high) & (counts["n_words"] >= self.from_words)


@dataclass(frozen=True)
class StopList:
    """Lowercase stop words and the ``languages`` and Unicode ``scripts`` they apply to (all, if left empty)."""

    words: Collection[str]
    languages: Collection[str] = ()
    scripts: Collection[str] = ()

    def covers(self, text: Column, lang: Column) -> Column:
        """Return false if ``lang`` is an unsupported language or most letters in the text are in other scripts."""
        language = regexp_extract(
            lower(coalesce(lang.cast("string"), lit(""))), "[a-z]+", 0
        )
        exclusions = (
            [~language.isin("", "und", *self.languages)] if self.languages else []
        )
        if self.scripts:
            script_class = "".join(rf"\p{{Is{script}}}" for script in self.scripts)
            n_letters, n_script_letters = (
                length(regexp_replace(text, f"[^{char_class}]+", ""))
                for char_class in (r"\p{L}", script_class)
            )
            exclusions.append(2 * n_script_letters < n_letters)
        return ~any_of(exclusions)


DEFAULT_STOP_LIST = StopList(
    STOP_WORDS, languages=("de", "en", "es", "fr"), scripts=("Latin",)
)

DEFAULT_RULES = (
    QualityRule("words", low=10),
    QualityRule("mean_word_length", low=2.5, high=12),
    QualityRule("symbols_per_word", high=0.1),
    QualityRule("stop_word_share", low=0.03, from_words=30),
    QualityRule("letterless_word_share", high=0.3),
    QualityRule("capital_runs_per_word", high=0.5),
    QualityRule("repeated_word_share", high=0.2),
    QualityRule("duplicate_line_share", high=0.3),
    QualityRule("bullet_line_share", high=0.9),
    QualityRule("ellipsis_line_share", high=0.3),
    QualityRule("words_per_line", low=2),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_list: StopList = DEFAULT_STOP_LIST,
) -> DataFrame:
    """Add the ``text_counts`` fields, ``failed_rules`` (out-of-bounds metrics) and ``kept`` (true if no rule failed).

    Thresholds are inclusive. A null or blank text has zero counts and null ratios, so it can only fail a rule on
    ``words``. Rows are evaluated independently. Other columns are preserved unless an added column has the same name.
    Empty input returns an empty DataFrame.

    A rule on ``stop_word_share`` only applies to texts that ``stop_list`` covers, based on their script and ``lang``.
    If ``lang`` is missing, null or ``und``, only the script is checked, so unlabelled Polish still fails the rule.
    """
    lang = col("lang") if "lang" in documents.columns else lit(None)
    in_scope = {"stop_word_share": stop_list.covers(sanitized_text(), lang)}

    def evaluate_rules(counts: Column) -> Column:
        violations = (
            when(
                rule.is_broken(counts) & in_scope.get(rule.measure, True), rule.measure
            )
            for rule in rules
        )
        violation_array = array(*violations).cast("array<string>")
        failed_rules = array_compact(violation_array)
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    return with_struct_fields(
        documents, let(text_counts(sanitized_text(), stop_list.words), evaluate_rules)
    )


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts used to compute the quality metrics. Blank lines are not counted.

    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a 5-gram
    that occurs at least twice in the text, including its first occurrence.
    """

    def build_counts_struct(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_stop_words": _count_matching(
                words, lambda word: lower(word).isin(sorted(stop_words))
            ),
            "n_letterless_words": _count_matching(
                words, lambda word: ~word.rlike(r"\p{L}")
            ),
            "n_capital_runs": regexp_count(text, lit(r"\p{Lu}{2,}")),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(r"\A\s*+[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: line.rlike(r"(\.\.\.|…)\s*+\z")
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def tokenize_and_count(text: Column) -> Column:
        words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        return let(
            words,
            lambda words: let(
                lines, lambda lines: build_counts_struct(text, words, lines)
            ),
        )

    return let(text, tokenize_and_count)


def _count_matching(values: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, condition))


def _count_repeated_words(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    ngrams = transform(
        start_words,
        lambda _, i: concat_ws(
            " ", *(words[i + offset] for offset in range(REPEAT_WINDOW))
        ),
    )

    def count_words_in_repeats(ngrams: Column) -> Column:
        # Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("at"))
        )
        has_repeats = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_repeats,
            let(
                let(sort_array(indexed_ngrams), _find_repeat_starts),
                _count_covered_words,
            ),
        ).otherwise(0)

    return let(ngrams, count_words_in_repeats)


def _find_repeat_starts(in_order: Column) -> Column:
    def has_adjacent_duplicate(entry: Column, i: Column) -> Column:
        return any_of(
            entry["window"] == get(in_order, i + offset)["window"] for offset in (-1, 1)
        )

    return sort_array(F.filter(in_order, has_adjacent_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(new_word_counts, lit(0), lambda total, count: total + count)
