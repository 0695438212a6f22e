"""Matching texts to licence templates by the cosine of sparse TF-IDF vectors, with built-in functions only.

Terms are words and word pairs. A text's passages are its pieces (lines, cut again where a sentence ends), each two
consecutive pieces, and for the longer templates overlapping windows of about their size. A word lies in a fixed number
of passages, so the work is linear in the length of a text.

Two filters spare work and lose no match. A template is tried only on texts that share enough of it, which is settled
during the scan, and only on passages that have one of its anchor words.
"""

from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    map_from_entries,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from vacancylens.distributed import joins
from vacancylens.distributed.evaluation import select_with_pushdown_barrier
from vacancylens.distributed.joins import join_sized_lookup, get_shuffle_partitions
from vacancylens.functions.columns import typed_literal, let
from vacancylens.llm.license_templates import ALL_RIGHTS_RESERVED
from vacancylens.llm.quality_rules import STOP_WORDS
from vacancylens.sources.scratch import staged

# The weight of a term that no template has. It is low because notices come with names and years.
UNKNOWN_TERM_IDF = 0.75

# One rare word gives a short line a high cosine. So a passage must also have this share of a template's distinct words,
# or this many of them. In a licence file, that share of their weight will do, which lets a bare name count.
WORD_SHARE, ENOUGH_WORDS = 0.7, 8

# A template with more words than this need not fit on two lines, and is also compared with windows.
LINE_WORDS = 12

# Rounding makes thresholds and ties independent of the order in which products are added.
_DECIMALS, _SLACK = 9, 1e-8

_SEGMENT_BOUNDARY = r"\n|[.!?]\s++(?=\p{Lu})"
_MAX_SEGMENTS = 2
_STRIDES_PER_WINDOW = 4

_TEMPLATE_SUMMARY_TYPE = "struct<id long, stride int, words_needed double, shares map<string, double>, anchors array<string>>"
_CANDIDATES_TYPE = "struct<ids array<long>, strides array<int>, anchors array<string>>"


class TemplateIndex(NamedTuple):
    """``postings`` has ``size`` rows, one for each term of each template."""

    idf: DataFrame
    postings: DataFrame
    templates: DataFrame
    size: int
    min_similarity: float

    @classmethod
    def of(cls, templates: DataFrame, min_similarity: float) -> "TemplateIndex":
        """Index ``(license, text)`` rows. A term weighs the more, the fewer licences use it."""
        distinct = (
            templates.select("license", words(col("text")).alias("words"))
            .dropna()
            .distinct()
        )
        worded = distinct.withColumns(
            {
                "id": xxhash64("license", "words"),
                "stride": _window_stride(F.size("words")),
            }
        )
        counts = staged(_count_terms(worded, "id", "license", "stride"))
        size, n_licenses = counts.agg(count("*"), count_distinct("license")).first()
        idf = staged(
            counts.groupBy("term").agg(
                log((n_licenses + 1) / count_distinct("license")).alias("idf")
            )
        )
        weighted = join_sized_lookup(counts, idf, ["term"], size)
        weight = _sublinear_tf() * col("idf")
        # Whoever asks for much less similarity asks for fewer words too.
        is_word = _is_unigram(col("term"))
        word_share = min(WORD_SHARE, 2 * min_similarity**2)
        totals = staged(
            weighted.groupBy("id", "license").agg(
                F.sum(weight**2).alias("squared_norm"),
                F.sum(when(is_word, weight**2)).alias("word_weight"),
                least(word_share * count_if(is_word) - _SLACK, lit(ENOUGH_WORDS)).alias(
                    "words_needed"
                ),
            )
        )
        unit = (weight / sqrt("squared_norm")).alias("unit")
        postings = join_sized_lookup(weighted, totals, ["id"], size).select(
            "term", "id", "stride", "words_needed", unit
        )
        return cls(idf, staged(postings), totals, size, min_similarity)

    def candidates(self, text: Column, is_license_file: bool = False) -> Column:
        """The ``ids``, ``strides`` and ``anchors`` of the templates worth trying on a text; null if there are none.

        No passage shares more with a template than its text does. If the templates are too many for a query plan, all
        are tried, and ``ids`` and ``anchors`` are null.
        """
        if self.size > joins.MAX_BROADCAST_ROWS:
            return typed_literal(
                {"strides": self.postings.agg(collect_set("stride")).first()[0]},
                _CANDIDATES_TYPE,
            )
        # A cosine is at most the length of the template's unit vector on the shared terms.
        least_covered = self.min_similarity**2 - _SLACK
        shares = map_from_entries(collect_list(struct("term", col("unit") ** 2))).alias(
            "shares"
        )
        outlines = [
            row.asDict()
            | {
                "anchors": _select_anchor_words(
                    row.shares, row.words_needed, least_covered
                )
            }
            for row in self.postings.groupBy("id", "stride", "words_needed")
            .agg(shares)
            .collect()
        ]
        vocabulary, anchors = (
            typed_literal(
                sorted({term for outline in outlines for term in outline[part]}),
                "array<string>",
            )
            for part in ("shares", "anchors")
        )
        templates = typed_literal(outlines, f"array<{_TEMPLATE_SUMMARY_TYPE}>")

        def among(own: Column) -> Column:
            worded = _filter_by_word_overlap(
                templates, array_intersect(own, vocabulary), anchors
            )
            by_words = (
                templates
                if is_license_file
                else when(arrays_overlap(own, anchors), worded)
            )
            known = array_intersect(_unigrams_and_bigrams(own), vocabulary)
            return let(
                by_words,
                lambda left: when(
                    F.size(left) > 0,
                    _filter_by_term_coverage(left, known, least_covered),
                ),
            )

        def summed_up(found: Column) -> Column:
            needed = (
                lit(None) if is_license_file else array_distinct(flatten(found.anchors))
            )
            strides = array_distinct(array_compact(found.stride))
            return when(
                F.size(found) > 0,
                struct(found.id, strides, needed).cast(_CANDIDATES_TYPE),
            )

        return let(let(words(text), among), summed_up)

    def best_matches(self, texts: DataFrame) -> DataFrame:
        """``(key, match)`` for each ``(key, text, is_license_file, candidates)`` row with a passage that matches.

        Licence files have too many copies to be vetted during the scan, and get their candidates here.

        Matches are ordered by their fields ``(grants, evidence, similarity, license)``. The evidence is the squared
        weight of the template's terms that the passage has, discounted by the share that it lacks.
        """
        found = coalesce(
            "candidates", self.candidates(col("text"), is_license_file=True)
        )
        vetted = select_with_pushdown_barrier(
            texts.repartition(get_shuffle_partitions(texts), "key"),
            ["*"],
            {"found": found},
        )
        texts = vetted.filter(col("found").isNotNull()).select(
            "key", "text", "is_license_file", "found.*"
        )
        shared_weight = (
            col("covered_by_words") * col("squared_norm") / col("word_weight")
        )
        is_bare_name = col("is_license_file") & (shared_weight >= WORD_SHARE)
        evidence = F.round(col("covered") ** 2 * col("squared_norm"), 6).alias(
            "evidence"
        )
        match = struct(
            (col("license") != ALL_RIGHTS_RESERVED).alias("grants"),
            evidence,
            "similarity",
            "license",
        )
        return (
            self._joined(self._similar(self._passages(texts)), self.templates, "id")
            .filter((col("n_words") >= col("words_needed")) | is_bare_name)
            .groupBy("key")
            .agg(F.max(match).alias("match"))
        )

    def _passages(self, texts: DataFrame) -> DataFrame:
        """The ``words`` of each passage that has an anchor. It is ``length`` pieces, or words, from ``start``."""
        pieces = F.filter(
            transform(split("text", _SEGMENT_BOUNDARY), words),
            lambda piece: F.size(piece) > 0,
        )
        runs = array(
            *(
                _window_params(lit(n_pieces + 1), lit(1))
                for n_pieces in range(_MAX_SEGMENTS)
            )
        )
        windows = transform(
            "strides",
            lambda stride: _window_params(_STRIDES_PER_WINDOW * stride, stride),
        )
        start = col("start")
        length = col("length")
        stride = col("stride")
        n_units = when(length <= _MAX_SEGMENTS, F.size("pieces")).otherwise(
            F.size("words")
        )
        starts = sequence(lit(1), greatest(n_units - length + stride, lit(1)), stride)
        passage = when(
            length <= _MAX_SEGMENTS, flatten(F.slice("pieces", start, length))
        )
        return (
            texts.withColumn("pieces", pieces)
            .withColumn("words", flatten("pieces"))
            .select("*", inline(concat(runs, windows)))
            .withColumn("start", explode(starts))
            .withColumn("words", passage.otherwise(F.slice("words", start, length)))
            .filter(col("anchors").isNull() | arrays_overlap("words", "anchors"))
            .select("key", "is_license_file", "ids", "length", "start", "words")
        )

    def _similar(self, passages: DataFrame) -> DataFrame:
        """Score the passages by one join on their terms. They are dealt out singly, so a long text uses many tasks."""
        passage = "key", "length", "start"
        spread = passages.repartition(get_shuffle_partitions(passages), *passage)
        weight = _sublinear_tf() * coalesce("idf", lit(UNKNOWN_TERM_IDF))
        vectors = self._joined(
            _count_terms(spread, *passage, "is_license_file", "ids"),
            self.idf,
            "term",
            "left",
        )
        vectors = vectors.withColumn(
            "own_unit",
            weight / sqrt(F.sum(weight**2).over(Window.partitionBy(*passage))),
        )
        fits = (col("length") <= _MAX_SEGMENTS) | (
            col("length") == _STRIDES_PER_WINDOW * col("stride")
        )
        share = col("unit") ** 2
        is_word = _is_unigram(col("term"))
        return (
            self._joined(vectors, self.postings, "term")
            .filter((col("ids").isNull() | array_contains("ids", col("id"))) & fits)
            .groupBy(*passage, "is_license_file", "id")
            .agg(
                F.round(F.sum(col("own_unit") * col("unit")), _DECIMALS).alias(
                    "similarity"
                ),
                F.sum(share).alias("covered"),
                F.sum(when(is_word, share)).alias("covered_by_words"),
                count_if(is_word).alias("n_words"),
            )
            .filter(col("similarity") >= self.min_similarity)
        )

    def _joined(
        self, rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        return join_sized_lookup(rows, table, [key], self.size, how)


def words(text: Column) -> Column:
    """Runs of letters, and numbers. Both spellings of licence are one word, as are 2 and 2.0, and v2 is version 2."""
    lower = replace(F.lower(text), lit("licenc"), lit("licens"))
    plain = regexp_replace(
        regexp_replace(lower, r"\.0(?<=\d\.0)\b", ""), r"v(?=\d)", " version "
    )
    return regexp_extract_all(plain, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)


def _unigrams_and_bigrams(some_words: Column) -> Column:
    pairs = transform(
        some_words, lambda word, at: concat(word, lit(" "), get(some_words, at + 1))
    )
    return concat(some_words, array_compact(pairs))


def _count_terms(rows: DataFrame, *keep: str) -> DataFrame:
    return (
        rows.select(*keep, explode(_unigrams_and_bigrams(col("words"))).alias("term"))
        .groupBy(*keep, "term")
        .count()
    )


def _is_unigram(term: Column) -> Column:
    return ~term.contains(" ")


def _sublinear_tf() -> Column:
    return 1 + log("count")


def _window_params(length: Column, stride: Column) -> Column:
    return struct(length.alias("length"), stride.alias("stride"))


def _window_stride(n_words: Column) -> Column:
    """Long enough that some window holds the whole template. Rounding up to a power of √2 lets templates share one."""
    half_doublings = ceil(
        F.round(2 * log2(n_words / (_STRIDES_PER_WINDOW - 1)), _DECIMALS)
    )
    return when(
        n_words > LINE_WORDS, ceil(F.pow(lit(2), half_doublings / 2)).cast("int")
    )


def _filter_by_word_overlap(
    templates: Column, known_words: Column, anchors: Column
) -> Column:
    """The outlines of which a text has an anchor and enough words. Most texts end here, before any pair is formed."""

    def has_enough(template: Column, known: Column, anchored: Column) -> Column:
        n_shared = F.size(array_intersect(known, map_keys(template.shares)))
        return arrays_overlap(template.anchors, anchored) & (
            n_shared >= template.words_needed
        )

    def given(known: Column) -> Column:
        anchored = array_intersect(anchors, known)
        return let(
            anchored,
            lambda some: F.filter(
                templates, lambda template: has_enough(template, known, some)
            ),
        )

    return let(known_words, given)


def _filter_by_term_coverage(
    templates: Column, known_terms: Column, least_covered: float
) -> Column:
    """The outlines that have at least this share of their squared weight in a text's terms."""

    def share(template: Column, known: Column) -> Column:
        shared = array_intersect(known, map_keys(template.shares))
        return aggregate(
            shared, lit(0.0), lambda total, term: total + template.shares[term]
        )

    return let(
        known_terms,
        lambda known: F.filter(
            templates, lambda each: share(each, known) >= least_covered
        ),
    )


def _select_anchor_words(
    shares: Mapping[str, float], words_needed: float, least_covered: float
) -> list[str]:
    """Words of a template of which every matching passage has one, as the others cannot match without them.

    Those left out are the ones likely to be common: function words first, and then the shortest.
    """
    in_order = [term for term in shares if " " not in term]
    in_order.sort(key=lambda word: (word not in STOP_WORDS, len(word), word))
    places = {word: at for at, word in enumerate(in_order)}
    gained = [0.0] * len(in_order)
    for term, share in shares.items():
        gained[max(map(places.get, term.split(" ")))] += share
    so_far = enumerate(zip(in_order, accumulate(gained)), 1)
    return [
        word
        for n_words, (word, covered) in so_far
        if n_words >= words_needed and covered >= least_covered
    ]
