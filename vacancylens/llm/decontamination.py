"""Finding benchmark passages in a corpus by a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

A window of a benchmark item is the set of its word shingles, each with its offset. A stretch of a document that
contains all but k of them must contain one of any k + 1. So only the k + 1 rarest, the window's prefix, are joined
with the corpus. A shared shingle fixes where the window would lie, and that stretch is then compared word by word.

The corpus is read twice and never shuffled, and all the work is done by built-in functions.
"""

import string
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from vacancylens.distributed.joins import join_sized_lookup
from vacancylens.distributed.membership import WORD_BITS, BitSet
from vacancylens.functions.columns import let
from vacancylens.llm.documents import document_key, sanitized_text
from vacancylens.sources.scratch import staged

# Digits, letters in lower case, and everything beyond ASCII.
WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class ContaminationRule:
    """When a benchmark window counts as present in a document, and when that makes the document contaminated.

    A window is ``window_words`` consecutive words of an item, or all of a shorter one. It is present where at least
    ``min_containment`` of its shingles stand at their places; 1 asks for the very same words. A document is
    contaminated if present windows cover at least ``min_hit_share`` of its words, and at least one.

    Shingles are counted by ``token_bits`` bits of their hash, and screened by six more in a bit set of at most 32 MB,
    however large the benchmark is. Collisions only add candidates.
    """

    window_words: int = 13
    shingle_words: int = 3
    min_containment: float = 1.0
    min_hit_share: float = 0.05
    token_bits: int = 22

    def __post_init__(self):
        if not 0 < self.min_containment <= 1:
            raise ValueError("min_containment must be above 0 and at most 1")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """For each row of ``documents``, what it holds of the ``(item_id, text)`` benchmark.

    The columns are ``doc_id, n_words, n_hit, hit_words, item_ids, contaminated, document_key``. ``hit_words`` has the
    positions, from 0, of the words inside a present window, and ``item_ids`` those windows' items, sorted as strings.
    Only A to Z are lowered, and any ASCII character but a letter or digit ends a word.

    A null text has no words, in a document as in an item. Rows with a null or repeated id are each judged on their own
    text. Items that share an id are listed once, and one without an id marks words but is not listed. An empty
    benchmark contaminates nothing. Other columns are ignored.
    """
    windows = staged(_build_benchmark_windows(benchmark, rule))
    n_windows, widths = windows.agg(
        count("*"), collect_set(_shingle_width(col("length"), rule))
    ).first()
    texts = documents.select(document_key(), _words().alias("words"))
    widths = sorted(widths) or [rule.shingle_words]
    prefixes = staged(
        _select_prefix_shingles(windows, _explode_shingles(texts, widths, rule), rule)
    )
    numbered = texts.withColumn("row_no", monotonically_increasing_id())
    candidates = staged(
        _candidates(_explode_shingles(numbered, widths, rule), prefixes, rule)
    )

    n_prefixes = prefixes.count()
    hits = staged(
        _with_candidate_spans(
            join_sized_lookup(
                candidates.dropna(subset="context"), prefixes, ["hash"], n_prefixes
            )
        )
        .filter(_meets_containment_threshold(rule))
        .groupBy("row_no")
        .agg(
            collect_set(struct("start", "length")).alias("spans"),
            collect_set("item_set").alias("item_sets"),
        )
    )
    # Many items may share a passage, such as an instruction. A document meets them once, not once for each window.
    members = join_sized_lookup(
        windows,
        prefixes.select("window", "item_set").distinct(),
        ["window"],
        n_prefixes,
    )
    met = hits.select("row_no", explode("item_sets").alias("item_set"))
    items = (
        join_sized_lookup(
            met,
            members.select("item_set", "item_id").distinct(),
            ["item_set"],
            n_windows,
        )
        .groupBy("row_no")
        .agg(collect_set("item_id").alias("item_ids"))
    )
    covered = flatten(
        transform(
            "spans", lambda span: sequence(span.start, span.start + span.length - 1)
        )
    )
    n_hit = size("hit_words").cast("long")
    return (
        candidates.select("row_no", "document_key", "n_words")
        .distinct()
        .join(hits, "row_no", "left")
        .join(items, "row_no", "left")
        .withColumn("hit_words", coalesce(sort_array(array_distinct(covered)), array()))
        .select(
            "document_key.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            "hit_words",
            coalesce(sort_array("item_ids"), array()).alias("item_ids"),
            (
                (n_hit > 0)
                & (n_hit >= _decimal_literal(rule.min_hit_share) * col("n_words"))
            ).alias("contaminated"),
            "document_key",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """The unchanged rows of ``documents`` that are not contaminated, repeated ones included."""
    contaminated = staged(
        find_contamination(documents, benchmark, rule)
        .filter("contaminated")
        .select("document_key")
    )
    keyed = documents.select(document_key(), struct("*").alias("document"))
    kept = join_sized_lookup(
        keyed,
        contaminated.distinct(),
        ["document_key"],
        contaminated.count(),
        "left_anti",
    )
    return kept.select("document.*")


def _words() -> Column:
    lowered = translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def _decimal_literal(share: float) -> Column:
    return lit(Decimal(str(share)))


def _shingle_width(length: Column, rule: ContaminationRule) -> Column:
    return least(length, lit(rule.shingle_words))


def _shingle_words(
    words: Column, at: Column, width: Column, rule: ContaminationRule
) -> list[Column]:
    return [
        when(width > step, get(words, at + step)) for step in range(rule.shingle_words)
    ]


def _shingle_hash(
    words: Column, at: Column, width: Column, rule: ContaminationRule
) -> Column:
    return xxhash64(*_shingle_words(words, at, width, rule))


def _shingle_token(rule: ContaminationRule) -> Column:
    return col("hash").bitwiseAND(2**rule.token_bits - 1)


def _signature_bit() -> Column:
    """One of 64 bits, chosen by the top of the hash, which the token does not use."""
    return expr("shiftleft(1L, int(shiftrightunsigned(hash, 58)))")


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Distinct ``(item_id, window, length)``, a window being its words with single spaces between them."""
    items = benchmark.select(
        col("item_id").cast("string"), _words().alias("words")
    ).filter(size("words") > 0)
    length = least(size("words"), lit(rule.window_words))
    starts = items.withColumn(
        "start", explode(sequence(lit(1), size("words") - length + 1))
    )
    window = array_join(F.slice("words", col("start"), length), " ")
    return starts.select(
        "item_id", window.alias("window"), length.alias("length")
    ).distinct()


def _explode_shingles(
    texts: DataFrame, widths: list[int], rule: ContaminationRule
) -> DataFrame:
    """A row with ``position, hash, token`` for each word and shingle width; a null position if there is no word.

    Generated code hands ``words`` on by reference, so these rows must be narrowed before any shuffle.
    """
    positions = texts.select("*", posexplode_outer("words").alias("position", "word"))
    hashes = [
        _shingle_hash(col("words"), col("position"), lit(width), rule)
        for width in widths
    ]
    return positions.withColumn("hash", explode_outer(array(*hashes))).withColumn(
        "token", _shingle_token(rule)
    )


def _select_prefix_shingles(
    windows: DataFrame, corpus_shingles: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """``(window, length, item_set, token, hash, offset)`` for the shingles rarest in corpus and benchmark together.

    ``item_set`` is a 128-bit digest of the ids of all items that have the window.
    """
    width = _shingle_width(col("length"), rule)
    halves = (
        bit_xor(xxhash64(lit(half), "item_id")).alias(half) for half in ("high", "low")
    )
    shingles = staged(
        windows.groupBy("window", "length")
        .agg(struct(*halves).alias("item_set"))
        .withColumn("offset", explode(sequence(lit(0), col("length") - width)))
        .withColumn(
            "hash", _shingle_hash(split("window", " "), col("offset"), width, rule)
        )
        .withColumn("token", _shingle_token(rule))
    )
    in_corpus = _build_shingle_bit_set(shingles, rule).filter(
        corpus_shingles, col("hash")
    )
    tokens = in_corpus.select("token").union(shingles.select("token"))
    frequencies = staged(tokens.groupBy("token").agg(count("*").alias("frequency")))
    by_rarity = (
        join_sized_lookup(shingles, frequencies, ["token"], frequencies.count())
        .groupBy("window", "length", "item_set")
        .agg(
            sort_array(
                collect_list(struct("frequency", "token", "hash", "offset"))
            ).alias("shingles")
        )
    )
    may_miss = size("shingles") - ceil(
        _decimal_literal(rule.min_containment) * size("shingles")
    ).cast("int")
    return by_rarity.select("*", inline(F.slice("shingles", 1, may_miss + 1))).drop(
        "shingles", "frequency"
    )


def _build_shingle_bit_set(shingles: DataFrame, rule: ContaminationRule) -> BitSet:
    return BitSet.of(
        shingles.select("hash").distinct(), col("hash"), rule.token_bits + WORD_BITS
    )


def _candidates(
    corpus_shingles: DataFrame, prefixes: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """The shingles that may be in a prefix, each with the words around it that a window could cover.

    Any other text has at least one row, without a ``context``.
    """
    position = col("position")
    first = greatest(position - rule.window_words + 1, lit(0))
    context = when(
        col("in_prefix"),
        F.slice("words", first + 1, position - first + rule.window_words),
    )
    return (
        _build_shingle_bit_set(prefixes, rule)
        .flag(corpus_shingles, col("hash"), "in_prefix")
        .filter(col("in_prefix") | (coalesce(position, lit(0)) == 0))
        .withColumns(
            {
                "n_words": size("words").cast("long"),
                "context_start": first,
                "context": context,
            }
        )
        .select(
            "row_no",
            "document_key",
            "n_words",
            "position",
            "hash",
            "context_start",
            "context",
        )
    )


def _with_candidate_spans(pairs: DataFrame) -> DataFrame:
    """A shared shingle fixes where its window would lie. Keep those that fit the text, with the words found there."""
    start = col("position") - col("offset")
    within_bounds = (start >= 0) & (start + col("length") <= col("n_words"))
    stretch = when(
        within_bounds,
        F.slice("context", start - col("context_start") + 1, col("length")),
    )
    return pairs.filter(within_bounds).withColumns({"start": start, "stretch": stretch})


def _meets_containment_threshold(rule: ContaminationRule) -> Column:
    """Whether enough shingles of ``window`` stand at their offsets in ``stretch``, judged on the words themselves."""
    width = _shingle_width(col("length"), rule)
    offsets = sequence(lit(0), col("length") - width)
    agreeing = zip_with(
        "stretch", split("window", " "), lambda found, wanted: found == wanted
    )

    def enough_shingles(agrees: Column) -> Column:
        broken = F.filter(
            offsets,
            lambda at: array_contains(
                array(*_shingle_words(agrees, at, width, rule)), False
            ),
        )
        return size(offsets) - size(broken) >= _decimal_literal(
            rule.min_containment
        ) * size(offsets)

    return let(agreeing, enough_shingles)
