"""Exact term counts by language and source, keyed by fixed-width digests instead of term strings.

Counting shuffles only digests. Strings are materialised afterwards, as the min and max term of each digest that meets
the frequency threshold. If the two differ, the digest has a hash collision and its terms are recounted by exact string.
A collision can only increase a count, so no frequent term is filtered out before the recount.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from vacancylens.distributed.joins import join_sized_lookup
from vacancylens.distributed.membership import BitSet
from vacancylens.distributed.workers import map_batches
from vacancylens.llm.text_functions import iter_text_chunks
from vacancylens.llm.words import LETTERS, split_words
from vacancylens.sources.scratch import staged

# Negative digests are reserved for terms with hash collisions.
DIGEST_BITS = 63

TERM_KEY = ["digest", "lang"]

# A task buffers per-chunk partial counts until they reach this many rows, then merges and emits them.
PARTIAL_AGG_ROWS = 2**20

_TERM_FIELDS = {"lang": pa.int64(), "source": pa.int64(), "term": pa.string()}
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    _TERM_FIELDS | {"count": pa.int64(), "documents": pa.int64()}
)


class TermCounts(NamedTuple):
    """``cells`` has ``(lang, source, digest, count, lang_count)``, and ``spellings`` has ``(digest, lang, term)``."""

    cells: DataFrame
    spellings: DataFrame


def count_terms(
    texts: DataFrame, min_documents: int, digest_bits: int = DIGEST_BITS
) -> TermCounts:
    """Count the terms that occur in at least ``min_documents`` of a language's ``(lang, source, text)`` rows.

    Languages and sources are integer ids, and no column may be null. The counts do not depend on ``digest_bits``.
    """
    counts_df = staged(
        _filter_frequent_terms(
            _compute_partial_counts(texts, digest_bits), min_documents
        )
    )
    frequent_keys_df = staged(counts_df.select(*TERM_KEY).distinct())
    language_counts_df = _compute_partial_counts(
        texts.withColumn("source", col("lang")), digest_bits
    )
    term_bounds_df = staged(
        BitSet.of(frequent_keys_df, col("digest"))
        .filter(language_counts_df, col("digest"))
        .groupBy(*TERM_KEY)
        .agg(F.min("term").alias("term"), F.max("term").alias("greatest_term"))
        .join(frequent_keys_df, TERM_KEY, "left_semi")
    )
    is_single_term = col("term") == col("greatest_term")
    vocabulary_df = term_bounds_df.filter(is_single_term).drop("greatest_term")
    collisions_df = term_bounds_df.filter(~is_single_term).select(*TERM_KEY)
    if not (n_collisions := collisions_df.count()):
        return TermCounts(counts_df, vocabulary_df)
    colliding_counts_df = join_sized_lookup(
        _compute_partial_counts(texts, digest_bits),
        collisions_df,
        TERM_KEY,
        n_collisions,
        "left_semi",
    )
    recounted = _count_by_exact_term(colliding_counts_df, min_documents)
    collision_free_df = join_sized_lookup(
        counts_df, collisions_df, TERM_KEY, n_collisions, "left_anti"
    )
    return TermCounts(
        staged(collision_free_df.unionByName(recounted.cells)),
        vocabulary_df.unionByName(recounted.spellings),
    )


def _count_by_exact_term(partial_counts: DataFrame, min_documents: int) -> TermCounts:
    """Count by exact term string, assigning each term a unique negative surrogate key as its digest."""
    counts_df = staged(_sum_partial_counts(partial_counts, "term"))
    terms_df = counts_df.select("lang", "term").distinct()
    vocabulary_df = staged(
        terms_df.withColumn("digest", -1 - monotonically_increasing_id())
    )
    return TermCounts(
        _filter_frequent_terms(
            counts_df.join(vocabulary_df, ["lang", "term"]), min_documents
        ),
        vocabulary_df,
    )


def _filter_frequent_terms(partial_counts: DataFrame, min_documents: int) -> DataFrame:
    """Sum the partial counts and keep the terms that occur in at least ``min_documents`` documents of a language.

    Each window partition has at most one row per source, so common terms cause no skew.
    """
    term_window = Window.partitionBy(*TERM_KEY)
    totals = {
        "lang_count": F.sum("count").over(term_window),
        "documents": F.sum("documents").over(term_window),
    }
    return (
        _sum_partial_counts(partial_counts, "digest")
        .withColumns(totals)
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )


def _sum_partial_counts(partial_counts: DataFrame, key_column: str) -> DataFrame:
    return partial_counts.groupBy(key_column, "lang", "source").agg(
        *(F.sum(name).alias(name) for name in ("count", "documents"))
    )


def _compute_partial_counts(texts: DataFrame, digest_bits: int) -> DataFrame:
    """Return map-side partial term and document counts by language and source, with each term's digest."""
    return map_batches(
        texts, _count_partition_terms, _PARTIAL_COUNTS_SCHEMA
    ).withColumn("digest", xxhash64("term").bitwiseAND(2**digest_bits - 1))


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for chunk in iter_text_chunks(batches):
        buffer.append(_count_chunk_terms(chunk))
        if sum(map(len, buffer)) >= PARTIAL_AGG_ROWS:
            yield from _merge_partial_counts(buffer)
            buffer = []
    if buffer:
        yield from _merge_partial_counts(buffer)


def _count_chunk_terms(chunk: pa.RecordBatch) -> pa.Table:
    """Count a chunk's terms by sorting packed (term, row) keys, which groups a term's occurrences by source."""
    chunk = chunk.sort_by([("lang", "ascending"), ("source", "ascending")])
    words, row_indexes = split_words(chunk["text"].to_pylist(), LETTERS)
    encoded = words.dictionary_encode()
    term_row_keys, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) * len(chunk) + row_indexes,
        return_counts=True,
    )
    term_ids, row_indexes = np.divmod(term_row_keys, len(chunk))
    languages, sources = (
        chunk[name].to_numpy()[row_indexes] for name in ("lang", "source")
    )
    group_starts = np.flatnonzero(
        np.diff(term_ids, prepend=-1)
        | np.diff(languages, prepend=0)
        | np.diff(sources, prepend=0)
    )
    key_columns = (
        languages[group_starts],
        sources[group_starts],
        encoded.dictionary.take(term_ids[group_starts]),
    )
    return pa.table(
        [
            *key_columns,
            np.add.reduceat(counts, group_starts),
            np.diff(group_starts, append=len(term_row_keys)),
        ],
        schema=_PARTIAL_COUNTS_SCHEMA,
    )


def _merge_partial_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(partial_counts).group_by(
        list(_TERM_FIELDS), use_threads=False
    )
    sums = grouped.aggregate([("count", "sum"), ("documents", "sum")])
    return (
        sums.select([*_TERM_FIELDS, "count_sum", "documents_sum"])
        .rename_columns(_PARTIAL_COUNTS_SCHEMA.names)
        .to_batches()
    )
