"""Measure the divergence between the term distributions of corpus sources and find each source's distinctive terms.

Within a language, each source has a smoothed distribution over the language's frequent terms. Shares are scaled
integers, so all results are exact. The computation uses term digests (``term_digests``) and numeric source ids;
strings are joined back only for the reported rows.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vacancylens.distributed.joins import join_sized_lookup, join_small_lookup
from vacancylens.llm.documents import sanitized_text
from vacancylens.llm.term_digests import DIGEST_BITS, TERM_KEY, count_terms
from vacancylens.sources.scratch import staged

_GROUP_COLUMNS = ["lang", "source"]
_DISTANCES_SCHEMA = pa.schema(
    {"source": pa.int64(), "other": pa.int64(), "distance": pa.int64()}
)


@dataclass(frozen=True)
class AuditSettings:
    """Audit settings. A language's vocabulary is the V terms that occur in at least ``min_documents`` of its documents.

    A term with ``count`` of the N in-vocabulary occurrences in a source or language has the share
    ``1 + floor(scale * (count + smoothing) / (N + smoothing * V))``.

    The last three settings only affect performance. A task compares two blocks of about ``block_sources`` sources on
    about ``slice_terms`` terms at a time.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 10**9
    top_terms: int = 50
    digest_bits: int = DIGEST_BITS
    block_sources: int = 64
    slice_terms: int = 256

    def __post_init__(self):
        if (
            self.smoothing < 1
            or not 1 <= self.scale < 10**18
            or not 0 <= self.digest_bits <= DIGEST_BITS
        ):
            raise ValueError(
                "Smoothing must be positive, the scale under 10 ** 18 and a digest under 64 bits"
            )


class AuditResult(NamedTuple):
    """DataFrames of ``(lang, source, other, distance, rank)`` and ``(lang, source, term, excess, rank)``."""

    distances: DataFrame
    terms: DataFrame


def audit_sources(
    documents: DataFrame, settings: AuditSettings = AuditSettings()
) -> AuditResult:
    """Compare each ``source`` with every other source in its ``lang``, and with the language as a whole.

    ``distance`` is the L1 distance between two sources' shares over the vocabulary. ``excess`` is how far a source's
    share of a term it uses exceeds the language's share; the ``top_terms`` largest are reported per source. Ranks
    start at 1 in descending order of the metric, with ties broken by name in UTF-8 order.

    A term is a run of letters and non-ASCII characters, with only A-Z lowercased. A null text, language or source is
    treated as an empty string. Every row counts as a document, including duplicates. A source with no vocabulary terms
    is still compared, and all distances are 0 in a language with an empty vocabulary. Empty input gives empty output,
    and other columns are ignored.
    """
    name_columns = (
        coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)
        for name in _GROUP_COLUMNS
    )
    texts = documents.select(struct(*name_columns).alias("name"), sanitized_text())
    sources = _assign_source_ids(texts)
    n_sources = sources.count()
    texts_with_ids = join_sized_lookup(texts, sources, ["name"], n_sources).select(
        *_GROUP_COLUMNS, "text"
    )
    term_counts, term_lookup = count_terms(
        texts_with_ids, settings.min_documents, settings.digest_bits
    )
    totals = staged(
        _compute_source_totals(sources.select(*_GROUP_COLUMNS), term_counts, settings)
    )
    share = _term_share(col("count"), col("total"), settings)
    shares = staged(
        join_sized_lookup(term_counts, totals, _GROUP_COLUMNS, n_sources).select(
            *_GROUP_COLUMNS,
            "digest",
            "n_blocks",
            pmod(xxhash64("digest"), col("n_slices")).alias("slice"),
            share.alias("share"),
            (share - _term_share(col("lang_count"), col("lang_total"), settings)).alias(
                "excess"
            ),
        )
    )

    def build_ranking(df: DataFrame, item_col: str, metric_col: str) -> DataFrame:
        with_names = join_sized_lookup(
            df.withColumn("rank", _rank_within_source(metric_col, item_col)),
            sources.drop("lang"),
            ["source"],
            n_sources,
        )
        return with_names.select("name.*", item_col, metric_col, "rank")

    other_sources = sources.select(
        col("source").alias("other"), col("name.source").alias("other_name")
    )
    distances = join_sized_lookup(
        _compute_pairwise_distances(shares, totals), other_sources, ["other"], n_sources
    )
    candidate_terms = _select_top_term_candidates(
        shares, n_sources, settings.top_terms
    ).join(term_lookup, TERM_KEY)
    return AuditResult(
        build_ranking(
            distances.withColumn("other", col("other_name")), "other", "distance"
        ),
        build_ranking(candidate_terms, "term", "excess").where(
            col("rank") <= settings.top_terms
        ),
    )


def _assign_source_ids(texts: DataFrame) -> DataFrame:
    """Assign numeric ``source`` and ``lang`` ids to each distinct ``name``, a struct of language and source."""
    names = staged(
        texts.select("name")
        .distinct()
        .withColumn("source", monotonically_increasing_id())
    )
    names = names.withColumn("language", col("name.lang"))
    language_ids = names.groupBy("language").agg(F.min("source").alias("lang"))
    return staged(join_small_lookup(names, language_ids, ["language"]).drop("language"))


def _term_share(count: Column, total: Column, settings: AuditSettings) -> Column:
    """Compute a term's smoothed share, using decimals to keep the product exact where a long would overflow."""
    scaled = (count + settings.smoothing).cast("decimal(19, 0)") * lit(
        settings.scale
    ).cast("decimal(18, 0)")
    return 1 + call_function(
        "div", scaled, greatest(total + settings.smoothing * col("n_terms"), lit(1))
    )


def _compute_source_totals(
    sources: DataFrame, term_counts: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Compute the totals for each language and source, plus ``unused_share``, the share of a zero-count term."""
    source_totals = term_counts.groupBy(*_GROUP_COLUMNS).agg(
        F.sum("count").alias("total")
    )
    language_totals = term_counts.groupBy("lang").agg(
        count_distinct("digest").alias("n_terms"), F.sum("count").alias("lang_total")
    )
    language_stats = staged(
        sources.groupBy("lang")
        .agg(ceil(F.count("*") / settings.block_sources).alias("n_blocks"))
        .join(language_totals, "lang", "left")
    )
    return (
        join_sized_lookup(
            sources.join(source_totals, _GROUP_COLUMNS, "left"),
            language_stats,
            ["lang"],
            language_stats.count(),
        )
        .fillna(0)
        .withColumn("n_slices", floor(col("n_terms") / settings.slice_terms) + 1)
        .withColumn("unused_share", _term_share(lit(0), col("total"), settings))
    )


def _compute_pairwise_distances(shares: DataFrame, totals: DataFrame) -> DataFrame:
    """Sum partial distances over tiles, each covering two blocks of sources and one slice of the vocabulary.

    In a tile, a source has one row per term it uses, plus a null-digest row with the default share of all other terms.
    """
    slices = explode(sequence(lit(0), col("n_slices") - 1)).alias("slice")
    default_shares = totals.select(
        *_GROUP_COLUMNS,
        "n_blocks",
        "n_terms",
        col("unused_share").alias("share"),
        slices,
    )
    return (
        shares.drop("excess")
        .unionByName(default_shares, allowMissingColumns=True)
        .withColumn("block", pmod(xxhash64("source"), col("n_blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("n_blocks")
        .groupBy("lang", "slice", "low", "high")
        .applyInArrow(_compute_tile_distances, from_arrow_schema(_DISTANCES_SCHEMA))
        .groupBy("source", "other")
        .agg(F.sum("distance").alias("distance"))
    )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute a tile's partial distances. Slice 0 counts all terms as unused; each slice corrects for its used terms."""
    sources = tile.filter(tile["digest"].is_null())
    term_rows = tile.filter(tile["digest"].is_valid())
    default_shares, blocks, partners = (
        sources[name].to_numpy() for name in ("share", "block", "partner")
    )
    terms, term_indices = np.unique(term_rows["digest"].to_numpy(), return_inverse=True)
    shares = np.repeat(default_shares[:, None], len(terms), axis=1)
    shares[
        pc.index_in(term_rows["source"], sources["source"]).to_numpy(), term_indices
    ] = term_rows["share"].to_numpy()

    n_unused = (
        sources["n_terms"][0].as_py() if sources["slice"][0].as_py() == 0 else 0
    ) - len(terms)
    distances = np.array(
        [np.abs(shares - source_shares).sum(axis=1) for source_shares in shares]
    )
    distances += n_unused * np.abs(default_shares[:, None] - default_shares)
    source_indices, other_indices = np.nonzero(
        (partners[:, None] == blocks) & ~np.eye(len(sources), dtype=bool)
    )
    return pa.table(
        [
            *map(sources["source"].take, (source_indices, other_indices)),
            distances[source_indices, other_indices],
        ],
        schema=_DISTANCES_SCHEMA,
    )


def _select_top_term_candidates(
    shares: DataFrame, n_sources: int, top_k: int
) -> DataFrame:
    """Return each source's ``top_k`` terms by excess, including ties. Only these need their text, to break the ties."""
    overrepresented = shares.where(col("excess") > 0).select(
        *_GROUP_COLUMNS, "digest", "excess"
    )
    top_terms = overrepresented.withColumn("rank", _rank_within_source("excess")).where(
        col("rank") <= top_k
    )
    cutoffs = top_terms.groupBy("source").agg(F.min("excess").alias("last_excess"))
    return staged(
        join_sized_lookup(overrepresented, cutoffs, ["source"], n_sources).where(
            "excess >= last_excess"
        )
    )


def _rank_within_source(metric_col: str, *tiebreak_cols: str) -> Column:
    return row_number().over(
        Window.partitionBy("source").orderBy(desc(metric_col), *tiebreak_cols)
    )
