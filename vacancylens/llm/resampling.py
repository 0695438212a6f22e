"""Select the subset of a corpus most similar to a target dataset using importance resampling (Xie et al., 2023).

Corpus and target are both modelled as bags of hashed n-grams. A document's weight is its log-likelihood ratio under
the two models. Taking the top weights after adding Gumbel noise gives a weighted sample without replacement. Log
values are stored as fixed-point integers (thousandths) so that sums do not depend on summation order.

The texts are scanned three times (for the head vocabulary, the bucket counts and the weights) and never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    count,
    desc,
    floor,
    lit,
    log,
    percentile_approx,
    sha2,
    struct,
    substring,
    when,
)

from vacancylens.distributed.joins import join_sized_lookup
from vacancylens.distributed.ordering import with_row_numbers
from vacancylens.distributed.workers import map_batches
from vacancylens.llm.documents import doc_id, document_key, sanitized_text
from vacancylens.llm.head_vocabulary import HEAD_SIZE, HeadVocabulary
from vacancylens.llm.text_functions import add_text_columns, iter_text_chunks
from vacancylens.sources.scratch import staged

UNITS_PER_NAT = 1000

# Only rows above an approximate quantile are sorted. The safety margin is 100 times the quantile's maximum error.
QUANTILE_ACCURACY, QUANTILE_MARGIN = 10_000, 0.01

_BUCKET_COUNTS_SCHEMA = pa.schema({"bucket": pa.int64(), "count": pa.int64()})
_WEIGHTS_SCHEMA = pa.schema(
    {"n_words": pa.int64(), "n_features": pa.int64(), "weight": pa.int64()}
)


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Feature hashing settings: all n-grams of 1 to ``longest_run`` words, including repeats, are bucketed by CRC-32.

    Only A to Z are lowercased, and any non-alphanumeric ASCII character is a word delimiter. ``head_size`` is the
    number of unigrams, and of bigrams, whose checksums are broadcast; it does not affect results.
    """

    longest_run: int = 3
    n_buckets: int = 10_000
    head_size: int = HEAD_SIZE

    def __post_init__(self):
        if self.longest_run < 1 or not 1 <= self.n_buckets <= 2**24:
            raise ValueError(
                "A run needs at least one word, and there may be 1 to 2 ** 24 buckets"
            )


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for sampling a fraction ``share`` of the documents with at least ``min_words`` words, rounded down."""

    share: float = 0.05
    min_words: int = 20
    seed: int = 42

    def __post_init__(self):
        if not 0 <= self.share <= 1:
            raise ValueError("The share must be from 0 to 1")


def compute_importance_weights(
    documents: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, which is higher for texts that resemble ``target``.

    All rows of both DataFrames are counted, including duplicates. A null or empty text has no features and a weight
    of 0. An empty target is treated as a uniform distribution, and an empty corpus returns an empty DataFrame. Other
    columns are preserved unless an added column has the same name.
    """
    sc = documents.sparkSession.sparkContext
    head_vocab = sc.broadcast(HeadVocabulary.of(documents, features.head_size))
    log_ratios = sc.broadcast(
        _compute_log_ratios(
            *(
                _count_features_by_bucket(df, head_vocab, features)
                for df in (documents, target)
            )
        )
    )

    def compute_batch_weights(texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        ngram_counts = []
        weights = np.zeros(len(texts), np.int64)
        for text_indices, checksums in head_vocab.value.checksums(
            texts, features.longest_run
        ):
            ngram_counts.append(np.bincount(text_indices, minlength=len(texts)))
            np.add.at(
                weights, text_indices, log_ratios.value[checksums % features.n_buckets]
            )
        return zip(
            ngram_counts[0].tolist(), sum(ngram_counts).tolist(), weights.tolist()
        )

    return add_text_columns(documents, compute_batch_weights, _WEIGHTS_SCHEMA)


def rank_documents(
    documents: DataFrame,
    target: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return ``(doc_id, n_words, n_features, weight, score, rank, document_key)`` for each row.

    The score is the weight plus Gumbel noise derived only from the seed and the id, with a null id treated as an
    empty string. Ranks start at 1 in descending score order, with ties broken by ascending id, and are null for
    unsampled rows. Rows with null or duplicate ids are all included, and duplicate rows get consecutive ranks. Other
    edge cases are handled as in ``compute_importance_weights``.
    """
    weighted = compute_importance_weights(
        documents.select(doc_id(), "text"), target, features
    )
    score = (col("weight") + _gumbel_noise(config.seed)).alias("score")
    scored = staged(
        weighted.select("doc_id", *_WEIGHTS_SCHEMA.names, score, document_key())
    )

    is_eligible = col("n_words") >= config.min_words
    cutoff_expr = percentile_approx(
        "score", max(1.0 - config.share - QUANTILE_MARGIN, 0.0), QUANTILE_ACCURACY
    )
    n_eligible, score_cutoff = (
        scored.filter(is_eligible).agg(count("*"), cutoff_expr).first()
    )
    sample_size = math.floor(Fraction(str(config.share)) * n_eligible)
    is_candidate = is_eligible & (col("score") >= (score_cutoff or 0))
    ranked = with_row_numbers(
        scored.filter(is_candidate), [desc("score"), asc_nulls_last("doc_id")], "rank"
    )
    return ranked.unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    ).select(
        *scored.columns[:-1],
        when(col("rank") <= sample_size, col("rank")).alias("rank"),
        "document_key",
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return the rows sampled by ``rank_documents``, unchanged. A duplicate row appears once per sampled copy."""
    ranks = rank_documents(documents, target, config, features)
    sampled = staged(
        ranks.filter(col("rank").isNotNull()).select("document_key", "rank")
    )
    keyed = documents.select(document_key(), struct("*").alias("document"))
    return (
        join_sized_lookup(keyed, sampled, ["document_key"], sampled.count())
        .dropDuplicates(["rank"])
        .select("document.*")
    )


def _count_features_by_bucket(
    documents: DataFrame, head_vocab: Broadcast, features: HashedNgramFeatures
) -> np.ndarray:
    """Count the features in each bucket. Each task pre-aggregates to at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for chunk in iter_text_chunks(batches):
            for _, checksums in head_vocab.value.checksums(
                chunk["text"].to_pylist(), features.longest_run
            ):
                counts += np.bincount(
                    checksums % features.n_buckets, minlength=features.n_buckets
                )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], _BUCKET_COUNTS_SCHEMA
        )

    partial_counts = map_batches(
        documents.select(sanitized_text()), count_partition, _BUCKET_COUNTS_SCHEMA
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(features.n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return totals


def _compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's log ratio of target probability to corpus probability, with add-one smoothing."""
    smoothed_corpus = corpus_counts + 1
    smoothed_target = target_counts + 1
    ratios = (smoothed_target * float(smoothed_corpus.sum())) / (
        smoothed_corpus * float(smoothed_target.sum())
    )
    return np.floor(UNITS_PER_NAT * np.log(ratios)).astype(np.int64)


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-UNITS_PER_NAT * log(-log(uniform)))
