"""Compute the CRC-32 of word n-grams without materializing the n-gram strings.

CRC-32 is linear: updating a state with a word gives the word's own checksum XOR the state advanced over the same
number of zero bytes. With precomputed checksums for the frequent words (the head), extending an n-gram takes a few
array lookups, and frequent bigrams are looked up directly. All other words (the tail) fall back to zlib. Both paths
give the exact checksum, so the choice of head vocabulary only affects performance.
"""

import zlib
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from vacancylens.distributed.workers import map_batches
from vacancylens.llm.documents import sanitized_text
from vacancylens.llm.text_functions import iter_text_chunks
from vacancylens.llm.words import LETTERS_AND_DIGITS, split_words
from vacancylens.sources.scratch import staged

# These limits cap the broadcast head vocabulary at roughly 10 MB.
HEAD_SIZE = 2**16
MAX_HEAD_WORD_LENGTH = 64

# Minimum count within a text chunk for an n-gram to count towards the head. This avoids shuffling the long tail.
MIN_OCCURRENCES = 3

_COUNTS_SCHEMA = pa.schema(
    {"first": pa.string(), "second": pa.string(), "count": pa.int64()}
)


class HeadVocabulary:
    """Precomputed CRC states for frequent words, and checksums (which determine hash buckets) for their bigrams."""

    def __init__(self, words: Sequence[str], bigrams: Sequence[tuple[str, str]]):
        word_to_id = {word: word_id for word_id, word in enumerate(words)}
        bigrams = [
            bigram for bigram in bigrams if all(word in word_to_id for word in bigram)
        ]
        # The extra last entry is a sentinel for all tail (out-of-vocabulary) words.
        word_bytes = [word.encode() for word in (*words, "")]
        self._words = pa.array(words, pa.string())
        self._tail = len(words)
        self._states = np.array([*map(zlib.crc32, word_bytes)], np.uint32)
        self._lengths = np.array([*map(len, word_bytes)], np.uint32)
        self._pairs = pa.array(
            [
                self._pair_key(word_to_id[first], word_to_id[second])
                for first, second in bigrams
            ],
            pa.int64(),
        )
        self._pair_states = np.array(
            [*(zlib.crc32(" ".join(bigram).encode()) for bigram in bigrams), 0],
            np.uint32,
        )

    @classmethod
    def of(cls, documents: DataFrame, size: int = HEAD_SIZE) -> "HeadVocabulary":
        """Build the vocabulary from the ``size`` most frequent words and ``size`` most frequent bigrams in the corpus."""
        counts = map_batches(
            documents.select(sanitized_text()), _count_frequent_ngrams, _COUNTS_SCHEMA
        ).groupBy("first", "second")
        ranked = staged(counts.agg(F.sum("count").alias("count"))).orderBy(
            desc("count"), "first", "second"
        )
        words = (
            ranked.filter(col("second").isNull())
            .limit(size)
            .toArrow()["first"]
            .to_pylist()
        )
        bigrams = (
            ranked.filter(col("second").isNotNull()).limit(size).toArrow().to_pydict()
        )
        return cls(words, list(zip(bigrams["first"], bigrams["second"])))

    def checksums(
        self, texts: Sequence[str], max_ngram_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to ``max_ngram_size``, yield the text index and CRC-32 of every space-joined n-gram."""
        words, text_indices = split_words(texts, LETTERS_AND_DIGITS)
        word_ids = _lookup_indices(words, self._words)
        in_tail = word_ids == self._tail
        word_bytes = np.empty(len(words), object)
        word_bytes[in_tail] = (
            words.filter(in_tail).view(pa.binary()).to_numpy(zero_copy_only=False)
        )

        def extend_states(states: np.ndarray, positions: np.ndarray) -> np.ndarray:
            ids = word_ids[positions]
            tail_mask = in_tail[positions]
            new_states = (
                _advance_checksum_states(states, self._lengths[ids]) ^ self._states[ids]
            )
            new_states[tail_mask] = np.fromiter(
                map(
                    zlib.crc32,
                    word_bytes[positions[tail_mask]],
                    states[tail_mask].tolist(),
                ),
                np.uint32,
            )
            return new_states

        def lookup_bigram_states(
            states: np.ndarray, positions: np.ndarray
        ) -> np.ndarray:
            bigram_ids = _lookup_indices(
                pa.array(self._pair_key(word_ids[positions - 1], word_ids[positions])),
                self._pairs,
            )
            new_states = self._pair_states[bigram_ids]
            is_missing = bigram_ids == len(self._pairs)
            new_states[is_missing] = extend_states(
                states[is_missing], positions[is_missing]
            )
            return new_states

        has_next = np.diff(text_indices, append=-1) == 0
        end_positions, states = np.arange(len(words)), np.zeros(len(words), np.uint32)
        for ngram_size in range(1, max_ngram_size + 1):
            states = (lookup_bigram_states if ngram_size == 2 else extend_states)(
                states, end_positions
            )
            yield text_indices[end_positions], states
            can_extend = has_next[end_positions]
            end_positions, states = end_positions[
                can_extend
            ] + 1, _advance_checksum_states(states[can_extend], 1) ^ zlib.crc32(b" ")

    def _pair_key(
        self, first: np.ndarray | int, second: np.ndarray | int
    ) -> np.ndarray | int:
        return first * (self._tail + 1) + second


def _lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each value in ``vocabulary``, or ``len(vocabulary)`` if it is not found."""
    return (
        pc.index_in(values, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .astype(np.int64)
    )


def _advance_checksum_states(
    states: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return each CRC state's contribution to the checksum after ``lengths`` more bytes."""
    advanced = np.zeros_like(states)
    row_offsets = lengths * 256
    for byte_index, table in enumerate(_build_checksum_tables()):
        advanced ^= table.take(row_offsets + (states >> 8 * byte_index & 255))
    return advanced


@cache
def _build_checksum_tables() -> np.ndarray:
    """Build a lookup table of each state byte's contribution, indexed by the number of following bytes and its value."""
    zero_buffers = [bytes(length) for length in range(MAX_HEAD_WORD_LENGTH + 1)]
    tables = [
        [
            zlib.crc32(zeros, value << 8 * byte_index) ^ zlib.crc32(zeros)
            for zeros in zero_buffers
            for value in range(256)
        ]
        for byte_index in range(4)
    ]
    return np.array(tables, np.uint32)


def _count_frequent_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk counts of frequent short words (with a null ``second``) and of their frequent bigrams."""
    for chunk in iter_text_chunks(batches):
        words, text_indices = split_words(chunk["text"].to_pylist(), LETTERS_AND_DIGITS)
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        counts = np.bincount(word_ids)
        is_frequent = (counts >= MIN_OCCURRENCES) & (
            pc.binary_length(vocabulary).to_numpy() <= MAX_HEAD_WORD_LENGTH
        )
        yield pa.record_batch(
            [
                vocabulary.filter(is_frequent),
                pa.nulls(is_frequent.sum(), pa.string()),
                counts[is_frequent],
            ],
            _COUNTS_SCHEMA,
        )

        first_ids = word_ids[:-1]
        second_ids = word_ids[1:]
        eligible = (
            is_frequent[first_ids]
            & is_frequent[second_ids]
            & (text_indices[:-1] == text_indices[1:])
        )
        bigram_keys, counts = np.unique(
            (first_ids * len(vocabulary) + second_ids)[eligible], return_counts=True
        )
        is_frequent = counts >= MIN_OCCURRENCES
        yield pa.record_batch(
            [
                *map(
                    vocabulary.take,
                    np.divmod(bigram_keys[is_frequent], len(vocabulary)),
                ),
                counts[is_frequent],
            ],
            _COUNTS_SCHEMA,
        )
