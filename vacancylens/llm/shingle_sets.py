"""Executor-side operations on shingle sets for the Jaccard join. A set is a sorted array of distinct 64-bit hashes."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

# 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Bitmap bits per hash-range part of a band, giving over 32 bits for each element by which matching sets may differ.
# Few differences then cancel out, so the overlap bound is tight. A bitmap folded to 1 / FOLDS of that width is checked
# first and prunes most pairs.
BITS_PER_PART, FOLDS = 16, 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their word shingle sets is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a text.

        Words are split on ASCII whitespace, and only A to Z are lowercased. Fewer than ``shingle_words`` words form a
        single shingle.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.encode().lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
            )
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def links(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        numerator, denominator = self._ratio
        return overlap * denominator >= numerator * (size_sum - overlap)

    def largest_partner(self, size: int) -> int:
        numerator, denominator = self._ratio
        return size * denominator // numerator

    def most_differences(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set of this size and any matching set."""
        return self.largest_partner(size) - size

    def band(self, size: int) -> int:
        """Return the size band of a set. Each band is twice as wide as the previous one.

        Band b splits the hash range into 2 ** b parts, more than twice the number in which matching sets may differ.
        """
        return (2 * self.most_differences(size) + 15).bit_length()

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return a bitmap signature wide enough for comparison with the largest set that could match."""
        return bitmap(
            shingles,
            BITS_PER_PART * 2 ** self.band(self.largest_partner(len(shingles))),
        )


def compute_blocking_keys(
    shingles: np.ndarray, similarity: SimilarityConfig, frequency_table: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Return blocking keys for each size band in which the set can have a match. Matching sets share at least one key.

    A key is the hash of the set's shingles in one part of the hash range. Matching sets differ in at most d parts, so
    under any fixed key order their first shared key is among the first d + 1 of both (prefix filtering). Parts with
    rare shingles and many shingles come first, as unrelated sets seldom share them. ``frequency_table`` is indexed by
    shingle hash; it must be the same for all sets, and its values affect only performance.
    """
    size = len(shingles)
    max_differences = similarity.most_differences(size)
    if not max_differences:
        return []
    frequency_levels = frequency_table[shingles % len(frequency_table)]
    keys_by_band = []
    # A pair is compared in the band of its larger set.
    for band in range(
        similarity.band(size), similarity.band(similarity.largest_partner(size)) + 1
    ):
        n_parts = 2**band
        part_ids = (shingles >> (64 - band)).astype(np.intp)
        keys = np.arange(n_parts, 2 * n_parts, dtype=np.uint64) * _HASH_MULTIPLIER
        np.add.at(keys, part_ids, shingles)
        min_levels = np.full(n_parts, 255, np.uint8)
        np.minimum.at(min_levels, part_ids, frequency_levels)
        order = np.lexsort(
            (keys, -np.bincount(part_ids, minlength=n_parts), min_levels)
        )
        keys_by_band.append((band, keys[order[: max_differences + 1]].view(np.int64)))
    return keys_by_band


class SignatureBlock:
    """Sizes and signatures of a block of sets, sorted by size. Sets are compared only if all their ``labels`` differ."""

    def __init__(
        self,
        sizes: list[int],
        bitmaps: list[np.ndarray],
        labels: list[list[int]],
        similarity: SimilarityConfig,
    ):
        self._sizes = np.array(sizes)
        self._labels = np.array(labels)
        self._similarity = similarity
        self._band_ends = np.searchsorted(
            self._sizes, similarity.largest_partner(self._sizes), side="right"
        )
        self._fine = np.array(
            [fold_bitmaps(signature, len(bitmaps[0])) for signature in bitmaps]
        )
        self._coarse = fold_bitmaps(self._fine, len(bitmaps[0]) // FOLDS)

    def contenders(self, groups: Sequence[int]) -> np.ndarray:
        """Return a mask of the sets that, based on size and bitmap, may match a set in another group."""
        groups, is_candidate = np.array(groups), np.zeros(len(groups), bool)
        for i in range(len(groups)):
            candidates = self._candidates(
                i, (groups != groups[i]) & ~(is_candidate & is_candidate[i])
            )
            if len(candidates):
                is_candidate[i] = is_candidate[candidates] = True
        return is_candidate

    def links(self, sets: Sequence[np.ndarray]) -> Iterator[tuple[int, int, float]]:
        """Yield the indexes and Jaccard similarity of every matching pair."""
        all_sets_mask = np.ones(len(sets), bool)
        for i in range(len(sets)):
            for j in self._candidates(i, all_sets_mask):
                if similarity := self._link(sets[i], sets[j]):
                    yield i, j, similarity

    def merge_groups(
        self, sets: Sequence[np.ndarray], groups: Sequence[int]
    ) -> list[int]:
        """Merge groups connected by matching pairs, and return the smallest group id in each set's component.

        Pairs in the same group are skipped, so 1,000 near-duplicates need about 1,000 intersections instead of 500,000.
        """
        groups = np.array(groups)
        for i in range(len(sets)):
            for j in self._candidates(i, groups != groups[i]):
                if groups[j] != groups[i] and self._link(sets[i], sets[j]):
                    target_group, source_group = sorted((groups[i], groups[j]))
                    groups[groups == source_group] = target_group
        return groups.tolist()

    def _candidates(self, index: int, mask: np.ndarray) -> np.ndarray:
        """Return the indexes after ``index`` that are in ``mask`` and pass the label, size and bitmap filters."""
        size_window = slice(index, self._band_ends[index])
        candidates = index + np.flatnonzero(
            mask[size_window]
            & (self._labels[:, size_window] != self._labels[:, [index]]).all(axis=0)
        )
        for bitmaps in (self._coarse, self._fine):
            if len(candidates):
                size_sums = self._sizes[index] + self._sizes[candidates]
                max_overlaps = overlap_upper_bound(
                    bitmaps[index], bitmaps[candidates], size_sums
                )
                candidates = candidates[self._similarity.links(max_overlaps, size_sums)]
        return candidates

    def _link(self, smaller: np.ndarray, larger: np.ndarray) -> float | None:
        """Return the exact Jaccard similarity, or None if it is below the threshold."""
        overlap = np.count_nonzero(
            larger.take(np.searchsorted(larger, smaller), mode="clip") == smaller
        )
        size_sum = len(smaller) + len(larger)
        return (
            overlap / (size_sum - overlap)
            if self._similarity.links(overlap, size_sum)
            else None
        )


def bitmap(shingles: np.ndarray, n_bits: int) -> np.ndarray:
    """Build an XOR bitmap signature, in which each shingle flips one bit (Sandes, Teodoro and Melo, 2020)."""
    flip_counts = np.bincount((shingles % n_bits).astype(np.intp), minlength=n_bits)
    return np.packbits(flip_counts & 1).view(np.uint64)


def fold_bitmaps(bitmaps: np.ndarray, n_words: int) -> np.ndarray:
    """XOR-fold the signatures down to ``n_words`` words, which must divide their width."""
    return np.bitwise_xor.reduce(
        bitmaps.reshape(*bitmaps.shape[:-1], -1, n_words), axis=-2
    )


def overlap_upper_bound(
    probe_bitmap: np.ndarray, candidate_bitmaps: np.ndarray, size_sums: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the overlap. Each differing bit implies an element that is in only one of the sets."""
    return (
        size_sums
        - np.bitwise_count(probe_bitmap ^ candidate_bitmaps).sum(
            axis=-1, dtype=np.int64
        )
    ) // 2
