"""Approximate membership filtering that drops unmatched rows before a shuffle, for a join side of any size."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    transform,
)

from vacancylens.sources.scratch import staged

# A page holds 64 words of 64 bits, so the largest bit set is 65,536 rows and 32 MB.
WORD_BITS, PAGE_BITS, MAX_BITS = 6, 12, 28
BITS_PER_MEMBER = 512


class BitSet(NamedTuple):
    """A single-hash Bloom filter indexed by the low ``bits`` of a hash. Its bounded size makes it safe to broadcast.

    There are no false negatives. The false positive rate is at most 1 in 500 for up to half a million members and
    rises beyond that, so an exact join must follow.
    """

    pages: DataFrame
    bits: int

    @classmethod
    def of(
        cls, members_df: DataFrame, key_hash: Column, max_bits: int = MAX_BITS
    ) -> "BitSet":
        """Build a bit set from the members' 64-bit hashes. Reads ``members_df`` twice."""
        bits = min(
            (members_df.count() * BITS_PER_MEMBER).bit_length(), max_bits, MAX_BITS
        )
        page, word, bit = _address(key_hash, bits)
        mask = call_function("shiftleft", lit(1).cast("long"), bit)
        word_indices = sequence(lit(0), lit(2 ** (PAGE_BITS - WORD_BITS) - 1))
        pages_df = (
            members_df.filter(key_hash.isNotNull())
            .groupBy(page.alias("bit_page"), word.alias("word"))
            .agg(bit_or(mask).alias("mask"))
            .groupBy("bit_page")
            .agg(map_from_entries(collect_list(struct("word", "mask"))).alias("masks"))
            .withColumn(
                "bit_words",
                transform(word_indices, lambda i: coalesce(col("masks")[i], lit(0))),
            )
        )
        return cls(staged(pages_df.drop("masks")), bits)

    def flag(self, df: DataFrame, key_hash: Column, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false where the hash is null or definitely not in the set."""
        page, word, bit = _address(key_hash, self.bits)
        joined_df = df.withColumn("bit_page", page).join(
            broadcast(self.pages), "bit_page", "left"
        )
        return joined_df.withColumn(
            output_col, bit_get(get("bit_words", word), bit).eqNullSafe(1)
        ).drop(*self.pages.columns)

    def filter(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Keep the rows whose hash may be in the set."""
        return (
            self.flag(df, key_hash, "bit_is_set")
            .filter("bit_is_set")
            .drop("bit_is_set")
        )


def _address(key_hash: Column, bits: int) -> tuple[Column, Column, Column]:
    """Return a hash's page index, word index within the page and bit offset within the word."""
    bit_index = key_hash.bitwiseAND(2**bits - 1).cast("int")
    word = shiftright(bit_index.bitwiseAND(2**PAGE_BITS - 1), WORD_BITS)
    return (
        shiftright(bit_index, PAGE_BITS),
        word,
        bit_index.bitwiseAND(2**WORD_BITS - 1),
    )
