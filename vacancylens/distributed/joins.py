"""Skew-aware joins between a large table and a lookup table with one or a few rows per key.

A plain shuffle join sends all rows for a key to one task. Adaptive query execution can split a skewed task, but
not when the lookup is the direct output of an aggregation, which is the usual case here.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from vacancylens.functions.columns import typed_literal
from vacancylens.sources.scratch import checkpoint_reliably

# Keep salt buckets much smaller than a shuffle partition, since several buckets may hash to the same partition.
SALTS_PER_PARTITION = 32
MIN_HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 2_000

MAX_BROADCAST_ROWS = 100_000


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_hash() -> Column:
    """Hash the row and its partition ID to spread out rows, even duplicates. Unlike ``rand``, it is stable on retry."""
    return F.hash(spark_partition_id(), col("*"))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    key_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join against a lookup table of any size, salting hot keys.

    Detecting hot keys takes an extra scan of the join key columns, so ``df`` should be cheap to read twice. A
    streaming DataFrame cannot be read twice and is joined without salting. Pass ``key_counts_df`` to skip the scan:
    it must hold ``key_rows`` for each key that satisfies ``is_hot_key_candidate``, and the total for all other keys
    under a null key.
    """
    if df.isStreaming:
        return df.join(lookup_df, list(key), how)
    # Equal keys of different types hash differently, so cast both sides to a common type before hashing.
    key_schema = df.select(*key).union(lookup_df.select(*key)).schema
    key_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
    return _salted_join(
        df,
        lookup_df,
        key,
        how,
        key_hash,
        _estimate_hot_key_salts(df, key_hash, key_counts_df),
    )


def is_hot_key_candidate(row_count: Column) -> Column:
    """Return whether a key has enough rows to be considered for salting."""
    return row_count >= MIN_HOT_KEY_ROWS


def join_group_aggregate(
    df: DataFrame,
    key: Sequence[str],
    output_col: str,
    agg_expr: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a per-key aggregate back onto ``df`` as ``output_col``. Keys with a null aggregate are unmatched.

    The same aggregation counts the rows per key, so detecting hot keys needs no extra scan.
    """
    row_count = col("key_rows")
    has_value = col(output_col).isNotNull()
    agg_df = df.groupBy(*key).agg(
        agg_expr.alias(output_col), F.count("*").alias("key_rows")
    )
    # Hot keys must be salted even if they have no match.
    agg_df = checkpoint_reliably(
        agg_df.filter(has_value | (row_count >= MIN_HOT_KEY_ROWS))
    )
    lookup_df = agg_df.filter(has_value).drop("key_rows")
    size, total_rows = agg_df.agg(F.count(output_col), F.sum(row_count)).first()
    if size <= MAX_BROADCAST_ROWS:
        return join_sized_lookup(df, lookup_df, key, size, how)
    key_hash = xxhash64(*key)
    top_keys = (
        agg_df.select(key_hash, row_count).orderBy(row_count.desc()).take(MAX_HOT_KEYS)
    )
    return _salted_join(
        df,
        lookup_df,
        key,
        how,
        key_hash,
        _allocate_salts(top_keys, total_rows, get_shuffle_partitions(df)),
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str,
    key_hash: Column,
    salts_by_hash: Mapping[int, int],
) -> DataFrame:
    if not salts_by_hash:
        return df.join(lookup_df, list(key), how)
    hot_key_salts = typed_literal(salts_by_hash, "map<string, int>")[
        key_hash.cast("string")
    ]
    num_salts = when(key_hash.isin(list(salts_by_hash)), hot_key_salts).otherwise(1)
    salt = when(num_salts > 1, pmod(row_hash(), num_salts)).otherwise(0)
    replicated_df = lookup_df.withColumn(
        "key_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        df.withColumn("key_salt", salt)
        .join(replicated_df, [*key, "key_salt"], how)
        .drop("key_salt")
    )


def has_hot_key(df: DataFrame, key: Sequence[str]) -> Column:
    """Return whether the row's key is too frequent for one task. At most ``MAX_HOT_KEYS`` keys are flagged."""
    key_hash = xxhash64(*key)
    return key_hash.isin(list(_estimate_hot_key_salts(df, key_hash)))


def _estimate_hot_key_salts(
    df: DataFrame, key_hash: Column, key_counts_df: DataFrame | None = None
) -> dict[int, int]:
    """Estimate salt counts from ``key_counts_df`` or a fixed-size sketch. Errors affect run time, never results."""
    if key_counts_df is None:
        sketch = call_function(
            "approx_top_k", key_hash, lit(MAX_HOT_KEYS), lit(MAX_HOT_KEYS)
        )
        top_keys, total_rows = df.agg(sketch, F.count("*")).first()
    else:
        top_keys = (
            key_counts_df.dropna()
            .select(key_hash, "key_rows")
            .orderBy(desc("key_rows"))
            .take(MAX_HOT_KEYS)
        )
        total_rows = key_counts_df.agg(F.sum("key_rows")).first()[0] if top_keys else 0
    return _allocate_salts(top_keys, total_rows, get_shuffle_partitions(df))


def _allocate_salts(
    top_keys: Iterable[tuple[int, int]], total_rows: int, partitions: int
) -> dict[int, int]:
    """Map each hot key's hash to a number of salt buckets proportional to its share of the rows."""
    rows_per_salt = total_rows / partitions / SALTS_PER_PARTITION
    hot_key_threshold = max(MIN_HOT_KEY_ROWS, 2 * rows_per_salt)
    return {
        key_hash: math.ceil(count / rows_per_salt)
        for key_hash, count in top_keys
        if count >= hot_key_threshold
    }


def join_small_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Checkpoint, count and join a lookup table that is expected to be small, such as one row per year."""
    lookup_df = checkpoint_reliably(lookup_df)
    return join_sized_lookup(df, lookup_df, key, lookup_df.count(), how)


def join_sized_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    size: int,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table of at most ``size`` narrow rows, broadcasting it only if it is small enough."""
    if size <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(key), how)
    return join_lookup(df, lookup_df, key, how)
