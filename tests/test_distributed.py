"""Test that the distributed primitives stay exact and balance tasks when one key holds a third of the rows."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support.tables import (
    assert_same_rows,
    estimate_size_in_bytes,
    get_physical_plan,
)
from vacancylens.distributed import joins
from vacancylens.distributed.components import connected_components
from vacancylens.distributed.membership import BitSet
from vacancylens.distributed.ordering import (
    SLICE_COLUMN,
    with_range_slices,
    with_row_numbers,
)
from vacancylens.distributed.quantiles import quantile, rank_distinct_values
from vacancylens.sources import scratch

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame where key 0 has a third of the rows, with distinct values within 0.01 of each other."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 997)
    return spark.range(NUM_ROWS, numPartitions=64).select(
        key.alias("key"), (30_000 + col("id") / 1e7).alias("value")
    )


def largest_partition_share(df, partition_col=None):
    return (
        df.groupBy(partition_col or spark_partition_id())
        .count()
        .agg(F.max("count") / F.sum("count"))
        .first()[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 900, 2).select(
        col("id").alias("key"), (col("id") * 2).alias("found")
    )
    assert_same_rows(
        joins.join_lookup(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "row_type, lookup_type", [("int", "bigint"), ("bigint", "smallint")]
)
def test_salted_join_matches_keys_of_different_types(
    spark, skewed, how, row_type, lookup_type
):
    df = skewed.select(col("key").cast(row_type))
    lookup_df = spark.range(0, 900, 2).select(
        col("id").cast(lookup_type).alias("key"), col("id").alias("found")
    )
    salted_df = joins.join_lookup(df, lookup_df, ["key"], how)
    plain_df = df.join(lookup_df, "key", how)
    assert salted_df.schema == plain_df.schema
    assert_same_rows(
        salted_df.groupBy(plain_df.columns).count(),
        plain_df.groupBy(plain_df.columns).count(),
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, skewed):
    duplicates_df = skewed.select("key")
    lookup_df = spark.range(997).toDF("key")
    assert largest_partition_share(duplicates_df.join(lookup_df, "key")) > 1 / 3
    assert (
        largest_partition_share(joins.join_lookup(duplicates_df, lookup_df, ["key"]))
        < 1 / 5
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [1, 997])
def test_group_aggregate_join_matches_plain_join(skewed, monkeypatch, how, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    df = skewed.select(nullif("key", lit(1)).alias("key"))
    group_size = nullif(count("*"), lit(40))
    joined_df = joins.join_group_aggregate(df, ["key"], "size", group_size, how)
    plain_df = df.join(
        df.groupBy("key").agg(group_size.alias("size")).dropna(subset="size"),
        "key",
        how,
    )
    assert joined_df.columns == plain_df.columns
    assert_same_rows(
        joined_df.groupBy(plain_df.columns).count(),
        plain_df.groupBy(plain_df.columns).count(),
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_group_aggregate_join_spreads_unmatched_hot_key(skewed, monkeypatch, hot_key):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    df = skewed.select("key").replace(0, hot_key)
    joined_df = joins.join_group_aggregate(
        df, ["key"], "is_rare", when(count("*") < 100, True), "left"
    )
    assert largest_partition_share(joined_df) < 1 / 5


@pytest.mark.parametrize("limit, broadcast", [(997, True), (996, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, skewed, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    joined_df = joins.join_small_lookup(skewed, spark.range(997).toDF("key"), ["key"])
    assert ("Broadcast" in get_physical_plan(joined_df)) == broadcast
    assert joined_df.count() == NUM_ROWS


def test_quantiles_of_skewed_groups_match_numpy(skewed):
    assert (
        largest_partition_share(
            with_range_slices(skewed, ["key"], ["value"]), SLICE_COLUMN
        )
        < 1 / 5
    )
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    actual_df = (
        rank_distinct_values(skewed, ["key"], "value")
        .groupBy("key")
        .agg(*map(quantile, probabilities))
    )
    values_by_key = skewed.toPandas().groupby("key")["value"]
    for key, *quantiles in actual_df.collect():
        assert quantiles == pytest.approx(
            np.quantile(values_by_key.get_group(key), probabilities), abs=1e-10, rel=0
        )


def test_sort_spreads_duplicate_rows_across_partitions(skewed):
    numbered_df = with_row_numbers(skewed.select("key"), [asc("key")], "row_no")
    assert largest_partition_share(numbered_df) < 1 / 5
    row_numbers, keys = zip(*sorted(numbered_df.collect()))
    assert row_numbers == tuple(range(1, NUM_ROWS + 1)) and list(keys) == sorted(keys)


def test_row_numbers_of_ties_are_independent_of_partitioning(skewed):
    df = skewed.where("key BETWEEN 1 AND 5")
    assert_same_rows(
        *(with_row_numbers(df.repartition(n), [asc("key")], "row_no") for n in (1, 7))
    )


def test_connected_components(spark):
    nodes = random.Random(0).sample(range(10**6), 600)
    chain = nodes[:300]
    star = nodes[300:500]
    pairs = list(zip(nodes[500::2], nodes[501::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star),
        *pairs,
        *pairs,
        (-1, -1),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), names=["source", "target"])
    )
    components_df = connected_components(edges_df)
    assert estimate_size_in_bytes(components_df) < 2**30
    actual = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert all(component_id in members for component_id, members in actual)
    assert sorted(sorted(members) for _, members in actual) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_graph_with_only_self_loops_has_no_components(spark):
    assert connected_components(
        spark.range(3).selectExpr("id AS source", "id AS target")
    ).isEmpty()


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "results").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    # Stub a session running on a cluster.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "max_bits, most_strangers", [(28, 200), (14, 4_000), (3, NUM_ROWS)]
)
def test_bit_set_has_no_false_negatives_and_bounded_false_positives(
    spark, max_bits, most_strangers
):
    df = spark.range(NUM_ROWS)
    hash_col = when(col("id") > 0, xxhash64("id"))
    bit_set = BitSet.of(df.where("id <= 1000"), hash_col, max_bits)
    matched_ids = {row_id for row_id, in bit_set.filter(df, hash_col).collect()}
    assert (
        matched_ids >= set(range(1, 1001))
        and 0 not in matched_ids
        and len(matched_ids) <= 1000 + most_strangers
    )
    assert bit_set.pages.count() <= 2 ** max(max_bits - 12, 0)
    assert BitSet.of(df.limit(0), hash_col).filter(df, hash_col).isEmpty()
