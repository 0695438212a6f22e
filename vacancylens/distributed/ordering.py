"""Running totals, lag values and row numbers for groups too large for one task.

A window function sends a whole group to one task. These helpers first range-partition the table into evenly sized
slices. Windows then run per group and slice, and the results are combined using one summary row for each.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from vacancylens.distributed.joins import (
    join_small_lookup,
    row_hash,
    get_shuffle_partitions,
)
from vacancylens.sources.scratch import checkpoint_reliably

SLICE_COLUMN = "slice_no"


def with_range_slices(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``slice_no``, a range partition ID that increases with ``order`` within each group.

    Group columns must not be null. Range boundaries are sampled, so the result is checkpointed to ensure that all
    downstream reads see the same boundaries.
    """
    return checkpoint_reliably(
        df.repartitionByRange(*group_cols, *order).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def with_running_total(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add ``running_total``, the group's cumulative sum of ``weight`` including the current row, and ``group_total``."""
    group_window = Window.partitionBy(*group_cols)
    slice_totals_df = sliced_df.groupBy(*group_cols, SLICE_COLUMN).agg(
        F.sum(weight).alias("part_total")
    )
    offsets_df = slice_totals_df.select(
        *group_cols,
        SLICE_COLUMN,
        (
            F.sum("part_total").over(group_window.orderBy(SLICE_COLUMN))
            - col("part_total")
        ).alias("total_before"),
        F.sum("part_total").over(group_window).alias("group_total"),
    )
    running_window = (
        Window.partitionBy(*group_cols, SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.join(offsets_df, [*group_cols, SLICE_COLUMN])
        .withColumn(
            "running_total", col("total_before") + F.sum(weight).over(running_window)
        )
        .drop("total_before")
    )


def with_previous_row(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row in the group, or null for the first row."""
    values = struct(*columns)
    last_values_df = sliced_df.groupBy(*group_cols, SLICE_COLUMN).agg(
        max_by(values, struct(*order)).alias("last_values")
    )
    previous_slice_df = last_values_df.select(
        *group_cols,
        SLICE_COLUMN,
        lag("last_values")
        .over(Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN))
        .alias("handed_over"),
    )
    lag_within_slice = lag(values).over(
        Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(*order)
    )
    return (
        sliced_df.join(previous_slice_df, [*group_cols, SLICE_COLUMN])
        .withColumn("previous", coalesce(lag_within_slice, "handed_over"))
        .drop("handed_over")
    )


def with_row_numbers(
    df: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort the table globally and add consecutive row numbers starting at 1. Duplicate rows may span several slices.

    Ties are broken by a hash of the whole row, so the numbering is independent of partitioning and task retries.
    """
    order = [*order, xxhash64(*(df[i] for i in range(len(df.columns))))]
    # Fix the partition count: duplicates compress so well that adaptive query execution would coalesce the slices.
    partitioned_df = (
        df.withColumn("tie_break", row_hash())
        .repartitionByRange(get_shuffle_partitions(df), *order, "tie_break")
        .drop("tie_break")
    )
    sliced_df = checkpoint_reliably(
        partitioned_df.sortWithinPartitions(*order).withColumns(
            {
                SLICE_COLUMN: spark_partition_id(),
                "serial": monotonically_increasing_id(),
            }
        )
    )
    # The IDs are consecutive within a slice, so one offset per slice converts them to global row numbers.
    sizes_df = sliced_df.groupBy(SLICE_COLUMN).agg(
        count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    offsets_df = sizes_df.select(
        SLICE_COLUMN,
        (F.sum("size").over(Window.orderBy(SLICE_COLUMN)) - col("last_serial")).alias(
            "shift"
        ),
    )
    joined_df = join_small_lookup(sliced_df, offsets_df, [SLICE_COLUMN])
    return joined_df.select(
        (col("serial") + col("shift")).alias(output_col), *df.columns
    )
