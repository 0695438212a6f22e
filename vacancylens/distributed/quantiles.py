"""Exact quantiles per group. Spark's ``percentile`` would hold all of a group's values in one task's memory.

``rank_distinct_values`` computes the range of positions that each distinct value occupies in its sorted group.
Quantiles and the interquartile mean are then ordinary aggregates over those rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from vacancylens.distributed.ordering import with_range_slices, with_running_total


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct ``value``, with its frequency (``copies``), the count of smaller values
    (``below``) and ``group_size``. Group columns must not be null. A null value has a frequency of zero, but keeps
    its group in the output."""
    counts_df = df.groupBy(*group_cols, col(value_col).alias("value")).agg(
        count(value_col).alias("copies")
    )
    totals_df = with_running_total(
        with_range_slices(counts_df, group_cols, ["value"]),
        group_cols,
        ["value"],
        col("copies"),
    )
    return totals_df.select(
        *group_cols,
        "value",
        "copies",
        (col("running_total") - col("copies")).alias("below"),
        col("group_total").alias("group_size"),
    )


def quantile(fraction: float) -> Column:
    """Return an aggregate for the value at zero-based position ``(n - 1) * fraction``, linearly interpolated."""
    lower = F.max(when(_is_at_most_quantile(fraction), col("value")))
    upper = F.min(when(_is_at_least_quantile(fraction), col("value")))
    return lower + (upper - lower) * (F.max(_quantile_position(fraction)) % 1)


def mean_value() -> Column:
    """Return an aggregate for the mean of all values."""
    return _weighted_mean(col("copies"))


def interquartile_mean() -> Column:
    """Return an aggregate for the mean of the values between the quartiles, inclusive; null if there are none."""
    return _weighted_mean(
        when(_is_at_least_quantile(0.25) & _is_at_most_quantile(0.75), col("copies"))
    )


def _weighted_mean(weight: Column) -> Column:
    return try_divide(F.sum(col("value") * weight), F.sum(weight))


def _quantile_position(fraction: float) -> Column:
    return (col("group_size") - 1) * fraction


def _is_at_most_quantile(fraction: float) -> Column:
    """Return whether the value is less than or equal to the quantile."""
    return col("below") <= _quantile_position(fraction)


def _is_at_least_quantile(fraction: float) -> Column:
    """Return whether the value is greater than or equal to the quantile."""
    return col("below") + col("copies") - 1 >= _quantile_position(fraction)
