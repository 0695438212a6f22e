"""Prevent Spark from evaluating expensive column expressions more than once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def select_with_pushdown_barrier(
    df: DataFrame, passthrough: Sequence[str], columns: Mapping[str, Column]
) -> DataFrame:
    """Select the ``passthrough`` columns and the expensive ``columns``, so later filters reuse the computed values.

    With a plain projection, predicate pushdown would copy the whole expression into the filter. Filters on the
    ``passthrough`` columns are still pushed down to the scan.
    """
    return df.select(
        *passthrough,
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items()))))
    )
