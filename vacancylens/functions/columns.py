"""Shared helpers for building column expressions."""

import json
import sys
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bround,
    from_json,
    lit,
    transform,
    try_divide,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how many times ``body`` references it.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches.
    """
    return transform(array(value), lambda x: body(x))[0]


def typed_literal(value: object, data_type: str) -> Column:
    """Build a literal of the given type from nested lists and dicts. Spark constant-folds it during planning."""
    return from_json(lit(json.dumps(value)), data_type)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none. The expression tree is balanced, so long lists are safe."""
    conditions = list(conditions)
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values. Uses a range check to allow Parquet predicate pushdown."""
    return number.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return when(is_finite(number), number)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)


def rounded_percentage(part: Column, total: Column) -> Column:
    """Return the percentage rounded half-to-even to three decimal places, as shown in the summaries."""
    return bround(percentage(part, total), 3)
