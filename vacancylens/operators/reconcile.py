"""Compare and merge two jobs tables by ``filename``.

Rows missing a filename, title or year are excluded. Comparisons union both tables and aggregate, so the rows of a
frequent filename are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    rank,
    row_number,
    struct,
    when,
)

from vacancylens.distributed.joins import (
    has_hot_key,
    join_lookup,
    join_group_aggregate,
    is_hot_key_candidate,
)
from vacancylens.functions.columns import finite_or_null
from vacancylens.operators.periods import fill_gaps
from vacancylens.operators.selection import drop_incomplete
from vacancylens.schemas import JOB_COLUMNS, JOB_FIELDS

FIRST, SECOND = "first", "second"


def union_inputs(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union the complete rows of both tables, adding ``in_first`` to record each row's source."""
    return drop_incomplete(first.withColumn("in_first", lit(True))).unionByName(
        drop_incomplete(second.withColumn("in_first", lit(False))),
        allowMissingColumns=True,
    )


def input_name(in_first: Column) -> Column:
    return when(in_first, FIRST).otherwise(SECOND)


def input_row_count_aggs() -> list[Column]:
    """Return the ``first_rows`` and ``second_rows`` aggregate expressions for the output of ``union_inputs``."""
    return [
        count_if("in_first").alias("first_rows"),
        count_if(~col("in_first")).alias("second_rows"),
    ]


def _count_rows_by_key(
    first: DataFrame, second: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    return union_inputs(first, second).groupBy(*key_cols).agg(*input_row_count_aggs())


def _unmatched_count_aggs() -> list[Column]:
    return [
        count_if(col("second_rows") == 0).alias("only_first"),
        count_if(col("first_rows") == 0).alias("only_second"),
    ]


def find_unmatched_keys(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the filenames present in only one table, with ``found_in`` naming that table."""
    unmatched = _count_rows_by_key(first, second, ["filename"]).filter(
        least("first_rows", "second_rows") == 0
    )
    return unmatched.select(
        "filename", input_name(col("first_rows") > 0).alias("found_in")
    )


def diff_counts(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return one row with each table's count of unmatched filenames and the row count of their merge."""
    return _count_rows_by_key(first, second, ["filename"]).agg(
        *_unmatched_count_aggs(), _merged_row_count()
    )


def _merged_row_count() -> Column:
    retained_rows = when(col("first_rows") > 0, col("first_rows")).otherwise(
        col("second_rows")
    )
    return coalesce(F.sum(retained_rows), lit(0)).alias("merged_rows")


def diff_by_year(first: DataFrame, second: DataFrame) -> DataFrame:
    """Count unmatched filenames per year. A filename whose year differs between the tables counts on both sides."""
    counts = (
        _count_rows_by_key(first, second, ["job_year", "filename"])
        .groupBy("job_year")
        .agg(*_unmatched_count_aggs())
    )
    return fill_gaps(counts, "job_year")


def build_diff_report(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compute both diffs in one scan: the ``diff_by_year`` counts for each year with data, and subtotal rows with a
    null year that sum to ``diff_counts``.

    Each ``filename`` that is a hot key candidate in the second table gets its own subtotal row, and ``key_rows``
    counts that table's rows. The subtotals can therefore be passed to a merge as ``key_counts``.
    """
    grouping_sets = [["filename", "job_year"], ["filename"]]
    row_counts = (
        union_inputs(first, second)
        .groupingSets(grouping_sets, "filename", "job_year")
        .agg(*input_row_count_aggs())
    )
    hot_key_candidate = when(
        col("job_year").isNull() & is_hot_key_candidate(col("second_rows")),
        col("filename"),
    )
    return row_counts.groupBy("job_year", hot_key_candidate.alias("filename")).agg(
        *_unmatched_count_aggs(),
        _merged_row_count(),
        F.sum("second_rows").alias("key_rows")
    )


def anti_join_by_filename(
    df: DataFrame, existing: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Return rows whose filename is not in ``existing``, in one scan if given ``key_counts`` (see ``join_lookup``)."""
    existing_keys = existing.select("filename").distinct()
    return join_lookup(df, existing_keys, ["filename"], "left_anti", key_counts).select(
        *df.columns
    )


def find_new_jobs(
    first: DataFrame, second: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Return the rows, with all columns, that merging the second table would add to the first."""
    return anti_join_by_filename(
        drop_incomplete(second), drop_incomplete(first), key_counts
    )


def merge_jobs(
    first: DataFrame, second: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Append the second table's new jobs to the first, keeping duplicates. The first table's rows are not shuffled."""
    return drop_incomplete(first).unionByName(
        find_new_jobs(first, second, key_counts), allowMissingColumns=True
    )


def merge_and_deduplicate(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge the tables and keep one intact row per filename, with the first table taking precedence.

    Among several versions, prefer the one with the most non-null fields, then the most frequent, then the greatest by
    field values. The result does not depend on input order.

    Rows are shuffled once, by filename. To avoid skew, hot filenames are detected first in a scan of the key columns
    and partitioned by version instead.
    """
    combined = union_inputs(first, second).select("in_first", *JOB_COLUMNS)
    is_hot = has_hot_key(combined, ["filename"])
    hot_versions = (
        combined.filter(is_hot)
        .groupBy(*combined.columns)
        .agg(count("*").alias("copies"))
    )
    return _select_best_version(
        _count_versions_by_filename(combined.filter(~is_hot))
    ).unionByName(_select_best_version(hot_versions))


def _count_versions_by_filename(df: DataFrame) -> DataFrame:
    """Return distinct rows with a ``copies`` count, partitioned and sorted by filename for the next aggregation."""
    filename_window = Window.partitionBy("filename").orderBy("in_first", *JOB_FIELDS)
    # Duplicates tie in the sort order, so they occupy the positions from their rank to the running count.
    first_position = rank().over(filename_window)
    last_position = count("*").over(filename_window)
    with_counts = df.withColumns(
        {
            "copies": last_position - first_position + 1,
            "is_first_copy": row_number().over(filename_window) == first_position,
        }
    )
    # -0.0 ties with 0.0. Adding zero normalises it to 0.0, so the result does not depend on which came first.
    return (
        with_counts.filter("is_first_copy")
        .drop("is_first_copy")
        .withColumn("salary", col("salary") + 0)
    )


def _select_best_version(versions: DataFrame) -> DataFrame:
    non_null_count = sum(col(name).isNotNull().cast("int") for name in JOB_FIELDS)
    exists_in_first = bool_or("in_first")

    def sum_for_selected_table(measure: Column) -> Column:
        return when(exists_in_first, F.sum(when(col("in_first"), measure))).otherwise(
            F.sum(measure)
        )

    best_versions = versions.groupBy("filename").agg(
        F.max(
            struct("in_first", non_null_count.alias("filled"), "copies", *JOB_FIELDS)
        ).alias("best"),
        input_name(exists_in_first).alias("taken_from"),
        sum_for_selected_table(col("copies")).alias("candidate_rows"),
        sum_for_selected_table(lit(1)).alias("versions"),
    )
    best_fields = (col("best")[name].alias(name) for name in JOB_FIELDS)
    return best_versions.select(
        "filename", *best_fields, "taken_from", "candidate_rows", "versions"
    )


def find_field_conflicts(first: DataFrame, second: DataFrame) -> DataFrame:
    """For filenames in both tables, return each field whose set of non-null values differs between them."""
    in_both = when(F.min("in_first") != F.max("in_first"), True)
    matched = join_group_aggregate(
        union_inputs(first, second), ["filename"], "in_both", in_both, "left_semi"
    )
    # Add zero so that -0.0 and 0.0 cast to the same string.
    stringified = matched.withColumn(
        "salary", finite_or_null(col("salary")) + 0.0
    ).select("filename", "in_first", *(col(name).cast("string") for name in JOB_FIELDS))
    value_counts = (
        stringified.unpivot(
            ["filename", "in_first"], list(JOB_FIELDS), "field_name", "value"
        )
        .filter(col("value").isNotNull())
        .groupBy("filename", "field_name", "value")
        .agg(*input_row_count_aggs())
    )
    field_stats = value_counts.groupBy("filename", "field_name").agg(
        count_if(col("first_rows") > 0).cast("int").alias("first_values"),
        count_if(col("second_rows") > 0).cast("int").alias("second_values"),
        bool_or(least("first_rows", "second_rows") == 0).alias("differ"),
    )
    conflict_kind = (
        when(col("first_values") == 0, "first_missing")
        .when(col("second_values") == 0, "second_missing")
        .otherwise("different")
    )
    return field_stats.filter("differ").select(
        "filename",
        "field_name",
        conflict_kind.alias("conflict_kind"),
        "first_values",
        "second_values",
    )


def classify_changes(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the batch's complete rows with ``change_kind``: "replaced" for existing filenames, else "inserted"."""
    existing_keys = (
        existing.select("filename")
        .distinct()
        .withColumn("change_kind", lit("replaced"))
    )
    return join_lookup(
        drop_incomplete(batch), existing_keys, ["filename"], "left"
    ).fillna({"change_kind": "inserted"})
