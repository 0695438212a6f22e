"""Tests that salting, slicing and row numbering stay deterministic when lost shuffle output is recomputed."""

import pytest
from pyspark.sql.functions import lit, reflect

from tests.support.failures import losing_shuffle_output
from tests.support.tables import assert_same_rows
from vacancylens.queries import merging, pay, quality, selection


@pytest.mark.parametrize(
    "query",
    [
        merging.merge_snapshots,
        quality.validate_jobs,
        pay.salary_quartiles,
        selection.sort_by_date,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_folder, as_if_large, query
):
    expected = query(spark, sample_folder).collect()
    with losing_shuffle_output(spark):
        actual = query(spark, sample_folder).collect()
    assert_same_rows(actual, expected)


def test_shuffle_output_loss_exposes_nondeterministic_partitioning(spark):
    salted_df = spark.range(1000).withColumn(
        "salt", reflect(lit("java.util.UUID"), lit("randomUUID"))
    )
    with losing_shuffle_output(spark):
        rows = salted_df.repartition(8, "salt").collect()
    assert sorted(row.id for row in rows) != list(range(1000))
