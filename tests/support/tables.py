"""Helpers to build small test tables and compare results regardless of row order."""

import csv
import json
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from vacancylens.schemas import JOB_COLUMNS, TABLE_SCHEMAS


def job(filename=None, job_title=None, job_year=None, **fields):
    return {
        **dict.fromkeys(JOB_COLUMNS),
        "filename": filename,
        "job_title": job_title,
        "job_year": job_year,
        **fields,
    }


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_data_folder(folder, tables, n_parts=3):
    """Write each table as several Parquet part files, so that Spark reads it in multiple partitions."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(n_parts):
            pq.write_table(
                make_arrow_table(name, rows[part::n_parts]),
                folder / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def read_csv_parts(path):
    """Return the header and records from a folder of CSV part files."""
    header, records = None, []
    for part_path in sorted(Path(path).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *part_records = csv.reader(csv_file)
        records += part_records
    return header, records


def read_log(results_folder, name):
    return json.loads((Path(results_folder) / "logs" / f"{name}.json").read_text())


def evaluate_column_function(spark, column_func, texts):
    """Apply a column function to a list of strings and return the results in input order."""
    table = pa.table({"at": range(len(texts)), "text": pa.array(texts, pa.string())})
    return [
        value
        for _, value in sorted(
            spark.createDataFrame(table)
            .select("at", column_func(col("text")))
            .collect()
        )
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def estimate_size_in_bytes(df):
    """Return the optimizer's size estimate. If it compounds in a loop, planning time doubles with each iteration."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal. Floats use a tolerance because sums depend on summation order."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_equal(*pair)]
    assert (
        not mismatches
    ), f"{len(actual)} rows against {len(expected)}; first difference: {str(mismatches[0])[:1500]}"
    assert len(actual) == len(expected)


def _to_tuples(rows):
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return [tuple(row.values() if isinstance(row, dict) else row) for row in rows]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value + 0.0 if isinstance(value, float) else -math.pi for value in row]
    return non_floats, [f"{value:.6g}" for value in floats], list(map(repr, floats))


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right
