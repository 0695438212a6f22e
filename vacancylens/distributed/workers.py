"""Helpers for running the library's Python code on executors, for the few cases built-in functions cannot handle."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from vacancylens.sources.filesystem import qualify_path, write_bytes
from vacancylens.sources.scratch import new_scratch_path

# Each Arrow batch is copied several times off-heap during transfer to Python. At Spark's default of 64 MB, that uses
# hundreds of megabytes per core.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

_applications_with_library: set[str] = set()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema, prefer_timestamp_ntz=True))


def to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the workers and set a small Arrow batch size, unless one is already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it to the Python workers, unless it was already shipped as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _applications_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    archive_path = qualify_path(
        spark, f"{new_scratch_path(spark, package_dir.name)}.zip"
    )
    write_bytes(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
    _applications_with_library.add(sc.applicationId)
