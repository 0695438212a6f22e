"""Helpers for applying Python functions to the texts of a corpus in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from vacancylens.distributed.workers import BATCH_BYTES, prepare_workers
from vacancylens.llm.documents import sanitized_text, with_struct_fields


def apply_text_udf(
    spark: SparkSession, func: Callable[[list[str]], Iterable[tuple]], schema: pa.Schema
) -> Column:
    """Compute a struct column from ``text`` with an Arrow UDF. ``func`` maps a list of texts to one tuple per text."""
    prepare_workers(spark)

    @arrow_udf(from_arrow_schema(schema))
    def text_udf(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[chunk].to_pylist()), pa.struct(schema))
            for chunk in chunks(texts)
        ]
        return pa.chunked_array(results, pa.struct(schema)).combine_chunks()

    # Mark the UDF nondeterministic so that a downstream filter on its result does not evaluate it a second time.
    return text_udf.asNondeterministic()(sanitized_text())


def add_text_columns(
    documents: DataFrame,
    func: Callable[[list[str]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``text``."""
    return with_struct_fields(
        documents, apply_text_udf(documents.sparkSession, func, schema)
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with a bounded amount of ``text``."""
    return (batch[chunk] for batch in batches for chunk in chunks(batch["text"]))


def chunks(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return consecutive slices of ``texts`` of about ``target_bytes`` each. A longer text is never split."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // target_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])
