"""Document lengths from flat token files that have no index, only an end-of-document id after each document.

Files are split into blocks, which tasks scan independently. The start offset of a block's first document and the number
of preceding documents come from a prefix scan over one summary row per block. Each byte is read once.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, explode, expr, lit, sequence

from vacancylens.distributed.joins import join_small_lookup, get_shuffle_partitions
from vacancylens.distributed.ordering import (
    with_range_slices,
    with_previous_row,
    with_running_total,
)
from vacancylens.distributed.workers import map_batches
from vacancylens.sources.filesystem import escape_glob
from vacancylens.sources.scratch import staged
from vacancylens.sources.task_files import resolve_arrow_path

BLOCK_TOKENS = 2**22

# ``block`` is the offset of the block's first token. ``rank`` numbers its document ends; rank 0 has a null ``start``.
DOCUMENT_ENDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "block": pa.int64(),
        "rank": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "terminated": pa.bool_(),
    }
)


def count_document_tokens(
    spark: SparkSession,
    folder: str,
    separator_id: int,
    id_type: str = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``(path, doc_no, start, n_tokens, terminated)`` for each document in the files that match ``pattern``.

    Each file is an array of the NumPy dtype ``id_type``. ``doc_no`` and ``start`` are the zero-based document index and
    token offset within the file. ``n_tokens`` includes the separator, so an empty document has length 1. Tokens after a
    file's last separator form a final document with ``terminated`` false. Trailing bytes too short for a token id are
    ignored, and an empty file or folder produces no rows.
    """
    id_type = np.dtype(id_type)
    files_df = spark.read.load(
        escape_glob(folder),
        "binaryFile",
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    blocks_df = (
        files_df.select(
            "path", expr(f"length div {id_type.itemsize}").alias("file_tokens")
        )
        .filter(col("file_tokens") > 0)
        .withColumn(
            "block",
            explode(sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))),
        )
    )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            remaining = row["file_tokens"] - row["block"]
            ids = _read_ids(
                row["path"], id_type, row["block"], min(remaining, block_tokens)
            )
            yield _find_document_ends(
                row["path"],
                row["block"],
                ids == separator_id,
                ends_file=remaining <= block_tokens,
            )

    ends_df = staged(
        map_batches(
            blocks_df.repartition(get_shuffle_partitions(blocks_df)),
            scan_blocks,
            DOCUMENT_ENDS_SCHEMA,
        )
    )
    start = coalesce("start", "carried_start")
    return join_small_lookup(
        ends_df, _compute_block_offsets(ends_df), ["path", "block"]
    ).select(
        "path",
        (col("documents_before") + col("rank")).alias("doc_no"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        "terminated",
    )


def summarize_by_file(counts_df: DataFrame) -> DataFrame:
    """Return each file's document count, token count, maximum document length, and whether it ends mid-document."""
    return counts_df.groupBy("path").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
        (~every("terminated")).alias("cut_off"),
    )


def _read_ids(location: str, id_type: np.dtype, offset: int, count: int) -> np.ndarray:
    fs, path = resolve_arrow_path(location)
    with fs.open_input_file(path) as source:
        return np.frombuffer(
            source.read_at(count * id_type.itemsize, offset * id_type.itemsize),
            id_type,
            count,
        )


def _find_document_ends(
    path: str, block_offset: int, is_separator: np.ndarray, ends_file: bool
) -> pa.RecordBatch:
    last_token_indexes = np.flatnonzero(is_separator)
    if ends_file and not is_separator[-1]:
        last_token_indexes = np.append(last_token_indexes, len(is_separator) - 1)
    ranks = np.arange(len(last_token_indexes))
    ends = block_offset + last_token_indexes + 1
    starts = pa.array(np.roll(ends, 1), mask=ranks == 0)
    columns = [
        pa.repeat(path, len(ends)),
        pa.repeat(block_offset, len(ends)),
        ranks,
        starts,
        ends,
        is_separator[last_token_indexes],
    ]
    return pa.record_batch(columns, DOCUMENT_ENDS_SCHEMA)


def _compute_block_offsets(ends_df: DataFrame) -> DataFrame:
    """Prefix-scan the blocks that contain a document end to get each one's prior document count and prior end offset."""
    summaries_df = ends_df.groupBy("path", "block").agg(
        F.count("*").alias("n_ends"), F.max("end").alias("last_end")
    )
    lagged_df = with_previous_row(
        with_range_slices(summaries_df, ["path"], ["block"]),
        ["path"],
        ["block"],
        ["last_end"],
    )
    return with_running_total(lagged_df, ["path"], ["block"], col("n_ends")).select(
        "path",
        "block",
        (col("running_total") - col("n_ends")).alias("documents_before"),
        coalesce("previous.last_end", lit(0)).alias("carried_start"),
    )
