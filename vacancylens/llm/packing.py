"""Pack documents into fixed-length training sequences using sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with a gap of g unused tokens. Each piece is assigned to the sequence that
minimises the sum of N(g) squared. This keeps gaps of all sizes available, so later pieces tend to find an exact fit.
Pieces are processed longest first, and a new sequence is opened only when a piece fits in no existing one.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    octet_length,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from vacancylens.distributed.workers import map_batches
from vacancylens.llm.documents import doc_id, sanitized_text
from vacancylens.llm.tokenizing import DocumentEncoder, ids_to_binary
from vacancylens.sources.scratch import staged

SEQUENCE_LENGTH = 2048

# Target number of pieces packed per task. Each task wastes about one sequence of capacity.
PIECES_PER_TASK = 50_000

PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def split_into_pieces(
    documents: DataFrame, encoder: DocumentEncoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents into ``(doc_id, piece, start, length, ids)`` rows, splitting only those over ``capacity``.

    Every piece except the first has exactly ``capacity`` tokens. ``ids`` holds little-endian unsigned 32-bit integers.
    A null or empty text encodes to just the end-of-document token. Each row is treated as a separate document, even
    if its id is null or duplicated. Other columns are ignored.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, doc_offsets in encoder.encode(batches):
            n_pieces = -(-np.diff(doc_offsets) // capacity)
            row_idx = np.repeat(np.arange(len(batch)), n_pieces)
            pieces_after = np.cumsum(n_pieces)[row_idx] - 1 - np.arange(len(row_idx))
            piece_offsets = np.concatenate(
                [[0], doc_offsets[row_idx + 1] - pieces_after * capacity]
            )
            piece_idx = n_pieces[row_idx] - 1 - pieces_after
            start = piece_offsets[:-1] - doc_offsets[row_idx]
            yield pa.record_batch(
                [
                    batch["doc_id"].take(row_idx),
                    piece_idx,
                    start,
                    np.diff(piece_offsets),
                    ids_to_binary(token_ids, piece_offsets),
                ],
                PIECES_SCHEMA,
            )

    return map_batches(
        documents.select(doc_id(), sanitized_text()), split_batches, PIECES_SCHEMA
    )


def estimate_max_pieces(documents: DataFrame, capacity: int = SEQUENCE_LENGTH) -> int:
    """Return an upper bound on the piece count without tokenizing, assuming each token spans at least one byte."""
    return (
        documents.agg(
            F.sum(floor(octet_length(sanitized_text()) / capacity) + 1)
        ).first()[0]
        or 0
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    per_task: int = PIECES_PER_TASK,
    n_pieces: int | None = None,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    A ``length`` outside 1 to ``capacity`` raises an error. All other columns are passed through, so drop ``ids`` if
    only the layout is needed. Duplicate rows are packed separately, and empty input produces no sequences. The input
    is materialised and counted first unless an ``n_pieces`` estimate is given, which only determines the number of
    tasks. If several gaps give the same sum of squares, the smallest is used.
    """
    pieces = pieces.drop("sequence_id", "offset")
    if n_pieces is None:
        pieces = staged(pieces)
        n_pieces = pieces.count()
    # Round-robin partitioning gives each task the same distribution of lengths. Break ties by row hash so that a
    # retried task produces the same sequences.
    partitioned = (
        pieces.repartition(max(1, math.ceil(n_pieces / per_task)))
        .sortWithinPartitions(
            desc("length"), xxhash64(*(pieces[i] for i in range(len(pieces.columns))))
        )
        .withColumn("sequence_id", shiftleft(spark_partition_id().cast("long"), 32))
    )
    schema = to_arrow_schema(partitioned.schema).append(pa.field("offset", pa.int64()))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity)
        for batch in batches:
            *columns, base_id = batch.columns
            local_ids, offsets = np.array(
                [packer.place(length) for length in batch["length"].to_pylist()]
            ).T
            yield pa.record_batch(
                [*columns, base_id.to_numpy() + local_ids, offsets], schema
            )

    return map_batches(partitioned, pack_partition, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one ``(sequence_id, ids, doc_ids, lengths)`` training row per sequence, with pieces ordered by offset."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


class SumOfSquaresPacker:
    """Bin packer that tracks the open sequences of one task, indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._counts = np.zeros(capacity, np.int64)
        self._sequences = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset within it."""
        if not length or not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of length {length} does not fit sequences of {self.capacity}"
            )
        if gap := self._best_gap(length):
            sequence_idx = self._sequences[gap].pop()
            self._counts[gap] -= 1
        else:
            sequence_idx, gap = self.opened, self.capacity
            self.opened += 1
        if gap > length:
            self._sequences[gap - length].append(sequence_idx)
            self._counts[gap - length] += 1
        return sequence_idx, self.capacity - gap

    def _best_gap(self, length: int) -> int | None:
        """Return the gap that minimises the sum of squares, the smallest on ties. The sum excludes full sequences."""
        gaps = length + np.flatnonzero(self._counts[length:])
        if not len(gaps):
            return None
        cost_deltas = (
            1
            - 2 * self._counts[gaps]
            + (gaps > length) * (2 * self._counts[gaps - length] + 1)
        )
        return int(gaps[cost_deltas.argmin()])
