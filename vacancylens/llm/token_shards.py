"""Token ids stored as Arrow stream files of fixed-length sequences, which a trainer can memory-map and index.

A dataset is a folder of ``.arrows`` shards and a Parquet ``manifest`` that lists them in order. Within a shard,
documents are packed contiguously across sequences, and only the last sequence is padded. Each row has

- ``input_ids``: a fixed-size list of uint16, or of uint32 if the vocabulary needs it;
- ``attention_mask``: a fixed-size list of bits, false on padding;
- ``doc_ids`` and ``doc_ends``: the documents that end in this sequence, and the exclusive end offset of each.

Every task attempt writes to a unique file name, and the manifest is committed last. Orphan files from lost executors
are therefore never listed, and a folder without a manifest is not a valid dataset.
"""

import bisect
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from vacancylens.distributed.joins import row_hash, get_shuffle_partitions
from vacancylens.distributed.workers import map_batches, to_record_batch
from vacancylens.llm.documents import doc_id, sanitized_text
from vacancylens.llm.tokenizing import ID_TYPE, DocumentEncoder, ids_to_binary
from vacancylens.sources.filesystem import join_path, escape_glob, qualify_path
from vacancylens.sources.task_files import resolve_arrow_path

SEQUENCE_LENGTH = 2048
PADDING_ID = 0

MANIFEST_SCHEMA = pa.schema(
    {
        "shard_no": pa.int32(),
        "file": pa.string(),
        "n_sequences": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
STORED_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_shards(
    documents: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    sequence_length: int = SEQUENCE_LENGTH,
    shards: int | None = None,
) -> None:
    """Tokenize the documents into a new dataset, in ascending ``doc_id`` order. Fails if the dataset already exists.

    Writes up to ``shards`` files, by default one per shuffle partition. A null or empty text is encoded as just the
    end-of-document id. Every row is written: null ids sort first, and ties on id are broken by text hash. Empty input
    produces a dataset with no shards. Other columns are ignored.
    """
    folder = qualify_path(documents.sparkSession, folder)
    schema = build_shard_schema(
        sequence_length, pa.uint16() if encoder.largest_id < 2**16 else pa.uint32()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _sequences(encoder.encode(batches), schema)
        if (first_batch := next(sequences, None)) is not None:
            yield to_record_batch(
                [_write_shard(folder, chain([first_batch], sequences), schema)],
                MANIFEST_SCHEMA,
            )

    sorted_df = (
        documents.select(doc_id(), sanitized_text())
        .withColumns({"text_hash": xxhash64("text"), "copy_hash": row_hash()})
        .repartitionByRange(
            shards or get_shuffle_partitions(documents),
            "doc_id",
            "text_hash",
            "copy_hash",
        )
        .sortWithinPartitions("doc_id", "text_hash")
    )
    map_batches(sorted_df, write_partition, MANIFEST_SCHEMA).write.parquet(
        join_path(folder, "manifest")
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with ``tokens_before``, the total token count of all earlier shards."""
    manifest_df = spark.read.parquet(escape_glob(join_path(folder, "manifest")))
    return manifest_df.withColumn(
        "tokens_before",
        F.sum("n_tokens").over(Window.orderBy("shard_no")) - col("n_tokens"),
    )


def read_stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct ``(doc_id, start, n_tokens, ids)`` for each document from the dataset's files alone.

    ``start`` is the document's token offset in the dataset, and ``ids`` holds little-endian unsigned 32-bit integers.
    """
    folder = qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = resolve_arrow_path(join_path(folder, shard["file"]))
            with fs.open_input_stream(path) as source:
                yield from _iter_shard_documents(
                    pa.ipc.open_stream(source), shard["tokens_before"]
                )

    manifest_df = read_manifest(spark, folder)
    return map_batches(
        manifest_df.repartition(max(1, manifest_df.count())),
        read_shards,
        STORED_DOCUMENTS_SCHEMA,
    )


class TokenShard:
    """Random access to the sequences of one shard. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, location: str):
        fs, path = resolve_arrow_path(location)
        with fs.open_input_file(path) as source:
            self._batches = list(pa.ipc.open_stream(source))
        self._firsts = [0, *accumulate(map(len, self._batches))]

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return read-only views of a sequence's token ids and attention mask."""
        index = range(len(self))[index]
        batch_index = bisect.bisect_right(self._firsts, index) - 1
        batch = self._batches[batch_index]
        row_index = index - self._firsts[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row_index].values,
        )


def build_shard_schema(sequence_length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema(
        {
            "input_ids": pa.list_(id_type, sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
    )


def _write_shard(
    folder: str, sequences: Iterable[pa.RecordBatch], schema: pa.Schema
) -> tuple[int, str, int, int]:
    shard_no = TaskContext.get().partitionId()
    file_name = f"shard-{shard_no:06d}-{uuid.uuid4().hex[:12]}.arrows"
    fs, path = resolve_arrow_path(folder)
    fs.create_dir(path)
    n_sequences = n_tokens = 0
    with fs.open_output_stream(join_path(path, file_name)) as sink, pa.ipc.new_stream(
        sink, schema
    ) as writer:
        for batch in sequences:
            writer.write_batch(batch)
            n_sequences += len(batch)
            n_tokens += batch["attention_mask"].values.true_count
    return shard_no, file_name, n_sequences, n_tokens


def _sequences(
    encoded_batches: Iterable[tuple[pa.RecordBatch, np.ndarray, np.ndarray]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Pack encoded documents into batches of fixed-length sequences, carrying leftover tokens into the next batch."""
    sequence_length = schema.field("input_ids").type.list_size
    ids = np.empty(0, ID_TYPE)
    ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch, new_ids, offsets in encoded_batches:
        ends = np.concatenate([ends, len(ids) + offsets[1:]])
        ids = np.concatenate([ids, new_ids])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        if n_packed_tokens := len(ids) - len(ids) % sequence_length:
            n_complete_docs = np.searchsorted(ends, n_packed_tokens, side="right")
            yield _build_sequence_batch(
                ids[:n_packed_tokens],
                ends[:n_complete_docs],
                doc_ids[:n_complete_docs],
                schema,
            )
            ids = ids[n_packed_tokens:]
            ends = ends[n_complete_docs:] - n_packed_tokens
            doc_ids = doc_ids[n_complete_docs:]
    if len(ids):
        yield _build_sequence_batch(ids, ends, doc_ids, schema)


def _build_sequence_batch(
    ids: np.ndarray, ends: np.ndarray, doc_ids: pa.Array, schema: pa.Schema
) -> pa.RecordBatch:
    list_type = schema.field("input_ids").type
    sequence_length = list_type.list_size
    padded_ids = np.pad(
        ids, (0, -len(ids) % sequence_length), constant_values=PADDING_ID
    )
    list_offsets = np.searchsorted(
        ends, np.arange(0, len(padded_ids) + 1, sequence_length), side="right"
    )
    columns = [
        pa.FixedSizeListArray.from_arrays(
            pa.array(padded_ids, list_type.value_type), sequence_length
        ),
        pa.FixedSizeListArray.from_arrays(
            pa.array(np.arange(len(padded_ids)) < len(ids)), sequence_length
        ),
        pa.ListArray.from_arrays(list_offsets, doc_ids),
        pa.ListArray.from_arrays(
            list_offsets, pa.array((ends - 1) % sequence_length + 1, pa.int32())
        ),
    ]
    return pa.record_batch(columns, schema)


def _iter_shard_documents(
    sequences: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Yield the documents of one shard, whose first token is at offset ``start`` in the dataset."""
    leftover_ids = np.empty(0, ID_TYPE)
    for batch in sequences:
        unpadded_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        ids = np.concatenate([leftover_ids, unpadded_ids.to_numpy()])
        sequence_starts = (
            pc.list_parent_indices(batch["doc_ends"]).to_numpy()
            * batch["input_ids"].type.list_size
        )
        offsets = np.concatenate(
            [
                [0],
                len(leftover_ids)
                + sequence_starts
                + batch["doc_ends"].flatten().to_numpy(),
            ]
        )
        columns = [
            batch["doc_ids"].flatten(),
            start + offsets[:-1],
            np.diff(offsets),
            ids_to_binary(ids, offsets),
        ]
        yield pa.record_batch(columns, STORED_DOCUMENTS_SCHEMA)
        leftover_ids = ids[offsets[-1] :]
        start = start + offsets[-1]
