import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import (
    WORD_BPE,
    documents,
    edge_case_rows,
    encode_texts,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, read_rows
from vacancylens.llm import queries
from vacancylens.llm.token_shards import (
    TokenShard,
    read_manifest,
    read_stored_documents,
    write_token_shards,
)
from vacancylens.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path


def test_corpus_round_trips_in_doc_id_order(spark, sample_folder):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"])
            for row in read_rows(sample_folder, "documents")
        )
    )
    token_ids = encode_texts(WORD_BPE, texts, 2)
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in token_ids]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert_same_rows(queries.stored_token_checksums(spark, sample_folder), expected)


@pytest.mark.parametrize(
    "end_id, id_type, length", [(2, np.uint16, 16), (70_000, np.uint32, 1)]
)
def test_edge_cases_round_trip_with_zero_copy_reads(
    spark, configure, tmp_path, end_id, id_type, length
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows, output_dir = [*edge_case_rows(), (30, "# ##a # holds the end id")], str(
        tmp_path / "two words"
    )
    encoder = DocumentEncoder(spark, resolve_tokenizer_path(WORD_BPE), end_id)
    write_token_shards(
        with_conflicting_columns(documents(spark, rows)),
        output_dir,
        encoder,
        length,
        shards=3,
    )
    # Simulate an orphaned partial file left by a lost executor.
    (tmp_path / "two words" / "shard-000001-lost.arrows").write_bytes(b"cut off")

    actual = read_stored_documents(spark, output_dir).orderBy("start").collect()
    expected = zip(
        [doc_id for doc_id, _ in rows],
        encode_texts(WORD_BPE, [text for _, text in rows], end_id),
    )
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual],
        expected,
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    files = [
        row.file
        for row in read_manifest(spark, output_dir).orderBy("shard_no").collect()
    ]
    allocated_before = pa.total_allocated_bytes()
    shards = [TokenShard(f"{output_dir}/{name}") for name in files]
    sequences = [shard[i] for shard in shards for i in range(len(shard))]
    assert len(shards) > 1 and pa.total_allocated_bytes() <= allocated_before
    assert all(
        ids.dtype == id_type and len(ids) == len(mask) == length
        for ids, mask in sequences
    )
    unpadded = np.concatenate([ids[mask.to_pylist()] for ids, mask in sequences])
    assert unpadded.astype("<u4").tobytes() == b"".join(row.ids for row in actual)


def test_empty_dataset_round_trips_and_is_not_overwritten(spark, tmp_path):
    encoder = DocumentEncoder(spark, resolve_tokenizer_path(WORD_BPE), 2)
    write_token_shards(documents(spark, []), str(tmp_path), encoder)
    assert read_stored_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="exists"):
        write_token_shards(documents(spark, [(1, "a")]), str(tmp_path), encoder)
