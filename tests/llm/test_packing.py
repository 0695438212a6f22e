import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpora import (
    BYTE_BPE,
    documents,
    edge_case_rows,
    encode_texts,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, read_rows
from vacancylens.llm import queries
from vacancylens.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from vacancylens.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path


def expected_pieces(rows, capacity):
    for (doc_id, _), ids in zip(
        rows, encode_texts(BYTE_BPE, [text for _, text in rows], 0)
    ):
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_sequences(packed_rows, capacity):
    """Group pieces by sequence ID, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total <= capacity
    return sequences


def test_placement_minimizes_sum_of_squares():
    capacity = 20
    rng = random.Random(0)
    free_space = {}
    packer = SumOfSquaresPacker(capacity)

    def placement_cost(sequence, length):
        counts = Counter(
            {**free_space, sequence: free_space[sequence] - length}.values()
        )
        return sum(count**2 for free, count in counts.items() if free)

    for length in (rng.randint(1, capacity) for _ in range(600)):
        candidates = [
            (placement_cost(sequence, length), free)
            for sequence, free in free_space.items()
            if free >= length
        ]
        sequence, offset = packer.place(length)
        if candidates:
            assert (placement_cost(sequence, length), free_space[sequence]) == min(
                candidates
            )
        else:
            assert sequence not in free_space
        assert offset == capacity - free_space.get(sequence, capacity)
        free_space[sequence] = capacity - offset - length


@pytest.mark.parametrize("length", [None, 0, -1, 21])
def test_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="does not fit"):
        SumOfSquaresPacker(20).place(length)


def test_corpus_packing_is_lossless_and_near_optimal(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_folder, "documents")
    ]
    packed_rows = queries.packed_pieces(spark, sample_folder).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 2048)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert len(validate_sequences(packed_rows, 2048)) <= 1.005 * math.ceil(
        sum(row.length for row in packed_rows) / 2048
    )


def test_packs_edge_cases_across_multiple_tasks(spark):
    rows = [*edge_case_rows(), (30, " a" * 63), (31, " a" * 64), (32, " a" * 127)]
    encoder = DocumentEncoder(spark, resolve_tokenizer_path(BYTE_BPE), end_id=0)
    pieces_df = split_into_pieces(
        with_conflicting_columns(documents(spark, rows)), encoder, capacity=64
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("offset", pieces_df.piece), capacity=64, per_task=500
    )
    actual = packed_df.collect()
    assert_same_rows([row[:5] for row in actual], expected_pieces(rows, 64))
    expected = {
        key: b"".join(row.ids for row in pieces)
        for key, pieces in validate_sequences(actual, 64).items()
    }
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == expected
    )


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_pieces(queries.encode_byte_bpe_pieces(documents(spark, []))).collect()
        == []
    )
