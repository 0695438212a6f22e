import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from tests.support.tables import assert_same_rows
from vacancylens.llm.token_counts import count_document_tokens, summarize_by_file

END = 0x0100

TOKEN_FILES = {
    "random.bin": np.random.default_rng(0).choice([END, 1, 0, 7, 0x0101], 600).tolist()
    + [END],
    "one long 100%.bin": [5] * 300 + [END],
    "empty documents.bin": [END] * 20,
    "cut off.bin": [1, END, 2, 3],
    "no separator.bin": [1] * 50,
    "on block edges.bin": [1] * 6 + [END, END] + [1] * 5 + [END],
    "nested/more.bin": [0, 1, END],
    "nothing.bin": [],
}


def reference_document_spans(file_name, ids):
    start = doc_index = 0
    for end, token in enumerate(ids, start=1):
        if token == END or end == len(ids):
            yield file_name, doc_index, start, end - start, token == END
            start, doc_index = end, doc_index + 1


@pytest.mark.parametrize(
    "id_type, block_tokens", [("<u2", 7), ("<u4", 1), (">u2", 10**6)]
)
def test_token_counts_match_reference(
    spark, tmp_path, as_if_large, id_type, block_tokens
):
    (tmp_path / "nested").mkdir()
    (tmp_path / "notes.txt").write_text("not tokens")
    for name, ids in TOKEN_FILES.items():
        # The extra trailing byte simulates a file truncated mid-token.
        (tmp_path / name).write_bytes(
            np.array(ids, id_type).tobytes() + b"\x01" * (name == "cut off.bin")
        )
    counts_df = count_document_tokens(
        spark, str(tmp_path), END, id_type, block_tokens=block_tokens
    )
    counts_df = counts_df.withColumn(
        "path", substring_index("path", f"{tmp_path}/", -1)
    )
    assert_same_rows(
        counts_df,
        [
            row
            for name, ids in TOKEN_FILES.items()
            for row in reference_document_spans(name, ids)
        ],
    )
    expected_truncated = [
        ("cut off.bin", 2, 4, 2, True),
        ("no separator.bin", 1, 50, 50, True),
    ]
    assert_same_rows(summarize_by_file(counts_df).filter("cut_off"), expected_truncated)


def test_empty_directory_produces_no_documents(spark, tmp_path):
    assert count_document_tokens(spark, str(tmp_path), END).collect() == []
