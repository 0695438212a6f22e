from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    BYTE_BPE,
    SYLLABLES_BY_LANGUAGE,
    documents,
    edge_case_rows,
    generate_text,
    encode_texts,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows
from vacancylens.llm.documents import DOCUMENTS_SCHEMA

# Synthetic benchmark question.
BENCHMARK_QUESTION = generate_text(25, "question")


@pytest.fixture
def data_folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_folder, tmp_path):
    clean_rows = [
        (n, generate_text(150, n, language), language)
        for n, language in enumerate(list(SYLLABLES_BY_LANGUAGE) * 10)
    ]
    # The email address and token are fake.
    dirty_rows = [
        (100, "404 ... 500", "aa"),
        (101, clean_rows[0][1], "aa"),
        (102, f"{clean_rows[3][1]} thing", "aa"),
        (103, f"{generate_text(100, 'leak')} {BENCHMARK_QUESTION}", "aa"),
        (
            104,
            f"{generate_text(100, 'private')} jo@mail.example.com token=3f9a1c07be52d846a0c1e97b",
            None,
        ),
    ]
    documents(spark, clean_rows + dirty_rows).write.parquet(
        f"{data_folder}/documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, data_folder, str(tmp_path / "out"))

    stage_outputs = [
        pq.read_table(tmp_path / "out" / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    remaining_dirty_ids = [[101, 102, 103, 104], [103, 104], [104], [104]]
    assert [sorted(row["doc_id"] for row in rows) for rows in stage_outputs] == [
        [*range(30), *ids] for ids in remaining_dirty_ids
    ]
    assert all(list(rows[0]) == DOCUMENTS_SCHEMA.names for rows in stage_outputs)
    texts = {
        row["doc_id"]: row["text"]
        for row in stage_outputs[-1]
        if row["n_chars"] == len(row["text"])
    }
    masked_text = f"{generate_text(100, 'private')} <EMAIL> token=<CREDENTIAL>"
    assert texts == {
        104: masked_text,
        **{doc_id: text for doc_id, text, _ in clean_rows},
    }
    expected_ids = [
        np.array(token_ids, "<u4").tobytes()
        for token_ids in encode_texts(BYTE_BPE, texts.values(), 0)
    ]
    assert_same_rows(packed_df.select("doc_id", "ids"), zip(texts, expected_ids))


def edge_case_corpus(spark):
    return with_conflicting_columns(documents(spark, edge_case_rows()))


def test_language_stage_without_labels_drops_only_texts_without_letters(
    spark, data_folder
):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, edge_case_corpus(spark), data_folder
    )
    assert_same_rows(
        filtered_df,
        documents(
            spark,
            [row for row in edge_case_rows() if any(map(str.isalpha, row[1] or ""))],
        ),
    )


def test_language_stage_with_labels_classifies_edge_case_rows(spark, data_folder):
    labelled_rows = [
        (100 + n, generate_text(150, n, language), language)
        for n, language in enumerate(list(SYLLABLES_BY_LANGUAGE) * 10)
    ]
    corpus = with_conflicting_columns(
        documents(
            spark,
            [*labelled_rows, *edge_case_rows(), (200, None, "aa"), (201, "12", "dd")],
        )
    )
    actual_counts = Counter(
        row[:2]
        for row in corpus_pipeline.keep_known_languages(
            spark, corpus, data_folder
        ).collect()
    )
    expected_counts = Counter(
        row[:2]
        for row in labelled_rows + edge_case_rows()
        if (row[1] or "").count(" ") > 10
    )
    assert all(actual_counts[row] == count for row, count in expected_counts.items())
    assert all(any(map(str.isalpha, text or "")) for _, text in actual_counts)


def test_deduplication_decontamination_and_masking_handle_edge_case_rows(
    spark, data_folder
):
    deduplicated_df, decontaminated_df, masked_df = (
        stage(spark, edge_case_corpus(spark), data_folder)
        for _, stage in corpus_pipeline.STAGES[1:4]
    )
    assert (
        deduplicated_df.columns
        == decontaminated_df.columns
        == masked_df.columns
        == DOCUMENTS_SCHEMA.names
    )
    assert_same_rows(deduplicated_df, documents(spark, set(edge_case_rows())))
    assert_same_rows(decontaminated_df, documents(spark, edge_case_rows()))
    assert_same_rows(
        masked_df,
        [
            (*row, None, None, None if row[1] is None else len(row[1]))
            for row in edge_case_rows()
        ],
    )


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, data_folder):
    pieces = corpus_pipeline.pack_into_sequences(
        spark, edge_case_corpus(spark), data_folder
    ).collect()
    doc_ids, texts = zip(*edge_case_rows())
    expected = Counter(
        (doc_id, token_id)
        for doc_id, ids in zip(doc_ids, encode_texts(BYTE_BPE, texts, 0))
        for token_id in ids
    )
    assert (
        Counter(
            (row.doc_id, token_id)
            for row in pieces
            for token_id in np.frombuffer(row.ids, "<u4").tolist()
        )
        == expected
    )
    assert sum(row.piece == 0 for row in pieces) == len(texts)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_produces_empty_output(spark, data_folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, []), data_folder
        ).collect()
        == []
    )
