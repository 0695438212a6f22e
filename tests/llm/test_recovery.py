"""Test that operators that shuffle return the same results when shuffle output is lost and recomputed."""

import pytest

from tests.llm.corpora import BYTE_BPE, documents, apply_random_edits, generate_text
from tests.support.failures import losing_shuffle_output
from tests.support.tables import assert_same_rows
from vacancylens.llm.decontamination import find_contamination
from vacancylens.llm.divergence import AuditSettings, audit_sources
from vacancylens.llm.jaccard_join import group_similar
from vacancylens.llm.packing import split_into_pieces, pack_pieces
from vacancylens.llm.resampling import rank_documents
from vacancylens.llm.secret_rules import SecretRule
from vacancylens.llm.secret_scan import BlobLedger
from vacancylens.llm.token_shards import read_stored_documents, write_token_shards
from vacancylens.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from vacancylens.sources.scratch import new_scratch_path

TEXTS = [
    apply_random_edits(generate_text(60 + n % 50, n % 50), n % 2, n) for n in range(200)
]


def packed(corpus):
    encoder = DocumentEncoder(
        corpus.sparkSession, resolve_tokenizer_path(BYTE_BPE), end_id=0
    )
    return pack_pieces(
        split_into_pieces(corpus, encoder, capacity=256),
        capacity=256,
        per_task=10,
        n_pieces=300,
    )


def stored(corpus):
    spark = corpus.sparkSession
    output_dir = new_scratch_path(corpus.sparkSession, "shards")
    write_token_shards(
        corpus,
        output_dir,
        DocumentEncoder(spark, resolve_tokenizer_path(BYTE_BPE), end_id=0),
    )
    return read_stored_documents(spark, output_dir)


def contaminated(corpus):
    return find_contamination(
        corpus, corpus.filter("doc_id < 10").withColumnRenamed("doc_id", "item_id")
    )


def resampled(corpus):
    return rank_documents(corpus, corpus.filter("doc_id < 10"))


def scanned(corpus):
    ledger = BlobLedger(
        corpus.sparkSession, new_scratch_path(corpus.sparkSession, "ledger")
    )
    return ledger.scan(corpus, [SecretRule("word", "thing")]).versions


def audited(corpus):
    audit = audit_sources(
        corpus.withColumn("source", corpus.doc_id % 5), AuditSettings(min_documents=10)
    )
    return audit.distances.union(audit.terms)


@pytest.mark.parametrize(
    "operator",
    [packed, stored, contaminated, group_similar, resampled, scanned, audited],
    ids=lambda f: f.__name__,
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, configure, operator):
    rows = list(enumerate(TEXTS))
    expected = operator(documents(spark, rows)).collect()
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    with losing_shuffle_output(spark):
        actual = operator(documents(spark, rows)).collect()
    assert_same_rows(actual, expected)
