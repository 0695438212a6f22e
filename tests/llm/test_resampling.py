import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    SYLLABLES_BY_LANGUAGE,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, read_rows
from vacancylens.llm import queries
from vacancylens.llm.head_vocabulary import HeadVocabulary
from vacancylens.llm.resampling import (
    ResamplingConfig,
    HashedNgramFeatures,
    rank_documents,
    resample,
)

REPORT_COLUMNS = "doc_id", "n_features", "weight", "score", "rank"


def word_ngrams(text, n):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    return [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]


def reference_scores(
    rows, target_texts, config=ResamplingConfig(), features=HashedNgramFeatures()
):
    n_buckets = features.n_buckets

    def hash_ngrams(text):
        return [
            zlib.crc32(ngram) % n_buckets
            for n in range(features.longest_run)
            for ngram in word_ngrams(text, n + 1)
        ]

    corpus_counts, target_counts = (
        Counter(b for text in texts for b in hash_ngrams(text))
        for texts in ([t for _, t in rows], target_texts)
    )
    corpus_total = corpus_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    ratios = [
        (target_counts[bucket] + 1)
        * corpus_total
        / ((corpus_counts[bucket] + 1) * target_total)
        for bucket in range(n_buckets)
    ]
    scored = []
    for doc_id, text in rows:
        doc_buckets = hash_ngrams(text)
        weight = sum(
            math.floor(1000 * math.log(ratios[bucket])) for bucket in doc_buckets
        )
        digest = hashlib.sha256(
            f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        scored.append([doc_id, len(doc_buckets), weight, weight + noise, None])
    eligible = [
        row
        for row, (_, text) in zip(scored, rows)
        if len(word_ngrams(text, 1)) >= config.min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(
        eligible[: int(Fraction(str(config.share)) * len(eligible))], 1
    ):
        row[4] = rank
    return scored


WORD_STRATEGY = st.sampled_from(
    ["a", "Be", "é", "漢字", "0", "x" * 64, "y" * 65, "İ", "\x00", "_", "\u00a0"]
)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(WORD_STRATEGY | st.text(max_size=4)).map(" ".join), max_size=5),
    st.integers(0, 6),
)
def test_head_and_tail_ngram_checksums_match_crc32(texts, vocab_size):
    words = ["a", "be", "x" * 64, "é", "漢字", "0"][:vocab_size]
    vocabulary = HeadVocabulary(
        words, [("a", "be"), ("be", "a"), ("a", "a"), ("é", "0"), ("a", "unknown")]
    )
    for n, (text_indices, checksums) in enumerate(vocabulary.checksums(texts, 4), 1):
        expected = [
            (i, zlib.crc32(ngram))
            for i, text in enumerate(texts)
            for ngram in word_ngrams(text, n)
        ]
        assert list(zip(text_indices.tolist(), checksums.tolist())) == expected


@pytest.mark.parametrize(
    "draw, features",
    [
        (ResamplingConfig(share=0.3), HashedNgramFeatures()),
        (
            ResamplingConfig(1, min_words=0, seed=7),
            HashedNgramFeatures(2, n_buckets=97, head_size=5),
        ),
    ],
)
def test_edge_cases_match_reference(spark, as_if_large, draw, features):
    rows = [
        *edge_case_rows(),
        *(
            (100 + n, generate_text(15 + n, n, "bb" if n % 3 else "aa"))
            for n in range(40)
        ),
    ]
    target_texts = [generate_text(300, "target", "bb"), None, "", "one", "one"]
    corpus, target_df = (
        with_conflicting_columns(documents(spark, data))
        for data in (rows, enumerate(target_texts))
    )
    ranks_df = rank_documents(corpus, target_df, draw, features)
    assert_same_rows(
        ranks_df.select(*REPORT_COLUMNS),
        reference_scores(rows, target_texts, draw, features),
    )


def test_corpus_matches_reference(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_folder, "documents")
    ]
    target_texts = [row["text"] for row in read_rows(sample_folder, "benchmark")]
    assert_same_rows(
        queries.resampling_ranks(spark, sample_folder),
        reference_scores(rows, target_texts),
    )


def test_ties_are_broken_by_smallest_doc_id(spark, monkeypatch):
    monkeypatch.setattr("vacancylens.llm.resampling._gumbel_noise", lambda seed: lit(0))
    corpus = documents(
        spark,
        [(doc_id, generate_text(30, "same")) for doc_id in (None, *range(99, 0, -1))],
    )
    sampled_df = (
        rank_documents(corpus, corpus).select("doc_id", "rank").dropna(subset="rank")
    )
    assert_same_rows(sampled_df, [(n, n) for n in range(1, 6)])


def test_resample_returns_unmodified_rows_matching_target_vocabulary(spark):
    def make_text(n_words, seed, language):
        return " ".join(
            random.Random(seed).choices(SYLLABLES_BY_LANGUAGE[language], k=n_words)
        )

    rows = [
        (n, make_text(80, n, language), language)
        for n, language in enumerate(["aa", "aa", "aa", "cc"] * 10)
    ]
    corpus = with_conflicting_columns(documents(spark, rows + rows[:4]))
    sampled_df = resample(
        corpus,
        documents(spark, [(0, make_text(2_000, "target", "cc"))]),
        ResamplingConfig(share=0.25),
    )
    assert_same_rows(sampled_df, corpus.filter("lang = 'cc'"))


def test_handles_empty_corpus_or_target(spark):
    rows = [(1, generate_text(30, 1))]
    empty_df = documents(spark, [])
    corpus = documents(spark, rows)
    assert resample(empty_df, corpus).collect() == []
    assert_same_rows(
        rank_documents(corpus, empty_df).select(*REPORT_COLUMNS),
        reference_scores(rows, []),
    )
