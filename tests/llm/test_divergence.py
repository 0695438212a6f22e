import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns
from tests.support.tables import assert_same_rows
from vacancylens.llm import divergence, queries
from vacancylens.llm.divergence import AuditSettings, audit_sources

SMALL_AUDIT_SETTINGS = AuditSettings(min_documents=4, top_terms=3)


def reference_audit(rows, settings):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_shares(counts, vocabulary):
        total = sum(counts[term] + settings.smoothing for term in vocabulary)
        return {
            term: 1 + settings.scale * (counts[term] + settings.smoothing) // total
            for term in vocabulary
        }

    def rank_by_score(group, scores):
        sorted_items = sorted(
            scores.items(), key=lambda item: (-item[1], item[0].encode())
        )
        return [(*group, *item, rank) for rank, item in enumerate(sorted_items, 1)]

    distances, top_terms = [], []
    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term for term, n in doc_freqs[lang].items() if n >= settings.min_documents
        ]
        overall_shares = compute_shares(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        shares_by_source = {
            source: compute_shares(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, shares in shares_by_source.items():
            l1_distances = {
                other: sum(
                    abs(shares[t] - shares_by_source[other][t]) for t in vocabulary
                )
                for other in shares_by_source.keys() - {source}
            }
            excess_shares = {
                t.decode(): shares[t] - overall_shares[t]
                for t in vocabulary
                if counts_by_source[source][t] and shares[t] > overall_shares[t]
            }
            distances += rank_by_score((lang, source), l1_distances)
            top_terms += rank_by_score((lang, source), excess_shares)[
                : settings.top_terms
            ]
    return distances, top_terms


def make_mixed_corpus():
    """Build rows with per-source term distributions, near-threshold terms, tied terms and sources, and groups with no terms."""
    rng = random.Random(0)
    vocabulary = [
        prefix + suffix for prefix in "abcÉé漢" for suffix in ("", *"mnopqrstuvXYZ")
    ]
    rows = []
    for n in range(150):
        source = rng.choice(["web", "web", "web", "books", "news", "forum", "", None])
        weights = [
            1 / (1 + (i + len(source or "")) % len(vocabulary)) ** 1.5
            for i in range(len(vocabulary))
        ]
        rows.append(
            (
                n,
                "1,".join(rng.choices(vocabulary, weights, k=12)),
                rng.choice(["aa", "bb", None]),
                source,
            )
        )
    return [
        *rows,
        *((doc_id, text, "aa", "odd") for doc_id, text in edge_case_rows()),
        *[
            (1, "tied 🙂 \uffee zebra ärger", "aa", tied_source)
            for tied_source in ("🙂", "\uffee")
        ]
        * 4,
        (2, None, "aa", "silent"),
        *[(3, "too rare", "cc", source) for source in ("one", "other")],
        *[(4, "all alone", "dd", "only")] * 5,
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SMALL_AUDIT_SETTINGS,
        replace(SMALL_AUDIT_SETTINGS, digest_bits=7, block_sources=3, slice_terms=8),
        replace(SMALL_AUDIT_SETTINGS, digest_bits=0, scale=7),
    ],
    ids=["wide digests", "collisions and many tiles", "one digest"],
)
def test_edge_case_rows_match_brute_force(spark, request, settings):
    if settings.block_sources < SMALL_AUDIT_SETTINGS.block_sources:
        request.getfixturevalue("as_if_large")
    rows = make_mixed_corpus()
    audit = audit_sources(with_conflicting_columns(documents(spark, rows)), settings)
    for actual, expected in zip(audit, reference_audit(rows, settings)):
        assert_same_rows(actual, expected)


def test_sample_corpus_matches_reference_sql(spark, sample_folder):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_folder}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.SOURCE_DIVERGENCE_SQL).fetchall()
    assert {row[2] for row in expected} == {"pair", "term"}
    assert_same_rows(queries.source_divergence(spark, sample_folder), expected)


def test_term_share_is_exact_for_trillions_of_words(spark):
    count = 3 * 10**12 + 1
    total = 2 * 10**13 + 7
    n_terms = 10**8
    share = divergence._term_share(lit(count), lit(total), AuditSettings())
    [actual] = spark.range(n_terms, n_terms + 1).toDF("n_terms").select(share).first()
    assert actual == 1 + 10**9 * (count + 5) // (total + 5 * n_terms)


def test_empty_input_produces_empty_output(spark):
    assert [df.collect() for df in audit_sources(documents(spark, []))] == [[], []]
