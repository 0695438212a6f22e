import re

import duckdb
import pytest

from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows
from vacancylens.llm import queries
from vacancylens.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)

# Synthetic benchmark items.
LONG = generate_text(30, "item")
OTHER = generate_text(13, "other item")
BENCHMARK_ITEMS = [
    (10, LONG),
    (9, f"{generate_text(5, 'lead')} {LONG}"),
    (2, OTHER),
    (2, OTHER),
    (3, "Été, then five short words"),
    (4, "solitary"),
    (5, "two words"),
    (6, "la " * 20),
    (None, "nameless item here"),
    (7, None),
    (8, "?!"),
]
TEXTS = [
    f"{generate_text(20, 1)} {LONG.upper()} {generate_text(20, 2)}",
    " ".join(LONG.split()[:12]),
    "_\n".join(LONG.split()[5:18]),
    " ".join(reversed(OTHER.split())),
    f"{OTHER} {generate_text(247, 3)}",
    f"{generate_text(248, 4)} {OTHER}",
    f"{generate_text(30_000, 5)} {OTHER}",
    "été then five short words",
    "ÉTé THEN five-short words; two words two words, solitary",
    "la " * 12,
    "la " * 40,
    "a nameless item here",
    *(apply_random_edits(LONG, n_edits, n_edits) for n_edits in range(1, 8)),
]
ROWS = [*enumerate(TEXTS, start=100), *edge_case_rows(), (None, OTHER), (21, OTHER)]


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(text, min_containment=1.0):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if split_words(item_text)
    ):
        window_size, shingle_size = min(13, len(item_words)), min(3, len(item_words))
        for window in {
            tuple(item_words[i : i + window_size])
            for i in range(len(item_words) - window_size + 1)
        }:
            candidate_starts = {
                i - offset
                for i, word in enumerate(words)
                if word in window
                for offset in range(window_size)
            }
            for start in candidate_starts & set(range(len(words) - window_size + 1)):
                word_matches = [
                    doc_word == item_word
                    for doc_word, item_word in zip(
                        words[start : start + window_size], window
                    )
                ]
                shingle_matches = [
                    all(word_matches[i : i + shingle_size])
                    for i in range(window_size - shingle_size + 1)
                ]
                if sum(shingle_matches) >= min_containment * len(shingle_matches):
                    hit_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    )


@pytest.mark.parametrize(
    "rule",
    [
        ContaminationRule(),
        ContaminationRule(token_bits=8),
        ContaminationRule(min_containment=0.6),
        ContaminationRule(min_containment=0.6, token_bits=1),
    ],
    ids=repr,
)
def test_contamination_matches_brute_force(spark, benchmark, rule, as_if_large):
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, ROWS)), benchmark, rule
    )
    expected = [
        (doc_id, *reference_contamination(text, rule.min_containment))
        for doc_id, text in ROWS
    ]
    assert_same_rows(result_df.drop("document_key"), expected)


def test_drops_only_contaminated_rows(spark, benchmark):
    decontaminated_df = drop_contaminated(
        with_conflicting_columns(documents(spark, ROWS)), benchmark
    )
    expected = [
        (*row, "mine") for row in ROWS if not reference_contamination(row[1])[-1]
    ]
    assert_same_rows(
        decontaminated_df.select("doc_id", "text", "document_key"), expected
    )


def test_reports_all_items_with_shared_instruction(spark, as_if_large):
    instruction = generate_text(40, "instruction")
    questions = [generate_text(15, f"question {n}") for n in range(60)]
    items = [
        (n, f"{instruction} {question}" if n % 3 == 0 else question)
        for n, question in enumerate(questions)
    ]
    texts = [
        f"{instruction} {instruction}",
        f"{instruction} and {questions[1]}",
        questions[3],
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)),
        spark.createDataFrame(items, ["item_id", "text"]),
    )
    ids_with_instruction = sorted(map(str, range(0, 60, 3)))
    expected = [
        (0, 80, ids_with_instruction),
        (1, 55, sorted([*ids_with_instruction, "1"])),
        (2, 15, ["3"]),
    ]
    assert_same_rows(result_df.select("doc_id", "n_hit", "item_ids"), expected)


def test_empty_corpus_or_benchmark(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    result_df = find_contamination(documents(spark, [(1, OTHER)]), benchmark.limit(0))
    assert_same_rows(result_df.drop("document_key"), [(1, 13, 0, [], [], False)])


def test_sample_corpus_matches_reference_sql(spark, sample_folder):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{sample_folder}/{name}.parquet").create_view(name)
    expected = conn.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample_folder), expected)
