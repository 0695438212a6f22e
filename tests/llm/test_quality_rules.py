import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, get_physical_plan, read_rows
from vacancylens.llm import queries
from vacancylens.llm.quality_rules import QualityRule, StopList, apply_quality_rules

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_counts_match_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "b\n", "\n", " \n", "#\r\n", "🙂\x0b", "\x85", "\xa0<"]
    rows = [
        *edge_case_rows(),
        *((100 + n, "".join(rng.choices(parts, k=n))) for n in range(150)),
        (50, "a " * 30_000),
    ]
    result_df = apply_quality_rules(with_conflicting_columns(documents(spark, rows)))
    expected = [
        (doc_id, "mine", *reference_quality_counts(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(result_df.select("doc_id", "words", *COUNT_COLUMNS), expected)
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_each_rule_flags_its_target_defect(spark):
    # Synthetic texts: a clean baseline, then cases that each violate exactly one rule.
    lines = [f"the {generate_text(9, seed)}" for seed in range(10)]
    clean = "\n".join(lines)
    cases = [
        (clean, []),
        (None, ["words"]),
        (" ".join(f"the {'x' * 30}{n}" for n in range(20)), ["mean_word_length"]),
        (clean + "###" * 4, ["symbols_per_word"]),
        (generate_text(100, 0), ["stop_word_share"]),
        (f"{clean} {' '.join(map(str, range(60)))}", ["letterless_word_share"]),
        (clean.upper(), ["capital_runs_per_word"]),
        (f"{clean} {lines[0]} {lines[1]}", ["repeated_word_share"]),
        ("\nmenu\n".join(lines), ["duplicate_line_share"]),
        ("\n".join(f"• {line}" for line in lines), ["bullet_line_share"]),
        ("...\n".join(lines), ["ellipsis_line_share"]),
        ("\n".join(f"the {n}x\n{n}yyy\n{n}zzz" for n in range(20)), ["words_per_line"]),
    ]
    result_df = apply_quality_rules(documents(spark, [(0, text) for text, _ in cases]))
    assert_same_rows(
        result_df.select("text", "failed_rules", "kept"),
        [(*case, not case[1]) for case in cases],
    )


def test_stop_word_rule_applies_only_to_covered_languages(spark):
    # Synthetic text with no stop words, in Latin and Cyrillic scripts.
    latin = generate_text(60, 0).lower()
    cyrillic = latin.translate({ord("a") + i: ord("а") + i for i in range(26)})
    labelled = [(latin, lang) for lang in ("en", "EN-gb", None, "und", "pl")]
    labelled += [(cyrillic, None), (cyrillic, "en"), (f"{cyrillic} и в на", "ru")]
    corpus = documents(spark, [(i, *row) for i, row in enumerate(labelled)])

    def get_rejected_ids(df, **kwargs):
        return sorted(
            row.doc_id
            for row in apply_quality_rules(df, **kwargs).filter("not kept").collect()
        )

    assert get_rejected_ids(corpus) == [0, 1, 2, 3]
    assert get_rejected_ids(corpus.drop("lang")) == [0, 1, 2, 3, 4]
    assert get_rejected_ids(
        corpus, stop_list=StopList(["и", "в", "на"], ["ru"], ["Cyrillic"])
    ) == [5]
    assert get_rejected_ids(corpus, stop_list=StopList(["и", "в", "на"])) == [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_thresholds_are_inclusive(spark):
    corpus = documents(spark, enumerate(["a b c d#", "a b c# d#", "a b c"]))
    rules = [QualityRule("symbols_per_word", high=0.25), QualityRule("words", low=4)]
    assert [
        row.doc_id
        for row in apply_quality_rules(corpus, rules).filter("kept").collect()
    ] == [0]
    assert apply_quality_rules(corpus, []).filter("kept").count() == 3
    with pytest.raises(ValueError, match="Unknown measure"):
        QualityRule("beauty", low=1)


def test_plan_has_no_shuffle_udf_or_explode(spark, sample_folder):
    plan = get_physical_plan(
        apply_quality_rules(spark.read.parquet(f"{sample_folder}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow|Generate", plan)


def test_corpus_matches_reference_and_labels(spark, sample_folder):
    rows = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, sample_folder).collect()
    }
    for document in read_rows(sample_folder, "documents"):
        row, counts = rows[document["doc_id"]], reference_quality_counts(
            document["text"]
        )
        assert row[1:6] == counts and row.base_failed == (
            counts[0] < 10 or 5 * counts[4] > counts[0]
        )
        assert not (row.base_failed and row.kept)
    labels = read_rows(sample_folder, "labels")
    assert (
        np.mean([rows[label["doc_id"]].kept == label["quality"] for label in labels])
        >= 0.95
    )
