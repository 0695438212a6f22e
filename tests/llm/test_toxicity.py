import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import read_rows
from vacancylens.llm import queries
from vacancylens.llm.toxicity import (
    FitSettings,
    NoisyOrLoss,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)

# Invented words that stand in for real insults.
INSULTS = ["grubnik", "vexmaw", "blorkface", "blorkhead", "blorky"]


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    remarks = {
        n: f"You {INSULTS[n % 5] if n % 4 == 0 else 'there'}!" for n in range(100, 400)
    }
    rows = [
        (n, f"{generate_text(40, n)}. {remark} {generate_text(40, -n)}")
        for n, remark in remarks.items()
    ]
    edge_case_labels = [
        (None, 1),
        (0, 0),
        (1, None),
        (20, 0),
        (20, 0),
        (100, 0),
        (999, 1),
    ]
    labels_df = labels(
        spark, [*((n, int(n % 4 == 0)) for n in remarks), *edge_case_labels]
    )
    return fit_toxicity_model(
        with_conflicting_columns(documents(spark, rows + edge_case_rows())), labels_df
    )


def test_learns_toxic_sentences_from_document_labels(model):
    text = f"🙂 {generate_text(20_000, 'new')}.\nWhat a VEXMAW, really! Fine. Such blorkery\n{generate_text(30, 'end')}"
    [(score, toxic_spans)] = model.judge([text])
    assert [text[start:end] for start, end, _ in toxic_spans] == [
        "What a VEXMAW, really!",
        "Such blorkery",
    ]
    assert score > 0.9


def sentences(text):
    """Yield the (start, end) offsets of each sentence.

    A sentence starts at a word character and ends at the end of the line or at terminal punctuation. ASCII punctuation
    only ends a sentence if it is not immediately followed by a word character.
    """
    pos = 0
    while start_match := re.compile(r"\w").search(text, pos):
        end_match = re.compile(r"[.!?]++(?!\w)[.!?。]*|。[.!?。]*|(?=\n)|\Z").search(
            text, start_match.start()
        )
        pos = end_match.end()
        yield start_match.start(), pos


def test_scores_and_toxic_spans_match_reference(spark, model):
    def matches_feature(word, feature):
        if feature.endswith("-"):
            return (
                word.startswith(feature[:-1])
                and 1 <= len(word) - len(feature[:-1]) <= 4
            )
        return f"{word} ".startswith(feature)

    def score_sentence(sentence):
        words = re.findall(r"\w+", sentence.lower())
        logit = model.bias + sum(
            weight
            for feature, weight in model.weights.items()
            if any(matches_feature(w, feature) for w in words)
        )
        return 1 / (1 + math.exp(-logit))

    words = [*INSULTS, "GRUBNIKS", "vexmawish", "blo", "fine"]
    separators = [". ", "\n", "?! ", ".", "。", ", ", "... "]
    remarks = [
        f"{separators[n % 7]}{words[n % 9]}{separators[n % 5]}{words[n % 4]}"
        for n in range(90)
    ]
    rows = [
        (n, f"{generate_text(n, -n)}{remark} {generate_text(9, n)}")
        for n, remark in enumerate(remarks)
    ]
    scored = score_toxicity(documents(spark, rows + edge_case_rows()), model).collect()
    assert any(row.offending_sentences for row in scored)
    for row in scored:
        sentence_scores = [
            (start, end, score_sentence(row.text[start:end]))
            for start, end in sentences(row.text or "")
        ]
        assert row.score == pytest.approx(
            1 - (1 - model.leak) * math.prod(1 - score for *_, score in sentence_scores)
        )
        expected_spans = [
            (start, end, pytest.approx(score))
            for start, end, score in sentence_scores
            if score >= 0.5
        ]
        assert list(map(tuple, row.offending_sentences)) == expected_spans


def test_gradients_match_finite_differences():
    bags = [
        (True, 2, [[0], [1, 2]]),
        (False, 0, [[1], [1, 3]]),
        (True, 0, []),
        (False, 5, []),
        (True, 1, [[3]]),
    ]

    def loss(params):
        *weights, bias, leak_logit = params
        total = 0
        for toxic, n_featureless, sentence_features in bags:
            logits = [
                leak_logit,
                *[bias] * n_featureless,
                *(
                    bias + sum(weights[i] for i in features)
                    for features in sentence_features
                ),
            ]
            p_clean = math.prod(1 / (1 + math.exp(logit)) for logit in logits)
            total -= math.log(1 - p_clean) if toxic else 3 * math.log(p_clean)
        return total

    params = np.array([0.5, 2.0, 0.1, 1.2, -2.0, -3.0])
    table = pa.table(dict(zip(["label", "n_plain", "sentences"], zip(*bags))))
    gradients = np.hstack(
        NoisyOrLoss(table, clean_weight=3).gradients(params[:4], *params[4:])
    )
    assert gradients == pytest.approx(
        [
            (loss(params + step) - loss(params - step)) / 2e-6
            for step in 1e-6 * np.eye(6)
        ]
    )


@pytest.mark.parametrize("length", [125_000, 500_000])
def test_learns_from_very_long_documents(spark, length):
    filler = (f"{generate_text(500, 'filler')}. " * 200)[:length]
    corpus = documents(
        spark,
        [
            (n, f"{filler}. You {'grubnik' if n % 2 else 'there'}! {'x' * n}")
            for n in range(8)
        ],
    )
    fitted_model = fit_toxicity_model(
        corpus, labels(spark, [(n, n % 2) for n in range(8)])
    )
    assert [
        score >= 0.5 for score, _ in fitted_model.judge(["What a grubnik.", filler])
    ] == [True, False]


def test_fit_deduplicates_examples_and_warns_on_feature_limit(spark):
    corpus = documents(
        spark,
        [
            (-n, f"{generate_text(20, n)}. You {'grubnik' if n % 2 else 'there'}!")
            for n in range(1, 41)
        ],
    )

    def fit_with_duplicates(n_copies, **settings):
        duplicates_df = spark.range(n_copies).select(
            col("id").alias("doc_id"), lit("vexmaw").alias("text")
        )
        train_df = duplicates_df.union(corpus.select("doc_id", "text"))
        labels_df = train_df.select(
            "doc_id", (~col("text").endswith("there!")).alias("toxic")
        )
        return fit_toxicity_model(train_df, labels_df, settings=FitSettings(**settings))

    fitted_model = fit_with_duplicates(400_000)
    assert (
        fitted_model == fit_with_duplicates(1)
        and fitted_model.judge(["grubnik"])[0][0] >= 0.5
    )
    with pytest.warns(UserWarning, match="max_cues keeps 2 of"):
        fit_with_duplicates(1, max_cues=2)


def test_combines_sentence_scores_with_noisy_or():
    model = ToxicityModel({"grubnik ": 40 + np.log(0.3 / 0.7)}, bias=-40, leak=0.1)
    [(score, toxic_spans)] = model.judge(
        ["A grubnik, grubnik. Nothing. Grubnik! Grubniks"]
    )
    assert score == pytest.approx(1 - 0.9 * 0.7**2) and toxic_spans == []


def test_stem_matches_inflected_forms_but_not_long_compounds():
    model = ToxicityModel({"blork-": 20}, bias=-14, leak=0)
    predictions = model.judge(["Blorks", "blorking", "blorkshireman", "bl"])
    assert [score >= 0.5 for score, _ in predictions] == [True, True, False, False]


def test_edge_cases_score_as_non_toxic(spark, model):
    rows = score_toxicity(
        with_conflicting_columns(documents(spark, edge_case_rows())), model
    ).collect()
    assert len(rows) == len(edge_case_rows())
    assert all(
        0 <= row.score < 0.1 and row.offending_sentences == [] and row.label == "mine"
        for row in rows
    )
    assert all(row.score == pytest.approx(model.leak) for row in rows if not row.text)


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_predicts_non_toxic_when_trained_without_positive_labels(spark, marks):
    model = fit_toxicity_model(
        documents(spark, [(1, "a grubnik")] * len(marks)), labels(spark, marks)
    )
    assert model.judge(["a grubnik"])[0][0] < 0.01
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_precision_and_recall(spark, large_folder):
    rows = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, large_folder).collect()
    }
    assert len(rows) == len(read_rows(large_folder, "documents"))
    for doc_id, row in rows.items():
        assert row.held_out == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0
        ) and row.predicted == (row.score >= 0.5)
    held_out = [
        label
        for label in read_rows(large_folder, "labels")
        if rows[label["doc_id"]].held_out
    ]
    y_true, y_pred = np.array(
        [(label["toxic"], rows[label["doc_id"]].predicted) for label in held_out], bool
    ).T
    assert y_true[y_pred].mean() >= 0.95 and y_pred[y_true].mean() >= 0.85
