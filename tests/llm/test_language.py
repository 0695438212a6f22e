import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    SYLLABLES_BY_LANGUAGE,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import read_rows
from vacancylens.llm import queries
from vacancylens.llm.byte_network import ByteNetwork
from vacancylens.llm.language import (
    LanguageModel,
    NetworkSettings,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from vacancylens.llm.sampling import (
    SampleBounds,
    draw_stratified_sample,
    text_digest_columns,
)

FAST_NETWORK_SETTINGS = NetworkSettings(steps=80)
LABELLED_ROWS = [
    (seed, generate_text(60, seed, language), language)
    for language in SYLLABLES_BY_LANGUAGE
    for seed in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(documents(spark, LABELLED_ROWS + edge_case_rows())),
        settings=FAST_NETWORK_SETTINGS,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, (1, 3), 4, 2, rng)
    (
        network.embedding,
        network.kernels,
        network.thresholds,
        network.weights,
        network.biases,
    ) = (param.astype(float) for param in network.parameters)
    windows = rng.integers(0, 9, (6, 12), np.uint8)
    labels = rng.integers(0, 3, 6)

    def perturb_and_compute_loss(param, step):
        param += step
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for param, gradient in zip(network.parameters, network.gradients(windows, labels)):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        loss_delta = perturb_and_compute_loss(param, step) - perturb_and_compute_loss(
            param, -2 * step
        )
        param += step
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=0.02)


def test_predictions_match_reference_implementation(spark, model):
    network = model.network

    def reference_probabilities(window):
        patches = (
            np.concatenate([network.embedding[byte] for byte in window[i : i + 5]])
            for i in range(124)
        )
        activations = [(patch @ network.kernels).tolist() for patch in patches]
        features = [
            max(max(channel) - threshold, 0)
            for channel, threshold in zip(zip(*activations), network.thresholds)
        ]
        exp_logits = [
            math.exp(math.sumprod(features, class_weights) + bias)
            for class_weights, bias in zip(network.weights.T, network.biases)
        ]
        return [x / sum(exp_logits) for x in exp_logits]

    def reference_prediction(text):
        if not any(map(str.isalpha, text or "")):
            return "und", 0
        normalized = re.sub(rb"[^a-z'\x80-\xff-]+", b" ", f" {text} ".lower().encode())
        votes = dict.fromkeys(model.languages, 0)
        for start in range(0, len(normalized), 128):
            window = normalized[start : start + 128]
            for language, probability in zip(
                votes, reference_probabilities(window.ljust(128, b"\0"))
            ):
                votes[language] += probability * sum(
                    not 128 <= byte < 192 for byte in window
                )
        return max(votes, key=votes.get), pytest.approx(
            max(votes.values()) / sum(votes.values()), abs=1e-4
        )

    mixed_rows = [
        (n, f"{generate_text(5 * n, n, 'aa')} {generate_text(50, n, 'cc')}")
        for n in range(20)
    ]
    for row in identify_language(
        documents(spark, LABELLED_ROWS + mixed_rows + edge_case_rows()), model
    ).collect():
        assert (row.lang_pred, row.score) == reference_prediction(row.text)


def test_ties_are_broken_alphabetically():
    network = ByteNetwork(2, (2,), 1, 1, np.random.default_rng(0))
    network.weights[:] = 0
    assert LanguageModel(("aa", "bb"), network).predict(["either"]) == [("aa", 0.5)]


@pytest.mark.parametrize("length", [125_000, 500_000])
def test_trains_on_very_long_texts(spark, length):
    rows = [
        (seed, generate_text(length // 5, seed, language)[:length], language)
        for language in SYLLABLES_BY_LANGUAGE
        for seed in (0, 1)
    ]
    trained_model = fit_language_model(
        documents(spark, rows), settings=FAST_NETWORK_SETTINGS
    )
    assert [
        language
        for language, _ in trained_model.predict(
            [generate_text(60, "new", lang) for lang in SYLLABLES_BY_LANGUAGE]
        )
    ] == [*SYLLABLES_BY_LANGUAGE]


def test_duplicate_training_texts_do_not_change_model(spark):
    corpus = documents(spark, LABELLED_ROWS).select("text", "lang")
    duplicates_df = spark.range(400_000).select(
        lit("schung ä keit").alias("text"), lit("bb").alias("lang")
    )
    baseline_model, duplicates_model = (
        fit_language_model(corpus.union(extra_df), settings=FAST_NETWORK_SETTINGS)
        for extra_df in (duplicates_df.limit(1), duplicates_df)
    )
    assert duplicates_model.languages == tuple(
        SYLLABLES_BY_LANGUAGE
    ) and np.array_equal(
        duplicates_model.network.kernels, baseline_model.network.kernels
    )
    assert {
        language
        for language, _ in duplicates_model.predict(
            [generate_text(60, seed, "bb") for seed in range(60)]
        )
    } == {"bb"}


def test_held_out_accuracy(spark, sample_folder):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_folder, "documents")
    }
    rows = queries.predicted_languages(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_prediction_uses_full_text(model):
    [(language, score)] = model.predict(
        [f"{generate_text(2_000, 'head', 'aa')} {generate_text(6_000, 'tail', 'bb')}"]
    )
    assert language == "bb" and 0.7 < score < 0.85


def test_handles_edge_case_rows(spark, model):
    rows = identify_language(
        with_conflicting_columns(documents(spark, edge_case_rows())), model
    ).collect()
    assert len(rows) == len(edge_case_rows()) and {row.label for row in rows} == {
        "mine"
    }
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in SYLLABLES_BY_LANGUAGE
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )


def test_filter_keeps_only_confident_predictions_in_requested_languages(spark, model):
    mixed_text = " ".join(
        generate_text(200, "mixed", language) for language in SYLLABLES_BY_LANGUAGE
    )
    corpus = documents(
        spark,
        enumerate(
            [
                generate_text(50, "new", "aa"),
                generate_text(50, "new", "cc"),
                mixed_text,
                "404",
                None,
            ]
        ),
    )
    assert {row.doc_id for row in filter_by_language(corpus, model).collect()} == {0, 1}
    assert (
        filter_by_language(corpus, model, ["cc"]).collect()
        == corpus.filter("doc_id = 1").collect()
    )


def test_model_is_independent_of_partitioning(spark, model):
    repartitioned_model = fit_language_model(
        documents(spark, LABELLED_ROWS[::-1], partitions=5),
        settings=FAST_NETWORK_SETTINGS,
    )
    assert repartitioned_model.languages == model.languages and np.array_equal(
        repartitioned_model.network.kernels, model.network.kernels
    )


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(documents(spark, []))
    assert untrained_model.predict(["some words"]) == [("und", 0.0)]
    assert identify_language(documents(spark, []), untrained_model).collect() == []


@pytest.mark.parametrize(
    "bounds, taken",
    [
        (
            SampleBounds(documents=101, characters=10**6),
            {"common": 60, "long": 1, "rare": 40},
        ),
        (
            SampleBounds(documents=25, characters=10**6),
            {"common": 12, "long": 1, "rare": 12},
        ),
        (
            SampleBounds(documents=500, characters=3_005),
            {"common": 60, "long": 1, "rare": 40},
        ),
        (SampleBounds(documents=1, characters=1), {"common": 1, "long": 1, "rare": 1}),
    ],
)
def test_stratified_sample_is_balanced_bounded_and_covers_all_classes(
    spark, bounds, taken
):
    df = spark.range(5_000).selectExpr(
        "CASE WHEN id = 0 THEN 'long' WHEN id <= 40 THEN 'rare' ELSE 'common' END AS label",
        "lpad(id, if(id = 0, 2000, 10), '0') AS text",
    )
    sample = draw_stratified_sample(
        df.union(df), df.union(df).select("label", *text_digest_columns()), bounds
    )
    assert sample.available == {"common": 4_959, "long": 1, "rare": 40}
    assert (
        sample.taken == taken == dict(sample.texts.groupBy("label").count().collect())
    )
