"""Tests for each model's accuracy on held-out rows and its behaviour on edge cases and small datasets."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from tests.support.tables import assert_same_rows, make_df, job, read_log, read_rows
from vacancylens.models.features import is_held_out
from vacancylens.models.forecast import forecast_monthly_jobs
from vacancylens.models.roles import predict_roles
from vacancylens.models.salaries import estimate_salaries
from vacancylens.models.software_titles import classify_titles
from vacancylens.models.term_expansion import expand_terms
from vacancylens.models.title_families import cluster_titles
from vacancylens.operators.demand import monthly_matches
from vacancylens.operators.topics import Topics
from vacancylens.queries import learning
from vacancylens.sources.tables import read_table


def read_jobs_with_title(folder):
    return [row for row in read_rows(folder, "jobs") if row["job_title"] is not None]


def test_title_classifier_beats_term_baseline(spark, sample_folder, tmp_path):
    scored_df = learning.classify_software_titles(spark, sample_folder, str(tmp_path))
    predicted = dict(scored_df.select("job_title", "predicted_software").collect())
    confusion = Counter(
        (predicted[row["job_title"]], row["is_software"])
        for row in read_rows(sample_folder, "title_reviews")
        if row["review_id"] % 5 == 0 and None not in row.values()
    )
    f1 = (
        2
        * confusion[True, True]
        / (2 * confusion[True, True] + confusion[True, False] + confusion[False, True])
    )
    model_metrics, baseline_metrics = read_log(tmp_path, "classify_software_titles")[
        "held_out"
    ]
    assert model_metrics["rule_f1"] == pytest.approx(f1)
    assert f1 > baseline_metrics["rule_f1"] + 0.03


def test_title_classifier_scores_every_title(spark, folder):
    reviewed_titles = {
        row["job_title"] for row in read_rows(folder, "title_reviews")
    } - {None}
    counts = Counter(dict.fromkeys(reviewed_titles, 0))
    counts.update(row["job_title"] for row in read_jobs_with_title(folder))
    actual = learning.classify_software_titles(spark, folder).collect()
    assert_same_rows([row[:2] for row in actual], counts.items())
    assert all(
        0 <= row.score <= 1 and row.predicted_software == (row.score >= 0.5)
        for row in actual
    )


def test_held_out_labels_do_not_leak_into_classifier(spark, odd_folder):
    reviews_df, jobs_df = (
        read_table(spark, odd_folder, name) for name in ("title_reviews", "jobs")
    )
    flipped_df = reviews_df.withColumn(
        "is_software", col("is_software") != (col("review_id") % 5 == 0)
    )
    assert_same_rows(
        classify_titles(reviews_df, jobs_df).predictions,
        classify_titles(flipped_df, jobs_df).predictions,
    )


def test_role_model_beats_majority_class_baseline(spark, sample_folder, tmp_path):
    predictions_df = learning.predict_missing_role(spark, sample_folder, str(tmp_path))
    rows = [row for row in predictions_df.collect() if row.known_role]
    majority_role = statistics.mode(row.known_role for row in rows if not row.held_out)
    accuracy = statistics.mean(
        row.known_role == row.predicted_role for row in rows if row.held_out
    )
    baseline = statistics.mean(
        row.known_role == majority_role for row in rows if row.held_out
    )
    assert accuracy > baseline + 0.3
    (metrics,) = read_log(tmp_path, "predict_missing_role")["held_out"]
    assert (metrics["model_accuracy"], metrics["baseline_accuracy"]) == pytest.approx(
        (accuracy, baseline)
    )


def test_role_model_predicts_known_class_for_every_titled_job(spark, folder):
    actual = learning.predict_missing_role(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(row["filename"], row["job_title"]) for row in read_jobs_with_title(folder)],
    )
    training_roles = {
        row.known_role for row in actual if row.known_role and not row.held_out
    }
    assert all(
        row.predicted_role in training_roles and 0 <= row.confidence <= 1
        for row in actual
    )
    assert all(
        row.held_out == ((row.filename or "")[5:6] in ("0", "5")) for row in actual
    )


def test_salary_model_beats_median_baseline(spark, sample_folder, tmp_path):
    estimates_df = learning.estimate_missing_salary(spark, sample_folder, str(tmp_path))
    rows = [row for row in estimates_df.collect() if row.known_salary]
    median = statistics.median(row.known_salary for row in rows if not row.held_out)
    model_mae = statistics.mean(
        abs(row.known_salary - row.estimated_salary) for row in rows if row.held_out
    )
    baseline_mae = statistics.mean(
        abs(row.known_salary - median) for row in rows if row.held_out
    )
    assert model_mae < 0.6 * baseline_mae
    (metrics,) = read_log(tmp_path, "estimate_missing_salary")["held_out"]
    assert (metrics["model_error"], metrics["baseline_error"]) == pytest.approx(
        (model_mae, baseline_mae), rel=1e-3
    )


def test_salary_estimate_is_in_range_for_every_titled_job(spark, folder):
    def nullify_out_of_range(salary):
        return salary if 12000 < (salary or 0) <= 500000 else None

    actual = learning.estimate_missing_salary(spark, folder).collect()
    expected = [
        (
            row["filename"],
            row["job_title"],
            row["job_year"],
            nullify_out_of_range(row["salary"]),
        )
        for row in read_jobs_with_title(folder)
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(12000 <= row.estimated_salary <= 500000 for row in actual)


@pytest.mark.parametrize(
    "fit, target, decoy, output",
    [
        (predict_roles, "job_role", "decoy", "predicted_role"),
        (estimate_salaries, "salary", 400000.0, "estimated_salary"),
    ],
)
def test_held_out_jobs_do_not_leak_into_training(
    spark, odd_folder, fit, target, decoy, output
):
    def fit_predict(df):
        return fit(df).predictions.select("filename", "job_title", output)

    jobs_df = read_table(spark, odd_folder, "jobs")
    altered_df = jobs_df.withColumn(
        target, when(is_held_out(col("filename")), decoy).otherwise(col(target))
    )
    assert_same_rows(fit_predict(jobs_df), fit_predict(altered_df))

    held_out_job, training_job = (
        job(filename, "porter", **{target: decoy}) for filename in ("AAA000", "AAA001")
    )
    assert fit_predict(make_df(spark, "jobs", [held_out_job])).first()[output] is None
    assert {
        row[output]
        for row in fit_predict(
            make_df(spark, "jobs", [training_job, job(None, "42")])
        ).collect()
    } == {decoy}


def make_monthly_jobs(spark, counts):
    days = [
        date(2020 + i // 12, i % 12 + 1, 15)
        for i, count in enumerate(counts)
        for _ in range(count)
    ]
    return make_df(
        spark,
        "jobs",
        [job(None, "data scientist", date_text=day.isoformat()) for day in days],
    )


def test_forecast_beats_historical_mean_baseline(spark, sample_folder):
    series = sorted(monthly_matches(read_table(spark, sample_folder, "jobs")).collect())
    backtest = sorted(learning.forecast_monthly_jobs(spark, sample_folder).collect())[
        :12
    ]
    assert [(row.month_start, row.actual_jobs) for row in backtest] == series[-12:]
    historical_mean = statistics.mean(count for _, count in series[:-12])
    errors = [
        (
            abs(row.actual_jobs - row.predicted_jobs),
            abs(row.actual_jobs - historical_mean),
        )
        for row in backtest
    ]
    model_error, baseline_error = map(sum, zip(*errors))
    assert model_error < 0.6 * baseline_error


def test_forecast_extrapolates_trend_without_backtest_leakage(spark):
    linear_counts = list(range(1, 37))
    trend_forecast = sorted(
        forecast_monthly_jobs(make_monthly_jobs(spark, linear_counts)).collect()
    )
    assert [row.predicted_jobs for row in trend_forecast] == pytest.approx(
        list(range(25, 49))
    )
    assert [row[1:3] for row in trend_forecast] == [
        ("backtest", n) for n in linear_counts[24:]
    ] + [("forecast", None)] * 12
    assert trend_forecast[-1].month_start == date(2023, 12, 1)
    altered_forecast = sorted(
        forecast_monthly_jobs(
            make_monthly_jobs(spark, [*linear_counts[:24], *[0] * 11, 1])
        ).collect()
    )
    assert [row.predicted_jobs for row in altered_forecast[:12]] == pytest.approx(
        linear_counts[24:]
    )


def test_forecast_trains_on_full_history(spark):
    def predict(first_month_count):
        return sorted(
            forecast_monthly_jobs(
                make_monthly_jobs(spark, [first_month_count] + [10] * 95)
            ).collect()
        )

    assert all(
        original.predicted_jobs != altered.predicted_jobs
        for original, altered in zip(predict(10), predict(1))
    )


def test_forecast_is_robust_to_bulk_upload_outlier(spark):
    counts = [10] * 40 + [5000] + [10] * 19
    assert all(
        9 < row.predicted_jobs < 14
        for row in forecast_monthly_jobs(make_monthly_jobs(spark, counts)).collect()
    )


def test_forecast_requires_three_years_and_is_non_negative(spark):
    assert forecast_monthly_jobs(make_monthly_jobs(spark, [])).isEmpty()
    assert forecast_monthly_jobs(make_monthly_jobs(spark, [1] * 35)).isEmpty()
    predicted = [
        row.predicted_jobs
        for row in forecast_monthly_jobs(
            make_monthly_jobs(spark, [90, *[0] * 34, 1])
        ).collect()
    ]
    assert len(predicted) == 24 and all(
        math.isfinite(value) and value >= 0 for value in predicted
    )


def test_every_title_is_assigned_to_one_cluster(spark, folder):
    actual = learning.cluster_job_titles(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        Counter(row["job_title"] for row in read_jobs_with_title(folder)).items(),
    )
    assert sum(
        size for _, size in {(row.family_id, row.family_jobs) for row in actual}
    ) == len(read_jobs_with_title(folder))


def test_cluster_role_purity_beats_majority_class_baseline(spark, sample_folder):
    cluster_by_title = dict(
        learning.cluster_job_titles(spark, sample_folder)
        .select("job_title", "family_id")
        .collect()
    )
    roles_by_cluster = defaultdict(Counter)
    for row in read_jobs_with_title(sample_folder):
        if row["job_role"]:
            roles_by_cluster[cluster_by_title[row["job_title"]]][
                row["job_role"].strip()
            ] += 1
    role_totals = sum(roles_by_cluster.values(), Counter())
    purity = (
        sum(max(counts.values()) for counts in roles_by_cluster.values())
        / role_totals.total()
    )
    assert purity > max(role_totals.values()) / role_totals.total() + 0.25


def test_titles_cluster_by_base_title_not_suffix(spark, caplog):
    caplog.set_level("INFO", "vacancylens")
    base_titles = ("librarian", "data scientist", "porter")
    suffixes = ("", " in law", " in physics", " (2 posts)")
    jobs_df = make_df(
        spark,
        "jobs",
        [job(None, title + suffix) for title in base_titles for suffix in suffixes],
    )
    actual = cluster_titles(jobs_df, families=3).select(
        "job_title", "family_name", "covered_pct"
    )
    expected = [
        (title + suffix, title, 100.0 * ("data" in title))
        for title in base_titles
        for suffix in suffixes
    ]
    assert_same_rows(actual, expected)
    assert "clustering of titles converged" in caplog.text


def test_terms_expand_iteratively(spark):
    # Synthetic adverts: coders share one skill with the matched engineers, and testers share skills only with coders.
    rng = random.Random(0)
    filler = "team site budget visitors rota records seminars stores".split()
    job_specs = [
        ("software engineer", "python", 20),
        ("coder", "python git linting", 200),
        ("tester", "git linting", 20),
    ]
    job_specs += [
        ("student coder", "python", 20),
        ("porter", "", 2000),
        ("senior porter", "", 500),
    ]
    texts = [
        (title, " ".join([skills, *rng.sample(filler, 3)]))
        for title, skills, n in job_specs
        for _ in range(n)
    ]
    rows = [
        {"filename": f"ABC{i:04d}", "html": f"<h1>{t}</h1><p>{text}</p>"}
        for i, (t, text) in enumerate(texts)
    ]
    terms = [
        ("software", "include", "software engineer"),
        ("software", "exclude", "student"),
    ]
    topics = Topics(
        spark.createDataFrame(
            [*terms, ("glass", "include", "glassblow")], ["topic", "term_kind", "term"]
        )
    )
    expected = [
        ("software", "software engineer", 0, 20, 0),
        ("software", "coder", 1, 200, 200),
        ("software", "tester", 2, 20, 20),
        ("glass", "glassblow", 0, 0, 0),
    ]
    assert_same_rows(
        expand_terms(make_df(spark, "adverts", rows), topics).drop(
            "likeness", "z_score"
        ),
        expected,
    )


@pytest.fixture(scope="module")
def adopted_terms(spark, large_folder):
    terms_by_topic = defaultdict(set)
    for row in learning.expand_search_terms(spark, large_folder).collect():
        terms_by_topic[row.topic] |= {row.term} if row.added_in_pass else set()
    return terms_by_topic


def test_term_expansion_does_not_drift_into_overlapping_topics(
    adopted_terms, large_folder
):
    # Only software jobs have distinctive descriptions. They make up two topics, and a few also match statistics.
    assert adopted_terms.keys() == {
        row["topic"] for row in read_rows(large_folder, "search_terms")
    }
    assert {topic for topic, terms in adopted_terms.items() if terms} == {
        "software",
        "computing",
    }
    assert {"web developer", "scientific programmer"} <= adopted_terms["software"]
    assert (
        set().union(*adopted_terms.values()).isdisjoint({"data", "engineer", "machine"})
    )


@pytest.mark.parametrize("topic", ["software", "computing"])
def test_expanded_terms_agree_with_manual_labels(adopted_terms, large_folder, topic):
    terms = adopted_terms[topic]
    labels = [
        row["is_software"]
        for row in read_rows(large_folder, "title_reviews")
        if None not in row.values() and any(term in row["job_title"] for term in terms)
    ]
    assert len(terms) >= 3 and statistics.mean(labels) > 0.8


def test_seed_terms_are_always_included(spark, folder):
    seed_terms = {
        (row["topic"], row["term"])
        for row in read_rows(folder, "search_terms")
        if row["term_kind"] == "include"
    }
    actual = learning.expand_search_terms(spark, folder).filter("added_in_pass = 0")
    assert_same_rows(actual.select("topic", "term"), seed_terms)
