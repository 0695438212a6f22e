"""Classifier for software and data jobs, trained on manually labelled titles."""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.models.features import (
    MAX_ITERATIONS,
    FitResult,
    log_convergence,
    title_features,
    with_hashed_features,
)
from vacancylens.operators.selection import drop_untitled, of_interest
from vacancylens.operators.terms import score_rules, filter_valid_reviews
from vacancylens.sources.scratch import checkpoint_reliably, new_scratch_path

NUM_FEATURES = 2**16
HOLDOUT_MODULUS = 5
THRESHOLD = 0.5


def classify_titles(
    reviews: DataFrame, jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS
) -> FitResult:
    """Score every distinct title in ``jobs`` and ``reviews`` with logistic regression on its n-grams.

    Reviews whose ``review_id`` is a multiple of five are held out from training. The report evaluates both the model
    and the term rule on them.
    """
    held_out = col("review_id") % HOLDOUT_MODULUS == 0
    valid_reviews = filter_valid_reviews(reviews)
    with_score = _fit_title_scorer(valid_reviews.filter(~held_out))
    titles = (
        drop_untitled(jobs.select("job_title", lit(1).alias("jobs")))
        .unionByName(drop_untitled(reviews.select("job_title", lit(0).alias("jobs"))))
        .groupBy("job_title")
        .agg(F.sum("jobs").alias("job_count"))
    )
    predicted = col("score") >= THRESHOLD
    metrics = score_rules(
        with_score(valid_reviews.filter(held_out)),
        [("model", predicted), ("terms", of_interest(rule))],
    )
    f1_numerator = 2 * col("true_positives")
    f1 = try_divide(
        f1_numerator, f1_numerator + col("false_positives") + col("false_negatives")
    )
    return FitResult(
        with_score(titles).withColumn("predicted_software", predicted),
        metrics.withColumn("rule_f1", f1),
    )


def _fit_title_scorer(reviews: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds ``score`` to titles. Duplicate title-label pairs become one weighted training row."""
    counts = reviews.groupBy(
        "job_title", col("is_software").cast("double").alias("label")
    ).count()
    train_df = checkpoint_reliably(_with_features(counts).drop("job_title"))
    labels = [row.label for row in train_df.select("label").distinct().collect()]
    if len(labels) < 2:
        return lambda titles: titles.withColumn("score", lit(max(labels, default=0.0)))
    estimator = LogisticRegression(
        weightCol="count", regParam=3e-4, standardization=False, tol=1e-4
    )
    fitted_model = estimator.setMaxIter(MAX_ITERATIONS).fit(train_df)
    log_convergence("title classifier", fitted_model.summary.totalIterations)
    # A freshly fitted model references its SparkSession, which cannot be serialized to executors once it has
    # observed metrics. Saving and reloading the model drops that reference.
    path = new_scratch_path(reviews.sparkSession, "title_model")
    fitted_model.save(path)
    model = LogisticRegressionModel.load(path)
    score = vector_to_array(col("probability"))[1].alias("score")
    return lambda titles: model.transform(_with_features(titles)).select(
        *titles.columns, score
    )


def _with_features(titles: DataFrame) -> DataFrame:
    return with_hashed_features(titles, title_features(col("job_title")), NUM_FEATURES)
