"""Predict job families from titles with a decision list (Yarowsky, 1994).

Each phrase is a rule that predicts its most frequent role, and each title uses its highest-confidence rule. The model
is a table and scoring is a join, so neither the vocabulary nor the set of roles has to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from vacancylens.distributed.joins import join_lookup
from vacancylens.functions.text import trim_to_null
from vacancylens.models.features import FitResult, is_held_out, title_features
from vacancylens.operators.selection import drop_untitled
from vacancylens.sources.scratch import checkpoint_reliably

# Smoothing: negative examples added to every rule, so that rare phrases do not get a high confidence.
CONFIDENCE_PSEUDOCOUNT = 5


def predict_roles(jobs: DataFrame) -> FitResult:
    """Add ``predicted_role`` and ``confidence`` to every job with a title, training on rows with a known role.

    The report compares accuracy on held-out rows with a majority-class baseline.
    """
    titled_jobs = drop_untitled(jobs).select(
        "filename",
        "job_title",
        trim_to_null(col("job_role")).alias("known_role"),
        is_held_out(col("filename")).alias("held_out"),
    )
    training_role = when(~col("held_out"), col("known_role")).alias("role")
    titles = checkpoint_reliably(
        titled_jobs.groupBy("job_title", training_role)
        .count()
        .withColumn("phrases", title_features(col("job_title")))
    )
    train_df = titles.filter(col("role").isNotNull())
    majority_role, majority_confidence = _most_frequent_role(train_df, []).first()

    rules = _most_frequent_role(
        train_df.withColumn("phrase", explode("phrases")), ["phrase"]
    )
    # Use the title's hash as the join key; a long title would otherwise be shuffled once for each of its phrases.
    title_hash = xxhash64("job_title").alias("title_hash")
    title_phrases = titles.select(title_hash, "phrases").select(
        "title_hash", explode("phrases").alias("phrase")
    )
    best_rules = checkpoint_reliably(
        join_lookup(title_phrases, rules, ["phrase"])
        .groupBy("title_hash")
        .agg(F.max(struct("confidence", "role")).alias("rule"))
    )
    predictions = join_lookup(
        titled_jobs.select("*", title_hash), best_rules, ["title_hash"], "left"
    ).select(
        *titled_jobs.columns,
        coalesce("rule.role", lit(majority_role)).alias("predicted_role"),
        coalesce("rule.confidence", lit(majority_confidence)).alias("confidence"),
    )
    known_role = col("known_role")
    report = predictions.filter(col("held_out") & known_role.isNotNull()).agg(
        count("*").alias("held_out_rows"),
        avg((known_role == col("predicted_role")).cast("int")).alias("model_accuracy"),
        avg((known_role == lit(majority_role)).cast("int")).alias("baseline_accuracy"),
    )
    return FitResult(predictions, report)


def _most_frequent_role(train_df: DataFrame, group_cols: list[str]) -> DataFrame:
    counts = train_df.groupBy(*group_cols, "role").agg(F.sum("count").alias("jobs"))
    return counts.groupBy(*group_cols).agg(
        F.max(struct("jobs", "role"))["role"].alias("role"),
        (F.max("jobs") / (F.sum("jobs") + CONFIDENCE_PSEUDOCOUNT)).alias("confidence"),
    )
