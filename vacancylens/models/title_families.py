"""Unsupervised clustering of job titles into families using spherical k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    sequence,
    struct,
    try_element_at,
    when,
)

from vacancylens.distributed.joins import join_small_lookup
from vacancylens.functions.columns import percentage
from vacancylens.functions.text import words
from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.models.features import (
    MAX_ITERATIONS,
    log_convergence,
    extract_base_title,
    with_hashed_features,
)
from vacancylens.operators.selection import drop_untitled, of_interest
from vacancylens.sources.scratch import checkpoint_reliably

NUM_FAMILIES = 40
NUM_FEATURES = 2**12
WEIGHT_ROWS = 20_000


def cluster_titles(
    jobs: DataFrame,
    families: int = NUM_FAMILIES,
    rule: TitleRule = SOFTWARE_JOBS,
    seed: int = 0,
) -> DataFrame:
    """Assign each distinct title to one of at most ``families`` clusters.

    Each family is named after its most frequent base title. ``covered_pct`` is the percentage of its jobs that
    match the rule, so a large family with a value near 0 is a kind of job that the search terms do not cover.
    """
    counts = drop_untitled(jobs).groupBy("job_title").agg(count("*").alias("job_count"))
    titles = checkpoint_reliably(
        counts.withColumn("post", words(extract_base_title(col("job_title"))))
    )
    total_jobs = titles.agg(F.sum("job_count")).first()[0]
    if total_jobs is None:
        assignments = titles.withColumn("family_id", lit(0))
    else:
        kmeans = KMeans(
            k=families,
            distanceMeasure="cosine",
            weightCol="weight",
            maxIter=MAX_ITERATIONS,
            seed=seed,
        )
        model = kmeans.fit(
            checkpoint_reliably(_build_training_set(titles, total_jobs))
        ).setPredictionCol("family_id")
        log_convergence("clustering of titles", model.summary.numIter)
        full_title_features = _with_features(titles, words(lower("job_title")))
        assignments = checkpoint_reliably(
            model.transform(full_title_features).drop("features")
        )

    base_title_counts = assignments.groupBy("family_id", "post").agg(
        F.sum("job_count").alias("jobs"),
        F.sum(when(of_interest(rule), col("job_count")).otherwise(0)).alias(
            "matched_jobs"
        ),
    )
    family_stats = base_title_counts.groupBy("family_id").agg(
        array_join(F.min(struct(-col("jobs"), "post"))["post"], " ").alias(
            "family_name"
        ),
        F.sum("jobs").alias("family_jobs"),
        percentage(F.sum("matched_jobs"), F.sum("jobs")).alias("covered_pct"),
    )
    return join_small_lookup(assignments, family_stats, ["family_id"]).select(
        "job_title", "job_count", *family_stats.columns
    )


def _build_training_set(titles: DataFrame, total_jobs: int) -> DataFrame:
    """Build feature vectors for the distinct base titles, weighted by job count.

    K-means initialization ignores weights and would otherwise place the initial centroids on rare misspellings.
    Frequent base titles are therefore replicated, with their weight split across the replicas.
    """
    base_title_counts = titles.groupBy("post").agg(F.sum("job_count").alias("jobs"))
    num_replicas = ceil(col("jobs") / total_jobs * WEIGHT_ROWS)
    replicated = base_title_counts.select(
        "post",
        (col("jobs") / num_replicas).alias("weight"),
        explode(sequence(lit(1), num_replicas)),
    )
    return _with_features(replicated, col("post")).select("features", "weight")


def _with_features(df: DataFrame, tokens: Column) -> DataFrame:
    """Add hashed features that count each token once and upweight the last two tokens of ``post``.

    Those two are the head noun and its qualifier, so clusters form around "laboratory technician" rather than
    around "senior" or "physics".
    """
    head_noun = coalesce(try_element_at("post", lit(-1)), lit(""))
    qualifier = try_element_at("post", lit(-2))
    boosted_tokens = array_compact(
        concat(array_repeat(head_noun, 4), array_repeat(qualifier, 2))
    )
    return with_hashed_features(
        df, concat(array_distinct(tokens), boosted_tokens), NUM_FEATURES
    )
