"""Evaluate search term coverage by term, by topic and against manual review labels.

Titles are first mapped to the terms or topics they match and aggregated by that result. The size of all downstream
data is therefore bounded by the term lists, regardless of the number of jobs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from vacancylens.distributed.joins import get_shuffle_partitions
from vacancylens.functions.columns import finite_or_null
from vacancylens.functions.text import phrases
from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators.demand import with_matched_pct
from vacancylens.operators.selection import (
    drop_untitled,
    of_interest,
    filter_titled_with_year,
)
from vacancylens.operators.topics import EXCLUDE, Topics

TITLES_PER_STRATUM = 25
OVERALL_RULE_NAME = "any"


def compute_term_trends(jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS) -> DataFrame:
    """Count the jobs flagged, kept after exclusions, and kept through that term alone, per include term and year.

    ``mean_salary`` is computed over the kept jobs.
    """
    title, is_kept = col("job_title"), col("kept")
    flagged_jobs = (
        filter_titled_with_year(jobs)
        .filter(rule.wanted(title))
        .withColumns(
            {"terms": rule.terms_in(title, rule.include), "kept": ~rule.unwanted(title)}
        )
    )
    return (
        flagged_jobs.withColumn("term", explode_outer("terms"))
        .groupBy("term", "job_year")
        .agg(
            count("*").alias("flagged_jobs"),
            count_if(is_kept).alias("kept_jobs"),
            count_if(is_kept & (F.size("terms") == 1)).alias("sole_jobs"),
            avg(when(is_kept, finite_or_null(col("salary")))).alias("mean_salary"),
        )
    )


def topic_yearly_share(jobs: DataFrame, topics: Topics) -> DataFrame:
    """Compute the yearly summary and mean salary of every topic in a single scan of the jobs."""
    salary = finite_or_null(col("salary"))
    title_stats = (
        filter_titled_with_year(jobs)
        .groupBy("job_title", "job_year")
        .agg(
            count("*").alias("jobs"),
            count(salary).alias("salaries"),
            F.sum(salary).alias("salary_sum"),
        )
        .groupBy("job_title")
        .agg(
            collect_list(struct("job_year", "jobs", "salaries", "salary_sum")).alias(
                "years"
            )
        )
    )
    # Append a null topic to every title, so that the null group holds the yearly total.
    topic_stats = (
        topics.with_topics(title_stats)
        .withColumn("topic", explode(array_append("topics", lit(None).cast("string"))))
        .select("topic", inline("years"))
        .groupBy("topic", "job_year")
        .agg(
            F.sum("jobs").alias("matched_jobs"),
            try_divide(F.sum("salary_sum"), F.sum("salaries")).alias("mean_salary"),
        )
    )
    year_total = (
        F.max("matched_jobs").over(Window.partitionBy("job_year")).alias("all_jobs")
    )
    counts = topic_stats.select(
        "topic", "job_year", year_total, "matched_jobs", "mean_salary"
    )
    return with_matched_pct(counts.filter(col("topic").isNotNull()))


def topic_overlap(jobs: DataFrame, topics: Topics) -> DataFrame:
    """For each pair of topics, count the jobs in each and in both, and compute their Jaccard similarity."""
    topic_set_counts = (
        topics.with_topics(_count_jobs_by_title(jobs))
        .groupBy("topics")
        .agg(F.sum("count").alias("count"))
    )
    # A zero-count row listing all topics ensures that every pair appears. Self-pairs hold each topic's total.
    all_topics_row = topics.terms.agg(sort_array(collect_set("topic")), lit(0))
    shared_jobs = col("shared_jobs")
    topic_a = col("topic_a")
    topic_b = col("topic_b")
    topic_total = F.max(when(topic_a == topic_b, shared_jobs))
    return (
        topic_set_counts.union(all_topics_row)
        .select("*", posexplode("topics").alias("at", "topic_a"))
        .withColumn(
            "topic_b", explode(F.slice("topics", col("at") + 1, F.size("topics")))
        )
        .groupBy(topic_a, topic_b)
        .agg(F.sum("count").alias("shared_jobs"))
        .withColumn("jobs_a", topic_total.over(Window.partitionBy(topic_a)))
        .withColumn("jobs_b", topic_total.over(Window.partitionBy(topic_b)))
        .filter(topic_a != topic_b)
        .select(topic_a, topic_b, "jobs_a", "jobs_b", shared_jobs)
        .withColumn(
            "overlap",
            try_divide(shared_jobs, col("jobs_a") + col("jobs_b") - shared_jobs),
        )
    )


def exclusion_impact(jobs: DataFrame, topics: Topics) -> DataFrame:
    """Per topic and exclude term, count the topic's candidate jobs, those the term removes and those only it removes."""
    # Append a null term to every candidate, so that the null group holds the topic total.
    exclusion_counts = (
        topics.with_topics(_count_jobs_by_title(jobs))
        .select("count", inline("candidacies"))
        .withColumn(
            "term", explode(array_append("excluded_by", lit(None).cast("string")))
        )
        .unionByName(
            topics.of_kind(EXCLUDE).withColumn("count", lit(0)),
            allowMissingColumns=True,
        )
        .groupBy("topic", "term")
        .agg(
            F.sum("count").alias("removed_jobs"),
            F.sum(when(F.size("excluded_by") == 1, col("count")).otherwise(0)).alias(
                "sole_reason_jobs"
            ),
        )
    )
    candidate_count = (
        F.max("removed_jobs").over(Window.partitionBy("topic")).alias("candidate_jobs")
    )
    return exclusion_counts.select(
        "topic", "term", candidate_count, "removed_jobs", "sole_reason_jobs"
    ).dropna(subset="term")


def _count_jobs_by_title(jobs: DataFrame) -> DataFrame:
    return drop_untitled(jobs).groupBy("job_title").count()


def find_candidate_phrases(
    jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Find unigrams and bigrams that occur both in matched titles and in titles with no include term."""
    title = col("job_title")
    has_include_term = col("wanted")
    title_counts = (
        jobs.filter(title.isNotNull() & ~rule.unwanted(title)).groupBy(title).count()
    )
    return (
        title_counts.withColumn("wanted", rule.wanted(title))
        .select(has_include_term, "count", explode(phrases(title)).alias("phrase"))
        .groupBy("phrase")
        .agg(
            F.sum(when(has_include_term, col("count"))).alias("matched_jobs"),
            F.sum(when(~has_include_term, col("count"))).alias("missed_jobs"),
        )
        .dropna()
        .withColumn(
            "matched_share",
            col("matched_jobs") / (col("matched_jobs") + col("missed_jobs")),
        )
    )


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the manual reviews with a non-null title and ``is_software`` label."""
    return drop_untitled(reviews).filter(col("is_software").isNotNull())


def build_confusion_aggregates(prediction: Column) -> list[Column]:
    """Build aggregate expressions for the confusion matrix of ``prediction`` against the ``is_software`` label."""
    label = col("is_software")
    return [
        count_if(prediction & label).alias("true_positives"),
        count_if(prediction & ~label).alias("false_positives"),
        count_if(~prediction & label).alias("false_negatives"),
        count_if(~prediction & ~label).alias("true_negatives"),
    ]


def score_rules(reviews: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Return one row per named rule with its confusion matrix counts, precision and recall."""
    scores = array(
        *(
            struct(
                lit(name).alias("rule_name"), *build_confusion_aggregates(prediction)
            )
            for name, prediction in rules
        )
    )
    true_positives = col("true_positives")
    return (
        reviews.agg(scores.alias("scores"))
        .select(inline("scores"))
        .withColumn(
            "rule_precision",
            try_divide(true_positives, true_positives + col("false_positives")),
        )
        .withColumn(
            "rule_recall",
            try_divide(true_positives, true_positives + col("false_negatives")),
        )
    )


def evaluate_rule_accuracy(
    reviews: DataFrame, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Score each include term, and the rule as a whole, against the manual review labels."""
    title, terms = col("job_title"), col("terms")
    matched_terms = when(rule.unwanted(title), array()).otherwise(
        rule.terms_in(title, rule.include)
    )
    rules = [(term, array_contains(terms, term)) for term in rule.include] + [
        (OVERALL_RULE_NAME, F.size(terms) > 0)
    ]
    return score_rules(
        filter_valid_reviews(reviews).withColumn("terms", matched_terms), rules
    )


def sample_titles(
    jobs: DataFrame,
    rule: TitleRule = SOFTWARE_JOBS,
    size: int = TITLES_PER_STRATUM,
    seed: int = 0,
) -> DataFrame:
    """Draw a random sample of distinct titles, stratified by year and match status and deterministic for a given seed.

    The titles with the lowest seeded hashes are selected in two stages, first per hash bucket and then per stratum,
    so that no task receives a whole stratum.
    """
    stratum_cols = ["job_year", "of_interest"]
    titles = filter_titled_with_year(jobs).select("job_year", "job_title").distinct()
    titles = titles.withColumn("of_interest", of_interest(rule))

    def sample_per_group(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            xxhash64(lit(seed), "job_year", "job_title"), "job_title"
        )
        return df.withColumn("pick_no", row_number().over(window)).filter(
            col("pick_no") <= size
        )

    sampled_titles = sample_per_group(
        sample_per_group(
            titles,
            *stratum_cols,
            pmod(F.hash("job_title"), get_shuffle_partitions(jobs))
        ),
        *stratum_cols
    )
    stratum_sizes = titles.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_titles")
    )
    return sampled_titles.join(stratum_sizes, stratum_cols).select(
        *stratum_cols, "pick_no", "job_title", "stratum_titles"
    )
