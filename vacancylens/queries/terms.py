"""Trend queries by search term and topic, and diagnostics for maintaining the term lists."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators import terms
from vacancylens.operators.topics import Topics
from vacancylens.queries import sql_parts as sql
from vacancylens.sources.tables import read_table

# One row per distinct (title, topic) pair that matches an include term, with the exclude terms it also matches.
_TOPIC_CANDIDATES = """(
    SELECT job_title, topic, list_distinct(list(CASE WHEN term_kind = 'exclude' THEN term END)) AS excluded_by
    FROM (SELECT DISTINCT job_title FROM jobs) JOIN search_terms ON contains(job_title, term)
    GROUP BY job_title, topic HAVING bool_or(term_kind = 'include'))"""
_TITLE_TOPICS = (
    f"(SELECT job_title, topic FROM {_TOPIC_CANDIDATES} WHERE len(excluded_by) = 0)"
)


def read_topics(spark: SparkSession, data_folder: str) -> Topics:
    return Topics(read_table(spark, data_folder, "search_terms"))


def term_trends(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Aggregate matching jobs by search term and year to show which titles drive growth."""
    return terms.compute_term_trends(read_table(spark, data_folder, "jobs"), rule)


TERM_TRENDS_SQL = f"""
SELECT term, job_year, count(*) AS flagged_jobs, count(*) FILTER (NOT {sql.HAS_EXCLUDE_TERM}) AS kept_jobs,
       count(*) FILTER (NOT {sql.HAS_EXCLUDE_TERM} AND terms = 1) AS sole_jobs,
       avg({sql.FINITE_SALARY}) FILTER (NOT {sql.HAS_EXCLUDE_TERM}) AS mean_salary
FROM (SELECT *, count(DISTINCT term) OVER (PARTITION BY job_title) AS terms
      FROM jobs JOIN {sql.INCLUDE_TERMS} ON contains(job_title, term))
WHERE job_year IS NOT NULL GROUP BY term, job_year"""


def topic_yearly_share(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the yearly share of jobs and mean salary for each topic in the ``search_terms`` table."""
    return terms.topic_yearly_share(
        read_table(spark, data_folder, "jobs"), read_topics(spark, data_folder)
    )


TOPIC_YEARLY_SHARE_SQL = f"""
SELECT topic, job_year, all_jobs, count(*) AS matched_jobs, {sql.MATCHED_PCT}, avg({sql.FINITE_SALARY}) AS mean_salary
FROM jobs JOIN {_TITLE_TOPICS} USING (job_title)
JOIN (SELECT job_year, count(job_title) AS all_jobs FROM jobs GROUP BY job_year) USING (job_year)
GROUP BY topic, job_year, all_jobs"""


def topic_overlap(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the adverts shared by each pair of topics, so that cross-topic totals can avoid double counting."""
    return terms.topic_overlap(
        read_table(spark, data_folder, "jobs"), read_topics(spark, data_folder)
    )


TOPIC_OVERLAP_SQL = f"""
WITH names AS (SELECT DISTINCT topic FROM search_terms),
members AS (
    SELECT topics FROM jobs JOIN (SELECT job_title, list(topic) AS topics FROM {_TITLE_TOPICS} GROUP BY ALL)
        USING (job_title))
SELECT topic_a, topic_b, count(*) FILTER (list_contains(topics, topic_a)) AS jobs_a,
       count(*) FILTER (list_contains(topics, topic_b)) AS jobs_b,
       count(*) FILTER (list_has_all(topics, [topic_a, topic_b])) AS shared_jobs,
       shared_jobs / nullif(count(topics), 0) AS overlap
FROM (SELECT a.topic AS topic_a, b.topic AS topic_b FROM names a JOIN names b ON a.topic < b.topic)
LEFT JOIN members ON list_has_any(topics, [topic_a, topic_b])
GROUP BY topic_a, topic_b"""


def exclusion_impact(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the otherwise matching adverts that each exclude term filters out, and those that only it excludes."""
    return terms.exclusion_impact(
        read_table(spark, data_folder, "jobs"), read_topics(spark, data_folder)
    )


EXCLUSION_IMPACT_SQL = f"""
SELECT topic, term, count(job_title) AS candidate_jobs,
       count(*) FILTER (list_contains(excluded_by, term)) AS removed_jobs,
       count(*) FILTER (excluded_by = [term]) AS sole_reason_jobs
FROM (SELECT DISTINCT topic, term FROM search_terms WHERE term_kind = 'exclude')
LEFT JOIN (SELECT * FROM jobs JOIN {_TOPIC_CANDIDATES} USING (job_title)) USING (topic)
GROUP BY topic, term"""


def candidate_title_phrases(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Find candidate search terms: phrases that occur in both matched and unmatched titles."""
    return terms.find_candidate_phrases(read_table(spark, data_folder, "jobs"), rule)


CANDIDATE_TITLE_PHRASES_SQL = rf"""
WITH titles AS (
    SELECT {sql.HAS_INCLUDE_TERM} AS wanted, regexp_extract_all(job_title, '\pL+') AS words FROM jobs WHERE NOT {sql.HAS_EXCLUDE_TERM}),
phrases AS (
    SELECT wanted, unnest(list_distinct(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]))
               AS phrase
    FROM titles)
SELECT phrase, count(*) FILTER (wanted) AS matched_jobs, count(*) FILTER (NOT wanted) AS missed_jobs,
       matched_jobs / count(*) AS matched_share
FROM phrases GROUP BY phrase HAVING matched_jobs > 0 AND missed_jobs > 0"""


def term_rule_accuracy(
    spark: SparkSession, data_folder: str, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Evaluate the search terms against manually labelled titles to show how reliable the published counts are."""
    return terms.evaluate_rule_accuracy(
        read_table(spark, data_folder, "title_reviews"), rule
    )


_CONFUSION_COUNTS = " UNION ALL ".join(
    f"""SELECT '{rule_name}' AS rule_name,
               count(*) FILTER (picked AND is_software) AS true_positives,
               count(*) FILTER (picked AND NOT is_software) AS false_positives,
               count(*) FILTER (NOT picked AND is_software) AS false_negatives,
               count(*) FILTER (NOT picked AND NOT is_software) AS true_negatives
        FROM (SELECT is_software, {sql.title_has_any(include_terms)} AND NOT {sql.HAS_EXCLUDE_TERM} AS picked FROM title_reviews)"""
    for rule_name, include_terms in [
        *((term, [term]) for term in SOFTWARE_JOBS.include),
        ("any", SOFTWARE_JOBS.include),
    ]
)
TERM_RULE_ACCURACY_SQL = f"""
SELECT *, true_positives / nullif(true_positives + false_positives, 0) AS rule_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS rule_recall
FROM ({_CONFUSION_COUNTS})"""


def sample_titles_for_review(
    spark: SparkSession,
    data_folder: str,
    size: int = terms.TITLES_PER_STRATUM,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of titles for manual review, stratified by year and match status."""
    return terms.sample_titles(
        read_table(spark, data_folder, "jobs"), size=size, seed=seed
    )
