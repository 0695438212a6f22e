"""Employer statistics for matched jobs, and entity resolution of employer names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    struct,
    substr,
    xxhash64,
)

from vacancylens.distributed.components import connected_components
from vacancylens.distributed.evaluation import select_with_pushdown_barrier
from vacancylens.distributed.joins import join_small_lookup, join_lookup
from vacancylens.functions.columns import percentage
from vacancylens.functions.text import (
    null_if_empty,
    collapse_whitespace,
    trim_whitespace,
)
from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators.periods import fill_gaps, chronological_window
from vacancylens.operators.selection import employer, of_interest
from vacancylens.sources.scratch import checkpoint_reliably

TOP_N_EMPLOYERS = 10


def employers_by_year(jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS) -> DataFrame:
    """Count matched jobs per year and employer."""
    matches = jobs.filter(
        of_interest(rule) & col("job_year").isNotNull() & employer().isNotNull()
    )
    return matches.groupBy("job_year", employer().alias("employer")).agg(
        count("*").alias("matched_jobs")
    )


def top_employers(
    jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS, top_n: int = TOP_N_EMPLOYERS
) -> DataFrame:
    """Return each year's ``top_n`` employers by matched job count. Ties share a rank and are all kept.

    Ranks are computed over a year's distinct job counts, of which there are fewer than sqrt(2n) for n jobs.
    """
    employers = checkpoint_reliably(employers_by_year(jobs, rule))
    job_count = col("matched_jobs")
    tie_count = col("count")
    year_window = Window.partitionBy("job_year")
    ranks = (
        employers.groupBy("job_year", job_count)
        .count()
        .select(
            "job_year",
            job_count,
            (
                F.sum(tie_count).over(year_window.orderBy(job_count.desc()))
                - tie_count
                + 1
            ).alias("employer_rank"),
            percentage(job_count, F.sum(job_count * tie_count).over(year_window)).alias(
                "share_pct"
            ),
        )
        .filter(col("employer_rank") <= top_n)
    )
    top_ranked = join_small_lookup(employers, ranks, ["job_year", "matched_jobs"])
    return top_ranked.select(
        "job_year", "employer", job_count, col("employer_rank").cast("int"), "share_pct"
    )


def employer_turnover(jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS) -> DataFrame:
    """Count the new, continuing, returning and lapsed employers of matched jobs in each year."""
    years_since_active = col("job_year") - lag("job_year").over(
        Window.partitionBy("employer").orderBy("job_year")
    )
    gap = col("gap")
    counts = (
        employers_by_year(jobs, rule)
        .withColumn("gap", years_since_active)
        .groupBy("job_year")
        .agg(
            count("*").alias("active_employers"),
            count_if(gap.isNull()).alias("new_employers"),
            count_if(gap == 1).alias("continuing_employers"),
            count_if(gap > 1).alias("returning_employers"),
        )
    )
    year_window = chronological_window("job_year")
    return fill_gaps(counts, "job_year").withColumns(
        {
            "lapsed_employers": lag("active_employers", 1, 0).over(year_window)
            - col("continuing_employers"),
            "employers_so_far": F.sum("new_employers").over(year_window),
        }
    )


def normalize_employer_name(organisation: Column) -> Column:
    """Lowercase the name, normalize whitespace and strip a leading "the". Return null if the result is empty."""
    return null_if_empty(
        regexp_replace(
            trim_whitespace(collapse_whitespace(lower(organisation))), r"\Athe ", ""
        )
    )


def build_edit_distance_edges(spellings: DataFrame) -> DataFrame:
    """Build edges between ``spelling_id``s that connect all spellings at Levenshtein distance 1.

    Each spelling is expanded into patterns with a wildcard substituted for each character or inserted at each
    position. Spellings that share a pattern are one edit apart, so linking each to the pattern's minimum ID gives
    the same connected components as enumerating all pairs. Patterns are shuffled as 128-bit hashes, so the
    shuffle size is linear in name length.
    """
    spelling = col("spelling")
    position = col("at")
    width = col("width")
    prefix = substr(spelling, lit(1), position)
    suffix = substr(spelling, position + width + 1)
    hash_cols = [
        xxhash64(prefix, suffix).alias("forward"),
        xxhash64(position, suffix, prefix).alias("backward"),
    ]
    patterns = (
        spellings.withColumn("width", explode(lit([0, 1])))
        .withColumn("at", explode(sequence(lit(0), length(spelling) - width)))
        .select("spelling_id", *hash_cols)
    )
    # Spellings with the same pattern differ in one character, so the alphabet size bounds each window partition.
    min_id = F.min("spelling_id").over(Window.partitionBy("forward", "backward"))
    edges = patterns.select(col("spelling_id").alias("source"), min_id.alias("target"))
    return edges.filter(col("source") != col("target"))


def group_spellings(jobs: DataFrame) -> DataFrame:
    """Group organisation spellings into connected components linked by single-character edits.

    Return one row per spelling, with its group's most frequent spelling as the ``canonical_name``.
    """
    raw_name_counts = jobs.groupBy("organisation").count()
    spellings = checkpoint_reliably(
        select_with_pushdown_barrier(
            raw_name_counts,
            ["count"],
            {"spelling": normalize_employer_name(col("organisation"))},
        )
        .dropna()
        .groupBy("spelling")
        .agg(F.sum("count").alias("job_count"))
        .withColumn("spelling_id", monotonically_increasing_id())
    )
    components = connected_components(
        build_edit_distance_edges(spellings)
    ).withColumnRenamed("node", "spelling_id")
    members = spellings.join(components, "spelling_id", "left").select(
        "spelling", "job_count", coalesce("component", "spelling_id").alias("component")
    )
    members = checkpoint_reliably(members)
    groups = members.groupBy("component").agg(
        F.min(struct(-col("job_count"), "spelling"))["spelling"].alias(
            "canonical_name"
        ),
        count("*").alias("group_spellings"),
        F.sum("job_count").alias("group_jobs"),
    )
    return join_lookup(members, groups, ["component"]).drop("component")


def grouped_employers_per_year(
    jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Count employers of matched jobs per year, by raw name (``employers``) and canonical name (``grouped_employers``)."""
    normalized = checkpoint_reliably(
        employers_by_year(jobs, rule).withColumn(
            "spelling", normalize_employer_name(col("employer"))
        )
    )
    return (
        join_lookup(
            normalized,
            group_spellings(jobs).select("spelling", "canonical_name"),
            ["spelling"],
        )
        .groupBy("job_year")
        .agg(
            count("*").alias("employers"),
            count_distinct("canonical_name").alias("grouped_employers"),
        )
    )
