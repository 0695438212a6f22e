"""Approximate aggregations based on fixed-size sketches, for when exact results are too expensive.

Each task builds a sketch of its own partition, and only the sketches are shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from vacancylens.distributed.joins import join_small_lookup
from vacancylens.functions.text import trim_to_null
from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators.pay import COHORT_YEAR_KEY
from vacancylens.operators.periods import chronological_window
from vacancylens.operators.selection import (
    drop_incomplete,
    employer,
    explode_cohorts,
    filter_salaried,
    filter_titled_with_year,
)
from vacancylens.sources.scratch import staged

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Log2 of the sketch sizes, giving a standard error of 0.8% for both HyperLogLog and theta sketches.
HLL_LG_CONFIG_K = 14
THETA_LG_NOM_ENTRIES = 14

# Pairwise comparison is done in blocks, so each sketch is shuffled once per block rather than once per pair.
SKETCHES_PER_BLOCK = 32

MIN_FREQUENT_SHARE = 0.01


def approx_salary_quartiles(
    jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate salary quartiles and median per cohort and year, with the exact mean between the estimated quartiles."""
    salaries = explode_cohorts(filter_salaried(jobs), rule).select(
        *COHORT_YEAR_KEY, "salary"
    )
    quantiles = {"q1_salary": 0.25, "median_salary": 0.5, "q3_salary": 0.75}
    approx_quantiles = percentile_approx("salary", list(quantiles.values()), accuracy)
    estimates = salaries.groupBy(*COHORT_YEAR_KEY).agg(
        *(approx_quantiles[i].alias(name) for i, name in enumerate(quantiles))
    )
    salary_in_iqr = when(
        col("salary").between(col("q1_salary"), col("q3_salary")), col("salary")
    )
    return (
        join_small_lookup(salaries, estimates, COHORT_YEAR_KEY)
        .groupBy(*COHORT_YEAR_KEY)
        .agg(
            count("*").alias("salaried_jobs"),
            *(F.max(name).alias(name) for name in quantiles),
            avg(salary_in_iqr).alias("clipped_mean_salary"),
        )
    )


def yearly_sketches(jobs: DataFrame) -> DataFrame:
    """Count titled jobs per year and build HyperLogLog sketches of their employers and filenames."""
    return (
        filter_titled_with_year(jobs)
        .groupBy("job_year")
        .agg(
            count("*").alias("all_jobs"),
            hll_sketch_agg(_hash_for_sketch(employer()), HLL_LG_CONFIG_K).alias(
                "employer_sketch"
            ),
            hll_sketch_agg(_hash_for_sketch(col("filename")), HLL_LG_CONFIG_K).alias(
                "advert_sketch"
            ),
        )
    )


def distinct_counts_by_year(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct employers and adverts from the output of ``yearly_sketches``."""
    cumulative_window = chronological_window("job_year")
    return sketches.select(
        "job_year",
        "all_jobs",
        hll_sketch_estimate("employer_sketch").alias("employers"),
        hll_sketch_estimate("advert_sketch").alias("distinct_adverts"),
        hll_sketch_estimate(
            hll_union_agg("employer_sketch").over(cumulative_window)
        ).alias("employers_so_far"),
        hll_sketch_estimate(
            hll_union_agg("advert_sketch").over(cumulative_window)
        ).alias("adverts_so_far"),
    )


def distinct_counts_between(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Merge ``yearly_sketches`` over an inclusive year range into one row of distinct employer and advert estimates."""
    return sketches.filter(col("job_year").between(first_year, last_year)).agg(
        coalesce(F.sum("all_jobs"), lit(0)).alias("all_jobs"),
        hll_sketch_estimate(hll_union_agg("employer_sketch")).alias("employers"),
        hll_sketch_estimate(hll_union_agg("advert_sketch")).alias("distinct_adverts"),
    )


def approx_snapshot_overlap(snapshot_rows: DataFrame) -> DataFrame:
    """For each pair of snapshots, estimate the distinct filenames in each, in their union and in their intersection.

    The rows are scanned once to build one theta sketch per snapshot, and only the sketches are compared.
    """
    sketch = theta_sketch_agg(_hash_for_sketch(col("filename")), THETA_LG_NOM_ENTRIES)
    sketches = staged(
        drop_incomplete(snapshot_rows)
        .groupBy("snapshot_name")
        .agg(sketch.alias("sketch"))
    )
    n_blocks = max(1, math.ceil(sketches.count() / SKETCHES_PER_BLOCK))
    block = pmod(F.hash("snapshot_name"), n_blocks)
    other_block = col("other_block")
    block_pairs = (
        sketches.withColumn("other_block", explode(sequence(lit(0), lit(n_blocks - 1))))
        .groupBy(least(block, other_block), greatest(block, other_block))
        .agg(
            collect_list(struct("snapshot_name", "sketch", block, other_block)).alias(
                "members"
            )
        )
    )
    return (
        block_pairs.select(
            "members",
            inline("members").alias("snapshot_a", "sketch_a", "block_a", "wanted_by_a"),
        )
        .select(
            "*",
            inline("members").alias("snapshot_b", "sketch_b", "block_b", "wanted_by_b"),
        )
        .filter(
            (col("snapshot_a") < col("snapshot_b"))
            & (col("block_b") == col("wanted_by_a"))
        )
        .select(
            "snapshot_a",
            "snapshot_b",
            theta_sketch_estimate("sketch_a").alias("adverts_a"),
            theta_sketch_estimate("sketch_b").alias("adverts_b"),
            theta_sketch_estimate(
                theta_union("sketch_a", "sketch_b", THETA_LG_NOM_ENTRIES)
            ).alias("adverts_either"),
            theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")).alias(
                "adverts_both"
            ),
        )
    )


def approx_frequent_titles(
    jobs: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return every trimmed title with at least ``min_share`` of a year's jobs, and none with less than half of that.

    The sketch tracks enough titles to keep the count error below a quarter of ``min_share``, so a threshold of
    three quarters of ``min_share`` satisfies both guarantees.
    """
    titles = jobs.select("job_year", trim_to_null(col("job_title")).alias("job_title"))
    top_k = call_function(
        "approx_top_k",
        col("job_title"),
        lit(round(2 / min_share)),
        lit(round(20 / min_share)),
    )
    return (
        filter_titled_with_year(titles)
        .groupBy("job_year")
        .agg(top_k.alias("frequent"), count("*").alias("year_jobs"))
        .select(
            "job_year", inline("frequent").alias("job_title", "job_count"), "year_jobs"
        )
        .filter(col("job_count") >= 0.75 * min_share * col("year_jobs"))
    )


def _hash_for_sketch(text: Column) -> Column:
    """Hash non-null text so that empty strings, which sketches would otherwise skip, are counted."""
    return when(text.isNotNull(), xxhash64(text))
