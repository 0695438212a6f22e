"""Exact salary statistics. The data may be heavily skewed by year; see ``distributed.quantiles``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from vacancylens.distributed.evaluation import select_with_pushdown_barrier
from vacancylens.distributed.joins import join_sized_lookup, join_small_lookup
from vacancylens.distributed.quantiles import (
    interquartile_mean,
    mean_value,
    quantile,
    rank_distinct_values,
)
from vacancylens.functions.columns import finite_or_null
from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators.periods import year_range
from vacancylens.operators.selection import (
    ALL_JOBS,
    JOBS_OF_INTEREST,
    employer,
    explode_cohorts,
    of_interest,
    filter_salaried,
    filter_titled_with_year,
)
from vacancylens.sources.scratch import checkpoint_reliably, staged

COHORT_YEAR_KEY = ["cohort", "job_year"]

# Tukey's fences: an outlier lies more than this many interquartile ranges beyond a quartile.
IQR_MULTIPLIER = 1.5


def salary_stats(jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS) -> DataFrame:
    """Compute the mean, maximum and minimum salary for each cohort and year with salary data."""
    return (
        explode_cohorts(filter_salaried(jobs), rule)
        .groupBy(*COHORT_YEAR_KEY)
        .agg(
            avg("salary").alias("mean_salary"),
            F.max("salary").alias("max_salary"),
            F.min("salary").alias("min_salary"),
        )
    )


def salary_distribution(jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS) -> DataFrame:
    """Compute ``salary_stats`` plus the salary count, quartiles and interquartile mean."""
    return _aggregate_distribution(filter_salaried(jobs), rule)


def _aggregate_distribution(jobs: DataFrame, rule: TitleRule) -> DataFrame:
    ranked = rank_distinct_values(
        explode_cohorts(jobs, rule), COHORT_YEAR_KEY, "salary"
    )
    return ranked.groupBy(*COHORT_YEAR_KEY).agg(
        F.sum("copies").alias("salaried_jobs"),
        *_quartile_aggs(),
        mean_value().alias("mean_salary"),
        interquartile_mean().alias("clipped_mean_salary"),
        F.max("value").alias("max_salary"),
        F.min("value").alias("min_salary"),
    )


def years_of_interest(jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS) -> DataFrame:
    """Return every year in the range spanned by jobs of interest, including jobs without a salary."""
    return year_range(jobs.filter(of_interest(rule)))


def filter_salaried_in_years(jobs: DataFrame, years: DataFrame) -> DataFrame:
    """Return the salaried rows whose ``job_year`` appears in ``years``."""
    return join_small_lookup(
        filter_salaried(jobs), years, ["job_year"], "left_semi"
    ).select(*jobs.columns)


def compare_salaries(jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS) -> DataFrame:
    """Return both cohorts' salary statistics for each year spanned by jobs of interest, null if it has no salaries."""
    measures = struct("mean_salary", "clipped_mean_salary", "max_salary", "min_salary")
    matched_year = when(col("cohort") == JOBS_OF_INTEREST, col("job_year"))
    # Keep jobs without a salary so that the same scan also gives the year range.
    series = _aggregate_distribution(
        filter_titled_with_year(jobs).withColumn(
            "salary", finite_or_null(col("salary"))
        ),
        rule,
    ).agg(
        map_from_entries(
            collect_list(struct(struct(*COHORT_YEAR_KEY), measures))
        ).alias("figures"),
        sequence(F.min(matched_year), F.max(matched_year)).alias("years"),
    )
    return (
        series.withColumn("job_year", explode("years"))
        .withColumn("cohort", explode(lit([ALL_JOBS, JOBS_OF_INTEREST])))
        .withColumn("own", try_element_at("figures", struct(*COHORT_YEAR_KEY)))
        .select(*COHORT_YEAR_KEY, "own.*")
    )


def assign_quartile_bands(
    jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Label each salaried job of interest as below, within or above the IQR of all salaries in its year."""
    salaried = filter_salaried(jobs).select(
        "filename", "job_title", "job_year", "salary"
    )
    quartiles = (
        rank_distinct_values(salaried, ["job_year"], "salary")
        .groupBy("job_year")
        .agg(*_quartile_aggs())
    )
    salary = col("salary")
    band = (
        when(salary < col("q1_salary"), "below")
        .when(salary > col("q3_salary"), "above")
        .otherwise("within")
    )
    with_quartiles = join_small_lookup(
        salaried.filter(of_interest(rule)), quartiles, ["job_year"]
    )
    return with_quartiles.select(
        *salaried.columns, "q1_salary", "q3_salary", band.alias("band")
    )


def find_salary_extremes(jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS) -> DataFrame:
    """Return the adverts with the highest and lowest salary per cohort and year, including ties."""
    with_stats = join_small_lookup(
        explode_cohorts(filter_salaried(jobs), rule),
        salary_stats(jobs, rule),
        COHORT_YEAR_KEY,
    )
    extremes = array(
        *(when(col("salary") == col(f"{stat}_salary"), stat) for stat in ("max", "min"))
    )
    return (
        with_stats.withColumn("extreme", explode(extremes))
        .filter(col("extreme").isNotNull())
        .select(
            *COHORT_YEAR_KEY,
            "extreme",
            "filename",
            "job_title",
            "organisation",
            "salary",
        )
        .distinct()
    )


def premium_within_employer(
    jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Compare the median salary of jobs of interest and other jobs, for each employer and year that has both."""
    salaried = select_with_pushdown_barrier(
        filter_salaried(jobs),
        ["job_year", "salary"],
        {"employer": employer(), "matched": of_interest(rule)},
    )
    group_cols = ["employer", "job_year", "matched"]
    medians = (
        rank_distinct_values(
            salaried.filter(col("employer").isNotNull()), group_cols, "salary"
        )
        .groupBy(*group_cols)
        .agg(F.sum("copies").alias("jobs"), quantile(0.5).alias("median"))
    )
    pivot_conditions = {"matched": col("matched"), "other": ~col("matched")}
    pivoted = medians.groupBy("employer", "job_year").agg(
        *(
            F.max(when(condition, col(measure))).alias(f"{prefix}_{measure}")
            for measure in ("jobs", "median")
            for prefix, condition in pivot_conditions.items()
        )
    )
    return pivoted.dropna(subset=["matched_jobs", "other_jobs"]).withColumn(
        "pay_ratio", try_divide("matched_median", "other_median")
    )


def remove_outliers_iteratively(
    jobs: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Remove salary outliers repeatedly until none remain, and return summary statistics per year.

    Salaries are ranked once. A year's remaining salaries always form a contiguous range of that ranking, so each
    iteration only updates the range bounds and shuffles just one row per year.
    """
    if iqr_multiplier < 1:
        raise ValueError(
            "Fences closer than one interquartile range could leave a year without any salary"
        )
    ranked = checkpoint_reliably(
        rank_distinct_values(filter_salaried(jobs), ["job_year"], "salary")
    )
    year_count = ranked.select("job_year").distinct().count()

    def join_on_year(df: DataFrame, yearly_stats: DataFrame) -> DataFrame:
        return join_sized_lookup(df, yearly_stats, ["job_year"], year_count)

    remaining = ranked.withColumns(
        {"salaried_jobs": col("group_size"), "rounds": lit(0), "start": lit(0)}
    )
    while True:
        quartiles = remaining.groupBy("job_year").agg(*_quartile_aggs())
        inlier_ranges = staged(
            _apply_iqr_filter(join_on_year(remaining, quartiles), iqr_multiplier)
        )
        if inlier_ranges.filter("shrunk").isEmpty():
            return inlier_ranges.drop("start", "shrunk")
        remaining = (
            join_on_year(ranked, inlier_ranges)
            .withColumns(
                {"below": col("below") - col("start"), "group_size": col("kept_jobs")}
            )
            .filter(col("below").between(0, col("group_size") - 1))
        )


def _apply_iqr_filter(remaining: DataFrame, iqr_multiplier: float) -> DataFrame:
    """Drop salaries outside their year's Tukey fences and aggregate the rest to one row per year."""
    q1, q3 = col("q1_salary"), col("q3_salary")
    is_inlier = col("value").between(
        q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
    )
    had_outliers = F.sum("copies") < F.max("group_size")
    return (
        remaining.filter(is_inlier)
        .groupBy("job_year")
        .agg(
            F.max("salaried_jobs").alias("salaried_jobs"),
            (F.max("rounds") + had_outliers.cast("int")).alias("rounds"),
            F.sum("copies").alias("kept_jobs"),
            mean_value().alias("mean_salary"),
            F.min("value").alias("min_salary"),
            F.max("value").alias("max_salary"),
            F.min(col("start") + col("below")).alias("start"),
            had_outliers.alias("shrunk"),
        )
    )


def _quartile_aggs() -> list[Column]:
    return [quantile(0.25).alias("q1_salary"), quantile(0.75).alias("q3_salary")]
