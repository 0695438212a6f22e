"""Confidence intervals for yearly metrics. The bootstrap is clustered by employer, whose adverts are correlated.

An employer's weight in each resample is a Poisson count derived from a hash (Hanley and MacGibbon, 2006), so each task
can weight its own rows for all resamples and shuffle only partial sums. For quartiles, a year's n salaries are split
into bands of size sqrt(n). Band weights identify the two bands with a resample's quartiles, and only those are scanned.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    format_string,
    lit,
    percentile,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from vacancylens.distributed.joins import join_small_lookup, get_shuffle_partitions
from vacancylens.distributed.ordering import with_range_slices, with_running_total
from vacancylens.functions.columns import finite_or_null, percentage
from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators.selection import (
    employer,
    of_interest,
    filter_titled_with_year,
)
from vacancylens.sources.scratch import staged

# This resample gives every employer a weight of 1, so it yields the point estimates.
_OBSERVED_RESAMPLE_ID = 0
_RESAMPLE_KEY = ["job_year", "resample"]

# Cumulative Poisson(1) probabilities. Weights are capped at 12 because the remaining tail is negligible.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrap settings. Results are deterministic for a given seed, regardless of row order."""

    level: float = 0.95
    resamples: int = 2_000
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.level < 1 or self.resamples < 1:
            raise ValueError(
                "The level must lie between 0 and 1, and there must be at least one resample"
            )


def indicator_intervals(
    jobs: DataFrame,
    rule: TitleRule = SOFTWARE_JOBS,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``(job_year, measure, unit_count, figure, lower_limit, upper_limit)`` for years with a job of interest.

    The measures are ``matched_pct`` and, for jobs of interest, ``mean_salary`` and ``clipped_mean_salary``. Measures
    with a null point estimate are omitted. ``unit_count`` is the number of employers in the year, with all jobs that
    have no employer counted as one more. Intervals are only a rough guide when fewer than about 30 employers have jobs
    of interest.
    """
    is_observed = col("resample") == _OBSERVED_RESAMPLE_ID
    value = col("value")
    point_estimate = F.max(when(is_observed, value))

    def confidence_limit(probability: float) -> Column:
        # Round to 12 significant digits because floating-point sums depend on summation order.
        limit = coalesce(
            percentile(when(~is_observed, value), probability), point_estimate
        )
        return format_string("%.11e", limit).try_cast("double")

    return (
        compute_bootstrap_metrics(jobs, rule, bootstrap)
        .groupBy("job_year", "measure", "unit_count")
        .agg(
            point_estimate.alias("figure"),
            confidence_limit((1 - bootstrap.level) / 2).alias("lower_limit"),
            confidence_limit((1 + bootstrap.level) / 2).alias("upper_limit"),
        )
        .filter(col("figure").isNotNull())
    )


def compute_bootstrap_metrics(
    jobs: DataFrame, rule: TitleRule, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return ``(job_year, resample, measure, value, unit_count)``, where resample 0 is the observed data."""
    unit_id = xxhash64(lit(bootstrap.seed), "job_year", coalesce(employer(), lit("")))
    salary = when(of_interest(rule), finite_or_null(col("salary")))
    job_counts = staged(
        filter_titled_with_year(jobs)
        .groupBy("job_year", unit_id.alias("unit"), salary.alias("salary"))
        .agg(count("*").alias("n_jobs"), count_if(of_interest(rule)).alias("n_matched"))
    )
    unit_totals = job_counts.groupBy("job_year", "unit").agg(
        *(F.sum(name).alias(name) for name in ("n_jobs", "n_matched"))
    )
    units_per_year = (
        unit_totals.groupBy("job_year")
        .agg(when(F.sum("n_matched") > 0, count("*")).alias("unit_count"))
        .dropna()
    )
    matched_pct = percentage(
        F.sum(_resampled_count("n_matched")), F.sum(_resampled_count("n_jobs"))
    )
    shares = _aggregate_metric(
        _explode_resamples(unit_totals, bootstrap), "matched_pct", matched_pct
    )

    salaries = _assign_salary_bands(job_counts.filter(col("salary").isNotNull()))
    band_totals = staged(
        _explode_resamples(salaries, bootstrap, "band")
        .groupBy(*_RESAMPLE_KEY, "band")
        .agg(
            F.sum(_resampled_count("n_jobs")).alias("size"),
            F.sum(_resampled_count("n_jobs") * col("salary")).alias("pay"),
        )
    )
    means = _aggregate_metric(
        band_totals, "mean_salary", try_divide(F.sum("pay"), F.sum("size"))
    )
    with_bounds = join_small_lookup(
        _repartition_by_key(salaries, "band"),
        _compute_interquartile_bounds(salaries, band_totals),
        ["job_year"],
    )
    clipped_mean = try_divide(
        F.sum(_resampled_count("n_jobs") * col("salary")),
        F.sum(_resampled_count("n_jobs")),
    )
    clipped_means = _aggregate_metric(
        with_bounds.filter("salary BETWEEN lowest AND highest"),
        "clipped_mean_salary",
        clipped_mean,
    )
    return join_small_lookup(
        shares.union(means).union(clipped_means), units_per_year, ["job_year"]
    )


def _aggregate_metric(df: DataFrame, measure: str, agg_expr: Column) -> DataFrame:
    return df.groupBy(*_RESAMPLE_KEY).agg(
        lit(measure).alias("measure"), agg_expr.alias("value")
    )


def _resampled_count(count_col: str) -> Column:
    """Multiply the count by the Poisson weight of the row's unit in its resample."""
    uniform = xxhash64("unit", "resample") / 2.0**64 + 0.5
    weight = when(col("resample") == _OBSERVED_RESAMPLE_ID, 1)
    for k, cumulative_prob in enumerate(_POISSON_CDF):
        weight = weight.when(uniform < cumulative_prob, k)
    return col(count_col) * weight.otherwise(len(_POISSON_CDF))


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Set an explicit partition count. Each row later expands into thousands, so input size is a poor guide."""
    return df.repartition(get_shuffle_partitions(df), xxhash64("job_year", key))


def _explode_resamples(
    df: DataFrame, bootstrap: BootstrapConfig, key: str = "unit"
) -> DataFrame:
    resample_ids = sequence(lit(_OBSERVED_RESAMPLE_ID), lit(bootstrap.resamples))
    return _repartition_by_key(df, key).withColumn("resample", explode(resample_ids))


def _assign_salary_bands(salaries: DataFrame) -> DataFrame:
    partition_and_order = ["job_year"], ["salary", "unit"]
    ranked = with_running_total(
        with_range_slices(salaries, *partition_and_order), *partition_and_order, lit(1)
    )
    band = floor(col("running_total") / sqrt("group_total"))
    return staged(
        ranked.select("job_year", "unit", "salary", "n_jobs", band.alias("band"))
    )


def _compute_interquartile_bounds(
    salaries: DataFrame, band_totals: DataFrame
) -> DataFrame:
    """Return each resample's ``lowest`` salary at or above Q1 and its ``highest`` salary at or below Q3."""
    resample_window = Window.partitionBy(*_RESAMPLE_KEY)
    band_start = F.sum("size").over(resample_window.orderBy("band")) - col("size")
    last_index = F.sum("size").over(resample_window) - 1
    offsets = {
        "lowest": ceil(last_index * 0.25) - band_start,
        "highest": floor(last_index * 0.75) - band_start,
    }
    quartile_bands = band_totals.withColumns(offsets).filter(
        "lowest BETWEEN 0 AND size - 1 OR highest BETWEEN 0 AND size - 1"
    )

    running_count = F.sum(_resampled_count("n_jobs")).over(
        Window.partitionBy(*_RESAMPLE_KEY, "band").orderBy("salary")
    )
    candidates = join_small_lookup(
        salaries, quartile_bands.drop("size", "pay"), ["job_year", "band"]
    ).withColumn("so_far", running_count)
    bound_aggs = (
        F.min(when(col(name).between(0, col("so_far") - 1), col("salary")))
        for name in offsets
    )
    return (
        candidates.groupBy(*_RESAMPLE_KEY)
        .agg(*bound_aggs)
        .toDF(*_RESAMPLE_KEY, *offsets)
    )
