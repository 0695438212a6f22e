"""Like-for-like pay index from a regression of log salary on position (employer and title) and year fixed effects.

There can be as many positions as adverts, so position effects are never estimated. Demeaning the log salaries and
the year indicators within each position removes them exactly (the Frisch-Waugh-Lovell theorem), and leaves
a regression with one coefficient per year.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    get,
    lit,
    ln,
    map_from_entries,
    map_keys,
    size,
    struct,
    transform,
    try_element_at,
)

from vacancylens.distributed.components import connected_components
from vacancylens.distributed.evaluation import select_with_pushdown_barrier
from vacancylens.functions.columns import typed_literal
from vacancylens.functions.salary import DEFAULT_SALARY_LIMITS, SalaryLimits
from vacancylens.functions.text import trim_to_null
from vacancylens.operators.selection import employer
from vacancylens.sources.scratch import checkpoint_reliably


def compute_like_for_like_index(
    jobs: DataFrame, limits: SalaryLimits = DEFAULT_SALARY_LIMITS
) -> DataFrame:
    """Compute a yearly pay index for the same title and employer. The year with the most salaries is the base (100).

    The index is null for years that are not connected to the base year through a chain of shared positions.
    """
    position_years = checkpoint_reliably(_aggregate_by_position_year(jobs, limits))
    yearly_counts = position_years.groupBy("job_year").agg(
        F.sum("salaries").alias("salaried_jobs")
    )
    base_year = yearly_counts.agg(
        F.min(struct(-col("salaried_jobs"), "job_year"))["job_year"]
    ).first()[0]
    connected_years = _find_connected_years(base_year, position_years)
    year_effects = [
        0.0,
        *(
            _fit_year_effects(position_years, base_year, connected_years)
            if connected_years
            else ()
        ),
    ]
    year_idx = array_position(
        typed_literal([base_year, *connected_years], "array<int>"), col("job_year")
    ).cast("int")
    return yearly_counts.withColumns(
        {
            "is_base": col("job_year") == base_year,
            "pay_index": 100
            * exp(get(typed_literal(year_effects, "array<double>"), year_idx - 1)),
        }
    )


def _aggregate_by_position_year(jobs: DataFrame, limits: SalaryLimits) -> DataFrame:
    """Aggregate by position and year: salary count, demeaned average log salary and the position's counts by year."""
    position_keys = {"employer": employer(), "title": trim_to_null(col("job_title"))}
    salaried_jobs = jobs.filter(
        limits.admit(col("salary")) & col("job_year").isNotNull()
    )
    totals = (
        select_with_pushdown_barrier(
            salaried_jobs, ["job_year", "salary"], position_keys
        )
        .dropna()
        .groupBy(*position_keys, "job_year")
        .agg(count("*").alias("salaries"), F.sum(ln("salary")).alias("log_sum"))
    )
    by_position = Window.partitionBy(*position_keys)
    salary_count = F.sum("salaries").over(by_position)
    return totals.select(
        "job_year",
        "salaries",
        (
            col("log_sum") / col("salaries")
            - F.sum("log_sum").over(by_position) / salary_count
        ).alias("label"),
        salary_count.alias("post_salaries"),
        map_from_entries(
            collect_list(struct("job_year", "salaries")).over(by_position)
        ).alias("post_years"),
    )


def _find_connected_years(
    base_year: int | None, position_years: DataFrame
) -> list[int]:
    """Return the other years connected to the base year through shared positions, in ascending order."""
    edges = position_years.select(
        col("job_year").alias("source"),
        array_min(map_keys("post_years")).alias("target"),
    )
    component_by_year = dict(connected_components(edges).collect())
    base_component = component_by_year.pop(base_year, None)
    return sorted(
        year
        for year, component in component_by_year.items()
        if component == base_component
    )


def _fit_year_effects(
    position_years: DataFrame, base_year: int, connected_years: list[int]
) -> list[float]:
    def demeaned_indicator(year: Column) -> Column:
        year_share = coalesce(try_element_at("post_years", year), lit(0)) / col(
            "post_salaries"
        )
        return (year == col("job_year")).cast("double") - year_share

    train_df = position_years.filter(
        (size("post_years") > 1) & col("job_year").isin(base_year, *connected_years)
    )
    indicators = array_to_vector(
        transform(typed_literal(connected_years, "array<int>"), demeaned_indicator)
    )
    estimator = LinearRegression(
        weightCol="salaries", fitIntercept=False, regParam=0.0, tol=1e-12
    )
    return (
        estimator.fit(train_df.withColumn("features", indicators))
        .coefficients.toArray()
        .tolist()
    )
