"""Twelve-month forecast of matching jobs, using a linear trend with multiplicative monthly seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    months_between,
    percentile,
    sequence,
    when,
)

from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators.demand import monthly_matches
from vacancylens.operators.periods import chronological_window

HORIZON_MONTHS = 12
MIN_MONTHS = 36

# The fit uses the full history, with weights that decay exponentially at this half-life.
HALF_LIFE_MONTHS = 24

# Pseudocount that shrinks each seasonal factor towards 1, as if this many extra jobs lay exactly on the trend.
SEASONAL_PRIOR_JOBS = 30

# Clip training counts at about this multiple of the 90th percentile, so one bulk upload cannot skew the trend.
SPIKE_FACTOR = 2


def forecast_monthly_jobs(
    jobs: DataFrame,
    rule: TitleRule = SOFTWARE_JOBS,
    half_life_months: float = HALF_LIFE_MONTHS,
) -> DataFrame:
    """Return a "forecast" of the next twelve months and a "backtest" of the last twelve, fitted on earlier months.

    The result is empty if the series is shorter than three years.
    """
    month = col("month_start")
    actual = col("actual_jobs")
    months_ahead = col("months_ahead")
    full_window = chronological_window("month_start").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    observed = (
        monthly_matches(jobs, rule)
        .withColumns(
            {
                "last_month": F.max(month).over(full_window),
                "months": count("*").over(full_window),
            }
        )
        .filter(col("months") >= MIN_MONTHS)
    )
    month_offsets = sequence(
        lit(0), when(month == col("last_month"), HORIZON_MONTHS).otherwise(0)
    )
    extended = observed.withColumn("step", explode(month_offsets)).select(
        add_months(month, col("step")).alias("month_start"),
        when(col("step") == 0, col("matched_jobs")).alias("actual_jobs"),
        "last_month",
    )
    # months_ahead is relative to each phase's last training month.
    holdout_months = when(col("phase") == "backtest", HORIZON_MONTHS).otherwise(0)
    phases = (
        extended.withColumn("phase", explode(lit(["backtest", "forecast"])))
        .withColumn(
            "months_ahead", months_between(month, "last_month") + holdout_months
        )
        .filter(months_ahead <= HORIZON_MONTHS)
    )
    phase_window = Window.partitionBy("phase")
    season_window = Window.partitionBy("phase", F.month(month))
    cap = (
        SPIKE_FACTOR
        * percentile(when(months_ahead <= 0, actual), 0.9).over(phase_window)
        + 1
    )
    y = col("known")
    weight = when(months_ahead <= 0, F.pow(2.0, months_ahead / half_life_months))

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(phase_window) / F.sum(weight).over(
            phase_window
        )

    def smoothed_seasonal_sum(value: Column) -> Column:
        return F.sum(weight * value).over(season_window) + SEASONAL_PRIOR_JOBS

    x_centred = col("centred")
    linear_trend = weighted_mean(y) + x_centred * weighted_mean(
        x_centred * y
    ) / weighted_mean(x_centred * x_centred)
    seasonal_factor = smoothed_seasonal_sum(y) / smoothed_seasonal_sum(col("trend"))
    return (
        phases.withColumns(
            {
                "known": when(months_ahead <= 0, least(actual, cap)),
                "centred": months_ahead - weighted_mean(months_ahead),
            }
        )
        .withColumn("trend", greatest(linear_trend, lit(0.0)))
        .withColumn("predicted_jobs", col("trend") * seasonal_factor)
        .filter(months_ahead > 0)
        .select(month, "phase", actual, "predicted_jobs")
    )
