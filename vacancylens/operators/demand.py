"""Job advert counts over time. Each operator scans the jobs once and shuffles only aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    grouping,
    inline,
    least,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    weekday,
    when,
)

from vacancylens.distributed.evaluation import select_with_pushdown_barrier
from vacancylens.functions.columns import finite_or_null, percentage, rounded_percentage
from vacancylens.functions.dates import parse_mixed_date
from vacancylens.functions.text import trim_to_null
from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators.periods import fill_gaps, chronological_window
from vacancylens.operators.selection import (
    ALL_JOBS,
    JOBS_OF_INTEREST,
    drop_untitled,
    employer,
    of_interest,
    filter_titled_with_year,
)

HISTOGRAM_BIN_DAYS = 28
WEEKS_IN_QUARTER = 13

# Maps each dimension column of the breakdown to its label in ``grouped_by``.
_BREAKDOWN_DIMENSIONS = {
    "job_year": "year",
    "job_role": "role",
    "job_location": "location",
}


def count_jobs_per_year(jobs: DataFrame) -> DataFrame:
    """Count titled adverts per year, filling missing years with 0."""
    return fill_gaps(
        filter_titled_with_year(jobs)
        .groupBy("job_year")
        .agg(count("*").alias("all_jobs")),
        "job_year",
    )


def yearly_counts(
    jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS, within: Sequence[str] = ()
) -> DataFrame:
    """Count ``all_jobs`` and ``matched_jobs``, grouped by the ``within`` columns and year."""
    return (
        filter_titled_with_year(jobs)
        .groupBy(*within, "job_year")
        .agg(*_job_count_aggs(rule))
    )


def yearly_share(
    jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS, within: Sequence[str] = ()
) -> DataFrame:
    """Return the yearly count of matched jobs and their share of all titled jobs, omitting years with no match."""
    return with_matched_pct(yearly_counts(jobs, rule, within))


def with_matched_pct(counts: DataFrame) -> DataFrame:
    """Drop rows with no matched jobs and insert ``matched_pct`` after ``matched_jobs``."""
    insert_idx = counts.columns.index("matched_jobs") + 1
    matched_pct = rounded_percentage(col("matched_jobs"), col("all_jobs")).alias(
        "matched_pct"
    )
    return counts.filter(col("matched_jobs") > 0).select(
        *counts.columns[:insert_idx], matched_pct, *counts.columns[insert_idx:]
    )


def aggregate_by_employer(
    jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Aggregate job counts and salaries by year and employer, grouping unmatched jobs under a null employer.

    The result is the only input that ``yearly_indicators`` needs.
    """
    flagged_jobs = filter_titled_with_year(jobs).withColumn(
        "matched", of_interest(rule)
    )
    matched_salary = when(col("matched"), finite_or_null(col("salary")))
    return flagged_jobs.groupBy(
        "job_year", when(col("matched"), employer()).alias("employer")
    ).agg(
        count("*").alias("all_jobs"),
        count_if("matched").alias("matched_jobs"),
        count(matched_salary).alias("salaries"),
        F.sum(matched_salary).alias("salary_sum"),
    )


def yearly_indicators(employer_totals: DataFrame) -> DataFrame:
    """Roll up ``aggregate_by_employer`` output to the yearly share, distinct employers and mean salary of matches."""
    return with_matched_pct(
        employer_totals.groupBy("job_year").agg(
            *_sum_aggs("all_jobs", "matched_jobs"),
            count("employer").alias("employers"),
            try_divide(F.sum("salary_sum"), F.sum("salaries")).alias("mean_salary"),
        )
    )


def posting_counts(
    jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS, within: Sequence[str] = ()
) -> DataFrame:
    """Count loaded, titled and matched jobs per raw date string, and parse the string into ``placed_on``.

    Aggregating first avoids parsing the same string for every job. All date-based series derive from this result.
    """
    counts = jobs.groupBy(*within, "date_text").agg(
        count("*").alias("loaded_jobs"), *_job_count_aggs(rule)
    )
    return select_with_pushdown_barrier(
        counts, counts.columns, {"placed_on": parse_mixed_date(col("date_text"))}
    )


def share_from_counts(counts: DataFrame) -> DataFrame:
    """Compute ``yearly_share`` from ``posting_counts`` output grouped by ``job_year``."""
    return with_matched_pct(
        counts.dropna(subset="job_year")
        .groupBy("job_year")
        .agg(*_sum_aggs("all_jobs", "matched_jobs"))
    )


def daily_counts(jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS) -> DataFrame:
    """Count ``all_jobs`` and ``matched_jobs`` for each day on which a titled job was posted."""
    return _aggregate_by_day(posting_counts(drop_untitled(jobs), rule))


def _aggregate_by_day(counts: DataFrame) -> DataFrame:
    dated_counts = counts.filter(col("placed_on").isNotNull() & (col("all_jobs") > 0))
    return dated_counts.groupBy("placed_on").agg(*_sum_aggs("all_jobs", "matched_jobs"))


def analysis_funnel(jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS) -> DataFrame:
    """Return one row with the loaded, titled and matched job counts and the date range of the titled jobs."""
    return funnel_from_counts(posting_counts(jobs, rule))


def funnel_from_counts(counts: DataFrame) -> DataFrame:
    titled_date = when(col("all_jobs") > 0, col("placed_on"))
    stages = {
        "loaded_jobs": "loaded_jobs",
        "titled_jobs": "all_jobs",
        "matched_jobs": "matched_jobs",
    }
    totals = counts.agg(
        *(
            coalesce(F.sum(count_col), lit(0)).alias(stage)
            for stage, count_col in stages.items()
        ),
        F.min(titled_date).alias("first_placed"),
        F.max(titled_date).alias("last_placed"),
    )
    return totals.withColumn("span_days", datediff("last_placed", "first_placed"))


def bin_count(span_days: Column, bin_days: int = HISTOGRAM_BIN_DAYS) -> Column:
    """Return the number of histogram bins for a date range: one per full ``bin_days``, with a minimum of one."""
    if bin_days < 1:
        raise ValueError("A bin must be at least one day wide")
    return greatest(floor(span_days / bin_days), lit(1))


def date_histogram(
    jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS, bin_days: int = HISTOGRAM_BIN_DAYS
) -> DataFrame:
    """Count the jobs of both cohorts (all and matched) in equal-width date bins, including empty bins.

    The date range of all jobs determines the number of bins. Each cohort splits its own range into that many.
    """
    return histogram_from_counts(posting_counts(drop_untitled(jobs), rule), bin_days)


def histogram_from_counts(
    counts: DataFrame, bin_days: int = HISTOGRAM_BIN_DAYS
) -> DataFrame:
    day = col("placed_on")
    start_date = col("first_day")
    span = col("span")
    num_bins = col("bins")
    unbounded_window = chronological_window("placed_on").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def build_cohort_struct(name: str, count_col: str) -> Column:
        active_day = when(col(count_col) > 0, day)
        first_day = F.min(active_day).over(unbounded_window)
        last_day = F.max(active_day).over(unbounded_window)
        return struct(
            lit(name).alias("cohort"),
            col(count_col).alias("jobs"),
            first_day.alias("first_day"),
            datediff(last_day, first_day).alias("span"),
        )

    cohorts = array(
        build_cohort_struct(ALL_JOBS, "all_jobs"),
        build_cohort_struct(JOBS_OF_INTEREST, "matched_jobs"),
    )
    binned_days = (
        _aggregate_by_day(counts)
        .select(day, cohorts.alias("cohorts"))
        .select(
            day,
            bin_count(col("cohorts")[0]["span"], bin_days).alias("bins"),
            inline("cohorts"),
        )
        .filter(col("jobs") > 0)
        .withColumn(
            "own_bin",
            least(
                num_bins - 1,
                _integer_divide(
                    datediff(day, start_date) * num_bins, greatest(span, lit(1))
                ),
            ),
        )
    )
    # Explode each cohort's first day into every bin so that empty bins appear in the output.
    target_bins = when(day == start_date, sequence(lit(0), num_bins - 1)).otherwise(
        array("own_bin")
    )
    bin_no = col("bin_no")
    bin_start = date_add(
        start_date, _integer_divide(bin_no * span + num_bins - 1, num_bins).cast("int")
    )
    return (
        binned_days.withColumn("bin_no", explode(target_bins))
        .groupBy(
            "cohort", bin_no.cast("int").alias("bin_no"), bin_start.alias("bin_start")
        )
        .agg(
            F.sum(when(bin_no == col("own_bin"), col("jobs")).otherwise(0)).alias(
                "job_count"
            )
        )
    )


def weekly_counts(
    jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS, weeks: int = WEEKS_IN_QUARTER
) -> DataFrame:
    """Count jobs per week (Monday to Sunday), with the rolling matched percentage over the last ``weeks`` weeks."""
    week_start = date_sub("placed_on", weekday("placed_on")).alias("week_start")
    counts = daily_counts(jobs, rule).select(week_start, "all_jobs", "matched_jobs")
    rolling_window = chronological_window("week_start").rowsBetween(1 - weeks, 0)
    return fill_gaps(counts, "week_start", expr("INTERVAL 7 DAYS")).withColumn(
        "rolling_pct",
        percentage(
            F.sum("matched_jobs").over(rolling_window),
            F.sum("all_jobs").over(rolling_window),
        ),
    )


def monthly_matches(jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS) -> DataFrame:
    """Count matched jobs for every month between the first and last match."""
    counts = daily_counts(jobs.filter(of_interest(rule)), rule)
    counts_with_month = counts.select(
        trunc("placed_on", "month").alias("month_start"), "matched_jobs"
    )
    return fill_gaps(counts_with_month, "month_start", expr("INTERVAL 1 MONTH"))


def role_location_breakdown(
    jobs: DataFrame, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Aggregate job counts and mean salary by year, role and location, including all subtotals.

    Jobs are pre-aggregated at the finest grain, so the cube's eightfold expansion applies only to the aggregates.
    """
    flagged_jobs = drop_untitled(jobs).withColumn("matched", of_interest(rule))
    matched_salary = when(col("matched"), finite_or_null(col("salary")))
    pre_aggregated = flagged_jobs.groupBy(*_BREAKDOWN_DIMENSIONS).agg(
        count("*").alias("all_jobs"),
        count_if("matched").alias("matched_jobs"),
        count(matched_salary).alias("salaries"),
        F.sum(matched_salary).alias("salary_sum"),
    )
    grouping_label = concat_ws(
        "+",
        *(
            when(grouping(column) == 0, name)
            for column, name in _BREAKDOWN_DIMENSIONS.items()
        ),
    )
    return (
        pre_aggregated.withColumns(
            {name: trim_to_null(col(name)) for name in ("job_role", "job_location")}
        )
        .cube(*_BREAKDOWN_DIMENSIONS)
        .agg(
            when(grouping_label == "", "total")
            .otherwise(grouping_label)
            .alias("grouped_by"),
            *_sum_aggs("all_jobs", "matched_jobs"),
            try_divide(F.sum("salary_sum"), F.sum("salaries")).alias(
                "matched_mean_salary"
            ),
        )
        .select(
            "grouped_by",
            *_BREAKDOWN_DIMENSIONS,
            "all_jobs",
            "matched_jobs",
            "matched_mean_salary",
        )
    )


def _job_count_aggs(rule: TitleRule) -> list[Column]:
    return [
        count("job_title").alias("all_jobs"),
        count_if(of_interest(rule)).alias("matched_jobs"),
    ]


def _sum_aggs(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Use integer division, so that a date exactly on a bin boundary is assigned to the correct bin."""
    return call_function("div", dividend, divisor)
