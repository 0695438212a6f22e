"""Count open vacancies per day from the posting and closing dates on advert pages."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, posexplode, when

from vacancylens.distributed.evaluation import select_with_pushdown_barrier
from vacancylens.functions.dates import parse_mixed_date
from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators.extraction import filter_advert_pages, extract_fields
from vacancylens.operators.periods import fill_gaps, chronological_window
from vacancylens.operators.selection import drop_untitled, employer, of_interest


def count_open_vacancies_by_day(
    pages: DataFrame, rule: TitleRule = SOFTWARE_JOBS
) -> DataFrame:
    """Per day, count titled adverts posted, closing and open, plus open adverts of interest and their employers.

    An advert is open from its posting date to its closing date, inclusive. Adverts that lack either date or close
    before they are posted are dropped. Each advert yields two events regardless of its duration, and the series are
    running sums over those events.
    """
    fields = extract_fields(
        filter_advert_pages(pages),
        ["job_title", "organisation", "date_text", "closing_text"],
        keep=[],
    )
    date_cols = {
        "opens": parse_mixed_date(col("date_text")),
        "closes": parse_mixed_date(col("closing_text")),
    }
    adverts = select_with_pushdown_barrier(
        drop_untitled(fields), ["job_title", "organisation"], date_cols
    ).filter("opens <= closes")
    is_matched = col("matched")
    is_closing = col("event") == 1
    events = (
        adverts.withColumn("matched", of_interest(rule))
        .select(
            "matched",
            "organisation",
            posexplode(array("opens", "closes")).alias("event", "calendar_day"),
        )
        .groupBy(
            "matched", when(is_matched, employer()).alias("employer"), "calendar_day"
        )
        .agg(
            count_if(~is_closing).alias("placed"), count_if(is_closing).alias("closing")
        )
    )
    # An employer starts hiring on a day when all its open adverts are new, and stops on a day when they all close.
    employer_window = Window.partitionBy("matched", "employer").orderBy("calendar_day")
    employer_open_count = when(
        col("employer").isNotNull(),
        _running_open_count("placed", "closing", employer_window),
    )
    daily_changes = (
        events.withColumn("own_open", employer_open_count)
        .groupBy("calendar_day")
        .agg(
            F.sum("placed").alias("placed_jobs"),
            F.sum("closing").alias("closing_jobs"),
            F.sum(when(is_matched, col("placed")).otherwise(0)).alias("placed_matches"),
            F.sum(when(is_matched, col("closing")).otherwise(0)).alias(
                "closing_matches"
            ),
            count_if(col("own_open") == col("placed")).alias("starting"),
            count_if(col("own_open") == col("closing")).alias("stopping"),
        )
    )
    cumulative_window = chronological_window("calendar_day")
    return fill_gaps(daily_changes, "calendar_day").select(
        "calendar_day",
        "placed_jobs",
        "closing_jobs",
        _running_open_count("placed_jobs", "closing_jobs", cumulative_window).alias(
            "open_jobs"
        ),
        _running_open_count(
            "placed_matches", "closing_matches", cumulative_window
        ).alias("open_matched_jobs"),
        _running_open_count("starting", "stopping", cumulative_window).alias(
            "hiring_employers"
        ),
    )


def _running_open_count(opened_col: str, closed_col: str, window: WindowSpec) -> Column:
    """Return cumulative openings through the current day, minus closings on earlier days."""
    return F.sum(col(opened_col) - col(closed_col)).over(window) + col(closed_col)
