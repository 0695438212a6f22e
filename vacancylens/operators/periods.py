"""Time series with one row per calendar period. Their size depends on the date range, not the number of adverts."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, grouping_id, sequence, when


def year_range(df: DataFrame) -> DataFrame:
    """Return every year from the minimum to the maximum ``job_year``, or no rows if the input has no years."""
    return df.agg(sequence(F.min("job_year"), F.max("job_year")).alias("years")).select(
        explode("years").alias("job_year")
    )


def fill_gaps(
    counts: DataFrame, period_col: str, step: Column | None = None
) -> DataFrame:
    """Add a row for each missing period in the series. All other columns are treated as counts and filled with 0.

    The rollup's grand total row provides the first and last period, so the input is computed only once.
    """
    measures = [name for name in counts.columns if name != period_col]
    is_detail_row = grouping_id() == 0
    period_ranges = (
        counts.withColumn("own_period", col(period_col))
        .rollup("own_period")
        .agg(
            sequence(F.min(period_col), F.max(period_col), step).alias("periods"),
            *(
                when(is_detail_row, F.sum(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
    exploded = period_ranges.select(explode("periods").alias(period_col), *measures)
    return exploded.groupBy(period_col).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def chronological_window(period_col: str) -> WindowSpec:
    """Return an unpartitioned window ordered by period. Use it only after aggregating to one row per period."""
    return Window.orderBy(period_col)
