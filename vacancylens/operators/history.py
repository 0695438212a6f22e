"""Change tracking for adverts across snapshots, fetches and repostings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    get,
    lag,
    lit,
    unix_date,
    when,
)

from vacancylens.distributed.evaluation import select_with_pushdown_barrier
from vacancylens.distributed.joins import join_lookup, join_group_aggregate
from vacancylens.distributed.ordering import (
    with_range_slices,
    with_previous_row,
    with_running_total,
)
from vacancylens.functions.columns import typed_literal
from vacancylens.functions.dates import parse_mixed_date
from vacancylens.functions.salary import DEFAULT_RATES, Rates
from vacancylens.functions.snapshot_names import (
    Snapshot,
    is_merged,
    snapshot_date,
    snapshot_priority,
)
from vacancylens.functions.text import trim_to_null
from vacancylens.operators.extraction import extract_fields
from vacancylens.operators.selection import drop_incomplete, employer
from vacancylens.schemas import JOB_COLUMNS
from vacancylens.sources.scratch import checkpoint_reliably

READVERTISING_GAP_DAYS = 90

# Absolute tolerance for treating the salaries of two fetches as equal.
SALARY_TOLERANCE = 0.001


def build_snapshot_catalogue(chunk_counts: DataFrame, records: DataFrame) -> DataFrame:
    """List each snapshot's type, date and size. ``is_latest`` flags the one that the analysis would select."""
    name = col("snapshot_name")
    row_counts = records.groupBy(name).agg(
        count_if(col("rejected_record").isNull()).alias("loaded_rows"),
        count("rejected_record").alias("rejected_records"),
    )
    max_priority = chunk_counts.agg(F.max(snapshot_priority(name))).scalar()
    return chunk_counts.join(row_counts, "snapshot_name", "left").select(
        name,
        is_merged(name).alias("is_merged"),
        snapshot_date(name).alias("snapshot_date"),
        "chunks",
        *(
            coalesce(count_col, lit(0)).alias(count_col)
            for count_col in ("loaded_rows", "rejected_records")
        ),
        (snapshot_priority(name) == max_priority).alias("is_latest"),
    )


def merge_history(snapshot_rows: DataFrame) -> DataFrame:
    """Return each filename's complete rows from the highest-priority snapshot that has any.

    This is equivalent to merging pairwise, but needs one aggregation and one join for any number of snapshots.
    """
    complete_rows = drop_incomplete(snapshot_rows).withColumn(
        "priority", snapshot_priority(col("snapshot_name"))
    )
    ranked = join_group_aggregate(
        complete_rows, ["filename"], "best_priority", F.max("priority")
    )
    return ranked.filter(col("priority") >= col("best_priority")).select(
        *JOB_COLUMNS, "snapshot_name"
    )


def diff_snapshots(
    snapshot_rows: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Count the filenames added, removed, changed and unchanged between consecutive ``snapshots``."""
    names = typed_literal([snapshot.name for snapshot in snapshots], "array<string>")
    dates = typed_literal(
        [snapshot.day.isoformat() for snapshot in snapshots], "array<date>"
    )
    step, position = col("step"), col("position")
    # Step n compares snapshots n - 1 and n, so a row in snapshot n is "after" in step n and "before" in step n + 1.
    step_rows = (
        drop_incomplete(snapshot_rows)
        .withColumn(
            "position", array_position(names, col("snapshot_name")).cast("int") - 1
        )
        .withColumn("step", explode(array(position, position + 1)))
        .filter(step.between(1, len(snapshots) - 1))
    )
    versions = step_rows.groupBy(step, *JOB_COLUMNS).agg(
        bool_or(position < step).alias("before"),
        bool_or(position == step).alias("after"),
    )
    in_before = col("before")
    in_after = col("after")
    is_unchanged = col("same")
    adverts = versions.groupBy(step, "filename").agg(
        bool_or(in_before).alias("before"),
        bool_or(in_after).alias("after"),
        bool_and(in_before & in_after).alias("same"),
    )
    change_types = {
        "added": ~in_before,
        "removed": ~in_after,
        "changed": in_before & in_after & ~is_unchanged,
        "unchanged": is_unchanged,
    }
    counts = adverts.groupBy(step).agg(
        *(count_if(condition).alias(name) for name, condition in change_types.items())
    )
    steps = snapshot_rows.sparkSession.range(1, len(snapshots), numPartitions=1)
    return (
        steps.select(col("id").cast("int").alias("step"))
        .join(counts, "step", "left")
        .fillna(0, list(change_types))
        .select(
            get(dates, step).alias("snapshot_date"),
            get(dates, step - 1).alias("previous_date"),
            *change_types,
        )
    )


def build_version_history(
    fetches: DataFrame, rates: Rates = DEFAULT_RATES
) -> DataFrame:
    """Build an SCD Type 2 history with one version per run of an advert's fetches with the same title, date and salary.

    Closed pages and non-advert files are skipped. Each timeline is split into range slices, so a long-running
    advert that accounts for most of the fetches does not cause skew.
    """
    tracked_cols = ["job_title", "date_text", "salary"]
    order_cols = ["fetched_at", "fetch_id"]
    parsed = extract_fields(
        fetches,
        [*tracked_cols, "job_year"],
        keep=["filename", *order_cols],
        rates=rates,
    )
    timeline = with_range_slices(
        drop_incomplete(parsed).drop("job_year").distinct(), ["filename"], order_cols
    )

    salary = col("salary")
    previous = col("previous")
    is_unchanged = (
        (previous["job_title"] == col("job_title"))
        & (previous["date_text"] == col("date_text"))
        & (
            previous["salary"].eqNullSafe(salary)
            | (F.abs(previous["salary"] - salary) <= SALARY_TOLERANCE)
        )
    )
    flagged = with_previous_row(
        timeline, ["filename"], order_cols, tracked_cols
    ).withColumn("opens", ~is_unchanged.eqNullSafe(True))
    versioned = with_running_total(
        flagged.drop("previous"), ["filename"], order_cols, col("opens").cast("int")
    )

    # The first fetch of a version is also assigned to the previous version, to supply its ``valid_to``.
    fetch_version = col("running_total").cast("int")
    target_versions = when(
        col("opens") & (fetch_version > 1), array(fetch_version, fetch_version - 1)
    ).otherwise(array(fetch_version))
    is_in_version = col("version_no") == fetch_version
    first_values = {
        name: F.max(when(is_in_version & col("opens"), col(name)))
        for name in (*tracked_cols, "fetched_at")
    }
    return (
        versioned.withColumn("version_no", explode(target_versions))
        .groupBy("filename", "version_no")
        .agg(
            *(first_values[name].alias(name) for name in tracked_cols),
            first_values["fetched_at"].alias("valid_from"),
            F.max(when(~is_in_version, col("fetched_at"))).alias("valid_to"),
            count_if(is_in_version).alias("fetch_count"),
        )
    )


def find_readvertised_jobs(
    jobs: DataFrame, max_gap_days: int = READVERTISING_GAP_DAYS
) -> DataFrame:
    """Find series of two or more adverts with the same employer and title, each within ``max_gap_days`` of the last.

    Dates are first bucketed into blocks too short to contain a larger gap. The window that detects gaps then
    processes one row per block, regardless of how many adverts share the employer and title.
    """
    if max_gap_days < 0:
        raise ValueError("The gap between adverts cannot be negative")
    key_cols = ["employer", "job_title"]
    columns = {
        "employer": employer(),
        "job_title": trim_to_null(col("job_title")),
        "placed_on": parse_mixed_date(col("date_text")),
    }
    block = floor(unix_date("placed_on") / (max_gap_days + 1))
    adverts = checkpoint_reliably(
        select_with_pushdown_barrier(jobs, ["filename"], columns)
        .dropna()
        .withColumn("block", block)
    )

    block_window = Window.partitionBy(*key_cols).orderBy("block")
    is_within_gap = (
        datediff("first_day", lag("last_day").over(block_window)) <= max_gap_days
    )
    block_to_series = (
        adverts.groupBy(*key_cols, "block")
        .agg(
            F.min("placed_on").alias("first_day"),
            F.max("placed_on").alias("last_day"),
            count("*").alias("rows"),
        )
        .withColumn(
            "opening_day", when(~is_within_gap.eqNullSafe(True), col("first_day"))
        )
        .withColumn("first_placed", F.max("opening_day").over(block_window))
        .withColumn(
            "series_rows",
            F.sum("rows").over(Window.partitionBy(*key_cols, "first_placed")),
        )
        .filter(col("series_rows") > 1)
        .select(*key_cols, "block", "first_placed")
    )
    return (
        join_lookup(adverts, block_to_series, [*key_cols, "block"])
        .groupBy(*key_cols, "first_placed")
        .agg(
            F.max("placed_on").alias("last_placed"),
            count_distinct("filename").alias("advert_count"),
        )
        .filter(col("advert_count") > 1)
    )
