"""Streaming jobs over the parsed adverts delivered by collectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
)

from vacancylens.functions.columns import finite_or_null
from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators import demand, reconcile
from vacancylens.operators.selection import (
    drop_incomplete,
    employer,
    of_interest,
    filter_titled_with_year,
)
from vacancylens.schemas import (
    DOUBLE,
    INT,
    JOB_COLUMNS,
    JOB_FIELDS,
    JOBS_SCHEMA,
    LONG,
    TEXT,
    build_schema,
)
from vacancylens.sources.filesystem import (
    SUCCESS_MARKER,
    join_path,
    escape_glob,
    exists,
    publish_table,
)
from vacancylens.sources.scratch import checkpoint_reliably
from vacancylens.sources.stored_table import StoredTable
from vacancylens.streaming.feed import StreamJob, aggregate_with_new_key_flag, start

MERGED_JOBS_SCHEMA = build_schema(JOBS_SCHEMA, taken_from=TEXT)
GAPS_SCHEMA = build_schema(
    filename=TEXT, found_in=TEXT, row_count=LONG, earliest_year=INT
)
INDICATORS_SCHEMA = build_schema(
    job_year=INT,
    all_jobs=LONG,
    matched_jobs=LONG,
    matched_pct=DOUBLE,
    employers=LONG,
    mean_salary=DOUBLE,
)


def merge_first_wins(
    archive: DataFrame, incoming: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Seed a stored table with the archive, then append incoming rows whose filename is not in the archive.

    All distinct versions of a new filename are kept, and exact duplicates are dropped. The archived filenames are
    loaded into streaming state in the first micro-batch, so later batches do not read the archive.
    """
    spark = incoming.sparkSession
    filenames_path = join_path(folder, "archived_names")
    table = StoredTable(spark, folder, MERGED_JOBS_SCHEMA)
    table.replace(
        drop_incomplete(archive).withColumn("taken_from", lit(reconcile.FIRST)), 0
    )
    if not exists(spark, join_path(filenames_path, SUCCESS_MARKER)):
        publish_table(
            table.read()
            .filter(col("taken_from") == reconcile.FIRST)
            .select("filename"),
            filenames_path,
        )
    archived_filenames = spark.readStream.schema(build_schema(filename=TEXT)).parquet(
        escape_glob(filenames_path)
    )
    # Each row updates two state keys: the full row, for deduplication, and the filename alone, for the archive lookup.
    state_keys = drop_incomplete(incoming).select(
        "filename", explode(array(struct(*JOB_FIELDS), lit(None))).alias("version")
    )
    events = state_keys.select("filename", "version.*").unionByName(
        archived_filenames.withColumn("is_archived", lit(True)),
        allowMissingColumns=True,
    )
    state_updates = aggregate_with_new_key_flag(
        events, JOB_COLUMNS, [F.max("is_archived").alias("is_archived")]
    )

    def append_new_rows(batch_df: DataFrame, commit_no: int) -> bool:
        batch_df = checkpoint_reliably(batch_df)
        new_df = reconcile.anti_join_by_filename(
            drop_incomplete(batch_df.filter("is_new")), batch_df.filter("is_archived")
        )
        table.add(new_df.withColumn("taken_from", lit(reconcile.SECOND)), commit_no)
        return True

    return start(state_updates, table, append_new_rows, every)


def yearly_indicators(
    jobs: DataFrame,
    folder: str,
    rule: TitleRule = SOFTWARE_JOBS,
    every: str | None = None,
) -> StreamJob:
    """Maintain the yearly share, exact distinct employer count and mean salary of jobs matching ``rule``.

    State holds each year's aggregates and one entry per year and employer. A micro-batch emits only the keys it
    updates, and state for a year never expires.
    """
    table = StoredTable(jobs.sparkSession, folder, INDICATORS_SCHEMA)
    matched = col("matched")
    matched_employer = when(col("matched"), employer())
    # Every job counts towards its year's total (null employer). A matching job also counts towards its employer.
    events = (
        filter_titled_with_year(jobs)
        .withColumn("matched", of_interest(rule))
        .withColumn(
            "employer", explode(array_distinct(array(lit(None), matched_employer)))
        )
    )
    aggregates = struct(
        count("*").alias("all_jobs"),
        count_if(matched).alias("matched_jobs"),
        avg(when(matched, finite_or_null(col("salary")))).alias("mean_salary"),
    )
    changes = aggregate_with_new_key_flag(
        events, ["job_year", "employer"], [aggregates.alias("sums")]
    ).select(
        "job_year",
        when(col("employer").isNull(), col("sums")).alias("sums"),
        (col("employer").isNotNull() & col("is_new")).cast("long").alias("employers"),
    )

    def apply_changes(batch_df: DataFrame, commit_no: int) -> bool:
        existing_df = table.read().select(
            "job_year", struct("all_jobs", "matched_jobs", "mean_salary"), "employers"
        )
        by_year = batch_df.union(existing_df).groupBy("job_year")
        merged_df = by_year.agg(
            F.max("sums").alias("sums"), F.sum("employers").alias("employers")
        )
        return table.replace(
            demand.with_matched_pct(
                merged_df.select("job_year", "sums.*", "employers")
            ),
            commit_no,
        )

    return start(changes, table, apply_changes, every)


def collector_gaps(
    first: DataFrame, second: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain a table of the filenames that only one of the two collectors has delivered so far.

    Once both have delivered a filename, its row is deleted by upserting a tombstone with a null ``found_in``.
    """
    table = StoredTable(
        first.sparkSession,
        folder,
        GAPS_SCHEMA,
        key=["filename"],
        deleted=col("found_in").isNull(),
    )
    is_unmatched = least("first_rows", "second_rows") == 0
    changes = (
        reconcile.union_inputs(first, second)
        .groupBy("filename")
        .agg(
            *reconcile.input_row_count_aggs(), F.min("job_year").alias("earliest_year")
        )
        .withColumn(
            "found_in", when(is_unmatched, reconcile.input_name(col("first_rows") > 0))
        )
        .withColumn("row_count", col("first_rows") + col("second_rows"))
    )
    return start(changes, table, table.add, every)
