"""Attribute changes in the published yearly count of jobs of interest between consecutive releases."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, least, posexplode, when

from vacancylens.functions.columns import typed_literal
from vacancylens.functions.snapshot_names import Snapshot
from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators.selection import of_interest, filter_titled_with_year


def select_releases(snapshots: Sequence[Snapshot]) -> list[Snapshot]:
    """Return the snapshots that were the latest as of their own date, oldest first."""
    return sorted(
        snapshot
        for snapshot in snapshots
        if snapshot == max(other for other in snapshots if other.day <= snapshot.day)
    )


def find_count_revisions(
    snapshot_rows: DataFrame,
    releases: Sequence[Snapshot],
    rule: TitleRule = SOFTWARE_JOBS,
) -> DataFrame:
    """Return each filename and year whose count of jobs of interest differs from the previous release.

    ``cause`` is the first of these that applies: unnamed, added, removed, retitled (of interest in only one of the two
    releases), redated (absent from this year in one of them) or repeats. Rows with a null filename form one group.
    """
    release_pairs = list(pairwise(release.name for release in releases))
    next_release = typed_literal(dict(release_pairs), "map<string, string>")
    previous_release = typed_literal(
        {newer: older for older, newer in release_pairs}, "map<string, string>"
    )
    snapshot_name = col("snapshot_name")
    is_previous = col("side") == 1
    is_matched = col("matched")
    # Emit each row twice: as the current side of its release's comparison and as the previous side of the next one.
    comparison_rows = filter_titled_with_year(snapshot_rows).select(
        "filename",
        "job_year",
        of_interest(rule).alias("matched"),
        posexplode(array(snapshot_name, next_release[snapshot_name])).alias(
            "side", "snapshot_name"
        ),
    )
    counts = (
        comparison_rows.filter(previous_release[snapshot_name].isNotNull())
        .groupBy(snapshot_name, "filename", "job_year")
        .agg(
            count_if(is_previous).alias("previous_rows"),
            count_if(~is_previous).alias("current_rows"),
            count_if(is_previous & is_matched).alias("previous_jobs"),
            count_if(~is_previous & is_matched).alias("current_jobs"),
        )
    )

    def exists_in_any_year(count_col: str) -> Column:
        return F.max(count_col).over(Window.partitionBy(snapshot_name, "filename")) > 0

    cause = (
        when(col("filename").isNull(), "unnamed")
        .when(~exists_in_any_year("previous_rows"), "added")
        .when(~exists_in_any_year("current_rows"), "removed")
        .when(
            exists_in_any_year("previous_jobs") != exists_in_any_year("current_jobs"),
            "retitled",
        )
        .when(least("previous_jobs", "current_jobs") == 0, "redated")
        .otherwise("repeats")
    )
    output_cols = ["job_year", "filename", "previous_jobs", "current_jobs"]
    counts_with_cause = counts.select(
        snapshot_name,
        previous_release[snapshot_name].alias("previous_name"),
        *output_cols,
        cause.alias("cause")
    )
    return counts_with_cause.filter(col("previous_jobs") != col("current_jobs"))


def net_revisions(count_revisions: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_count_revisions`` into the net change per release, year and cause."""
    net_change = F.sum(col("current_jobs") - col("previous_jobs")).alias("net_change")
    return count_revisions.groupBy(
        "snapshot_name", "previous_name", "job_year", "cause"
    ).agg(net_change)
