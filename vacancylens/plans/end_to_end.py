"""Run the end-to-end pipeline from saved adverts to published indicators, or restate a run with different settings."""

from collections.abc import Callable
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vacancylens.functions.salary import (
    DEFAULT_RATES,
    DEFAULT_SALARY_LIMITS,
    Rates,
    SalaryLimits,
)
from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators.demand import HISTOGRAM_BIN_DAYS
from vacancylens.plans.analyse import analyse_jobs, read_analysis_series
from vacancylens.plans.ingest import ingest_advert_folder
from vacancylens.plans.merge import merge_job_snapshots
from vacancylens.plans.publish import publish_yearly_indicators
from vacancylens.plans.stages import Stage, fingerprint_source, run_stages
from vacancylens.sources.adverts import PageSource
from vacancylens.sources.filesystem import join_path, escape_glob, publish_table
from vacancylens.sources.jobs_csv import JobSource
from vacancylens.sources.scratch import staged


def adverts_to_indicators(
    spark: SparkSession,
    adverts: PageSource,
    archive: JobSource | None,
    results_folder: str,
    run_date: date,
    rule: TitleRule = SOFTWARE_JOBS,
    rates: Rates = DEFAULT_RATES,
    limits: SalaryLimits = DEFAULT_SALARY_LIMITS,
    bin_days: int = HISTOGRAM_BIN_DAYS,
    resume: bool = True,
) -> DataFrame:
    """Run the ingest, merge (if there is an archive), analyse and publish stages, and return the yearly indicators.

    Newly parsed adverts take precedence over the archive. Intermediate tables are stored as Parquet under
    ``stages/<run_date>``, because a CSV round trip would turn a title such as "n/a" into null. A stage is skipped if it
    has already completed for that date with the same inputs and settings. Pass ``resume=False`` to rerun every stage,
    for example after editing files in place.
    """
    staging_folder = join_path(results_folder, "stages", run_date.isoformat())
    parsed_path, merged_path, indicators_path = (
        join_path(staging_folder, f"{name}.parquet")
        for name in ("parsed", "merged", "indicators")
    )
    identified_path, summary_path = (
        join_path(staging_folder, f"{name}.parquet")
        for name in ("identified", "summary")
    )
    output_args = (results_folder, run_date)
    jobs_path = parsed_path if archive is None else merged_path

    def run_analyse_stage() -> None:
        analyse_jobs(
            spark,
            jobs_path,
            *output_args,
            rule,
            bin_days,
            identified_copy=identified_path,
            summary_copy=summary_path,
        )

    def run_publish_stage() -> None:
        publish_yearly_indicators(
            spark,
            identified_path,
            *output_args,
            rule,
            indicators_path,
            spark.read.parquet(escape_glob(summary_path)),
        )

    inputs = {
        "adverts": fingerprint_source(spark, adverts),
        "rates": rates,
        "salary_limits": limits,
    }
    stages = {
        "ingest": Stage(
            inputs,
            lambda: ingest_advert_folder(
                spark, adverts, *output_args, rates, limits, parsed_path
            ),
        )
    }
    if archive is not None:
        inputs = {**inputs, "archive": fingerprint_source(spark, archive)}
        stages["merge"] = Stage(
            inputs,
            lambda: merge_job_snapshots(
                spark, [parsed_path, archive], *output_args, merged_path
            ),
        )
    inputs_with_rule = {**inputs, **asdict(rule)}
    # The publish stage needs these tables, so an analyse stage recorded without them is treated as incomplete.
    stages["analyse"] = Stage(
        {**inputs_with_rule, "bin_days": bin_days, "tables": ["identified", "summary"]},
        run_analyse_stage,
    )
    stages["publish"] = Stage(inputs_with_rule, run_publish_stage)
    run_stages(spark, stages, join_path(staging_folder, "finished_stages.json"), resume)
    return spark.read.parquet(escape_glob(indicators_path))


def restate(
    spark: SparkSession,
    results_folder: str,
    run_date: date,
    run_again: Callable[[], object],
) -> DataFrame:
    """Call ``run_again`` to overwrite a completed run's outputs, and return its series from before and after.

    The comparison is also written to ``restatement_<run_date>.parquet``. Its ``settings`` column is "old" or "new".
    """

    def read_labelled_series(label: str) -> DataFrame:
        return read_analysis_series(spark, results_folder, run_date).select(
            lit(label).alias("settings"), "*"
        )

    old_series = staged(read_labelled_series("old"))
    run_again()
    return publish_table(
        old_series.union(read_labelled_series("new")),
        join_path(results_folder, f"restatement_{run_date}.parquet"),
    )
