"""Command-line interface with one subcommand per job. Metrics are logged and tables written to the results folder."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from vacancylens.functions.salary import (
    DEFAULT_RATES,
    DEFAULT_SALARY_LIMITS,
    Rates,
    SalaryLimits,
    legacy_rates,
)
from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators.demand import HISTOGRAM_BIN_DAYS
from vacancylens.operators.intervals import BootstrapConfig
from vacancylens.plans import (
    analyse,
    archives,
    end_to_end,
    ingest,
    merge,
    publish,
    quality,
    registers,
)
from vacancylens.schemas import ADVERT_FETCHES_SCHEMA
from vacancylens.session import build_session
from vacancylens.sources.tables import collect_rates
from vacancylens.streaming import downloads
from vacancylens.streaming.feed import read_parquet_stream

Arguments = argparse.Namespace

_JOBS_TABLE_HELP = "a jobs CSV, or a Parquet table whose name ends in .parquet"
_ARGUMENT_SPECS = {
    "adverts": {
        "help": "a folder of saved adverts, or a page table whose name ends in .parquet"
    },
    "jobs": {"help": _JOBS_TABLE_HELP},
    "first": {"help": f"the input that wins: {_JOBS_TABLE_HELP}"},
    "second": {"help": _JOBS_TABLE_HELP},
    "files": {"nargs": "+", "help": "archives, each a single jobs CSV file"},
    "archives": {"nargs": "*", "help": f"each {_JOBS_TABLE_HELP}"},
    "feed": {"help": "the folder in which downloads arrive as Parquet files"},
    "results": {"help": "the results folder"},
    "table": {"help": "the folder of the stored table"},
    "--jobs": {
        "help": f"{_JOBS_TABLE_HELP} (default: the current snapshot in the results folder, under its own date)"
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "the date in the outputs' names (default: today)",
    },
    "--rates": {
        "help": "a Parquet table of currency symbols and rates (default: the built-in ones)"
    },
    "--legacy-rates": {
        "action": "store_true",
        "help": "match six currency codes by letter, as old snapshots did",
    },
    "--salary-above": {
        "type": float,
        "default": DEFAULT_SALARY_LIMITS.low,
        "help": "believe only amounts above this",
    },
    "--salary-up-to": {
        "type": float,
        "default": DEFAULT_SALARY_LIMITS.high,
        "help": "believe only amounts up to this",
    },
    "--bin-days": {
        "type": int,
        "default": HISTOGRAM_BIN_DAYS,
        "help": "the days in a bin of the date histograms",
    },
    "--archive": {
        "dest": "jobs",
        "help": f"what the run merged the adverts with, if anything: {_JOBS_TABLE_HELP}",
    },
    "--include": {
        "nargs": "+",
        "default": SOFTWARE_JOBS.include,
        "metavar": "TERM",
        "help": "wanted title terms",
    },
    "--exclude": {
        "nargs": "*",
        "default": SOFTWARE_JOBS.exclude,
        "metavar": "TERM",
        "help": "unwanted title terms",
    },
    "--regex": {
        "action": "store_true",
        "help": "read the terms as regular expressions",
    },
    "--unique": {"action": "store_true", "help": "keep exactly one row per filename"},
    "--restart": {
        "action": "store_true",
        "help": "run the stages that have already finished again",
    },
    "--level": {
        "type": float,
        "default": BootstrapConfig.level,
        "help": "the confidence level of the intervals",
    },
    "--resamples": {
        "type": int,
        "default": BootstrapConfig.resamples,
        "help": "how often the employers are drawn anew",
    },
    "--seed": {
        "type": int,
        "default": BootstrapConfig.seed,
        "help": "the seed of the resamples",
    },
    "--keep": {
        "choices": ("all", "latest", "health"),
        "default": "all",
        "help": "what the table holds",
    },
    "--every": {
        "help": 'keep running at this interval, such as "5 minutes" (default: stop when caught up)'
    },
}
_RATE_OPTIONS = ("--rates", "--legacy-rates")
_SALARY_OPTIONS = (*_RATE_OPTIONS, "--salary-above", "--salary-up-to")
_TITLE_OPTIONS = ("--include", "--exclude", "--regex")


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Parse saved adverts into a dated snapshot."""
    ingest.ingest_advert_folder(
        spark,
        args.adverts,
        args.results,
        _get_run_date(args),
        _load_rates(spark, args),
        _get_salary_limits(args),
    )


def _ingest_new(spark: SparkSession, args: Arguments) -> None:
    """Incrementally ingest adverts that are not yet in the stored table of parsed jobs."""
    ingest.ingest_new_files(
        spark,
        args.adverts,
        args.results,
        _load_rates(spark, args),
        _get_salary_limits(args),
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a folder of small advert files into one page table."""
    ingest.compact_advert_folder(spark, args.adverts, args.results)


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Quarantine saved files that do not parse into a valid row."""
    quality.quarantine_adverts(spark, args.adverts, args.results)


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Split a jobs table into clean and quarantined rows."""
    quality.validate_jobs(spark, args.jobs, args.results)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge two jobs tables into a merged snapshot, giving precedence to the first."""
    merge_fn = (
        merge.merge_without_duplicates if args.unique else merge.merge_job_snapshots
    )
    merge_fn(spark, [args.first, args.second], args.results, _get_run_date(args))


def _merge_history(spark: SparkSession, args: Arguments) -> None:
    """Merge all snapshots in the results folder into a new snapshot."""
    merge.merge_snapshot_history(spark, args.results, _get_run_date(args))


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert a batch of jobs into the stored jobs table, creating the table if it does not exist."""
    merge.upsert_jobs_table(spark, args.jobs, args.results)


def _analyse(spark: SparkSession, args: Arguments) -> None:
    """Find the jobs of interest and write their yearly share, histograms and salary trends."""
    if args.jobs:
        analyse.analyse_jobs(
            spark,
            args.jobs,
            args.results,
            _get_run_date(args),
            _get_title_rule(args),
            args.bin_days,
        )
    else:
        analyse.analyse_latest_snapshot(
            spark, args.results, _get_title_rule(args), args.bin_days
        )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Recompute the yearly summary of every snapshot."""
    analyse.backfill_snapshot_summaries(spark, args.results, _get_title_rule(args))


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Write the two yearly indicators and the lists of employers."""
    publish.publish_yearly_indicators(
        spark, args.jobs, args.results, _get_run_date(args), _get_title_rule(args)
    )


def _compute_intervals(spark: SparkSession, args: Arguments) -> None:
    """Compute bootstrap confidence intervals for the yearly share and salary of jobs of interest."""
    bootstrap = BootstrapConfig(args.level, args.resamples, args.seed)
    publish.publish_confidence_intervals(
        spark, args.jobs, args.results, _get_title_rule(args), bootstrap
    )


def _resolve_identities(spark: SparkSession, args: Arguments) -> None:
    """Resolve which saved and archived records refer to the same advert."""
    registers.resolve_advert_identities(
        spark, args.adverts, {path: path for path in args.archives}, args.results
    )


def _build_register(spark: SparkSession, args: Arguments) -> None:
    """Build the register of UK and overseas employers."""
    registers.build_employer_register(
        spark,
        args.adverts,
        args.results,
        _get_title_rule(args),
        _load_rates(spark, args),
    )


def _run_pipeline(spark: SparkSession, args: Arguments) -> None:
    """Ingest, merge with an archive of jobs, analyse and publish, resuming an interrupted run."""
    settings = (
        _get_title_rule(args),
        _load_rates(spark, args),
        _get_salary_limits(args),
        args.bin_days,
    )
    end_to_end.adverts_to_indicators(
        spark,
        args.adverts,
        args.jobs,
        args.results,
        _get_run_date(args),
        *settings,
        resume=not args.restart,
    )


def _restate(spark: SparkSession, args: Arguments) -> None:
    """Rerun the stages of a completed run that are affected by changed settings, retaining the previous results."""
    end_to_end.restate(
        spark, args.results, _get_run_date(args), lambda: _run_pipeline(spark, args)
    )


def _explain_revisions(spark: SparkSession, args: Arguments) -> None:
    """Explain the changes in the yearly counts from each release to the next."""
    analyse.explain_indicator_revisions(spark, args.results, _get_title_rule(args))


def _import_archives(spark: SparkSession, args: Arguments) -> None:
    """Import large CSV archives into one typed table with record numbers."""
    archives.import_archive_files(spark, args.files, args.table)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Stream the download feed into a table of all downloads, the latest per advert, or daily health metrics."""
    fetches = read_parquet_stream(spark, args.feed, ADVERT_FETCHES_SCHEMA)
    if args.keep == "health":
        job = downloads.parse_health(fetches, args.table, args.every)
    else:
        start_stream = (
            downloads.ingest_adverts
            if args.keep == "all"
            else downloads.upsert_latest_advert
        )
        job = start_stream(fetches, args.table, _load_rates(spark, args), args.every)
    job.query.awaitTermination()


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], None], Sequence[str]]
] = {
    "ingest": (_ingest, ("adverts", "results", "--date", *_SALARY_OPTIONS)),
    "ingest-new": (_ingest_new, ("adverts", "results", *_SALARY_OPTIONS)),
    "compact": (_compact, ("adverts", "results")),
    "quarantine": (_quarantine, ("adverts", "results")),
    "validate": (_validate, ("jobs", "results")),
    "merge": (_merge, ("first", "second", "results", "--date", "--unique")),
    "merge-history": (_merge_history, ("results", "--date")),
    "upsert": (_upsert, ("jobs", "results")),
    "analyse": (
        _analyse,
        ("results", "--jobs", "--date", "--bin-days", *_TITLE_OPTIONS),
    ),
    "backfill": (_backfill, ("results", *_TITLE_OPTIONS)),
    "publish": (_publish, ("jobs", "results", "--date", *_TITLE_OPTIONS)),
    "intervals": (
        _compute_intervals,
        ("jobs", "results", "--level", "--resamples", "--seed", *_TITLE_OPTIONS),
    ),
    "identities": (_resolve_identities, ("adverts", "archives", "results")),
    "register": (
        _build_register,
        ("adverts", "results", *_TITLE_OPTIONS, *_RATE_OPTIONS),
    ),
    "run": (
        _run_pipeline,
        (
            "adverts",
            "jobs",
            "results",
            "--date",
            "--restart",
            "--bin-days",
            *_TITLE_OPTIONS,
            *_SALARY_OPTIONS,
        ),
    ),
    "restate": (
        _restate,
        (
            "adverts",
            "results",
            "--archive",
            "--date",
            "--restart",
            "--bin-days",
            *_TITLE_OPTIONS,
            *_SALARY_OPTIONS,
        ),
    ),
    "revisions": (_explain_revisions, ("results", *_TITLE_OPTIONS)),
    "import": (_import_archives, ("files", "table")),
    "stream": (_stream, ("feed", "table", "--keep", "--every", *_RATE_OPTIONS)),
}


def _get_run_date(args: Arguments) -> date:
    return args.date or date.today()


def _get_title_rule(args: Arguments) -> TitleRule:
    return TitleRule(args.include, args.exclude, args.regex)


def _get_salary_limits(args: Arguments) -> SalaryLimits:
    return SalaryLimits(args.salary_above, args.salary_up_to)


def _load_rates(spark: SparkSession, args: Arguments) -> Rates:
    rates = (
        collect_rates(spark.read.parquet(args.rates)) if args.rates else DEFAULT_RATES
    )
    return legacy_rates(rates) if args.legacy_rates else rates


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vacancylens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENT_SPECS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vacancylens").setLevel(logging.INFO)
    args.run(build_session(), args)
