"""Resumable pipeline runner that reruns only the stages that are incomplete or whose settings have changed."""

import hashlib
import json
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from vacancylens.plans.running import logger
from vacancylens.sources.filesystem import (
    exists,
    read_bytes,
    fingerprint_path,
    write_text,
)


class Stage(NamedTuple):
    """A pipeline stage.

    ``settings`` must be JSON-serialisable and cover everything the outputs depend on, including upstream settings.
    """

    settings: Mapping[str, object]
    run: Callable[[], object]


def run_stages(
    spark: SparkSession,
    stages: Mapping[str, Stage],
    progress_path: str,
    resume: bool = True,
) -> None:
    """Run stages in order, skipping those that the progress file records as completed with the same settings.

    A stage is removed from the file before its outputs are modified, and added back only once they are fully written.
    """
    current_settings = json.loads(
        json.dumps({name: stage.settings for name, stage in stages.items()})
    )
    saved_settings = (
        json.loads(read_bytes(spark, progress_path))
        if exists(spark, progress_path)
        else {}
    )
    completed = {
        name: settings
        for name, settings in current_settings.items()
        if resume and saved_settings.get(name) == settings
    }
    if completed != saved_settings:
        write_text(spark, progress_path, json.dumps(completed))
    for name, stage in stages.items():
        if name in completed:
            logger.info("Stage %s has already finished with these settings", name)
            continue
        stage.run()
        completed[name] = current_settings[name]
        write_text(spark, progress_path, json.dumps(completed))


def fingerprint_source(spark: SparkSession, source: DataFrame | str) -> str:
    """Return a fingerprint of an input's path, size and modification time, or of a DataFrame's plan and input files.

    File contents are not read, so in-place edits to a file inside a folder are not detected.
    """
    if isinstance(source, str):
        return fingerprint_path(spark, source)
    files = sorted(source.inputFiles())
    # The semantic hash also covers in-memory rows, but is not stable across Spark applications.
    plan = (
        source._jdf.queryExecution().analyzed().canonicalized().toString()
        if files
        else source.semanticHash()
    )
    return hashlib.sha256(json.dumps([plan, files]).encode()).hexdigest()
