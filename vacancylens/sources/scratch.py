"""Scratch storage shared by all executors, so that intermediate results survive executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from vacancylens.sources.filesystem import join_path, publish_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="vacancylens-", ignore_cleanup_errors=True
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the scratch root."""
    return join_path(get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(df.sparkSession))
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a Parquet staging table, so that later steps benefit from column pruning.

    Iterative algorithms also need this. A checkpoint inherits its source's size estimate and joins multiply
    estimates, so after about twenty iterations the planner would be computing with numbers millions of digits long.
    """
    return publish_table(df, new_scratch_path(df.sparkSession, "staged"))
