"""Read a stream of Parquet files and commit each micro-batch to a stored table exactly once."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vacancylens.sources.filesystem import join_path, escape_glob
from vacancylens.sources.stored_table import StoredTable

MAX_BATCH_BYTES = 64 * 2**30

# Duplicates can arrive arbitrarily late, so no job uses a watermark and state grows with the number of keys.
# RocksDB keeps that state on executor disk rather than on the heap, and only its changelog is checkpointed.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(NamedTuple):
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the stored table."""
        self.query.awaitTermination()
        return self.read()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a folder of Parquet files, or a single file, in micro-batches of bounded size."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    parent, _, name = escape_glob(path.rstrip("/")).rpartition("/")
    # The file source treats a plain path as a directory, whereas a glob pattern can also match a single file.
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit)
        .parquet(f"{parent or '.'}/{{{name}}}")
    )


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch in which the key first arrives.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task; an aggregation combines them map-side first.
    The aggregation re-emits a key on every update, so keys seen at more than one batch timestamp are filtered out.
    """
    value_cols = [name for name in stream.columns if name not in key]
    min_row_aggs = [F.min(struct(*value_cols)).alias("others")] if value_cols else []
    first_seen_df = aggregate_with_new_key_flag(stream, key, min_row_aggs).filter(
        "is_new"
    )
    return first_seen_df.select(
        *(name if name in key else f"others.{name}" for name in stream.columns)
    )


def aggregate_with_new_key_flag(
    stream: DataFrame, key: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Compute running aggregates per key, with ``is_new`` set for keys first seen in the current micro-batch."""
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*key)
        .agg(is_new, *aggregates)
    )


def start(
    stream: DataFrame,
    table: StoredTable,
    commit_batch: Callable[[DataFrame, int], bool],
    every: str | None,
) -> StreamJob:
    """Start a query that writes micro-batch n as commit n + 1 of the table, with its checkpoint in the table's folder.

    ``every`` is the trigger interval (such as "5 minutes"). Without it, the query processes the available data and
    stops. ``commit_batch`` returns False for a batch that was already committed before a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not commit_batch(batch_df, batch_id + 1):
            # State is only saved when the batch is evaluated, so a replayed batch must run even if already committed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", join_path(table.folder, "_stream"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
    )
    with _with_default_settings(stream.sparkSession, STATE_STORE_SETTINGS):
        return StreamJob(writer.start(), table.read)


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings the session has not set. A streaming query copies the session config on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
