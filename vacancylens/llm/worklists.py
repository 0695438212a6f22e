"""Tell each scan task which of its rows to process, without broadcasting the selection or shuffling the rows.

A first scan records which task read each key. Work items are then written to shared scratch storage, bucketed by task,
and in a second scan each task loads only its own. A task never holds more work items than rows, at any table size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from vacancylens.distributed.joins import get_shuffle_partitions
from vacancylens.sources.filesystem import join_path, publish, qualify_path
from vacancylens.sources.scratch import new_scratch_path
from vacancylens.sources.task_files import resolve_arrow_path

# Many tasks share a file, and each skips the row groups that contain none of its work items.
ROW_GROUP_BYTES = 2**21


@dataclass(frozen=True)
class Worklists:
    """Work items, each with a ``task`` and a unique key. Keys are fixed-width binary values, such as digests.

    Spark does not guarantee that two scans partition rows identically. A work item whose row moves to another task
    is silently left unmatched, so the caller must count the results and handle any that are missing.
    """

    folder: str
    n_shelves: int
    key: str
    schema: pa.Schema

    @classmethod
    def of(cls, work_items: DataFrame, key: str) -> "Worklists":
        spark = work_items.sparkSession
        n_buckets = get_shuffle_partitions(work_items)
        output_dir = qualify_path(spark, new_scratch_path(spark, "worklists"))
        bucketed = work_items.withColumn(
            "shelf", col("task") % n_buckets
        ).repartitionById(n_buckets, "shelf")
        writer = (
            bucketed.sortWithinPartitions("shelf", "task")
            .write.format("parquet")
            .partitionBy("shelf")
        )
        publish(spark, writer.option("parquet.block.size", ROW_GROUP_BYTES), output_dir)
        return cls(output_dir, n_buckets, key, to_arrow_schema(work_items.schema))

    def ordered(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the first row matching each of the current task's work items, joined with the item's other columns."""
        work_items = self._orders(TaskContext.get().partitionId()).sort_by(self.key)
        item_keys = _to_comparable_keys(work_items[self.key])
        is_pending = np.ones(len(work_items), bool)
        payloads = work_items.drop_columns([self.key, "task"])
        for batch in batches:
            batch_keys, first_indices = np.unique(
                _to_comparable_keys(batch[self.key]), return_index=True
            )
            starts, ends = (
                np.searchsorted(item_keys, batch_keys, side)
                for side in ("left", "right")
            )
            matches = np.flatnonzero(starts < ends)
            new_matches = matches[is_pending[starts[matches]]]
            is_pending[starts[new_matches]] = False
            rows = batch.take(first_indices[new_matches])
            items = payloads.take(starts[new_matches])
            yield from pa.table(
                [*rows.columns, *items.columns],
                [*rows.column_names, *items.column_names],
            ).to_batches()

    def _orders(self, partition_id: int) -> pa.Table:
        fs, path = resolve_arrow_path(
            join_path(self.folder, f"shelf={partition_id % self.n_shelves}")
        )
        task_filter = [("task", "=", partition_id)]
        try:
            return pq.read_table(
                path,
                filesystem=fs,
                filters=task_filter,
                partitioning=None,
                use_threads=False,
            )
        except FileNotFoundError:
            # Spark does not create a partition directory for an empty bucket.
            return self.schema.empty_table()


def _to_comparable_keys(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return keys.to_numpy(zero_copy_only=False).astype(bytes)
