"""Dated snapshots of the jobs table, with table-backed and folder-backed storage."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, regexp_extract

from vacancylens.functions.columns import typed_literal
from vacancylens.functions.snapshot_names import (
    SNAPSHOT_NAME_PATTERN,
    Snapshot,
    snapshot_date,
)
from vacancylens.schemas import JOBS_SCHEMA, conform_to_schema
from vacancylens.sources.filesystem import (
    join_path,
    find,
    recover_interrupted_swaps,
    finished_folders,
    qualify_path,
)
from vacancylens.sources.jobs_csv import (
    parse_csv_chunks,
    read_csv_records,
    get_valid_records,
    read_header,
    write_csv,
)


class SnapshotArchive(ABC):
    """A collection of snapshots, each consisting of one or more CSV chunks."""

    spark: SparkSession

    @abstractmethod
    def snapshots(self) -> list[Snapshot]:
        """Return all snapshots in ascending order of precedence. There are at most two per calendar day."""

    @abstractmethod
    def chunk_counts(self) -> DataFrame:
        """Return ``(snapshot_name, chunks)`` for every snapshot."""

    @abstractmethod
    def records(self, subset: Sequence[Snapshot] | None = None) -> DataFrame:
        """Return the CSV records of all snapshots, or only those in ``subset``, with their ``snapshot_name``."""

    def rows(self, subset: Sequence[Snapshot] | None = None) -> DataFrame:
        """Return the valid job rows in the snapshots, with their ``snapshot_name``."""
        return get_valid_records(self.records(subset))

    def latest(self) -> Snapshot | None:
        """Return the snapshot to analyse: the latest merged one, falling back to the latest unmerged one."""
        return max(self.snapshots(), default=None)


class SnapshotTable(SnapshotArchive):
    """Snapshots stored in a table of ``(snapshot_name, csv_text)`` chunks."""

    def __init__(self, chunks: DataFrame) -> None:
        self.spark = chunks.sparkSession
        self._chunks = chunks.filter(snapshot_date(col("snapshot_name")).isNotNull())

    def snapshots(self) -> list[Snapshot]:
        return sorted(Snapshot.named(name) for name, _ in self.chunk_counts().collect())

    def chunk_counts(self) -> DataFrame:
        return self._chunks.groupBy("snapshot_name").agg(count("*").alias("chunks"))

    def records(self, subset: Sequence[Snapshot] | None = None) -> DataFrame:
        chunks = self._chunks
        if subset is not None:
            chunks = chunks.filter(
                col("snapshot_name").isin([snapshot.name for snapshot in subset])
            )
        return parse_csv_chunks(chunks, keep=["snapshot_name"])


class SnapshotFolder(SnapshotArchive):
    """Snapshots stored in a results folder, each as a single CSV file or a folder of part files with the same name."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, snapshot: Snapshot) -> str:
        return join_path(self.folder, snapshot.name)

    def write(self, jobs: DataFrame, snapshot: Snapshot) -> None:
        """Write a snapshot, overwriting only an existing snapshot of the same kind and date."""
        write_csv(conform_to_schema(jobs, JOBS_SCHEMA), self.path(snapshot))

    def holds_at(self, snapshot: Snapshot, path: str) -> bool:
        """Check whether ``path`` resolves to the snapshot's location in this folder."""
        return qualify_path(self.spark, path) == qualify_path(
            self.spark, self.path(snapshot)
        )

    def snapshots(self) -> list[Snapshot]:
        """List the snapshots, skipping partially written folders."""
        recover_interrupted_swaps(self.spark, self.folder)
        files = [
            entry for entry in find(self.spark, self.folder, "*.csv") if entry.is_file
        ]
        entries = files + finished_folders(self.spark, self.folder, "*.csv")
        return sorted(filter(None, (Snapshot.named(entry.name) for entry in entries)))

    def chunk_counts(self) -> DataFrame:
        counts = [
            {
                "snapshot_name": snapshot.name,
                "chunks": len(find(self.spark, self.path(snapshot), "[!_.]*")) or 1,
            }
            for snapshot in self.snapshots()
        ]
        return self.spark.tvf.inline(
            typed_literal(
                counts, "array<struct<snapshot_name: string, chunks: bigint>>"
            )
        )

    def records(self, subset: Sequence[Snapshot] | None = None) -> DataFrame:
        """Read snapshots that share a header in one scan, so the query plan does not grow with the snapshot count."""
        paths_by_header = defaultdict(list)
        for snapshot in self.snapshots() if subset is None else subset:
            paths_by_header[read_header(self.spark, self.path(snapshot))].append(
                self.path(snapshot)
            )
        if not paths_by_header:
            empty_chunks = typed_literal(
                [], "array<struct<snapshot_name: string, csv_text: string>>"
            )
            return parse_csv_chunks(
                self.spark.tvf.inline(empty_chunks), keep=["snapshot_name"]
            )
        scans = [
            read_csv_records(self.spark, paths, header)
            for header, paths in paths_by_header.items()
        ]
        snapshot_name = regexp_extract(
            "path", rf"/({SNAPSHOT_NAME_PATTERN})(?:/[^/]+)?\z", 1
        )
        return (
            reduce(DataFrame.unionByName, scans)
            .select(snapshot_name.alias("snapshot_name"), "*")
            .drop("path")
        )
