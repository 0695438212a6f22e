"""A Parquet table that supports incremental appends and upserts across job runs."""

import json
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from vacancylens.distributed.joins import join_lookup
from vacancylens.schemas import INT, conform_to_schema, build_schema
from vacancylens.sources import filesystem
from vacancylens.sources.filesystem import SUCCESS_MARKER, join_path, escape_glob

# Above this many live commits, a commit is compacted with all later ones once their total size reaches its own.
# This keeps both the number of live commits and the write amplification logarithmic in the table size.
MIN_COMMITS_TO_COMPACT = 8

# Manifest of the live commits and the most recently started commit. Avoids listing every commit folder.
INDEX_FILE = "_commits.json"


class Commit(NamedTuple):
    """A folder with the merged result of commits ``since`` to ``number``. ``since`` is -1 for a full base commit."""

    number: int
    since: int

    @classmethod
    def base(cls, number: int) -> "Commit":
        return cls(number, -1)

    @classmethod
    def named(cls, name: str) -> "Commit":
        number, kind, since = re.fullmatch(
            r"(\d+)-(base|change|since)-?(\d*)", name
        ).groups()
        return (
            cls.base(int(number))
            if kind == "base"
            else cls(int(number), int(since or number))
        )

    @property
    def name(self) -> str:
        kind = {-1: "base", self.number: "change"}.get(
            self.since, f"since-{self.since:09d}"
        )
        return f"{self.number:09d}-{kind}"


def _get_live_commits(commits: Iterable[Commit]) -> list[Commit]:
    live_commits = []
    for commit in sorted(commits, key=lambda commit: (-commit.number, commit.since)):
        if not live_commits or commit.number < live_commits[0].since:
            live_commits.insert(0, commit)
    return live_commits


class StoredTable:
    """A single-writer table stored as numbered commits, each an ordinary Parquet folder.

    Commits are atomic and idempotent: one becomes visible only after Spark writes its success marker, and
    repeating a commit number is a no-op. With a ``key``, a commit's rows supersede all earlier rows with the
    same key (merge-on-read), so the cost of an upsert depends on the size of the change, not of the table. A row
    matching the ``deleted`` condition is a tombstone for its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str] = (),
        deleted: Column | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self.deleted = deleted

    def last_commit(self) -> int | None:
        """Return the latest completed commit number, or ``None`` if the table has never been written."""
        return max((commit.number for commit in self._live_commits()), default=None)

    def add(self, df: DataFrame, commit_no: int) -> bool:
        """Append the rows, or upsert them if the table has a key. Return False if the commit was already applied."""
        committed = self._commit(df, Commit(commit_no, since=commit_no))
        self._fold_outgrown()
        return committed

    def replace(self, df: DataFrame, commit_no: int) -> bool:
        """Overwrite the table with the given rows. Return False if the commit was already applied."""
        return self._commit(df, Commit.base(commit_no))

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.read_with_commits().drop("commit_no")

    def read_with_commits(self) -> DataFrame:
        """Return the current rows, each with the ``commit_no`` that wrote it."""
        df = self._outcome(self._live_commits())
        return df if self.deleted is None else df.filter(~self.deleted)

    def read_all_versions(self) -> DataFrame:
        """Return both current and superseded rows. This avoids a join and is enough to check which keys are stored."""
        return self._scan(self._live_commits())

    def compact(self) -> None:
        """Rewrite the current rows as a new base commit. Older commit folders are no longer read afterwards."""
        commits = self._live_commits()
        if len(commits) > 1:
            self._write(
                self.read_with_commits(), Commit.base(commits[-1].number), commits
            )

    def _commit(self, df: DataFrame, commit: Commit) -> bool:
        live_commits = self._live_commits()
        if live_commits and commit.number <= live_commits[-1].number:
            return False
        self._write(
            conform_to_schema(df, self.schema).withColumn(
                "commit_no", lit(commit.number)
            ),
            commit,
            live_commits,
        )
        return True

    def _write(
        self, df: DataFrame, commit: Commit, live_commits: Sequence[Commit]
    ) -> None:
        names = [c.name for c in (*live_commits, commit)]
        filesystem.write_text(
            self.spark, join_path(self.folder, INDEX_FILE), json.dumps(names)
        )
        filesystem.publish(
            self.spark, df.write.format("parquet"), join_path(self.folder, commit.name)
        )

    def _live_commits(self) -> list[Commit]:
        """Return completed, non-superseded commits in order. Lists the folder only if the index file is missing."""
        index_path = join_path(self.folder, INDEX_FILE)
        if filesystem.exists(self.spark, index_path):
            *names, last_started = json.loads(
                filesystem.read_bytes(self.spark, index_path)
            )
            names += (
                [last_started]
                if filesystem.exists(
                    self.spark, join_path(self.folder, last_started, SUCCESS_MARKER)
                )
                else []
            )
        else:
            completed = filesystem.finished_folders(
                self.spark, self.folder, "[0-9]*-{base,change,since-[0-9]*}"
            )
            names = [entry.name for entry in completed]
        return _get_live_commits(map(Commit.named, names))

    def _outcome(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the merged rows of consecutive commits, including tombstones."""
        return (
            self._newest_per_key(commits)
            if self.key and len(commits) > 1
            else self._scan(commits)
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        paths = [escape_glob(join_path(self.folder, commit.name)) for commit in commits]
        return self.spark.read.schema(build_schema(self.schema, commit_no=INT)).parquet(
            *paths
        )

    def _newest_per_key(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the latest rows for each key.

        The first commit supersedes nothing and the last is never superseded, so each is left out of one join side.
        """
        latest_commits = (
            self._scan(commits[1:])
            .groupBy(*self.key)
            .agg(F.max("commit_no").alias("newest_no"))
        )
        earlier_df = join_lookup(
            self._scan(commits[:-1]), latest_commits, self.key, "left"
        )
        current_df = earlier_df.filter(
            col("newest_no").isNull() | (col("newest_no") == col("commit_no"))
        )
        return self._scan(commits[-1:]).unionByName(current_df.drop("newest_no"))

    def _fold_outgrown(self) -> None:
        commits = self._live_commits()
        if len(commits) <= MIN_COMMITS_TO_COMPACT:
            return
        sizes = [
            filesystem.size_in_bytes(self.spark, join_path(self.folder, commit.name))
            for commit in commits
        ]
        start_idx = next(
            (i for i in range(len(sizes) - 1) if sum(sizes[i + 1 :]) >= sizes[i]), None
        )
        if start_idx == 0:
            self.compact()
        elif start_idx is not None:
            self._write(
                self._outcome(commits[start_idx:]),
                Commit(commits[-1].number, commits[start_idx].since),
                commits,
            )
