"""Incremental secret scanning of all file versions, with each distinct content scanned only once per rule.

A version's content is a blob, keyed by its SHA-256. A ledger, persisted across runs, records which rule versions each
blob has been scanned with and where they matched. It stores only offsets, never the secrets themselves.

Texts are read twice: once to hash them and once to scan new blobs in place. This shuffles hashes instead of texts.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    flatten,
    inline,
    min_by,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vacancylens.distributed.joins import join_sized_lookup
from vacancylens.distributed.membership import BitSet
from vacancylens.distributed.workers import map_batches
from vacancylens.functions.columns import typed_literal
from vacancylens.llm.documents import sanitized_text
from vacancylens.llm.secret_rules import DEFAULT_RULES, SecretRule
from vacancylens.llm.text_functions import iter_text_chunks
from vacancylens.llm.worklists import Worklists
from vacancylens.sources.scratch import staged
from vacancylens.sources.stored_table import StoredTable

_FINDING_TYPE = pa.struct(
    {"rule_version": pa.int64(), "start": pa.int64(), "end": pa.int64()}
)
_LEDGER_SCHEMA = pa.schema(
    {
        "blob": pa.binary(),
        "rule_versions": pa.list_(pa.int64()),
        "findings": pa.list_(_FINDING_TYPE),
    }
)


class SecretScanResult(NamedTuple):
    """Every file version with its secrets, and the number of blobs and (blob, rule) pairs scanned in this run."""

    versions: DataFrame
    blobs_scanned: int
    pairs_scanned: int


class BlobLedger:
    """Scan history stored in a folder. Supports one writer at a time; an interrupted run leaves it unchanged."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder, from_arrow_schema(_LEDGER_SCHEMA))

    def scan(
        self, versions: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
    ) -> SecretScanResult:
        """Update the ledger from the ``text`` of every row, and annotate each row with the secrets in its blob.

        ``text`` is dropped and any existing ``blob`` or ``secrets`` column is replaced. Other columns, such as a path
        or revision, are preserved. Secrets are ``(kind, start, end)`` spans of full matches in code points, with an
        exclusive end. They are sorted by start, then by rule order, and spans from different rules may overlap.

        A null text is treated as the empty blob and has no secrets. Duplicate rows and rows with nulls in other columns
        are preserved, and empty input gives empty output. The rows do not depend on the ledger's previous state.
        """
        rules = tuple(dict.fromkeys(rules))
        hashed_df = versions.withColumn("blob", _address()).drop("text", "secrets")
        partition_id = spark_partition_id().alias("task")
        hashed_df = staged(
            hashed_df.select("blob", partition_id, struct("*").alias("version"))
        )
        entries = self._entries_about(hashed_df)
        pending_df = staged(_unseen(hashed_df, entries, rules))
        n_blobs, n_pairs = pending_df.agg(
            count("*"), F.sum(size("rule_versions"))
        ).first()
        if n_blobs:
            new_entries = _scan_new_blobs(versions, pending_df, n_blobs, rules)
            self._table.add(new_entries, (self._table.last_commit() or 0) + 1)
            entries = entries.unionByName(new_entries)
        secrets_df = staged(_collect_secrets(entries, rules))
        # Size the lookup by secret count, not row count: one blob, such as a checksum list, can hold any number.
        n_secrets = secrets_df.agg(F.sum(size("secrets"))).first()[0] or 0
        result_df = join_sized_lookup(
            hashed_df, secrets_df, ["blob"], n_secrets, "left"
        )
        result_df = result_df.select(
            "version.*", coalesce("secrets", array()).alias("secrets")
        )
        return SecretScanResult(result_df, n_blobs, n_pairs or 0)

    def _entries_about(self, blobs: DataFrame) -> DataFrame:
        """Read the entries for these blobs, plus a few false positives, to avoid shuffling the full history."""
        entries = self._table.read()
        return (
            entries
            if self._table.last_commit() is None
            else _prefilter_by_blob(entries, blobs)
        )


def _address() -> Column:
    return unhex(sha2(sanitized_text(), 256))


def _rule_versions_literal(rules: Sequence[SecretRule]) -> Column:
    return typed_literal([rule.version for rule in rules], "array<long>")


def _prefilter_by_blob(df: DataFrame, blobs: DataFrame) -> DataFrame:
    return BitSet.of(blobs, xxhash64("blob")).filter(df, xxhash64("blob"))


def _unseen(
    addressed: DataFrame, entries: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return ``(blob, task, rule_versions)``: each blob with pending rules, assigned to one task that read it."""
    blobs = addressed.groupBy("blob").agg(
        min_by("task", xxhash64("blob", "task")).alias("task")
    )
    scanned_df = entries.groupBy("blob").agg(
        flatten(collect_list("rule_versions")).alias("seen")
    )
    pending_versions = array_except(
        _rule_versions_literal(rules), coalesce("seen", array())
    ).alias("rule_versions")
    return (
        blobs.join(scanned_df, "blob", "left")
        .select("blob", "task", pending_versions)
        .where(size("rule_versions") > 0)
    )


def _scan_new_blobs(
    versions: DataFrame,
    pending_df: DataFrame,
    n_pending: int,
    rules: Sequence[SecretRule],
) -> DataFrame:
    """Return one ledger entry per pending blob. A text is shuffled only if the second read puts it in another task."""
    contents_df = versions.select(_address().alias("blob"), sanitized_text())
    local_entries = staged(
        _scanned(contents_df, rules, Worklists.of(pending_df, "blob").ordered)
    )
    if local_entries.count() == n_pending:
        return local_entries
    missed_df = staged(pending_df.drop("task").join(local_entries, "blob", "left_anti"))
    missed_contents_df = (
        _prefilter_by_blob(contents_df, missed_df)
        .dropDuplicates(["blob"])
        .join(missed_df, "blob")
    )
    return local_entries.union(staged(_scanned(missed_contents_df, rules)))


def _scanned(
    blobs: DataFrame,
    rules: Sequence[SecretRule],
    choose: Callable[[Iterator], Iterator] = iter,
) -> DataFrame:
    """Return ledger entries for the ``(blob, text, rule_versions)`` rows that ``choose`` yields from a task's batches."""
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"]
        pending_versions = batch["rule_versions"].to_pylist()
        findings = [[] for _ in pending_versions]
        for version in set().union(*pending_versions):
            rule = rules_by_version[version]
            for i in rule.suspects(texts):
                if version in pending_versions[i]:
                    findings[i] += [
                        (version, *span) for span in rule.spans(texts[i].as_py())
                    ]
        return pa.record_batch(
            [batch["blob"], pending_versions, findings], _LEDGER_SCHEMA
        )

    return map_batches(
        blobs,
        lambda batches: map(scan_batch, iter_text_chunks(choose(batches))),
        _LEDGER_SCHEMA,
    )


def _collect_secrets(entries: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return ``(blob, secrets)`` for each blob with at least one finding from a current rule version."""
    rule_no = array_position(_rule_versions_literal(rules), col("rule_version")).cast(
        "int"
    )
    kind = element_at(
        typed_literal([rule.kind for rule in rules], "array<string>"), rule_no
    )
    sortable_span = struct(
        "start",
        rule_no.alias("rule_no"),
        struct(kind.alias("kind"), "start", "end").alias("span"),
    )
    findings_df = entries.select("blob", inline("findings")).where(rule_no > 0)
    return findings_df.groupBy("blob").agg(
        sort_array(collect_set(sortable_span))["span"].alias("secrets")
    )
