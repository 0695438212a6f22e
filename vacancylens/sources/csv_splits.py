"""Read large CSV files in parallel, even when quoted fields contain line breaks.

A task cannot know whether its split starts inside quotes. The first scan therefore summarises each split in one row
covering both possible start states. A file's summaries then determine each split's actual start state and record
offset. The second scan propagates that state from line to line within each task.

A summary also stores the split's edges: the fragments of records that cross its boundaries. Those records are
reassembled from the edges, so only summaries are shuffled. A third scan is needed only for edges too long to store.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    forall,
    inline,
    left,
    length,
    monotonically_increasing_id,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vacancylens.distributed import joins
from vacancylens.distributed.workers import map_batches, to_record_batch
from vacancylens.functions.csv_text import ends_inside_quotes
from vacancylens.sources.filesystem import escape_glob
from vacancylens.sources.scratch import staged

# Under the wrong start state, an edge can appear to span the whole split, so its size must be capped.
LONGEST_EDGE_BYTES = 2**16

_SPLIT_FIELDS = {"path": pa.string(), "split": pa.int64(), "split_bytes": pa.int64()}

# Whether a line or split ends inside quotes, for each start state (outside or inside quotes).
_QUOTE_TRANSITION_FIELDS = {"from_outside": pa.bool_(), "from_inside": pa.bool_()}

_RECORD_COUNT_FIELDS = {
    "records_from_outside": pa.int64(),
    "records_from_inside": pa.int64(),
}
_BOUNDARY_FIELDS = {
    "tail_from_outside": pa.binary(),
    "tail_from_inside": pa.binary(),
    "head": pa.binary(),
}
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    _SPLIT_FIELDS | _QUOTE_TRANSITION_FIELDS | _RECORD_COUNT_FIELDS | _BOUNDARY_FIELDS
)
_SPLIT_STATE_SCHEMA = pa.schema(
    _SPLIT_FIELDS
    | {
        "starts_inside": pa.bool_(),
        "ends_inside": pa.bool_(),
        "records_before": pa.int64(),
    }
)
_FRAGMENT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "split": pa.int64(),
        "record_no": pa.int64(),
        "piece": pa.binary(),
        "is_whole": pa.bool_(),
    }
)

_SPLITS_CHANGED_MESSAGE = "A CSV file, or the session's size of splits, has changed since the file was opened. Read it again."


def read_numbered_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``(path, record_no, record)`` for each non-empty record in the files. Each file's header is record 0.

    Line endings may be LF or CRLF, and are preserved inside quoted fields.
    """
    lines_df = spark.read.text(
        [escape_glob(path) for path in paths], lineSep="\n"
    ).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        col("_metadata.file_block_length").alias("split_bytes"),
        col("value").alias("line"),
    )
    summaries = map_batches(
        _with_quote_transitions(lines_df),
        partial(_summarise_splits, LONGEST_EDGE_BYTES),
        _SPLIT_SUMMARY_SCHEMA,
    )
    splits_df = staged(_resolve_split_states(staged(summaries)))
    all_edges_stored = forall("edges", lambda edge: edge["piece"].isNotNull())
    n_splits, n_edges, n_splits_to_rescan = splits_df.agg(
        count("*"), F.sum(size("edges")), count_if(~all_edges_stored)
    ).first()

    records_df = (
        _build_record_fragments(lines_df, splits_df, n_splits, "left")
        .where("is_whole")
        .select("path", "record_no", "piece")
    )
    if n_edges:
        fragments_df = splits_df.where(all_edges_stored).select(
            "path", "split", inline("edges")
        )
        if n_splits_to_rescan:
            rescanned_df = _build_record_fragments(
                lines_df,
                splits_df.where(~all_edges_stored),
                n_splits_to_rescan,
                "inner",
            )
            fragments_df = fragments_df.unionByName(
                rescanned_df.where(~col("is_whole")).drop("is_whole")
            )
        sorted_fragments = sort_array(collect_list(struct("split", "piece")))["piece"]
        records_df = records_df.union(
            fragments_df.groupBy("path", "record_no").agg(
                array_join(sorted_fragments, "\n")
            )
        )
    text = col("piece")
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return records_df.select("path", "record_no", text_without_cr.alias("record"))


def _with_quote_transitions(lines_df: DataFrame) -> DataFrame:
    line = col("line")
    transitions = {
        name: ends_inside_quotes(line, starts_inside)
        for name, starts_inside in zip(_QUOTE_TRANSITION_FIELDS, (False, True))
    }
    return lines_df.withColumns(
        {**transitions, "is_blank": line.isin("", "\r"), "line": line.cast("binary")}
    )


def _resolve_split_states(summaries: DataFrame) -> DataFrame:
    """Resolve each split's state and ``edges``: up to two ``(record_no, piece)``, with a null piece if too long."""
    starts_inside = col("starts_inside")
    records_before = col("records_before")

    def select_by_start_state(prefix: str) -> Column:
        return when(starts_inside, col(f"{prefix}_from_inside")).otherwise(
            col(f"{prefix}_from_outside")
        )

    def build_edge(record_no: Column, fragment: Column) -> Column:
        return struct(
            record_no.alias("record_no"), fragment.cast("string").alias("piece")
        )

    head = when(
        starts_inside & (select_by_start_state("records") > 0),
        build_edge(records_before, col("head")),
    )
    tail = when(
        col("ends_inside"),
        build_edge(
            records_before + select_by_start_state("records"),
            select_by_start_state("tail"),
        ),
    )
    states_df = (
        summaries.drop(*_BOUNDARY_FIELDS)
        .groupBy("path")
        .applyInArrow(
            _resolve_file_quote_states, from_arrow_schema(_SPLIT_STATE_SCHEMA)
        )
    )
    edges = array_compact(array(head, tail)).alias("edges")
    return states_df.join(summaries, list(_SPLIT_FIELDS)).select(
        *_SPLIT_STATE_SCHEMA.names, edges
    )


def _build_record_fragments(
    lines_df: DataFrame, splits_df: DataFrame, n_splits: int, how: str
) -> DataFrame:
    """Return each split's record fragments. A broadcast join preserves line order; a shuffle join needs a re-sort."""
    states_df = splits_df.select(*_SPLIT_STATE_SCHEMA.names)
    if n_splits <= joins.MAX_BROADCAST_ROWS:
        ordered_df = lines_df.join(broadcast(states_df), list(_SPLIT_FIELDS), how)
    else:
        numbered_df = lines_df.withColumn(
            "line_no", monotonically_increasing_id()
        ).join(states_df, list(_SPLIT_FIELDS), how)
        ordered_df = numbered_df.repartition("path", "split").sortWithinPartitions(
            "path", "split", "line_no"
        )
    validated_df = ordered_df.withColumn(
        "starts_inside", coalesce("starts_inside", raise_error(_SPLITS_CHANGED_MESSAGE))
    )
    return map_batches(
        _with_quote_transitions(validated_df), _assemble_fragments, _FRAGMENT_SCHEMA
    ).withColumn("piece", col("piece").cast("string"))


def _summarise_splits(
    longest_edge: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split_key, split_batches in _group_by_split(batches):
        from_outside, from_inside = (
            _SplitParseState(starts_inside, longest_edge)
            for starts_inside in (False, True)
        )
        for batch in split_batches:
            from_outside.go_on(batch)
            from_inside.go_on(batch)
        edges = (
            edge and edge.removesuffix(b"\n")
            for edge in (from_outside.tail, from_inside.tail, from_inside.head)
        )
        summary = (
            *split_key,
            from_outside.in_quotes,
            from_inside.in_quotes,
            from_outside.n_records,
            from_inside.n_records,
            *edges,
        )
        yield to_record_batch([summary], _SPLIT_SUMMARY_SCHEMA)


class _SplitParseState:
    """Incremental parser state for a split, assuming a given start state.

    ``head`` holds the lines up to the first record boundary, and ``tail`` holds the lines after the latest one.
    """

    def __init__(self, starts_inside: bool, longest_edge: int):
        self.in_quotes, self.n_records = starts_inside, 0
        self.head, self.tail = None, b""
        self._longest_edge = longest_edge

    def go_on(self, batch: pa.RecordBatch) -> None:
        quote_states = _scan_quote_states(batch, self.in_quotes)
        lines = batch["line"]
        record_ends = np.flatnonzero(~quote_states) + 1
        if len(record_ends) and not self.n_records:
            self.head = self._extended(self.tail, lines[: record_ends[0]])
        self.tail = (
            self._extended(b"", lines[record_ends[-1] :])
            if len(record_ends)
            else self._extended(self.tail, lines)
        )
        self.in_quotes = bool(quote_states[-1])
        self.n_records += np.count_nonzero(
            ~quote_states & ~np.asarray(batch["is_blank"])
        )

    def _extended(self, edge: bytes | None, lines: pa.Array) -> bytes | None:
        """Return the edge with the LF-terminated lines appended, or ``None`` once it exceeds the size limit."""
        if (
            edge is None
            or len(edge) + pc.binary_length(lines).to_numpy().sum() + len(lines)
            > self._longest_edge
        ):
            return None
        return edge + b"\n".join([*lines.to_pylist(), b""])


def _resolve_file_quote_states(summaries: pa.Table) -> pa.Table:
    """Resolve the start and end quote states and the record offset of each split in one file."""
    splits = summaries.sort_by("split")
    ends_inside = _scan_quote_states(splits, False)
    starts_inside = np.append(False, ends_inside[:-1])
    n_records = np.where(
        starts_inside, splits["records_from_inside"], splits["records_from_outside"]
    )
    columns = [
        *(splits[name] for name in _SPLIT_FIELDS),
        starts_inside,
        ends_inside,
        np.cumsum(n_records) - n_records,
    ]
    return pa.table(columns, schema=_SPLIT_STATE_SCHEMA)


def _assemble_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return chain.from_iterable(
        _iter_split_fragments(split_batches)
        for _, split_batches in _group_by_split(batches)
    )


def _iter_split_fragments(
    split_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(split_batches)
    in_quotes, record_no = (
        first_batch["starts_inside"][0].as_py(),
        first_batch["records_before"][0].as_py(),
    )
    first_complete_record_no = record_no + in_quotes
    pending_lines = first_batch["line"][:0]

    def build_fragment_batch(
        lines: pa.Array, offsets: np.ndarray, is_terminated: bool
    ) -> pa.RecordBatch:
        record_numbers = record_no + np.arange(len(offsets) - 1)
        fragments = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), lines),
            pa.scalar(b"\n", lines.type),
        )
        split_columns = (
            pa.repeat(first_batch[name][0], len(record_numbers))
            for name in ("path", "split")
        )
        return pa.record_batch(
            [
                *split_columns,
                record_numbers,
                fragments,
                (record_numbers >= first_complete_record_no) & is_terminated,
            ],
            _FRAGMENT_SCHEMA,
        )

    for batch in chain([first_batch], split_batches):
        quote_states = _scan_quote_states(batch, in_quotes)
        keep_mask = quote_states | ~np.asarray(batch["is_blank"])
        lines = pa.concat_arrays([pending_lines, batch["line"].filter(keep_mask)])
        offsets = np.append(
            0, len(pending_lines) + np.flatnonzero(~quote_states[keep_mask]) + 1
        )
        yield build_fragment_batch(lines, offsets, is_terminated=True)
        in_quotes, record_no, pending_lines = (
            quote_states[-1],
            record_no + len(offsets) - 1,
            lines[offsets[-1] :],
        )
    if len(pending_lines):
        yield build_fragment_batch(
            pending_lines, np.array([0, len(pending_lines)]), is_terminated=False
        )


def _scan_quote_states(
    transitions: pa.RecordBatch | pa.Table, starts_inside: bool
) -> np.ndarray:
    """Return the quote state after each transition. A transition preserves, toggles or resets it to a fixed value."""
    from_outside, from_inside = (
        np.asarray(transitions[name]) for name in _QUOTE_TRANSITION_FIELDS
    )
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset_index = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(transitions)), -1)
    )
    return (
        np.where(
            last_reset_index < 0,
            starts_inside,
            (from_outside ^ toggle_parity)[last_reset_index],
        )
        ^ toggle_parity
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group a task's consecutive lines by split, yielding each split's key and its batches of lines."""

    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        split_changed = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("path", "split")
            )
        )
        return (
            batch[start:end]
            for start, end in pairwise(
                [0, *(np.flatnonzero(split_changed) + 1), len(batch)]
            )
        )

    batch_slices = chain.from_iterable(map(slice_by_split, filter(len, batches)))
    return groupby(
        batch_slices,
        lambda batch: tuple(batch[name][0].as_py() for name in _SPLIT_FIELDS),
    )
