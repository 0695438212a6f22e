"""Size-limited stratified samples of labelled texts for classifier training, unaffected by partitioning or duplicates."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, length, xxhash64

from vacancylens.distributed.joins import join_sized_lookup
from vacancylens.distributed.workers import to_record_batch
from vacancylens.functions.columns import typed_literal
from vacancylens.llm.documents import sanitized_text
from vacancylens.sources.scratch import staged

MAX_CLASSES = 10_000

# Each class is oversampled to about twice its quota plus this margin, so the risk of too few candidates is negligible.
EXTRA_CANDIDATES = 64

_SELECTED_SCHEMA = pa.schema(
    {"label": pa.string(), "draw": pa.int64(), "length": pa.int32()}
)


@dataclass(frozen=True)
class SampleBounds:
    """Maximum number of documents and total characters in a training sample.

    Texts are never truncated. Every class contributes at least one text, even if that exceeds these bounds.
    """

    documents: int
    characters: int

    def __post_init__(self):
        if min(self.documents, self.characters) < 1:
            raise ValueError("The bounds of a sample must be positive")


class Sample(NamedTuple):
    """Distinct ``(label, text, draw)`` rows, with the number of sampled and available texts per label."""

    texts: DataFrame
    taken: dict[str, int]
    available: dict[str, int]


def text_digest_columns() -> list[Column]:
    """Return the ``draw`` (hash) and ``length`` columns, which identify a text during sampling."""
    return [
        xxhash64(sanitized_text()).alias("draw"),
        length(sanitized_text()).alias("length"),
    ]


def draw_stratified_sample(
    documents: DataFrame, labelled_df: DataFrame, bounds: SampleBounds
) -> Sample:
    """Sample rows of ``labelled_df`` by class and look up their texts in ``documents``.

    ``labelled_df`` must have a non-null ``label`` and the ``text_digest_columns``. Both bounds are split equally
    between classes, and unused quota is redistributed to the other classes. Labels are cast to strings.
    """
    distinct_df = staged(
        labelled_df.select(col("label").cast("string"), "draw", "length").distinct()
    )
    class_counts = _count_by_class(distinct_df)
    n_candidates = (
        2 * _max_class_quota(class_counts.values(), bounds.documents) + EXTRA_CANDIDATES
    )
    fractions = typed_literal(
        {label: n_candidates / size for label, size in class_counts.items()},
        "map<string, double>",
    )
    selected = _select_round_robin(
        distinct_df.filter(
            col("draw") / 2.0**64 + 0.5 <= fractions[col("label")]
        ).collect(),
        bounds,
    )
    selected_df = documents.sparkSession.createDataFrame(
        pa.table(to_record_batch(selected, _SELECTED_SCHEMA))
    )
    texts_df = join_sized_lookup(
        documents.select(sanitized_text(), *text_digest_columns()),
        selected_df,
        ["draw", "length"],
        len(selected),
    )
    sampled_counts = {
        label: len(list(rows))
        for label, rows in groupby(sorted(selected), lambda row: row.label)
    }
    return Sample(
        staged(texts_df.select("label", "text", "draw").distinct()),
        sampled_counts,
        class_counts,
    )


def _count_by_class(df: DataFrame) -> dict[str, int]:
    class_counts = df.groupBy("label").count().orderBy("label").take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"A column with more than {MAX_CLASSES} different values is no label to learn"
        )
    return dict(class_counts)


def _max_class_quota(class_sizes: Collection[int], budget: int) -> int:
    """Return the quota of the largest class under a max-min fair allocation of ``budget``."""
    quota = 0
    for n_allocated, size in enumerate(sorted(class_sizes)):
        quota = min(size, budget // (len(class_sizes) - n_allocated))
        budget -= quota
    return quota


def _select_round_robin(candidates: Iterable[Row], bounds: SampleBounds) -> list[Row]:
    """Select candidates across classes in turn, skipping any that exceed the bounds except the first of each class.

    The next candidate comes from the class whose earlier candidates account for the smallest share of the bounds,
    measured as the larger of its document share and its character share.
    """
    prioritized = []
    for _, rows in groupby(sorted(candidates), lambda row: row.label):
        n_characters = 0
        for n_documents, row in enumerate(rows):
            prioritized.append(
                (
                    max(
                        n_documents / bounds.documents, n_characters / bounds.characters
                    ),
                    row,
                )
            )
            n_characters += row.length
    selected, n_characters = [], 0
    for prior_share, row in sorted(prioritized):
        if not prior_share or (
            len(selected) < bounds.documents
            and n_characters + row.length <= bounds.characters
        ):
            selected.append(row)
            n_characters += row.length
    return selected
