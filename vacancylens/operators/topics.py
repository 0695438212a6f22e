"""Match titles against a table of search terms, using a query plan that does not grow with the number of terms.

Each term's join key (its anchor) is its longest prefix of 1, 2, 4, 8 or 16 characters. Titles are joined to the terms
on their substrings of those lengths, and each candidate match is then verified against the full term.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    left,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from vacancylens.distributed.joins import join_sized_lookup, get_shuffle_partitions
from vacancylens.schemas import SEARCH_TERMS_SCHEMA, conform_to_schema
from vacancylens.sources.scratch import checkpoint_reliably

INCLUDE, EXCLUDE = "include", "exclude"
ANCHOR_LENGTHS = (0, 1, 2, 4, 8, 16)


class Topics:
    """Topic matcher built from the deduplicated ``(topic, term_kind, term)`` rows of a ``search_terms`` table.

    A title belongs to a topic if it contains at least one of its include terms and none of its exclude terms.
    """

    def __init__(self, search_terms: DataFrame) -> None:
        self.terms = checkpoint_reliably(
            conform_to_schema(search_terms, SEARCH_TERMS_SCHEMA).dropna().distinct()
        )
        anchor_length = greatest(
            *(when(F.length("term") >= length, length) for length in ANCHOR_LENGTHS)
        )
        self._anchored = self.terms.withColumns(
            {"anchor_length": anchor_length, "anchor": left("term", anchor_length)}
        )
        self._size, distinct_lengths = self._anchored.agg(
            count("*"), collect_set("anchor_length")
        ).first()
        self._lengths = sorted(distinct_lengths) or [1]

    def of_kind(self, kind: str) -> DataFrame:
        return self.terms.filter(col("term_kind") == kind).drop("term_kind")

    def terms_in(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and ``(topic, term_kind, term)`` whose term occurs in its ``job_title``."""
        return self._probed(df, self._anchored, keep_unmatched=False)

    def picked(self, df: DataFrame) -> DataFrame:
        """Return one row per input row, ``topic`` it belongs to and matching include ``term``. Supports streaming."""
        return (
            self._wanted(df, keep_unmatched=False)
            .filter(size("excluded_by") == 0)
            .drop("excluded_by")
        )

    def with_topics(self, titles: DataFrame) -> DataFrame:
        """Add ``topics`` and ``candidacies`` to each distinct row. ``candidacies`` lists ``(topic, excluded_by)`` for
        every topic with a matching include term. Aggregate by title first, so that each title is matched only once.
        """
        candidate_topic = when(col("topic").isNotNull(), struct("topic", "excluded_by"))
        # Matching is expensive relative to the input size, so use all shuffle partitions. The groupBy adds no shuffle.
        return (
            self._wanted(
                titles.repartition(get_shuffle_partitions(titles), "job_title"),
                keep_unmatched=True,
            )
            .groupBy(*titles.columns)
            .agg(sort_array(collect_set(candidate_topic)).alias("candidacies"))
            .withColumn(
                "topics",
                F.filter(
                    "candidacies", lambda candidate: size(candidate["excluded_by"]) == 0
                )["topic"],
            )
        )

    def _wanted(self, df: DataFrame, keep_unmatched: bool) -> DataFrame:
        include_matches = self._probed(
            df, self._anchored.filter(col("term_kind") == INCLUDE), keep_unmatched
        )
        exclude_terms = (
            self.of_kind(EXCLUDE)
            .groupBy("topic")
            .agg(sort_array(collect_list("term")).alias("unwanted"))
        )
        excluded_by = F.filter(
            coalesce("unwanted", array()), lambda term: col("job_title").contains(term)
        )
        joined = join_sized_lookup(
            include_matches, exclude_terms, ["topic"], self._size, "left"
        )
        return joined.select(
            *df.columns, "topic", "term", excluded_by.alias("excluded_by")
        )

    def _probed(
        self, df: DataFrame, terms: DataFrame, keep_unmatched: bool
    ) -> DataFrame:
        """Join rows to the terms in their titles. ``keep_unmatched`` retains every row, with null terms if needed."""
        title = col("job_title")
        position = col("position")
        anchor_length = col("anchor_length")
        title_substrings = (
            df.withColumn("anchor_length", explode(lit(self._lengths)))
            .withColumn(
                "position",
                explode(
                    sequence(
                        lit(1), greatest(F.length(title) - anchor_length + 1, lit(1))
                    )
                ),
            )
            .withColumn("anchor", substr(title, position, anchor_length))
        )
        # Match only the first occurrence of each term to avoid duplicates.
        is_match = F.position("term", title) == position
        is_placeholder = (
            lit(keep_unmatched) & (position == 1) & (anchor_length == self._lengths[0])
        )
        candidates = join_sized_lookup(
            title_substrings, terms, ["anchor_length", "anchor"], self._size, "left"
        )
        return candidates.filter(is_match | is_placeholder).select(
            *df.columns,
            *(
                when(is_match, col(name)).alias(name)
                for name in SEARCH_TERMS_SCHEMA.names
            )
        )
