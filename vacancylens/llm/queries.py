"""Predefined ``(spark, data_folder)`` reports. Each applies one operator to a full corpus and summarises the output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from vacancylens.llm import (
    decontamination,
    jaccard_join,
    language,
    packing,
    resampling,
    token_shards,
    toxicity,
)
from vacancylens.llm.divergence import audit_sources
from vacancylens.llm.documents import read_benchmark, read_documents, read_labels
from vacancylens.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from vacancylens.llm.quality_rules import apply_quality_rules
from vacancylens.llm.secret_rules import CORE_RULES
from vacancylens.llm.secret_scan import BlobLedger
from vacancylens.llm.shingle_sets import SimilarityConfig
from vacancylens.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from vacancylens.sources.scratch import new_scratch_path


def packed_pieces(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token training sequences and a checksum of its token ids."""
    return packing.pack_pieces(
        encode_byte_bpe_pieces(read_documents(spark, data_folder)).drop("ids")
    )


def encode_byte_bpe_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE (end token id 0) and split them into pieces that fit in a sequence."""
    encoder = DocumentEncoder(
        documents.sparkSession, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return packing.split_into_pieces(documents, encoder).withColumn(
        "ids_crc32", crc32("ids")
    )


def predicted_languages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    documents = read_documents(spark, data_folder).withColumn(
        "held_out", _is_in_fold(2, of=4)
    )
    model = language.fit_language_model(documents.filter(~col("held_out")))
    return language.identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and return a hash of the matched item ids."""
    contamination = decontamination.find_contamination(
        read_documents(spark, data_folder), read_benchmark(spark, data_folder)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, is_item
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first_word,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT doc_id, words, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts WHERE NOT is_item)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first_word, first_word + size)) AS word
          FROM stretches JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE NOT is_item
"""


def stored_token_checksums(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the corpus as token shards (word-level BPE, end token id 2), then read back and checksum each document."""
    encoder = DocumentEncoder(
        spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    shard_folder = new_scratch_path(spark, "token-shards")
    token_shards.write_token_shards(
        read_documents(spark, data_folder), shard_folder, encoder
    )
    return (
        token_shards.read_stored_documents(spark, shard_folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def personal_data_spans(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a hash for the four core kinds."""
    detections = find_personal_data(read_documents(spark, data_folder))
    return detections.select(
        "doc_id",
        *_span_summary_columns(
            col("spans"), [recognizer.kind for recognizer in CORE_RECOGNIZERS]
        ),
    )


def quality_verdicts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's main counts and default rule results. ``base_failed`` flags short or repetitive texts."""
    base_failed = (col("n_words") < 10) | (
        100 * col("n_repeat_words") > 20 * col("n_words")
    )
    return apply_quality_rules(read_documents(spark, data_folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicate_groups(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard similarity threshold of 0.9 on 3-word shingles."""
    groups = jaccard_join.group_similar(
        read_documents(spark, data_folder),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences as ``start:end``.

    A fifth of the documents are ``held_out`` from training.
    """
    documents = read_documents(spark, data_folder)
    held_out = _is_in_fold(0, of=5)
    model = toxicity.fit_toxicity_model(
        documents, read_labels(spark, data_folder).filter(~held_out)
    )
    sentence_spans = transform(
        "offending_sentences",
        lambda sentence: concat_ws(":", sentence.start, sentence.end),
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(sentence_spans, ",").alias("offending_sentences"),
    )


def resampling_ranks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's importance weight with the benchmark as target, and its rank if in the 5% sample."""
    ranks = resampling.rank_documents(
        read_documents(spark, data_folder), read_benchmark(spark, data_folder)
    )
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")


def secret_spans(
    spark: SparkSession, data_folder: str, ledger_folder: str | None = None
) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a hash for the three core kinds.

    Pass the ``ledger_folder`` of a previous run to scan only new texts.
    """
    ledger = BlobLedger(
        spark, ledger_folder or new_scratch_path(spark, "secret-ledger")
    )
    detections = ledger.scan(
        read_documents(spark, data_folder).select("doc_id", "text")
    ).versions
    return detections.select(
        "doc_id",
        *_span_summary_columns(col("secrets"), [rule.kind for rule in CORE_RULES]),
    )


def source_divergence(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each source's distance to the other sources in its language (``pair``) and its top 50 distinctive terms."""
    audit = audit_sources(read_documents(spark, data_folder))

    def to_report_rows(part_name: str, df: DataFrame) -> DataFrame:
        renamed = df.toDF("lang", "source", "item", "value", "rank")
        return renamed.select(
            "lang", "source", lit(part_name).alias("part"), "item", "value", "rank"
        )

    return to_report_rows("pair", audit.distances).union(
        to_report_rows("term", audit.terms)
    )


SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
    SELECT lang, term,
           1 + 1000000000::HUGEINT * (count(*) + 5) // sum(count(*) + 5) OVER (PARTITION BY lang) AS in_language
    FROM uses GROUP BY lang, term HAVING count(DISTINCT row_no) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), shares AS (
    SELECT lang, source, term, n, in_language,
           1 + 1000000000::HUGEINT * (coalesce(n, 0) + 5)
               // sum(coalesce(n, 0) + 5) OVER (PARTITION BY lang, source) AS in_source
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
), items AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item,
           coalesce(sum(abs(own.in_source - theirs.in_source)), 0) AS value
    FROM sources one JOIN sources other ON one.lang = other.lang AND one.source <> other.source
    LEFT JOIN shares own ON own.lang = one.lang AND own.source = one.source
    LEFT JOIN shares theirs ON theirs.lang = one.lang AND theirs.source = other.source AND theirs.term = own.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, in_source - in_language FROM shares WHERE n > 0 AND in_source > in_language
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""


def _span_summary_columns(spans: Column, core_kinds: Sequence[str]) -> list[Column]:
    """Return columns for the span count per core kind, a hash of the core spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_by_kind(*core_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns the row to this fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
