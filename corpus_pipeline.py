"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. All but the last return ``doc_id, text, lang, source, n_chars``; any other input columns are dropped,
regardless of name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from vacancylens.llm.decontamination import drop_contaminated
from vacancylens.llm.documents import conform_documents, read_benchmark, read_documents
from vacancylens.llm.jaccard_join import drop_near_duplicates
from vacancylens.llm.language import fit_language_model, filter_by_language
from vacancylens.llm.packing import estimate_max_pieces, pack_pieces
from vacancylens.llm.personal_data import mask_personal_data
from vacancylens.llm.queries import encode_byte_bpe_pieces
from vacancylens.llm.shingle_sets import SimilarityConfig
from vacancylens.sources.filesystem import join_path, publish_table
from vacancylens.sources.scratch import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on ``lang`` and drop texts that score below 0.5 for every language or contain no letters.

    Rows with a null ``lang`` are classified by their text like any other. If no row is labelled, no classifier can be
    trained, so only null texts and texts without letters are dropped. Duplicate rows are all kept or all dropped.
    """
    docs = conform_documents(docs)
    model = fit_language_model(docs)
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.8 on 5-word shingles) and keep the smallest id per cluster.

    Exact duplicate rows are reduced to one. Null and blank texts never match other documents.
    """
    return drop_near_duplicates(
        conform_documents(docs), SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Each row is evaluated on its own text, regardless of its id.
    """
    return drop_contaminated(conform_documents(docs), read_benchmark(spark, sf_dir))


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and recompute ``n_chars`` (null for null text). No rows are dropped."""
    return mask_personal_data(conform_documents(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence of at most 2,048 tokens.

    Every row is packed regardless of its id, and a null text encodes to just the EOS token. Use
    ``packing.assemble_sequences`` to convert the result to one row per sequence.
    """
    docs = conform_documents(docs)
    return pack_pieces(encode_byte_bpe_pieces(docs), n_pieces=estimate_max_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_overlap),
    ("personal_data", mask_private_spans),
    ("packing", pack_into_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each output is written as Parquet under the stage's name, by default in the shared scratch directory, and read back.
    """
    output_folder = output_folder or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = publish_table(stage(spark, docs, sf_dir), join_path(output_folder, name))
    return docs
