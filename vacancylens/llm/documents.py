"""Schemas and readers for the corpus tables, and column helpers shared by all operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from vacancylens.schemas import INT, LONG, TEXT, conform_to_schema, build_schema
from vacancylens.sources.filesystem import escape_glob
from vacancylens.sources.tables import repartition_if_small, table_path

DOCUMENTS_SCHEMA = build_schema(
    doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)
BENCHMARK_SCHEMA = build_schema(item_id=TEXT, text=TEXT)
LABELS_SCHEMA = build_schema(doc_id=LONG, toxic=INT)


def conform_documents(df: DataFrame) -> DataFrame:
    """Conform to ``DOCUMENTS_SCHEMA``, dropping extra columns. Missing ones are null, but id and text are required."""
    return conform_to_schema(
        df, DOCUMENTS_SCHEMA, optional=("lang", "source", "n_chars")
    )


def read_documents(spark: SparkSession, data_folder: str) -> DataFrame:
    path = table_path(data_folder, "documents")
    return repartition_if_small(
        conform_documents(spark.read.parquet(escape_glob(path))), path
    )


def read_benchmark(spark: SparkSession, data_folder: str) -> DataFrame:
    return conform_to_schema(
        spark.read.parquet(escape_glob(table_path(data_folder, "benchmark"))),
        BENCHMARK_SCHEMA,
    )


def read_labels(spark: SparkSession, data_folder: str) -> DataFrame:
    return conform_to_schema(
        spark.read.parquet(escape_glob(table_path(data_folder, "labels"))),
        LABELS_SCHEMA,
    )


def doc_id() -> Column:
    return col("doc_id").cast(LONG).alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast(TEXT)), lit("")).alias("text")


def document_key() -> Column:
    """Return the key for joining results back to rows. It is never null and distinguishes texts that share an id."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("document_key")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct, evaluated once per row, into top-level columns, replacing any columns of the same name."""
    temp_name = f"result_{uuid.uuid4().hex}"
    df = df.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)
