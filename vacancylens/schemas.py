"""Declared schemas of the tables that the library reads and writes."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()


def build_schema(
    base_fields: Iterable[StructField] = (), /, **columns: DataType
) -> StructType:
    """Build a schema from ``base_fields`` followed by the given nullable columns."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


JOBS_SCHEMA = build_schema(
    filename=TEXT,
    job_title=TEXT,
    date_text=TEXT,
    job_year=INT,
    salary=DOUBLE,
    job_role=TEXT,
    organisation=TEXT,
    job_location=TEXT,
)
JOB_COLUMNS = tuple(JOBS_SCHEMA.names)
JOB_FIELDS = JOB_COLUMNS[1:]
OPTIONAL_JOB_COLUMNS = (
    "date_text",
    "salary",
    "job_role",
    "organisation",
    "job_location",
)

ADVERTS_SCHEMA = build_schema(filename=TEXT, html=TEXT, saved_at=TIMESTAMP)
ADVERT_FETCHES_SCHEMA = build_schema(
    fetch_id=LONG, filename=TEXT, fetched_at=TIMESTAMP, arrived_at=TIMESTAMP, html=TEXT
)
ADVERT_CELLS_SCHEMA = build_schema(
    filename=TEXT,
    title_text=TEXT,
    employer_text=TEXT,
    location_text=TEXT,
    placed_text=TEXT,
    salary_text=TEXT,
)
SNAPSHOT_FILES_SCHEMA = build_schema(chunk_id=LONG, snapshot_name=TEXT, csv_text=TEXT)
TITLE_REVIEWS_SCHEMA = build_schema(review_id=LONG, job_title=TEXT, is_software=BOOLEAN)
CURRENCY_RATES_SCHEMA = build_schema(
    symbol_rank=LONG, symbol=TEXT, currency=TEXT, gbp_rate=DOUBLE
)
SEARCH_TERMS_SCHEMA = build_schema(topic=TEXT, term_kind=TEXT, term=TEXT)
PAGES_SCHEMA = build_schema(page_id=LONG, url=TEXT, html=TEXT)

TABLE_SCHEMAS = {
    "adverts": ADVERTS_SCHEMA,
    "advert_fetches": ADVERT_FETCHES_SCHEMA,
    "advert_cells": ADVERT_CELLS_SCHEMA,
    "jobs": JOBS_SCHEMA,
    "jobs_second": JOBS_SCHEMA,
    "snapshot_files": SNAPSHOT_FILES_SCHEMA,
    "title_reviews": TITLE_REVIEWS_SCHEMA,
    "currency_rates": CURRENCY_RATES_SCHEMA,
    "search_terms": SEARCH_TERMS_SCHEMA,
    "pages": PAGES_SCHEMA,
}


def conform_to_schema(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Select the schema's columns by name and cast them to their declared types.

    A missing column raises ``ValueError`` unless it is listed in ``optional``, in which case it is filled with nulls.
    """
    input_columns = df.columns
    require_columns(
        input_columns, [name for name in schema.names if name not in optional]
    )
    column_exprs = {
        name: col(name) if name in input_columns else lit(None) for name in schema.names
    }
    return df.select(
        *(
            column_exprs[field.name].cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def require_columns(
    input_columns: Collection[str], required_columns: Iterable[str]
) -> None:
    missing = [name for name in required_columns if name not in input_columns]
    if missing:
        raise ValueError(f"The input lacks the column(s) {', '.join(missing)}")
