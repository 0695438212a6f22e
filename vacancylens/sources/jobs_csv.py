"""Read and write jobs tables as CSV, stored in files or in a table of text chunks.

All readers return *records*: the eight job columns mapped by header name, plus ``rejected_record``. That column
holds the raw text of a record with more fields than its header, and is null for every valid record.
"""

import csv
import posixpath
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode,
    get,
    lit,
    raise_error,
    size,
    when,
)

from vacancylens.functions.columns import typed_literal
from vacancylens.functions.csv_text import (
    MISSING_MARKERS,
    split_csv_fields,
    split_csv_records,
    cast_csv_field,
)
from vacancylens.functions.snapshot_names import Snapshot
from vacancylens.schemas import (
    JOBS_SCHEMA,
    OPTIONAL_JOB_COLUMNS,
    TEXT,
    conform_to_schema,
    require_columns,
    build_schema,
)
from vacancylens.sources.csv_splits import read_numbered_records
from vacancylens.sources.filesystem import (
    escape_glob,
    is_file,
    is_unfinished_folder,
    publish,
    size_in_bytes,
)

JobSource = DataFrame | str

# Maps each column name to its CSV header in a snapshot.
JOB_HEADERS = {
    "filename": "filename",
    "job_title": "job title",
    "date_text": "date",
    "job_year": "year",
    "salary": "salary",
    "job_role": "role",
    "organisation": "organisation",
    "job_location": "location",
}

# Quotes are doubled rather than escaped with a backslash, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CORRUPT_RECORD_COLUMN = "_misfit_record"

# Spark's built-in reader reads each part file in one task. Above this size, splitting it is worth a second scan.
LARGEST_UNSPLIT_BYTES = 2**29


def write_csv(
    df: DataFrame,
    path: str,
    headers: Mapping[str, str] = JOB_HEADERS,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a DataFrame as a folder of CSV part files, each with a header line. ``headers`` renames columns."""
    writer = (
        df.toDF(*(headers.get(name, name) for name in df.columns))
        .write.format("csv")
        .options(**_CSV_OPTIONS)
    )
    publish(df.sparkSession, writer.partitionBy(*partition_by), path)


def write_report(
    series: DataFrame,
    path: str,
    order: Sequence[str],
    headers: Mapping[str, str] | None = None,
) -> None:
    """Write a small time series (a few rows per period) as a single sorted CSV part file for use in a spreadsheet."""
    write_csv(series.repartition(1).sortWithinPartitions(*order), path, headers or {})


def parse_csv_chunks(
    chunks: DataFrame, keep: Sequence[str], null_values: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Parse each ``csv_text`` chunk into records using its own header, passing through the ``keep`` columns."""
    raw_records = col("texts")
    header = col("header")
    positions = array(
        *(array_position(header, name) - 1 for name in JOB_HEADERS.values())
    )
    records = (
        chunks.select(*keep, split_csv_records(col("csv_text")).alias("texts"))
        .withColumn("header", split_csv_fields(get(raw_records, 0)))
        .select(
            *keep,
            raw_records,
            size(header).alias("width"),
            positions.cast("array<int>").alias("positions"),
        )
        .select(
            *keep,
            "width",
            "positions",
            explode(F.slice(raw_records, 2, size(raw_records))).alias("record"),
        )
        .withColumn("fields", explode(array(split_csv_fields(col("record")))))
    )
    header_names = list(JOB_HEADERS.values())
    return records.select(
        *keep,
        *_build_job_columns(
            lambda name: get("fields", col("positions")[header_names.index(name)]),
            null_values,
        ),
        when(size("fields") > col("width"), col("record")).alias("rejected_record"),
    )


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return the column names of a CSV file or folder of part files, or an empty tuple if it is empty."""
    first_line = spark.read.text(escape_glob(path)).filter(col("value") != "").first()
    return tuple(next(csv.reader([first_line.value]))) if first_line else ()


def read_csv_records(
    spark: SparkSession,
    paths: Sequence[str],
    header: Sequence[str],
    null_values: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read CSV files or folders of part files that share a header, adding each record's source file ``path``."""
    files = [path for path in paths if is_file(spark, path)]
    folders = [path for path in paths if path not in files]
    lf_folders = [
        path
        for path in folders
        if _has_lf_line_endings(spark, path) and not _has_large_part(spark, path)
    ]
    other_folders = [path for path in folders if path not in lf_folders]
    scans = (
        [read_single_file_records(spark, files, header, null_values)] if files else []
    )
    scans += (
        [_read_lf_parts(spark, lf_folders, header, null_values)] if lf_folders else []
    )
    scans += (
        [_read_parts_by_split(spark, other_folders, header, null_values)]
        if other_folders
        else []
    )
    return reduce(DataFrame.unionByName, (scan.drop("record_no") for scan in scans))


def read_single_file_records(
    spark: SparkSession,
    files: Sequence[str],
    header: Sequence[str],
    null_values: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read CSV files of any size in parallel splits, adding each record's ``path`` and 1-based ``record_no``."""
    return _parse_records(
        read_numbered_records(spark, files).filter(col("record_no") > 0),
        header,
        null_values,
    )


def _read_parts_by_split(
    spark: SparkSession,
    paths: Sequence[str],
    header: Sequence[str],
    null_values: Sequence[str],
) -> DataFrame:
    """Folders of parts of any size and line ends, read like single files. A part with another header is refused."""
    header_matches = split_csv_fields(col("record")) == typed_literal(
        header, "array<string>"
    )
    header_error = raise_error(
        concat("path", lit(" has another header than the other parts"))
    )
    is_data = (
        when(col("record_no") > 0, True)
        .when(header_matches, False)
        .otherwise(header_error)
    )
    return _parse_records(
        read_numbered_records(spark, paths).filter(is_data), header, null_values
    )


def _parse_records(
    records: DataFrame, header: Sequence[str], null_values: Sequence[str]
) -> DataFrame:
    return records.withColumn(
        "fields", explode(array(split_csv_fields(col("record"))))
    ).select(
        "path",
        "record_no",
        *_map_columns_by_header(header, null_values),
        when(size("fields") > len(header), col("record")).alias("rejected_record"),
    )


def _has_lf_line_endings(spark: SparkSession, folder: str) -> bool:
    """Check for LF line endings by sampling one header line, which only suffices if one Spark job wrote all parts."""
    if is_unfinished_folder(spark, folder):
        return False
    first_line = spark.read.text(escape_glob(folder), lineSep="\n").first()
    return not (first_line and first_line.value.endswith("\r"))


def _has_large_part(spark: SparkSession, folder: str) -> bool:
    """Check whether any part file exceeds ``LARGEST_UNSPLIT_BYTES``, using file metadata only."""
    if size_in_bytes(spark, folder) <= LARGEST_UNSPLIT_BYTES:
        return False
    part_sizes = (
        spark.read.format("binaryFile").load(escape_glob(folder)).select("length")
    )
    return not part_sizes.filter(col("length") > LARGEST_UNSPLIT_BYTES).isEmpty()


def _read_lf_parts(
    spark: SparkSession,
    paths: Sequence[str],
    header: Sequence[str],
    null_values: Sequence[str],
) -> DataFrame:
    """Read ``write_csv``-style folders in one scan. Not for CRLF files, where a quoted CRLF would become LF."""
    # Spark can only validate each file's header if the header names are valid, unique column names.
    valid_header = all(header) and 0 < len({name.lower() for name in header}) == len(
        header
    )
    column_names = (
        list(header)
        if valid_header
        else [f"field_{index}" for index in range(len(header) or 1)]
    )
    raw_df = (
        spark.read.schema(
            build_schema(**dict.fromkeys([*column_names, _CORRUPT_RECORD_COLUMN], TEXT))
        )
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=not valid_header,
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        )
        .option("columnPruning", False)
        .csv([escape_glob(path) for path in paths])
    )
    # Spark disallows scans that read only the corrupt record column, so always select the data fields with it.
    fields = array(*(raw_df[index] for index in range(len(column_names))))
    records = raw_df.select(
        col("_metadata.file_path").alias("path"),
        _CORRUPT_RECORD_COLUMN,
        explode(array(fields)).alias("fields"),
    )
    return records.select(
        "path",
        *_map_columns_by_header(header, null_values),
        when(
            size(split_csv_fields(col(_CORRUPT_RECORD_COLUMN))) > len(header),
            col(_CORRUPT_RECORD_COLUMN),
        ).alias("rejected_record"),
    )


def _map_columns_by_header(
    header: Sequence[str], null_values: Sequence[str]
) -> list[Column]:
    return _build_job_columns(
        lambda name: get("fields", header.index(name) if name in header else -1),
        null_values,
    )


def _build_job_columns(
    get_field: Callable[[str], Column], null_values: Sequence[str]
) -> list[Column]:
    return [
        cast_csv_field(get_field(JOB_HEADERS[f.name]), f.dataType, null_values).alias(
            f.name
        )
        for f in JOBS_SCHEMA
    ]


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that were not rejected, as job rows."""
    return records.filter(col("rejected_record").isNull()).drop("rejected_record")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records with too many fields, along with the columns that identify their source."""
    return records.filter(col("rejected_record").isNotNull()).drop(*JOBS_SCHEMA.names)


def is_csv(source: JobSource) -> bool:
    return isinstance(source, str) and not source.rstrip("/").endswith(".parquet")


def read_job_records(
    spark: SparkSession, path: str, null_values: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Read the records of one CSV file or folder of part files. Raises if it is a partially written snapshot."""
    if Snapshot.named(posixpath.basename(path.rstrip("/"))) and is_unfinished_folder(
        spark, path
    ):
        raise ValueError(f"The snapshot {path} was not written to the end")
    return read_csv_records(spark, [path], read_header(spark, path), null_values)


def read_jobs(spark: SparkSession, source: JobSource) -> DataFrame:
    """Read the eight typed job columns from a DataFrame, a Parquet table (``*.parquet``) or any other path as CSV."""
    if is_csv(source):
        return conform_to_schema(
            get_valid_records(read_job_records(spark, source)), JOBS_SCHEMA
        )
    return conform_to_schema(
        _as_dataframe(spark, source), JOBS_SCHEMA, OPTIONAL_JOB_COLUMNS
    )


def require_all_columns(spark: SparkSession, source: JobSource) -> None:
    """Raise if the source is missing any of the eight job columns, which ``read_jobs`` would fill with nulls."""
    if is_csv(source):
        require_columns(read_header(spark, source), JOB_HEADERS.values())
    else:
        require_columns(_as_dataframe(spark, source).columns, JOBS_SCHEMA.names)


def _as_dataframe(spark: SparkSession, source: JobSource) -> DataFrame:
    return (
        source
        if isinstance(source, DataFrame)
        else spark.read.parquet(escape_glob(source))
    )
