"""Parse CSV stored in a string column into records, fields and typed values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType

from vacancylens.functions.columns import finite_or_null
from vacancylens.functions.salary import UNSIGNED_DECIMAL
from vacancylens.schemas import DOUBLE, INT

# Strings treated as null in a snapshot, as written by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "n/a",
    "N/A",
    "NA",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "nan",
    "-nan",
    "NaN",
    "-NaN",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
    "null",
    "NULL",
    "None",
)

# Quoting only begins at the start of a field, and embedded quotes are escaped by doubling. Backslashes are literal.
_FIELD_PATTERN = r'(?:"(?:[^"]+|"")*+"?)?+(?:[^,\r\n]+|\r(?!\n))*+'


def split_csv_records(text: Column) -> Column:
    """Split CSV text into non-empty records, including the header. A quoted line break does not end a record."""
    record_pattern = (
        rf"(?:\A\x{{FEFF}})?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n)?+"
    )
    return array_remove(regexp_extract_all(text, lit(record_pattern), 1), "")


def ends_inside_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether the line ends inside a quoted field, meaning that the record continues on the next line."""
    quoted_pattern = r'"(?:[^"]+|"")*+'
    normalized_line = concat(lit('"'), line) if starts_in_quotes else line
    has_open_quote = normalized_line.rlike(
        rf'\A(?:(?:{quoted_pattern}"|(?!"))(?>[^,]*),)*+{quoted_pattern}\z'
    )
    return when(line.contains('"'), has_open_quote).otherwise(starts_in_quotes)


def split_csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Unlike ``from_csv``, this exposes the actual field count."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    unquoted_fields = transform(
        raw_fields,
        lambda field: when(
            field.startswith('"'), regexp_replace(field, r'\A"|"("?)', "$1")
        ).otherwise(field),
    )
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))


def cast_csv_field(
    field: Column, data_type: DataType, null_markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Cast a field to a string, an integer ("2019" or "2019.0") or a finite double; null if missing or invalid."""
    if data_type == INT:
        is_integer = field.rlike(r"\A *+[-+]?\d++(?:\.0*+)? *+\z")
        return when(is_integer, substring_index(field, ".", 1).try_cast(INT))
    if data_type == DOUBLE:
        return when(
            field.rlike(rf"\A *+[-+]?{UNSIGNED_DECIMAL} *+\z"),
            finite_or_null(field.cast(DOUBLE)),
        )
    return when(~field.isin(*null_markers), field)
