"""Read tables from a data folder, where each is stored as ``<name>.parquet`` (a file or a folder of files)."""

from pyspark.sql import DataFrame, Row, SparkSession

from vacancylens.functions.salary import CurrencySymbol, Rates
from vacancylens.schemas import CURRENCY_RATES_SCHEMA, TABLE_SCHEMAS, conform_to_schema
from vacancylens.sources.filesystem import join_path, escape_glob, size_in_bytes

# Spark's minimum input split size.
MIN_SPLIT_BYTES = 4 * 2**20

# Currency symbols are manually maintained config that is inlined into the query plan.
MAX_SETTING_ROWS = 10_000


def table_path(data_folder: str, name: str) -> str:
    return join_path(data_folder, f"{name}.parquet")


def read_table(spark: SparkSession, data_folder: str, name: str) -> DataFrame:
    """Read a table from the data folder using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        escape_glob(table_path(data_folder, name))
    )


def read_for_parsing(spark: SparkSession, data_folder: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to parse, with enough partitions to use all cores."""
    return repartition_if_small(
        read_table(spark, data_folder, name), table_path(data_folder, name)
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a DataFrame read from ``path`` only if the input is too small to give every core a split."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    too_small = size_in_bytes(df.sparkSession, path) < parallelism * MIN_SPLIT_BYTES
    return df.repartition(parallelism) if too_small else df


def collect_rates(table: DataFrame) -> Rates:
    """Collect a ``currency_rates`` DataFrame to the driver as a sorted tuple of rates."""
    return tuple(
        sorted(
            CurrencySymbol(*row)
            for row in _collect_config_rows(
                conform_to_schema(table, CURRENCY_RATES_SCHEMA)
            )
        )
    )


def read_rates(spark: SparkSession, data_folder: str) -> Rates:
    return collect_rates(read_table(spark, data_folder, "currency_rates"))


def _collect_config_rows(table: DataFrame) -> list[Row]:
    rows = table.take(MAX_SETTING_ROWS + 1)
    if len(rows) > MAX_SETTING_ROWS:
        raise ValueError(
            f"A table of settings ({', '.join(table.columns)}) may have at most {MAX_SETTING_ROWS} rows"
        )
    return rows
