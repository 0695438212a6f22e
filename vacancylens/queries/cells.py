"""Queries that clean raw advert cell text and parse salaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vacancylens.functions import salary
from vacancylens.operators import extraction, pricing
from vacancylens.queries import sql_parts as sql
from vacancylens.sources.tables import read_for_parsing, read_rates, read_table


def clean_text_fields(spark: SparkSession, data_folder: str) -> DataFrame:
    """Normalise raw title, employer and location text to the format stored in the jobs table."""
    return extraction.clean_cell_texts(read_table(spark, data_folder, "advert_cells"))


CLEAN_TEXT_FIELDS_SQL = f"""
SELECT filename,
       nullif(lower(replace(title_text, chr(10), '')), '') AS job_title,
       nullif(lower(replace(split_part(employer_text, '-', 1), chr(10), '')), '') AS organisation,
       {sql.trim_to_null("lower(replace(location_text, chr(10), ''))")} AS job_location
FROM advert_cells"""


def derive_date_and_year(spark: SparkSession, data_folder: str) -> DataFrame:
    """Strip ordinal suffixes from raw posting dates and extract the year."""
    dated_df = extraction.with_date_and_year(
        read_table(spark, data_folder, "advert_cells")
    )
    return dated_df.select("filename", "date_text", "job_year")


DERIVE_DATE_AND_YEAR_SQL = r"""
SELECT filename,
       nullif(replace(replace(replace(replace(placed_text, 'th', ''), '1st', '1'), '2nd', '2'), '3rd', '3'), '')
           AS date_text,
       try_cast(CASE WHEN contains(date_text, '-') THEN regexp_extract(date_text, '^\d{4}')
                     ELSE regexp_extract(date_text, '\d{4}$') END AS INT) AS job_year
FROM advert_cells"""


def normalise_salary_text(spark: SparkSession, data_folder: str) -> DataFrame:
    """Normalise salary text for parsing: remove line breaks and commas, and standardise range separators."""
    normalised_col = salary.normalise_salary_text(col("salary_text")).alias(
        "normalised_text"
    )
    return read_table(spark, data_folder, "advert_cells").select(
        "filename", "salary_text", normalised_col
    )


_SINGLE_LINE_SALARY = sql.replaced("replace(salary_text, ',', '')", "\n\t()", " ")
NORMALISE_SALARY_TEXT_SQL = f"""
SELECT filename, salary_text, {sql.replaced(_SINGLE_LINE_SALARY, ["- ", " -", " /", "/ ", "/"], "-")} AS normalised_text
FROM advert_cells"""


def salary_amounts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract every amount that follows a currency symbol, as an audit trail for parsed salaries."""
    return pricing.extract_amounts_by_symbol(*_read_cells_and_rates(spark, data_folder))


def _amounts_sql(rates: str) -> str:
    def strip_qualifiers(token_expr: str) -> str:
        return sql.replaced(token_expr, ["pa", "PA", "p.a.", "per", "+", "*", ";"], "")

    return rf"""
    WITH pieces AS (
        SELECT *, unnest(string_split(normalised_text, symbol)[2:]) AS piece
        FROM ({NORMALISE_SALARY_TEXT_SQL}) JOIN {rates} ON contains(normalised_text, symbol)),
    tokens AS (
        SELECT *, split_part({sql.trim_whitespace("piece")}, ' ', 1) AS token,
               string_split(regexp_replace(trim({strip_qualifiers("token")}, '-'), '[kK]', '000', 'g'), '-') AS ends
        FROM pieces),
    figures AS (SELECT *, unnest([{sql.trim_whitespace("ends[1]")}, {sql.trim_whitespace(strip_qualifiers("ends[2]"))}]) AS figure FROM tokens)
    SELECT *, try_cast(figure AS DOUBLE) AS amount
    FROM figures WHERE regexp_full_match(figure, '(\d+\.?\d*|\.\d+)([eE]\d+)?')"""


SALARY_AMOUNTS_SQL = f"""
SELECT filename, symbol_rank, normalised_text, list(amount ORDER BY amount) AS amounts
FROM ({_amounts_sql("currency_rates")}) GROUP BY ALL"""


def salary_in_currency(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse each salary once per matching currency symbol, to identify adverts with an ambiguous currency."""
    return pricing.parse_salaries_by_symbol(*_read_cells_and_rates(spark, data_folder))


def _readings_sql(rates: str) -> str:
    return f"""
    SELECT filename, symbol_rank, symbol, currency, count(*)::INT AS amount_count, avg(amount * gbp_rate) AS salary,
           symbol_rank = min(symbol_rank) OVER (PARTITION BY filename) AS is_chosen
    FROM ({_amounts_sql(rates)})
    WHERE amount * gbp_rate > 12000 AND amount * gbp_rate <= 500000
    GROUP BY filename, symbol_rank, symbol, currency"""


SALARY_IN_CURRENCY_SQL = _readings_sql("currency_rates")


def salary_gbp(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each advert's annual salary in GBP, along with its original currency."""
    return pricing.with_salary(*_read_cells_and_rates(spark, data_folder)).select(
        "filename", "salary", "currency"
    )


SALARY_GBP_SQL = f"""
SELECT filename, salary, currency
FROM advert_cells LEFT JOIN (SELECT * FROM ({SALARY_IN_CURRENCY_SQL}) WHERE is_chosen) USING (filename)"""


def salary_gbp_legacy(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare each salary with its legacy snapshot value, where six currency codes matched on individual letters."""
    return pricing.compare_with_legacy(*_read_cells_and_rates(spark, data_folder))


_LETTER_RATES = f"""(
    SELECT * REPLACE (symbol_rank * 4 AS symbol_rank)
    FROM currency_rates WHERE symbol NOT IN {salary.LETTER_MATCHED_CODES}
    UNION ALL
    SELECT symbol_rank * 4 + letter, symbol[letter], currency, gbp_rate
    FROM (SELECT *, unnest([1, 2, 3]) AS letter FROM currency_rates WHERE symbol IN {salary.LETTER_MATCHED_CODES}))"""
SALARY_GBP_LEGACY_SQL = f"""
SELECT filename, salary, legacy_salary, abs(coalesce(salary, 0) - coalesce(legacy_salary, 0)) > 0.01 AS differs
FROM ({SALARY_GBP_SQL})
LEFT JOIN (SELECT filename, salary AS legacy_salary FROM ({_readings_sql(_LETTER_RATES)}) WHERE is_chosen)
    USING (filename)"""


def unparsed_salary_patterns(spark: SparkSession, data_folder: str) -> DataFrame:
    """Group unparsed salary text by pattern, to show which new parsing rule would recover the most adverts."""
    return pricing.summarize_unparsed_patterns(
        *_read_cells_and_rates(spark, data_folder)
    )


UNPARSED_SALARY_PATTERNS_SQL = f"""
SELECT regexp_replace({sql.collapse_whitespace("salary_text")}, '[0-9]+', '9', 'g') AS pattern,
       count(*) AS advert_count, min(filename) AS example_filename
FROM advert_cells JOIN ({SALARY_GBP_SQL}) USING (filename)
WHERE salary_text IS NOT NULL AND salary IS NULL GROUP BY ALL"""


def salary_currency_mix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate parsed salaries by year and currency, to show how much the trend depends on fixed exchange rates."""
    cells_df, rates = _read_cells_and_rates(spark, data_folder)
    return pricing.currency_mix(extraction.with_date_and_year(cells_df), rates)


SALARY_CURRENCY_MIX_SQL = f"""
SELECT job_year, currency, count(*) AS advert_count, avg(salary) AS mean_salary,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY job_year) AS share_pct
FROM ({SALARY_GBP_SQL}) JOIN ({DERIVE_DATE_AND_YEAR_SQL}) USING (filename)
WHERE salary IS NOT NULL AND job_year IS NOT NULL GROUP BY job_year, currency"""


def _read_cells_and_rates(
    spark: SparkSession, data_folder: str
) -> tuple[DataFrame, salary.Rates]:
    return read_for_parsing(spark, data_folder, "advert_cells"), read_rates(
        spark, data_folder
    )
