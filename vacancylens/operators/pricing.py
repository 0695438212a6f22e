"""Parse salaries from ``(filename, salary_text)`` rows and audit the results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    inline,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
)

from vacancylens.distributed.evaluation import select_with_pushdown_barrier
from vacancylens.functions.columns import percentage
from vacancylens.functions.salary import (
    DEFAULT_RATES,
    DEFAULT_SALARY_LIMITS,
    Rates,
    SalaryLimits,
    extract_amounts,
    best_salary_candidate,
    legacy_rates,
    normalise_salary_text,
    salary_gbp,
    parse_salary_candidates,
    find_currency_symbols,
)
from vacancylens.functions.text import collapse_whitespace, trim_whitespace

# Two salaries for the same advert are treated as equal if they differ by at most a penny.
PRICE_TOLERANCE = 0.01


def with_salary(
    df: DataFrame,
    rates: Rates = DEFAULT_RATES,
    limits: SalaryLimits = DEFAULT_SALARY_LIMITS,
) -> DataFrame:
    """Add the annual ``salary`` in GBP and its original ``currency``. Both are null if no salary is parsed."""
    parsed = select_with_pushdown_barrier(
        df,
        df.columns,
        {"reading": best_salary_candidate(col("salary_text"), rates, limits)},
    )
    return parsed.select(*df.columns, "reading.salary", "reading.currency")


def extract_amounts_by_symbol(df: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Extract the amounts that follow each currency symbol, in ascending order, without conversion or range checks."""
    normalised_text = col("normalised_text")

    def extract_symbol_amounts(symbol_entry: Column) -> Column:
        amounts = sort_array(extract_amounts(normalised_text, symbol_entry["symbol"]))
        return struct(
            symbol_entry["symbol_rank"].alias("symbol_rank"), amounts.alias("amounts")
        )

    return (
        df.select(
            "filename",
            normalise_salary_text(col("salary_text")).alias("normalised_text"),
        )
        .select(
            "*",
            inline(
                transform(
                    find_currency_symbols(normalised_text, rates),
                    extract_symbol_amounts,
                )
            ),
        )
        .filter(size("amounts") > 0)
        .select("filename", "symbol_rank", normalised_text, "amounts")
    )


def parse_salaries_by_symbol(df: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Return a candidate salary for each symbol that yields one. ``is_chosen`` flags the one used in the jobs table."""
    candidates = posexplode(parse_salary_candidates(col("salary_text"), rates)).alias(
        "position", "reading"
    )
    return df.select("filename", candidates).select(
        "filename", "reading.*", (col("position") == 0).alias("is_chosen")
    )


def compare_with_legacy(df: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Compute each salary with the current rates and the legacy rates used in old snapshots, and flag differences."""
    text = col("salary_text")
    current = col("salary")
    legacy = col("legacy_salary")
    salary_exprs = {
        "salary": salary_gbp(text, rates),
        "legacy_salary": salary_gbp(text, legacy_rates(rates)),
    }
    differs = coalesce(
        F.abs(current - legacy) > PRICE_TOLERANCE, current.isNull() != legacy.isNull()
    )
    return select_with_pushdown_barrier(df, ["filename"], salary_exprs).withColumn(
        "differs", differs
    )


def summarize_unparsed_patterns(
    df: DataFrame, rates: Rates = DEFAULT_RATES
) -> DataFrame:
    """Count unparsed salary texts by pattern, masking each run of digits as "9"."""
    text = col("salary_text")
    pattern = regexp_replace(trim_whitespace(collapse_whitespace(text)), "[0-9]+", "9")
    return (
        df.filter(text.isNotNull() & salary_gbp(text, rates).isNull())
        .groupBy(pattern.alias("pattern"))
        .agg(
            count("*").alias("advert_count"),
            F.min("filename").alias("example_filename"),
        )
    )


def currency_mix(df: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Compute the count, mean GBP salary and yearly share of salaried adverts per ``job_year`` and currency."""
    dated = df.select("job_year", "salary_text").filter(col("job_year").isNotNull())
    counts = (
        with_salary(dated, rates)
        .filter(col("salary").isNotNull())
        .groupBy("job_year", "currency")
        .agg(count("*").alias("advert_count"), avg("salary").alias("mean_salary"))
    )
    year_total = F.sum("advert_count").over(Window.partitionBy("job_year"))
    return counts.withColumn("share_pct", percentage(col("advert_count"), year_total))
