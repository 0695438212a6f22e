"""Build an employer register that classifies employers as UK or overseas by salary currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    sort_array,
    struct,
    when,
)

from vacancylens.functions.salary import DEFAULT_RATES, Rates, best_salary_candidate
from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.operators.extraction import extract_fields
from vacancylens.operators.selection import drop_untitled, employer, of_interest

HOME_CURRENCY = "GBP"


def extract_advert_currencies(
    pages: DataFrame, rule: TitleRule = SOFTWARE_JOBS, rates: Rates = DEFAULT_RATES
) -> DataFrame:
    """Return ``employer``, ``currency`` and, for jobs of interest, the year of each titled advert with an employer."""
    adverts = drop_untitled(
        extract_fields(pages, ["job_title", "job_year", "organisation", "salary_text"])
    )
    return adverts.filter(employer().isNotNull()).select(
        employer().alias("employer"),
        best_salary_candidate(col("salary_text"), rates)["currency"].alias("currency"),
        when(of_interest(rule), col("job_year")).alias("matched_year"),
    )


def employer_register(adverts: DataFrame) -> DataFrame:
    """Aggregate ``extract_advert_currencies`` output per employer, with advert counts and years with jobs of interest.

    ``pay_currency`` is the most frequent currency among the employer's salaried adverts. Ties prefer a foreign
    currency, since overseas employers often quote GBP too, and are then broken alphabetically. ``pay_currency`` and
    ``is_uk`` are null for employers that never state a salary.
    """
    currency = col("currency")
    n_adverts = col("n_adverts")
    has_salary = currency.isNotNull()
    is_gbp = currency == HOME_CURRENCY
    pay_currency = F.min(when(has_salary, struct(-n_adverts, is_gbp, currency)))[
        "currency"
    ]
    return (
        adverts.groupBy("employer", currency)
        .agg(count("*").alias("n_adverts"), collect_set("matched_year").alias("years"))
        .groupBy("employer")
        .agg(
            F.sum(n_adverts).alias("advert_count"),
            F.sum(when(has_salary, n_adverts).otherwise(0)).alias("priced_adverts"),
            F.sum(when(is_gbp, n_adverts).otherwise(0)).alias("gbp_adverts"),
            pay_currency.alias("pay_currency"),
            (pay_currency == HOME_CURRENCY).alias("is_uk"),
            sort_array(array_distinct(flatten(collect_list("years")))).alias(
                "matched_years"
            ),
        )
    )


def employers_by_origin(register: DataFrame) -> DataFrame:
    """Count employers with jobs of interest per year, split into UK, overseas and undetermined."""
    is_uk = col("is_uk")
    return (
        register.select(explode("matched_years").alias("job_year"), is_uk)
        .groupBy("job_year")
        .agg(
            count_if(is_uk).alias("uk_employers"),
            count_if(~is_uk).alias("overseas_employers"),
            count_if(is_uk.isNull()).alias("undetermined_employers"),
        )
    )
