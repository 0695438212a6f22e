"""Estimate missing advert salaries with ridge regression on log salary."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    percentile_approx,
    when,
)

from vacancylens.functions.salary import DEFAULT_SALARY_LIMITS, SalaryLimits
from vacancylens.functions.text import trim_to_null
from vacancylens.models.features import (
    MAX_ITERATIONS,
    FitResult,
    is_held_out,
    log_convergence,
    title_features,
    with_hashed_features,
)
from vacancylens.operators.selection import drop_untitled
from vacancylens.sources.scratch import checkpoint_reliably

NUM_FEATURES = 2**16

_CATEGORICAL_COLUMNS = ("job_year", "job_role", "organisation", "job_location")


def estimate_salaries(
    jobs: DataFrame, limits: SalaryLimits = DEFAULT_SALARY_LIMITS
) -> FitResult:
    """Add ``estimated_salary`` to every job with a title, based on its title, year, role, employer and location.

    The model trains on salaries within ``limits`` that are not held out. The report compares its mean absolute error
    on held-out salaries with a baseline that always predicts the training median.
    """
    known_salary = col("known_salary")
    df = drop_untitled(jobs).withColumns(
        {
            "known_salary": when(limits.admit(col("salary")), col("salary")),
            "held_out": is_held_out(col("filename")),
        }
    )
    output_cols = ["filename", "job_title", "job_year", "known_salary", "held_out"]
    df = checkpoint_reliably(_with_features(df).select(*output_cols, "features"))
    train_df = df.filter(known_salary.isNotNull() & ~col("held_out")).withColumn(
        "label", ln(known_salary)
    )
    median, has_variance = train_df.agg(
        percentile_approx(known_salary, 0.5), F.min(known_salary) < F.max(known_salary)
    ).first()

    if has_variance:
        estimator = LinearRegression(
            regParam=2e-4, standardization=False, solver="l-bfgs", tol=1e-4
        )
        model = estimator.setMaxIter(MAX_ITERATIONS).fit(train_df)
        log_convergence("salary model", model.summary.totalIterations)
        df = model.transform(df)
        estimate = least(greatest(exp("prediction"), lit(limits.low)), lit(limits.high))
    else:
        estimate = lit(median).cast("double")
    predictions = df.select(*output_cols, estimate.alias("estimated_salary"))
    report = predictions.filter(col("held_out") & known_salary.isNotNull()).agg(
        count("*").alias("held_out_rows"),
        avg(F.abs(known_salary - col("estimated_salary"))).alias("model_error"),
        avg(F.abs(known_salary - lit(median))).alias("baseline_error"),
    )
    return FitResult(predictions, report)


def _with_features(jobs: DataFrame) -> DataFrame:
    categories = (
        concat(lit(f"{name}="), trim_to_null(col(name).cast("string")))
        for name in _CATEGORICAL_COLUMNS
    )
    tokens = concat(title_features(col("job_title")), array_compact(array(*categories)))
    return with_hashed_features(jobs, tokens, NUM_FEATURES)
