"""Fit models and log their evaluation metrics before the predictions are used."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vacancylens.models.features import FitResult
from vacancylens.plans.running import run_log


def fit_and_report(
    spark: SparkSession, results_folder: str, name: str, fit: Callable[[], FitResult]
) -> DataFrame:
    """Fit a model, log the model and baseline holdout metrics under ``name``, and return the predictions."""
    with run_log(spark, results_folder, name) as log:
        fit_result = fit()
        log["held_out"] = [row.asDict() for row in fit_result.report.collect()]
    return fit_result.predictions
