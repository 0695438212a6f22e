"""Labour-market analytics over large collections of saved job adverts, on Spark."""

from vacancylens.functions.salary import DEFAULT_RATES, CurrencySymbol, SalaryLimits
from vacancylens.functions.titles import SOFTWARE_JOBS, TitleRule
from vacancylens.session import build_session

__all__ = [
    "DEFAULT_RATES",
    "SOFTWARE_JOBS",
    "CurrencySymbol",
    "SalaryLimits",
    "TitleRule",
    "build_session",
]
