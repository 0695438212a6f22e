"""Feature extraction, holdout split and convergence logging shared by the models."""

import logging
from typing import NamedTuple

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    substring,
    transform,
)

from vacancylens.functions.text import phrases, words

# Matches the qualifier that follows the base title, as in "lecturer in physics" or "analyst (2 posts)".
_TITLE_QUALIFIER_PATTERN = r"(?s)(?: in | - |[(:,]).*"

# Training normally stops at its tolerance. This cap only stops a fit that fails to converge, which is then logged.
MAX_ITERATIONS = 1_000

logger = logging.getLogger(__name__)


class FitResult(NamedTuple):
    """A model's predictions and a small report comparing them with a simple baseline on held-out rows."""

    predictions: DataFrame
    report: DataFrame


def log_convergence(model_name: str, iterations: int) -> None:
    if iterations < MAX_ITERATIONS:
        logger.info("The %s converged after %d iterations", model_name, iterations)
    else:
        logger.warning(
            "The %s had not converged after %d iterations", model_name, iterations
        )


def is_held_out(filename: Column) -> Column:
    """Check if the sixth character is 0 or 5. This holds out 20% of adverts, with all their duplicates and versions."""
    return coalesce(substring(filename, 6, 1).isin("0", "5"), lit(False))


def extract_base_title(title: Column) -> Column:
    """Lowercase a title and strip its qualifier."""
    return regexp_replace(lower(title), _TITLE_QUALIFIER_PATTERN, "")


def title_features(title: Column) -> Column:
    """Return the words of the full title, plus the unigrams and bigrams of the base title prefixed with "^".

    The prefix distinguishes "data scientist in law" from "lecturer in data science".
    """
    base_ngrams = transform(
        phrases(extract_base_title(title)), lambda phrase: concat(lit("^"), phrase)
    )
    return array_union(words(lower(title)), base_ngrams)


def with_hashed_features(df: DataFrame, tokens: Column, num_features: int) -> DataFrame:
    """Add the ``features`` vector. Hashing fixes the model size and needs no vocabulary, so it handles unseen words."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    )
    return hashing_tf.transform(df.withColumn("tokens", tokens)).drop("tokens")
