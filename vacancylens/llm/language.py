"""Language identification with a byte-level convolutional network trained on the corpus's own labels."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema

from vacancylens.llm.byte_network import ByteNetwork
from vacancylens.llm.documents import sanitized_text
from vacancylens.llm.sampling import (
    SampleBounds,
    draw_stratified_sample,
    text_digest_columns,
)
from vacancylens.llm.text_functions import add_text_columns, apply_text_udf
from vacancylens.schemas import DOUBLE, TEXT, build_schema

UNDETERMINED = "und"
WINDOW_BYTES = 128
TRAINING_SAMPLE = SampleBounds(documents=4_000, characters=12_000_000)
PREDICTION_SCHEMA = to_arrow_schema(build_schema(lang_pred=TEXT, score=DOUBLE))

# Digits and ASCII punctuation, except apostrophes and hyphens, carry no language signal.
_NON_WORD_BYTES = bytes(
    byte for byte in range(128) if not chr(byte).isalpha() and byte not in b"'-"
)
_NON_WORD_TO_SPACE = bytes.maketrans(_NON_WORD_BYTES, b" " * len(_NON_WORD_BYTES))


@dataclass(frozen=True)
class NetworkSettings:
    """Network hyperparameters. The defaults suit up to about a dozen languages; increase filters and steps for more."""

    widths: Sequence[int] = (2, 3, 5)
    filters_per_width: int = 16
    dimensions: int = 8
    steps: int = 600
    windows_per_step: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: Sequence[str]
    network: ByteNetwork

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the language with the highest mean probability across each text's windows, and that probability.

        Windows are weighted by character count, so a mixed-language text scores roughly the share of its main language.
        """
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if not valid_indices or not self.languages:
            return predictions
        windows_by_text = [
            _split_into_windows(_normalize_text(texts[i])) for i in valid_indices
        ]
        windows = np.concatenate(windows_by_text)
        offsets = np.cumsum([0, *map(len, windows_by_text)])[:-1]
        char_counts = np.count_nonzero(
            (windows > 0) & (windows >> 6 != 0b10), axis=1, keepdims=True
        )
        votes = np.add.reduceat(
            self.network.probabilities(windows) * char_counts, offsets
        )
        for i, class_id, score in zip(
            valid_indices, votes.argmax(axis=1), votes.max(axis=1) / votes.sum(axis=1)
        ):
            predictions[i] = self.languages[class_id], float(score)
        return predictions


def fit_language_model(
    documents: DataFrame,
    sample_bounds: SampleBounds = TRAINING_SAMPLE,
    settings: NetworkSettings = NetworkSettings(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a bounded sample that is balanced across languages.

    Rows with no label or no letters are excluded, and duplicates count once. Every remaining language is included,
    regardless of the number or length of its texts. With no training data, the model always predicts ``und``.
    """
    labelled = documents.where(
        col("lang").isNotNull() & sanitized_text().rlike(r"\p{L}")
    )
    sample = draw_stratified_sample(
        labelled,
        labelled.select(col("lang").alias("label"), *text_digest_columns()),
        sample_bounds,
    )
    examples = {}
    for row in sorted(sample.texts.collect(), key=lambda row: (row.label, row.draw)):
        examples.setdefault(row.label, []).append(_normalize_text(row.text))
    rng = np.random.default_rng(settings.seed)
    network = ByteNetwork(
        len(examples),
        settings.widths,
        settings.filters_per_width,
        settings.dimensions,
        rng,
    )
    if examples:
        batches = _training_batches(
            list(examples.values()), settings.windows_per_step, rng
        )
        network.fit(
            batches,
            np.linspace(
                settings.learning_rate, 0, settings.steps, endpoint=False
            ).tolist(),
        )
    return LanguageModel(tuple(examples), network)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), predicted from the full ``text`` column only.

    Text that is null or has no letters gets ``und`` with score 0. Ties go to the language that sorts first. Rows are
    scored independently, without a shuffle. Existing columns with these two names are overwritten and all others are
    preserved. Empty input returns an empty result.
    """
    return add_text_columns(documents, model.predict, PREDICTION_SCHEMA)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows, unchanged, that score at least ``min_score`` for one of ``languages`` (default: all in the model)."""
    prediction = apply_text_udf(
        documents.sparkSession, model.predict, PREDICTION_SCHEMA
    )
    scored = documents.select(
        struct("*").alias("document"), prediction.alias("prediction")
    )
    is_target_language = col("prediction.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return scored.where(
        is_target_language & (col("prediction.score") >= min_score)
    ).select("document.*")


def _normalize_text(text: str) -> bytes:
    """Return the lowercased words as UTF-8, separated and surrounded by single spaces."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_NON_WORD_TO_SPACE).split(), b""]
    )


def _split_into_windows(content: bytes) -> np.ndarray:
    """Split the bytes into fixed-length windows, zero-padding the last one."""
    return np.frombuffer(
        content + bytes(-len(content) % WINDOW_BYTES), np.uint8
    ).reshape(-1, WINDOW_BYTES)


def _training_batches(
    examples: Sequence[Sequence[bytes]], batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely. About half are truncated to mimic the last window of a text."""

    def sample_window(texts: Sequence[bytes]) -> np.ndarray:
        text = texts[rng.integers(len(texts))]
        length = min(rng.integers(4, 2 * WINDOW_BYTES), WINDOW_BYTES, len(text))
        start = rng.integers(len(text) - length + 1)
        return _split_into_windows(text[start : start + length])

    while True:
        labels = rng.integers(len(examples), size=batch_size)
        yield np.concatenate(
            [sample_window(examples[label]) for label in labels]
        ), labels
