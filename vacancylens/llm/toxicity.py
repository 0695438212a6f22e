"""Toxicity classification by multiple-instance learning: train on document labels and score individual sentences.

A sentence is toxic with probability sigmoid(bias + sum of its cue weights), where a cue is a word, prefix or stem.
A document is toxic if any of its sentences is (noisy-OR), or with a small leak probability that covers causes no cue
captures. Fitting this model to document labels lets it attribute toxicity to specific sentences.
"""

import math
import re
import warnings
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from vacancylens.distributed.workers import map_batches
from vacancylens.llm.documents import doc_id
from vacancylens.llm.optimizer import Adam
from vacancylens.llm.sampling import (
    SampleBounds,
    draw_stratified_sample,
    text_digest_columns,
)
from vacancylens.llm.text_functions import add_text_columns, iter_text_chunks

TRAINING_SAMPLE_BOUNDS = SampleBounds(documents=12_000, characters=40_000_000)
STEM_LENGTHS = range(3, 9)
SUFFIX_LENGTHS = range(1, 5)
TOXICITY_THRESHOLD = 0.5

_SENTENCE_PATTERN = re.compile(r"\w(?:[^.!?。\n]++|[.!?]++(?=\w))*+[.!?。]*+")
_WORD_PATTERN = re.compile(r"\w+")

_TOXIC_SPAN_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
TOXICITY_SCHEMA = pa.schema(
    {"score": pa.float64(), "offending_sentences": pa.list_(_TOXIC_SPAN_TYPE)}
)
_CUE_COUNTS_SCHEMA = pa.schema(
    {"cue": pa.string(), "toxic": pa.int64(), "clean": pa.int64()}
)
_BAGS_SCHEMA = pa.schema(
    {"n_plain": pa.int64(), "sentences": pa.list_(pa.list_(pa.int32()))}
)


@dataclass(frozen=True)
class FitSettings:
    """Hyperparameters for feature selection and training.

    Candidate cues need a G statistic of at least ``min_evidence`` and must be at least ``min_lift`` times as common in
    toxic documents as in clean ones. ``max_cues``, if set, keeps the top candidates and warns if any are dropped.

    ``sparsity`` is the L1 penalty, so a candidate keeps a non-zero weight only if it adds signal beyond the others.
    """

    min_evidence: float = 6.0
    min_lift: float = 2.0
    max_cues: int | None = None
    sparsity: float = 0.45
    steps: int = 400
    learning_rate: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted noisy-OR model. A cue with a trailing space matches a whole word, and an unmarked cue matches a prefix.

    A trailing hyphen marks a stem that only a short suffix may follow, matching inflections but not long compounds.
    """

    weights: Mapping[str, float]
    bias: float
    leak: float

    def judge(
        self, texts: Sequence[str]
    ) -> list[tuple[float, list[tuple[int, int, float]]]]:
        find_cues = _make_cue_finder(self.weights)
        predictions = []
        for text in texts:
            log_p_clean = math.log1p(-self.leak)
            toxic_spans = []
            for sentence in _SENTENCE_PATTERN.finditer(text):
                logit = self.bias + math.fsum(
                    self.weights[cue] for cue in find_cues(sentence[0])
                )
                log_p_sentence_clean = -max(logit, 0) - math.log1p(
                    math.exp(-abs(logit))
                )
                log_p_clean += log_p_sentence_clean
                if (score := -math.expm1(log_p_sentence_clean)) >= TOXICITY_THRESHOLD:
                    toxic_spans.append((*sentence.span(), score))
            predictions.append((-math.expm1(log_p_clean), toxic_spans))
        return predictions


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_bounds: SampleBounds = TRAINING_SAMPLE_BOUNDS,
    settings: FitSettings = FitSettings(),
) -> ToxicityModel:
    """Fit a model to ``(doc_id, toxic)`` labels on a bounded sample of documents, class-balanced where possible.

    Classes are reweighted to their proportions among all labelled texts. Null labels and ids are ignored, a document
    with conflicting labels is toxic, and duplicates count once. There is no limit on text length. If there are no
    toxic examples, or the input is empty, every text scores close to 0.
    """
    valid_labels = labels.select(doc_id(), col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    digests = documents.select(doc_id(), *text_digest_columns()).distinct()
    sample = draw_stratified_sample(
        documents, digests.join(doc_labels, "doc_id"), sample_bounds
    )
    texts = sample.texts.withColumn("label", col("label").cast("boolean"))
    cues = _select_candidate_cues(
        texts, sample.taken.get("true", 0), sample.taken.get("false", 0), settings
    )
    bags = (
        add_text_columns(texts, _make_bag_encoder(cues), _BAGS_SCHEMA)
        .drop("text")
        .toArrow()
    )
    bags = bags.sort_by([("draw", "ascending"), ("label", "ascending")])
    class_weights = {
        label: sample.available[label] / size for label, size in sample.taken.items()
    }
    loss = NoisyOrLoss(
        bags, clean_weight=class_weights.get("false", 1) / class_weights.get("true", 1)
    )
    weights, bias, leak = _fit_noisy_or(loss, len(cues), settings)
    return ToxicityModel(
        {cue: weight for cue, weight in zip(cues, weights.tolist()) if weight > 0},
        bias,
        leak,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``offending_sentences``.

    The latter holds ``(start, end, score)`` spans, in code points, for sentences that individually score at least 0.5.
    A null or empty text has no spans and scores the model's leak probability. Rows are scored independently, without
    a shuffle. Existing columns with these two names are replaced and all others are preserved. Empty input gives
    empty output.
    """
    return add_text_columns(documents, model.judge, TOXICITY_SCHEMA)


def _extract_word_cues(word: str) -> list[str]:
    prefixes = [word[:length] for length in STEM_LENGTHS if length <= len(word)]
    stems = [
        f"{word[:-length]}-"
        for length in SUFFIX_LENGTHS
        if len(word) - length >= STEM_LENGTHS[0]
    ]
    return [f"{word} ", *prefixes, *stems]


def _make_cue_finder(vocabulary: Mapping[str, object]) -> Callable[[str], set[str]]:
    """Return a function that finds the distinct ``vocabulary`` cues in a sentence."""
    prefixes = {cue[: STEM_LENGTHS[0]].rstrip() for cue in vocabulary}

    @lru_cache(maxsize=2**16)
    def find_word_cues(word: str) -> list[str]:
        return [cue for cue in _extract_word_cues(word) if cue in vocabulary]

    def find_sentence_cues(sentence: str) -> set[str]:
        words = _WORD_PATTERN.findall(sentence.lower())
        prefix_length = STEM_LENGTHS[0]
        return {
            cue
            for word in words
            if word[:prefix_length] in prefixes
            for cue in find_word_cues(word)
        }

    return find_sentence_cues


def _select_candidate_cues(
    texts: DataFrame, n_toxic: int, n_clean: int, settings: FitSettings
) -> list[str]:
    """Select cues that are overrepresented in toxic documents, using a likelihood-ratio test (G-test)."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            toxic_counts, total_counts = Counter(), Counter()
            for row in chunk.to_pylist():
                cues = set(
                    chain.from_iterable(
                        map(
                            _extract_word_cues,
                            set(_WORD_PATTERN.findall(row["text"].lower())),
                        )
                    )
                )
                total_counts.update(cues)
                toxic_counts.update(cues if row["label"] else ())
            toxic_freqs = np.fromiter(
                (toxic_counts.get(cue, 0) for cue in total_counts), np.int64
            )
            clean_freqs = np.fromiter(total_counts.values(), np.int64) - toxic_freqs
            yield pa.record_batch(
                [list(total_counts), toxic_freqs, clean_freqs], _CUE_COUNTS_SCHEMA
            )

    def log_likelihood(doc_freq: Column, n_docs: int) -> Column:
        return sum(
            when(n > 0, n * log(n / n_docs)).otherwise(0)
            for n in (doc_freq, n_docs - doc_freq)
        )

    toxic, clean = col("toxic"), col("clean")
    per_class_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(
        clean, n_clean
    )
    candidates = (
        map_batches(texts, count_documents, _CUE_COUNTS_SCHEMA)
        .groupBy("cue")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .withColumn(
            "evidence",
            2
            * (
                per_class_log_likelihood
                - log_likelihood(toxic + clean, n_toxic + n_clean)
            ),
        )
        .filter(toxic * n_clean >= settings.min_lift * clean * n_toxic)
        .filter(col("evidence") >= settings.min_evidence)
    )
    cues = [
        cue for _, cue in sorted(candidates.select(-col("evidence"), "cue").collect())
    ]
    if settings.max_cues is not None and len(cues) > settings.max_cues:
        warnings.warn(
            f"max_cues keeps {settings.max_cues} of {len(cues)} candidate cues",
            stacklevel=3,
        )
    return cues[: settings.max_cues]


def _make_bag_encoder(cues: Sequence[str]) -> Callable[[Sequence[str]], list[tuple]]:
    """Return a function that encodes each text as its count of cue-free sentences and the cue ids of the others."""
    cue_ids = {cue: index for index, cue in enumerate(cues)}

    def encode_bags(texts: Sequence[str]) -> list[tuple]:
        find_cues = _make_cue_finder(cue_ids)
        bags = (
            [
                sorted(map(cue_ids.get, find_cues(sentence)))
                for sentence in _SENTENCE_PATTERN.findall(text)
            ]
            for text in texts
        )
        return [
            (sentences.count([]), list(filter(None, sentences))) for sentences in bags
        ]

    return encode_bags


class NoisyOrLoss:
    """Negative log-likelihood of ``(label, n_plain, sentences)`` bags, with clean bags weighted by ``clean_weight``."""

    def __init__(self, bags: pa.Table, clean_weight: float):
        document_sentences = bags["sentences"].combine_chunks()
        sentence_cues = document_sentences.flatten()
        self._toxic = bags["label"].to_numpy()
        self._n_plain = bags["n_plain"].to_numpy()
        self._document_of = pc.list_parent_indices(document_sentences).to_numpy()
        self._sentence_of = pc.list_parent_indices(sentence_cues).to_numpy()
        self._cue_of = sentence_cues.flatten().to_numpy()
        self._clean_weight = clean_weight
        self.mean_sentences = (self._n_plain.sum() + len(sentence_cues)) / max(
            len(bags), 1
        )

    def gradients(
        self, weights: np.ndarray, bias: np.ndarray, leak_logit: np.ndarray
    ) -> list[np.ndarray]:
        logits = bias + np.bincount(
            self._sentence_of, weights[self._cue_of], len(self._document_of)
        )
        # The hazard is the negative log probability that a document is clean.
        hazard = np.bincount(
            self._document_of, np.logaddexp(0, logits), len(self._toxic)
        ) + (self._n_plain * np.logaddexp(0, bias) + np.logaddexp(0, leak_logit))
        hazard_grad = np.where(
            self._toxic, np.exp(-hazard) / np.expm1(-hazard), self._clean_weight
        )
        logit_grad = hazard_grad[self._document_of] * _sigmoid(logits)
        return [
            np.bincount(self._cue_of, logit_grad[self._sentence_of], len(weights)),
            logit_grad.sum() + (hazard_grad * self._n_plain).sum() * _sigmoid(bias),
            hazard_grad.sum() * _sigmoid(leak_logit),
        ]


def _fit_noisy_or(
    loss: NoisyOrLoss, n_cues: int, settings: FitSettings
) -> tuple[np.ndarray, float, float]:
    """Fit non-negative cue weights, the sentence bias and the leak probability by penalized maximum likelihood."""
    # Cap the bias so that cue-free sentences score near zero. Otherwise length alone would make a text toxic.
    max_bias = -14.0
    # Initialize so that a word whose cues are all candidates contributes as much as the rest of its document. From
    # zero, its gradient in a long text would never overcome the L1 penalty.
    weights = np.full(
        n_cues,
        math.log1p(loss.mean_sentences) / (1 + len(STEM_LENGTHS) + len(SUFFIX_LENGTHS)),
    )
    bias = np.array(max_bias)
    leak_logit = np.array(-14.0)
    optimizer = Adam([weights, bias, leak_logit])
    for learning_rate in np.linspace(
        settings.learning_rate, 0, settings.steps, endpoint=False
    ):
        weight_grad, *other_grads = loss.gradients(weights, bias, leak_logit)
        optimizer.step([weight_grad + settings.sparsity, *other_grads], learning_rate)
        np.maximum(weights, 0, out=weights)
        np.minimum(bias, max_bias, out=bias)
    return weights, float(bias), float(_sigmoid(leak_logit))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
