"""Search term expansion using relevance feedback on advert descriptions.

Each iteration learns which description words are characteristic of a topic's matched adverts, flags the adverts
with similar descriptions, and adds the title phrases whose adverts are flagged at about the same rate as the matched
ones. The added terms match more adverts, which feed the next iteration, until no new terms are found. All topics
are processed together.

A topic that only overlaps another would drift towards it, because the shared adverts bring in the other topic's
vocabulary. To prevent this, a topic is expanded only if, in aggregate, other topics do not use its characteristic
words clearly more often.
"""

from itertools import count
from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    bool_or,
    col,
    desc,
    every,
    explode,
    length,
    lit,
    ln,
    monotonically_increasing_id,
    row_number,
    split,
    sqrt,
    try_divide,
    when,
)

from vacancylens.distributed.joins import join_sized_lookup, join_small_lookup
from vacancylens.functions.columns import typed_literal
from vacancylens.functions.text import phrases, words
from vacancylens.operators.extraction import filter_advert_pages, extract_fields
from vacancylens.operators.selection import drop_untitled
from vacancylens.operators.topics import INCLUDE, Topics
from vacancylens.sources.scratch import staged

# A word is characteristic of a topic if its in-topic rate is at least this multiple of its out-of-topic rate.
MIN_LIFT = 2.0
# Minimum ratio of a topic's summed rates for its characteristic words to the sum of each word's highest topic rate.
MIN_OWNERSHIP = 0.9
# Minimum z-score for words and phrases, set high because of the large number of comparisons.
MIN_Z_SCORE = 4.5
# The ratio is 0 if a phrase's adverts are flagged as similar at the unmatched adverts' rate, and 1 at the matched
# adverts' rate. Values far above 1 indicate a different kind of job that only shares some words with the topic.
SIMILARITY_RATIO_RANGE = (0.5, 2.0)
# A bigram is preferred over a unigram if it accounts for at least this share of the unigram's similar adverts.
PAIR_SHARE = 0.5
# Terms match as substrings, so shorter ones would produce false positives.
MIN_TERM_LENGTH = 3


class _Corpus(NamedTuple):
    """Staged tables and the total advert count, reused in every iteration."""

    adverts: DataFrame
    titles: DataFrame
    title_words: DataFrame
    size: int


def expand_terms(pages: DataFrame, topics: Topics) -> DataFrame:
    """Return each topic's include terms: the seed terms (``added_in_pass`` 0) and those added by expansion.

    ``matched_adverts`` counts the adverts that the term matches for its topic, and ``new_adverts`` the subset
    that the seed terms miss. ``likeness`` and ``z_score`` are the scores used to select an added term.
    """
    corpus = _read_corpus(pages)
    expanded_topics = topics
    null_score = lit(None).cast("double")
    terms = topics.terms.withColumns(
        {"added_in_pass": lit(0), "likeness": null_score, "z_score": null_score}
    )
    for iteration in count(1):
        labelled_titles = staged(_match_titles_to_topics(corpus, expanded_topics))
        profiles = staged(_build_word_profiles(corpus, labelled_titles))
        if profiles.isEmpty():
            break
        new_terms = staged(
            _drop_overlapping_phrases(
                _find_similar_phrases(corpus, labelled_titles, profiles)
            )
        )
        if new_terms.isEmpty():
            break
        terms = terms.unionByName(
            new_terms.withColumns(
                {"term_kind": lit(INCLUDE), "added_in_pass": lit(iteration)}
            )
        )
        expanded_topics = Topics(terms)
    return _with_advert_counts(
        terms.filter(col("term_kind") == INCLUDE).drop("term_kind"),
        corpus,
        expanded_topics,
    )


def _read_corpus(pages: DataFrame) -> _Corpus:
    parsed = drop_untitled(
        extract_fields(
            filter_advert_pages(pages), ["job_title", "description"], keep=[]
        )
    )
    distinct_words = array_distinct(words(col("description"))).alias("words")
    adverts = staged(
        parsed.select(
            monotonically_increasing_id().alias("advert_no"),
            "job_title",
            distinct_words,
        )
    )
    titles = adverts.groupBy("job_title").agg(F.count("*").alias("adverts"))
    title_words = (
        adverts.select("job_title", explode("words").alias("word"))
        .groupBy("job_title", "word")
        .count()
    )
    return _Corpus(adverts, staged(titles), staged(title_words), adverts.count())


def _match_titles_to_topics(corpus: _Corpus, topics: Topics) -> DataFrame:
    """Return the titles containing any of a topic's terms, with ``matched`` false if an exclude term applies."""
    matched = every(col("term_kind") == INCLUDE).alias("matched")
    return (
        topics.terms_in(corpus.titles)
        .groupBy("topic", "job_title", "adverts")
        .agg(matched)
    )


def _build_word_profiles(corpus: _Corpus, labelled_titles: DataFrame) -> DataFrame:
    """Return each topic's characteristic words, with their ``weight`` and the topic's score ``threshold``.

    An advert is similar if its summed weights exceed the threshold, which is the midpoint between the mean
    scores of the matched adverts and of all other adverts.
    """
    in_topic_rate = col("inside")
    out_of_topic_rate = col("outside")
    topic_size = col("size")
    matched_titles = labelled_titles.filter("matched")
    # Rows with a null topic hold the corpus-wide counts.
    occurrences = corpus.title_words.join(
        matched_titles.select("topic", "job_title"), "job_title"
    )
    occurrences = occurrences.unionByName(corpus.title_words, allowMissingColumns=True)
    counts = occurrences.groupBy("topic", "word").agg(F.sum("count").alias("count"))
    word_window = Window.partitionBy("word")
    topic_window = Window.partitionBy("topic")
    out_of_topic_count = F.max("count").over(word_window) - col("count")
    return (
        join_small_lookup(
            counts,
            matched_titles.groupBy("topic").agg(F.sum("adverts").alias("size")),
            ["topic"],
            "left",
        )
        .withColumns(
            {
                "inside": col("count") / topic_size,
                "outside": _smoothed_rate(out_of_topic_count, corpus.size - topic_size),
            }
        )
        .filter(
            (in_topic_rate >= MIN_LIFT * out_of_topic_rate)
            & (_z_score(in_topic_rate, topic_size, out_of_topic_rate) >= MIN_Z_SCORE)
        )
        .withColumn("best", F.max(in_topic_rate).over(word_window))
        .withColumn(
            "ownership",
            F.sum(in_topic_rate).over(topic_window) / F.sum("best").over(topic_window),
        )
        .filter(col("ownership") >= MIN_OWNERSHIP)
        .withColumn("weight", ln(in_topic_rate / out_of_topic_rate))
        .withColumn(
            "threshold",
            F.sum(col("weight") * (in_topic_rate + out_of_topic_rate) / 2).over(
                topic_window
            ),
        )
        .select("topic", "word", "weight", "threshold")
    )


def _find_similar_phrases(
    corpus: _Corpus, labelled_titles: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Find, per topic, phrases in unlabelled titles whose adverts score as similar about as often as matched ones."""
    advert_words = corpus.adverts.select(
        "advert_no", "job_title", explode("words").alias("word")
    )
    similar_counts = (
        join_sized_lookup(advert_words, profiles, ["word"], profiles.count())
        .groupBy("topic", "job_title", "advert_no")
        .agg((F.sum("weight") > F.max("threshold")).alias("reads_alike"))
        .filter("reads_alike")
        .groupBy("topic", "job_title")
        .agg(F.count("*").alias("alike"))
    )
    # Most titles are neither labelled nor similar for a topic, so count them by subtraction instead of materializing them.
    titles = staged(
        labelled_titles.join(similar_counts, ["topic", "job_title"], "full").fillna(0)
    )
    matched = col("matched")
    reference_rates = titles.groupBy("topic").agg(
        _smoothed_rate(_sum_if(matched, "alike"), _sum_if(matched, "adverts")).alias(
            "typical"
        ),
        _smoothed_rate(
            _sum_if(matched.isNull(), "alike"), corpus.size - F.sum("adverts")
        ).alias("usual"),
    )
    totals = (
        _explode_phrases(corpus.titles)
        .groupBy("term")
        .agg(F.sum("adverts").alias("total"))
    )
    sum_aggs = F.sum("adverts").alias("decided"), _sum_if(
        matched.isNull(), "alike"
    ).alias("alike_undecided")
    counts = (
        _explode_phrases(titles)
        .groupBy("topic", "term")
        .agg(*sum_aggs)
        .join(totals, "term")
    )
    unlabelled_count = col("total") - col("decided")
    baseline_rate = col("usual")
    rate = try_divide("alike_undecided", unlabelled_count)
    similarity = try_divide(rate - baseline_rate, col("typical") - baseline_rate)
    z_score = _z_score(rate, unlabelled_count, baseline_rate)
    return (
        join_small_lookup(counts, reference_rates, ["topic"])
        .filter(
            (rate > baseline_rate)
            & similarity.between(*SIMILARITY_RATIO_RANGE)
            & (z_score >= MIN_Z_SCORE)
        )
        .select(
            "topic",
            "term",
            "alike_undecided",
            similarity.alias("likeness"),
            z_score.alias("z_score"),
        )
    )


def _explode_phrases(titles: DataFrame) -> DataFrame:
    """Explode each title into one row per candidate ``term``."""
    title, term = col("job_title"), col("term")
    stop_words = typed_literal(
        StopWordsRemover.loadDefaultStopWords("english"), "array<string>"
    )
    return titles.withColumn("term", explode(phrases(title))).filter(
        title.contains(term)
        & (length(term) >= MIN_TERM_LENGTH)
        & ~arrays_overlap(split(term, " "), stop_words)
    )


def _drop_overlapping_phrases(candidates: DataFrame) -> DataFrame:
    """Keep only the top-ranked phrase among those that share a word.

    Such phrases mostly match the same titles. A later iteration can still add the others.
    """
    word_window = Window.partitionBy("topic", "word")
    is_bigram = col("term").contains(" ")
    explains_word = col("alike_undecided") >= PAIR_SHARE * F.max(
        "alike_undecided"
    ).over(word_window)
    rank_window = word_window.orderBy(desc("preferred"), desc("z_score"), "term")
    return (
        candidates.withColumn("word", explode(array_distinct(split("term", " "))))
        .withColumn("explains_word", explains_word)
        .withColumn(
            "preferred",
            is_bigram
            & bool_or("explains_word").over(Window.partitionBy("topic", "term")),
        )
        .withColumn("place", row_number().over(rank_window))
        .groupBy("topic", "term", "likeness", "z_score")
        .agg(F.max("place").alias("place"))
        .filter(col("place") == 1)
        .drop("place")
    )


def _with_advert_counts(
    terms: DataFrame, corpus: _Corpus, expanded_topics: Topics
) -> DataFrame:
    is_new = F.min("added_in_pass").over(Window.partitionBy("topic", "job_title")) > 0
    matches = join_small_lookup(
        expanded_topics.picked(corpus.titles), terms, ["topic", "term"]
    ).withColumn("is_new", is_new)
    counts = matches.groupBy("topic", "term").agg(
        F.sum("adverts").alias("matched_adverts"),
        _sum_if(col("is_new"), "adverts").alias("new_adverts"),
    )
    return terms.join(counts, ["topic", "term"], "left").fillna(
        0, ["matched_adverts", "new_adverts"]
    )


def _sum_if(condition: Column, col_name: str) -> Column:
    return F.sum(when(condition, col(col_name)).otherwise(0))


def _smoothed_rate(successes: Column, trials: Column) -> Column:
    """Estimate a proportion with additive smoothing, so that it is never exactly 0 or 1."""
    return (successes + 0.5) / (trials + 1)


def _z_score(rate: Column, trials: Column, expected_rate: Column) -> Column:
    """Return the square root of the log-likelihood ratio statistic (Dunning, 1993).

    Unlike the normal approximation, it remains valid for small samples.
    """
    outcomes = ((rate, expected_rate), (1 - rate, 1 - expected_rate))
    divergence = sum(
        when(observed > 0, observed * ln(observed / expected)).otherwise(0)
        for observed, expected in outcomes
    )
    return sqrt(F.abs(2 * trials * divergence))
