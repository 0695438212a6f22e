import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.failures import measure_shuffle_write_bytes
from tests.support.tables import assert_same_rows, read_rows
from vacancylens.llm import queries
from vacancylens.llm.jaccard_join import (
    drop_near_duplicates,
    group_similar,
    find_similar_pairs,
)
from vacancylens.llm.shingle_sets import (
    SimilarityConfig,
    bitmap,
    fold_bitmaps,
    overlap_upper_bound,
    compute_blocking_keys,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def links(shingle_sets, threshold):
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and min(len(left), len(right)) + 1 >= threshold * max(
            len(left), len(right)
        ):
            if (jaccard := Fraction(len(left & right), len(left | right))) >= Fraction(
                str(threshold)
            ):
                yield i, j, float(jaccard)


def reference_similarity_groups(rows, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    groups = np.arange(len(rows))
    for i, j, _ in links(shingle_sets, similarity.threshold):
        groups[groups == groups[j]] = groups[i]
    for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups):
        member_ids = {rows[index][0] for index in np.flatnonzero(groups == group)} - {
            None
        }
        yield doc_id, len(shingle_set), min(member_ids, default=None)


def make_near_duplicates():
    """Build near-threshold variants of many lengths, a large cluster, a transitive chain, exact duplicates, and texts sharing only boilerplate."""
    chain_words = generate_text(400, "chain").split()
    boilerplate = generate_text(60, "passage")
    texts = [
        *(
            apply_random_edits(generate_text(n, n), seed * (1 + n // 150), seed)
            for n in (6, 14, 40, 75, 230, 900)
            for seed in range(6)
        ),
        *(
            apply_random_edits(generate_text(120, "crowd"), 3, seed)
            for seed in range(60)
        ),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 200, 9)),
        *(f"{boilerplate} {generate_text(25, seed)}" for seed in range(15)),
        *(" ".join(chain_words[:size]) for size in (8, 9, 11, 12, 14)),
        *[
            "Two  WORDS",
            "two\nwords",
            "TWO WÖRDS",
            "two wörds",
            generate_text(30, "no id"),
        ]
        * 2,
    ]
    return list(zip(random.Random(0).sample(range(100, 1000), len(texts)), texts))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.integers(1, 400),
    st.sampled_from([0.5, 0.8, 0.9]),
    st.floats(0, 1),
    st.integers(0, 10**9),
)
def test_sets_at_threshold_share_blocking_key_and_pass_bitmap_bound(
    n_shared, threshold, left_fraction, seed
):
    rng = np.random.default_rng(seed)
    similarity = SimilarityConfig(threshold=threshold)
    n_differing = similarity.most_differences(n_shared)
    hashes = rng.integers(0, 2**64, n_shared + n_differing, np.uint64)
    n_left_only = round(left_fraction * n_differing)
    left = np.sort(hashes[: n_shared + n_left_only])
    right = np.sort(hashes[n_left_only:])
    frequencies = rng.integers(0, 4, 64, np.uint8)
    blocking_keys = [
        {
            key
            for _, keys in compute_blocking_keys(hash_set, similarity, frequencies)
            for key in keys
        }
        for hash_set in (left, right)
    ]
    assert not n_differing or blocking_keys[0] & blocking_keys[1]
    assert (
        overlap_upper_bound(
            bitmap(left, 128), bitmap(right, 128), len(left) + len(right)
        )
        >= n_shared
    )
    assert np.array_equal(
        fold_bitmaps(similarity.signature(left), 2), bitmap(left, 128)
    )


@pytest.mark.parametrize(
    "similarity, block_shingles",
    [(SimilarityConfig(3, 0.9), 1_500), (SimilarityConfig(5, 0.8), 10**6)],
)
def test_groups_match_brute_force(spark, as_if_large, similarity, block_shingles):
    rows = [*make_near_duplicates(), *edge_case_rows()]
    result_df = group_similar(
        with_conflicting_columns(documents(spark, rows)), similarity, block_shingles
    )
    assert_same_rows(
        result_df.select("doc_id", "n_shingles", "component_id"),
        reference_similarity_groups(rows, similarity),
    )


def test_finds_all_similar_pairs(spark):
    rows = make_near_duplicates()
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), block_shingles=5_000
    )
    node_by_doc_id = dict(members_df.collect())
    nodes = [node_by_doc_id[doc_id] for doc_id, _ in rows]
    reference_pairs = list(links([shingles(text, 5) for _, text in rows], 0.8))
    assert all(
        (nodes[i] == nodes[j]) == (jaccard == 1) for i, j, jaccard in reference_pairs
    )
    expected = {
        (*sorted((nodes[i], nodes[j])), jaccard)
        for i, j, jaccard in reference_pairs
        if jaccard < 1
    }
    assert_same_rows(pairs_df, expected)


def make_templated_documents(n_documents):
    """Yield texts that each replace four words of one template, so every pair is near the similarity threshold."""
    template = generate_text(300, "template").split()
    rng = random.Random(0)
    for doc_id in range(n_documents):
        replaced_positions = set(rng.sample(range(len(template)), 4))
        yield doc_id, " ".join(
            f"w{doc_id}x{i}" if i in replaced_positions else word
            for i, word in enumerate(template)
        )


def test_templated_texts_match_brute_force(spark):
    rows = list(make_templated_documents(250))
    similarity = SimilarityConfig(threshold=0.83)
    expected = list(reference_similarity_groups(rows, similarity))
    assert 1 < len({group for *_, group in expected}) < len(rows)
    result_df = group_similar(documents(spark, rows), similarity, block_shingles=10_000)
    assert_same_rows(result_df.select("doc_id", "n_shingles", "component_id"), expected)


def test_shuffle_size_is_bounded_for_templated_texts(spark):
    rows = list(make_templated_documents(8_000))
    corpus = documents(spark, rows, partitions=8)
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: group_similar(corpus, SimilarityConfig(3, 0.9)).collect()
    )
    assert shuffle_bytes < 4 * sum(len(text) for _, text in rows)


def test_sample_corpus_matches_brute_force(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_folder, "documents")
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_folder),
        reference_similarity_groups(rows, SimilarityConfig(3, 0.9)),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(200, 1)
    other_text = generate_text(200, 2)
    null_id_text = generate_text(200, 3)
    expected_rows = [
        (3, text),
        (7, other_text),
        (None, null_id_text),
        (8, None),
        (9, None),
        (10, ""),
    ]
    duplicate_rows = [
        (3, text),
        (4, text),
        (7, f"{text} more"),
        (None, text),
        (None, null_id_text),
        (8, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, expected_rows + duplicate_rows))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "count"),
        [(*row, "mine") for row in expected_rows],
    )


def test_empty_input_produces_empty_output(spark):
    assert group_similar(documents(spark, [])).collect() == []
