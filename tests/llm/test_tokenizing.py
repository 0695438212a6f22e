"""Test that fragment-based encoding produces the same token IDs as encoding whole texts."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import BYTE_BPE, WORD_BPE
from tests.support.tables import read_rows
from vacancylens.llm.tokenizing import FragmentEncoder, resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,!#'aZé1Σİ漢🙂̸́<",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == expected


@pytest.fixture(scope="module", params=[BYTE_BPE, WORD_BPE])
def encoder_and_tokenizer(request):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return FragmentEncoder(tokenizer, memory_bytes=5_000), tokenizer


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_matches_tokenizer_on_arbitrary_text(encoder_and_tokenizer, texts):
    assert_same_ids(*encoder_and_tokenizer, texts)


def test_encoding_is_independent_of_next_text_in_batch(encoder_and_tokenizer):
    endings = ["\n\n", "1\n\n", "word\n\n", "word ", "word  ", "\xa0 ", ""]
    next_texts = ["word", "été", " word", "1", ""]
    assert_same_ids(
        *encoder_and_tokenizer,
        [text for pair in product(endings, next_texts) for text in pair],
    )


def test_matches_tokenizer_on_corpus(encoder_and_tokenizer, sample_folder):
    assert encoder_and_tokenizer[0].cuts_texts
    assert_same_ids(
        *encoder_and_tokenizer,
        [row["text"] for row in read_rows(sample_folder, "documents")],
    )


def test_falls_back_to_whole_texts_for_incompatible_tokenizer():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = FragmentEncoder(tokenizer)
    assert not encoder.cuts_texts
    assert_same_ids(encoder, tokenizer, ["One, two.\nThree", ""])
