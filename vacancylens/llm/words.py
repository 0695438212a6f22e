"""Vectorized word splitting that avoids creating a Python object per word."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _build_translation_table(allowed_chars: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII outside ``allowed_chars`` to spaces."""
    lowercased = bytes(range(256)).lower()
    return bytes(
        byte if byte > 127 or chr(byte) in allowed_chars else ord(" ")
        for byte in lowercased
    )


# Both tables treat all non-ASCII characters as word characters.
LETTERS = _build_translation_table(string.ascii_lowercase)
LETTERS_AND_DIGITS = _build_translation_table(string.ascii_lowercase + string.digits)


def split_words(
    texts: Sequence[str], translation_table: bytes
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the words of all texts in order, and the index of the text that each word came from."""
    normalized = pa.array(
        [text.encode().translate(translation_table) for text in texts], pa.binary()
    ).view(pa.string())
    word_lists = pc.ascii_split_whitespace(normalized)
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return words.filter(is_nonempty), pc.list_parent_indices(word_lists).filter(
        is_nonempty
    ).to_numpy().astype(np.int64)
