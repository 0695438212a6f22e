"""Tokenize documents with a ``tokenizers`` file, caching the token ids of repeated words.

Most words in a corpus are repeats. Texts are therefore split into fragments at boundaries where the tokenizer would
split them anyway, and each task calls the tokenizer only for fragments that are not cached.
"""

import os
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from vacancylens.llm.text_functions import chunks

ID_TYPE = np.dtype("<u4")

# Per-worker cache size (about 35 bytes per fragment) and the number of generations it is evicted in.
CACHE_BYTES = 48 * 2**20
CACHE_GENERATIONS = 16
FRAGMENTS_PER_CALL = 1_000

# If splitting this text into fragments changes its token ids, the encoder falls back to whole texts.
_PROBE_TEXT = "It's a  test.\nÉté, naïve;\n\n  done!? (x) 12 345,6\tTab \r\nwe'll#1 á ΟΔΟΣ. да 漢字 end$ a%b c&d e*f:g \n"


def _build_byte_mask(*byte_groups: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), [byte for group in byte_groups for byte in group])


_LETTER_MASK = _build_byte_mask(string.ascii_letters.encode())
_WHITESPACE_MASK = _build_byte_mask(b" \n")
_WORD_END_MASK = _build_byte_mask(b" \n.,;:!?#$%&*")
# ASCII letters, plus the UTF-8 lead bytes of multi-byte characters that cannot be whitespace.
_WORD_START_MASK = _build_byte_mask(
    string.ascii_letters.encode(), range(0xC3, 0xE1), range(0xE4, 0xF5)
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """A broadcast tokenizer definition and end-of-document token id that can be serialized to tasks.

    Only the driver needs access to the file. The tokenizer adds no special tokens. A special token that appears
    literally in a text is encoded as its special id, unless ``specials_as_text`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        specials_as_text: bool = False,
    ):
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._definition: Broadcast = spark.sparkContext.broadcast(definition)
        self._specials_as_text = specials_as_text

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each chunk of rows with the concatenated token ids of its ``text`` and the n + 1 row offsets."""
        encoder = _get_fragment_encoder(self._definition.value, self._specials_as_text)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][chunk])
                yield batch[chunk], np.insert(
                    ids, offsets[1:], self.end_id
                ), offsets + np.arange(len(offsets))
                # Arrow's allocator would otherwise retain enough freed memory to double the worker's footprint.
                pa.default_memory_pool().release_unused()


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the ids between each pair of consecutive offsets as little-endian unsigned 32-bit integers."""
    byte_offsets = (offsets * ID_TYPE.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class FragmentEncoder:
    """Produces the same ids as tokenizing whole texts, while caching the ids of recent fragments."""

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = CACHE_BYTES):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self.cuts_texts = self._reads_fragments_alike()
        self._memory_bytes = memory_bytes
        self._known = [self._tokenize(pa.array([], pa.string()))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the non-null texts and the n + 1 offsets that delimit them."""
        texts = texts.cast(pa.string())
        fragments, text_offsets = (
            _split_fragments(texts)
            if self.cuts_texts
            else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = fragments.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )

    def _look_up(self, unique_fragments: pa.Array) -> pa.ListArray:
        cache = pa.Table.from_batches(self._known)
        hits = cache.filter(pc.is_in(cache["fragment"], unique_fragments))
        misses = self._tokenize(
            unique_fragments.filter(
                pc.invert(pc.is_in(unique_fragments, hits["fragment"]))
            )
        )
        self._remember(misses)
        entries = pa.concat_batches([*hits.to_batches(), misses])
        return entries["ids"].take(pc.index_in(unique_fragments, entries["fragment"]))

    def _remember(self, entries: pa.RecordBatch) -> None:
        """Append to the newest cache generation, evicting the oldest when all are full. Only the newest is copied."""
        self._known[-1] = pa.concat_batches([self._known[-1], entries])
        if self._known[-1].nbytes >= self._memory_bytes / CACHE_GENERATIONS:
            self._known = [*self._known[1 - CACHE_GENERATIONS :], entries[:0]]

    def _tokenize(self, fragments: pa.Array) -> pa.RecordBatch:
        ids, counts = [np.empty(0, ID_TYPE)], [[0]]
        for start in range(0, len(fragments), FRAGMENTS_PER_CALL):
            batch = (
                fragments[start : start + FRAGMENTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        id_lists = pa.ListArray.from_arrays(
            np.cumsum(np.concatenate(counts)), np.concatenate(ids)
        )
        return pa.record_batch({"fragment": fragments, "ids": id_lists})

    def _reads_fragments_alike(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " and ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        fragment_ids = (
            self._tokenize(_split_fragments(pa.array([probe]))[0])["ids"]
            .flatten()
            .to_pylist()
        )
        return (
            fragment_ids == self._tokenizer.encode(probe, add_special_tokens=False).ids
        )


def _split_fragments(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return zero-copy fragments of the texts, and each text's first fragment index followed by the fragment count.

    Texts are split before a word's leading whitespace, and between a word and its trailing whitespace or punctuation.
    """
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _WHITESPACE_MASK[data[:-1]] & _WORD_START_MASK[data[1:]]
    # Trailing whitespace in one text must not count as leading whitespace for the next text's first word.
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[1:-1] |= _LETTER_MASK[data[:-1]] & _WORD_END_MASK[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    fragments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return fragments, np.searchsorted(boundaries, offsets)


@lru_cache(maxsize=1)
def _get_fragment_encoder(definition: str, specials_as_text: bool) -> FragmentEncoder:
    """Return one encoder per worker process, so that later tasks reuse its cache."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = specials_as_text
    return FragmentEncoder(tokenizer)
