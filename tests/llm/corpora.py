"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from vacancylens.llm.documents import DOCUMENTS_SCHEMA
from vacancylens.llm.tokenizing import resolve_tokenizer_path

SYLLABLES_BY_LANGUAGE = {
    "aa": "th ing wh ea ou ly ed er on st".split(),
    "bb": "sch ung ä ö ü keit ie ch pf tz".split(),
    "cc": "ción ñ ue ado ez ll rr os ja í".split(),
}

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """score lang_pred spans kept n_words words token position row_no node component_id document
    document_key label length start offset piece ids sequence_id key window license prediction
    text_hash count weight rank n_features blob secrets version key_salt digest term share block""".split()


def generate_text(n_words, seed, language="aa"):
    """Generate synthetic sentences of about eight words. Texts from different seeds share no long n-grams."""
    rng = random.Random(f"{language}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES_BY_LANGUAGE[language], k=rng.randint(2, 5)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.125) for word in words)


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{seed}x{edit}"] * rng.randint(0, 1)
    return " ".join(words)


def edge_case_rows():
    """Return ``(doc_id, text)`` rows with null, empty and very long texts, null and duplicate ids, and a duplicate row."""
    texts = [
        None,
        "",
        " \n\t",
        "x",
        "12 34 !?",
        "Ünï 漢字 🙂 a b \x00 İ\r\nΟΔΟΣ.",
        generate_text(30_000, "long"),
        "z" * 20_000,
    ]
    duplicate_row = (20, generate_text(40, "twice"))
    id_edge_cases = [
        (None, generate_text(30, "no id")),
        (None, None),
        (21, generate_text(20, "one")),
        (21, generate_text(20, "other")),
    ]
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        *id_edge_cases,
        (-(2**63), "a b"),
    ]


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from ``(doc_id, text)`` tuples, optionally followed by ``lang`` and ``source``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows],
        to_arrow_schema(DOCUMENTS_SCHEMA),
    )
    return spark.createDataFrame(table, DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def encode_texts(tokenizer_name, texts, eos_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
