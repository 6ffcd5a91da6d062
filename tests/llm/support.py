"""Helpers for building small test corpora from a synthetic vocabulary."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        *[(name, pa.string()) for name in ("text", "lang", "source")],
    ]
)
_SYLLABLES = "ka lo mi ne su ta ri vo be da".split()
_VOCABULARY = [
    a + b + c for c in ["", *_SYLLABLES] for b in _SYLLABLES for a in _SYLLABLES
]
_WEIGHTS = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = """key document size part tie start length offset fingerprint group vector kept
    distance score row pair count toxic content attempts spans new bucket draw target a.b""".split()


def prose(seed, words=200):
    """Generate sentences of random words, some followed by a line break."""
    rng, sentences = random.Random(seed), []
    while words > 0:
        length = min(words, rng.randint(5, 15))
        sentence = " ".join(rng.choices(_VOCABULARY, _WEIGHTS, k=length)).capitalize()
        sentences.append(sentence + rng.choice([". ", ". ", ".\n"]))
        words -= length
    return "".join(sentences).strip()


def edge_case_rows():
    """Return rows with nulls in each column, empty and very long texts, and duplicate ids and rows."""
    return [
        (1, prose(1), "en", "a"),
        (1, prose(1), "en", "a"),
        (1, prose(2, 40), "en", "b"),
        (2, None, "en", "a"),
        (3, "", None, "a"),
        (4, " \t\n\x0b\x0c\r ", "de", None),
        (5, "one", None, None),
        (6, "Two  WORDS", "en", ""),
        (7, prose(3, 70_000), "en", "b"),
        (8, "Ünï 😀 世界 x  y\x1f z <|endoftext|> it's\n\n\n end \0", "fr", "É"),
        (None, prose(4, 30), "en", "a"),
        (None, None, None, None),
        (-(2**63), prose(1), "en", "b"),
        (2**63 - 1, "x" * 20_000, "en", "b"),
    ]


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text, lang, source) tuples; lang and source are optional."""
    records = [
        dict(zip(_SCHEMA.names, (*row, "en", "a"), strict=False)) for row in rows
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA))
    return df.withColumn("n_chars", F.length("text").cast("long"))


def with_clashing_columns(df):
    return df.select("*", *[lit(name).alias(name) for name in CLASHING_COLUMNS])


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def row_multiset(df):
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(map(tuple, df.collect()))
