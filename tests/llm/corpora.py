"""Helpers for building small synthetic corpora."""

import random
from itertools import product

import pyarrow as pa
from pyspark.sql import functions as F

WORDS = [
    "".join(parts)
    for parts in product(
        "bdfgklmnprst", "aeiou", "lmnrst", ["a", "en", "or", "é", "ing"]
    )
]
# Names that collide with the operators' own columns, and names that need quoting.
CLASHING_COLUMNS = (
    "fingerprint",
    "text_hash",
    "count",
    "first",
    "spans",
    "kept",
    "n_tokens",
    "token_ids",
    "start",
    "anchor",
    "item",
    "score",
    "host",
    "verdict",
    "license",
    "match",
    "decoded",
    "_0",
    "_source",
    "a.b",
    "odd `name`",
)


def random_text(seed, num_words):
    """Generate random text with twelve words per line."""
    words = random.Random(seed).choices(WORDS, k=num_words)
    return "\n".join(" ".join(words[n : n + 12]) + "." for n in range(0, num_words, 12))


def with_clashing_columns(df):
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def make_corpus(spark, rows, key="doc_id", value="text"):
    """Build a DataFrame of (id, text) pairs, coalesced to three partitions, with `CLASHING_COLUMNS` added."""
    table = pa.Table.from_pylist(
        [{key: doc_id, value: text} for doc_id, text in rows],
        pa.schema({key: "int64", value: "string"}),
    )
    return with_clashing_columns(spark.createDataFrame(table).coalesce(3))
