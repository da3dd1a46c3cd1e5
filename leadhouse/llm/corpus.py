"""Shared corpus helpers: text columns, document keys, and materialization of intermediate results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadhouse.scratch import materialize_with_count

# IDs may be null or duplicated, so results are joined back on a composite key of ID and text hash.
DOC_KEY_COLUMNS = ("doc_id", "text_hash")
DOC_KEY_DDL = "doc_id bigint, text_hash bigint"

# Keeps a broadcast table with a few numeric columns under 50 MB.
MAX_BROADCAST_ROWS = 500_000
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(docs: DataFrame) -> Column:
    """Return the `text` column as a string, replacing nulls with an empty string."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def text_as_bytes(docs: DataFrame) -> Column:
    """Return the `text` column as UTF-8 bytes, replacing nulls with empty bytes."""
    return text_or_empty(docs).cast("binary")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY_COLUMNS` and the UTF-8 encoded `text` for each row."""
    text = text_as_bytes(docs)
    return docs.select(docs["doc_id"].cast("bigint"), F.xxhash64(text), text).toDF(
        *DOC_KEY_COLUMNS, "text"
    )


def join_on_doc_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join full corpus rows against a materialized table containing `DOC_KEY_COLUMNS`."""
    condition = docs["doc_id"].eqNullSafe(doc_keys["doc_id"]) & (
        F.xxhash64(text_as_bytes(docs)) == doc_keys["text_hash"]
    )
    return docs.join(doc_keys, condition, how)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write `rows` to the shared scratch directory and return the materialized DataFrame and its row count.

    Also cleans up upstream shuffle files. Text shuffles are as large as the corpus and would otherwise stay on
    disk until garbage collection.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize_with_count(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` with `materialize_and_count` and return only the DataFrame."""
    return materialize_and_count(rows)[0]


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if the row count allows. Assumes a few numeric columns."""
    materialized, row_count = materialize_and_count(rows)
    return (
        F.broadcast(materialized) if row_count <= MAX_BROADCAST_ROWS else materialized
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
