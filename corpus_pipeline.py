"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, mask PII and tokenize.

Each stage reads the previous stage's output and is materialized as Parquet in the shared work directory, so losing
an executor only recomputes part of one stage. Every stage except the last preserves its input columns, including
extra ones. Null ids and nulls in other columns pass through, long texts are not truncated, and an empty corpus
produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadhouse.llm import bpe, decontamination, pii, quality, simhash
from leadhouse.llm.corpus import text_as_bytes, store, resolve_tokenizer_path
from leadhouse.llm.queries import BYTE_PAIR_RANKS, read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each cluster of exact and near duplicates. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder labels in every row and recompute `n_chars`. A null text stays null."""
    return pii.mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with `token_ids` and `n_tokens`. A null or empty text produces no tokens.

    The ids are decoded for validation: `decoded_sha256` is the hash of the decoded bytes, and `round_trip` is
    true if they match the original text. Existing columns with the same names as these outputs are overwritten.
    """
    hashed_df = docs.withColumn("text_sha256", F.sha2(text_as_bytes(docs), 256))
    return (
        bpe.encode_and_decode(hashed_df, resolve_tokenizer_path(BYTE_PAIR_RANKS))
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .withColumn("round_trip", F.col("decoded_sha256") == F.col("text_sha256"))
        .drop("decoded", "text_sha256")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the tokenized corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
