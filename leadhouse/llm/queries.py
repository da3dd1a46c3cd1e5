"""Queries that run the corpus operators with production settings.

Inputs are the `documents`, `pages` and `benchmark` tables in a data directory. Large outputs, such as token IDs
and deduplicated texts, are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadhouse.llm import (
    bpe,
    decontamination,
    pii,
    quality,
    repeats,
    simhash,
    token_counts,
    token_files,
    url_filter,
)
from leadhouse.llm.corpus import resolve_tokenizer_path
from leadhouse.llm.url_filter import ALLOW, BLOCK, SiteRule
from leadhouse.scratch import new_scratch_dir

BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_PIECES = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet corpus table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHashes over four-word shingles and cluster documents linked by a Hamming distance of at most 4."""
    return simhash.near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=4, max_distance=4
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four conclusive PII types."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            count_spans(recognizer.kind)
            for recognizer in pii.RECOGNIZERS
            if recognizer.conclusive
        ),
        F.sha2(
            serialize_spans(F.filter("spans", lambda span: span["conclusive"])), 256
        ).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    return token_counts.count_tokens(
        _read_texts(spark, data_dir), resolve_tokenizer_path(WORD_PIECES)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against the site rules, falling back to the blocklist."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.evaluate_urls(pages, SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_dir(spark, "token-files")
    config = token_files.TokenizerConfig(
        resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT, by_word=True
    )
    token_files.write_token_files(_read_texts(spark, data_dir), output_dir, config)
    tokenized_docs = token_files.read_token_files(spark, output_dir, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing an exact or fuzzy match of a benchmark item, with the item and aligned words."""
    return decontamination.find_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and summarize the result for each document."""
    return repeats.remove_repeats(_read_texts(spark, data_dir), min_length=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = quality.evaluate_quality(_read_texts(spark, data_dir), measures=measures)
    return results.selectExpr(
        "doc_id",
        *measures,
        "n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed",
        "kept",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode and decode each document, returning its token count and digests of the IDs and decoded bytes."""
    return bpe.encode_and_decode(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(BYTE_PAIR_RANKS),
        packed=True,
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
