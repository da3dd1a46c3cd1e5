"""Check the digests returned by the named queries against values computed directly from the sample tables."""

import struct
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import pytest
from tokenizers import Tokenizer

from leadhouse.definitions import load_sql_definition
from leadhouse.llm import bpe, queries
from leadhouse.llm.corpus import resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.test_bpe import make_reference_encoder
from tests.llm.test_pii import REFERENCE_PII_RULES, reference_spans
from tests.llm.test_repeats import reference_remove_repeats


@pytest.fixture
def folder(sample_dir):
    return sample_dir("sf0.001")


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.quality_verdicts])
def test_query_matches_sql_definition(spark, sample_dir, query):
    conn = duckdb.connect()
    for name in ("documents", "pages"):
        conn.execute(
            f"CREATE VIEW {name} AS FROM '{sample_dir('sf0.01')}/{name}.parquet'"
        )
    result_df = query(spark, sample_dir("sf0.01"))
    expected = conn.sql(load_sql_definition(query))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_personal_data_counts_and_hashes_conclusive_spans(spark, folder, sample_rows):
    def expected(text):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PII_RULES
        ]
        return *counts, sha256(serialized_spans.encode()).hexdigest(), serialized_spans

    assert_same_rows(
        queries.personal_data(spark, folder),
        [(n, *expected(text)) for n, text in sample_rows],
    )


def test_token_file_round_trip_returns_offset_and_checksum_per_document(
    spark, folder, sample_rows
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in sorted(sample_rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc_id, offset, len(ids), zlib.crc32(packed(ids))))
        offset += len(ids)
    assert_same_rows(queries.token_file_round_trip(spark, folder), expected)


def test_repeated_passages_hashes_remaining_text(spark, folder, sample_rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(removed_spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, remaining in reference_remove_repeats(
            sample_rows, 200
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, folder), expected)


def test_byte_pair_round_trip_hashes_token_ids_and_text(spark, folder, sample_rows):
    encode = make_reference_encoder(
        bpe.parse_ranks(
            Path(resolve_tokenizer_path(queries.BYTE_PAIR_RANKS)).read_bytes()
        )
    )
    expected = [
        (
            doc_id,
            len(encode(text)),
            sha256(packed(encode(text))).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sample_rows
    ]
    assert_same_rows(queries.byte_pair_round_trip(spark, folder), expected)
