import random
import struct
import sys
from pathlib import Path

import pytest
import tiktoken

from leadhouse.llm import bpe
from leadhouse.llm.corpus import resolve_tokenizer_path
from leadhouse.llm.queries import BYTE_PAIR_RANKS
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_corpus


def make_reference_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_backtracking_encoder_matches_tiktoken_on_random_vocabularies():
    rng = random.Random(0)
    for _ in range(150):
        tokens = dict.fromkeys(
            bytes(rng.choices(b"abc", k=rng.randint(2, 5)))
            for _ in range(rng.randint(0, 50))
        )
        ranks = {
            token: rank
            for rank, token in enumerate(
                [*(bytes([byte]) for byte in range(256)), *tokens]
            )
        }
        encoder = bpe.BacktrackingEncoder(ranks)
        reference_encode = make_reference_encoder(ranks, ".+")
        for text in (
            "".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(40)
        ):
            assert encoder.encode(text.encode()) == reference_encode(text)


@pytest.mark.parametrize(
    "name, packed", [(BYTE_PAIR_RANKS, True), ("byte_bpe_50k.tiktoken", False)]
)
def test_token_ids_match_tiktoken_and_round_trip(
    spark, sample_rows, odd_rows, name, packed
):
    path = resolve_tokenizer_path(name)
    rng = random.Random(1)
    noise = "".join(
        chr(rng.randrange(0x3100)) + rng.choice(["", " ", "'s", "\n"])
        for _ in range(5000)
    )
    rows = [
        *sample_rows,
        *odd_rows,
        (1, noise),
        (2, "a" * 20_001),
        (3, " " * 5000 + "=" * 5001),
    ]
    encode = make_reference_encoder(bpe.parse_ranks(Path(path).read_bytes()))

    def expected(text):
        ids = encode(text)
        return (
            struct.pack(f"<{len(ids)}I", *ids) if packed else ids,
            len(ids),
            text.encode(),
        )

    result_df = bpe.decode(
        bpe.encode(make_corpus(spark, rows), path, packed=packed), path
    )
    assert_same_rows(
        result_df.select("doc_id", "token_ids", "n_tokens", "decoded"),
        [(n, *expected(text or "")) for n, text in rows],
    )


def test_pretokenization_matches_tiktoken_for_every_code_point(spark):
    path = resolve_tokenizer_path(BYTE_PAIR_RANKS)
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    # The apostrophe starts a contraction after a letter or a number, but is grouped with any other symbol.
    texts = {
        start: "'s".join(characters[start : start + 4096]) + "'s"
        for start in range(0, len(characters), 4096)
    }
    reference_encode = make_reference_encoder(bpe.parse_ranks(Path(path).read_bytes()))
    encoded = dict(
        bpe.encode(make_corpus(spark, list(texts.items())), path)
        .select("doc_id", "token_ids")
        .collect()
    )
    assert [
        start
        for start, text in texts.items()
        if encoded[start] != reference_encode(text)
    ] == []


def test_unknown_ids_decode_to_null(spark):
    rows = [(1, [64, 65]), (2, None), (3, [64, None]), (4, [-1]), (5, [10**6]), (6, [])]
    encoded_df = spark.createDataFrame(rows, "n int, token_ids array<int>").coalesce(1)
    decoded_df = bpe.decode(encoded_df, resolve_tokenizer_path(BYTE_PAIR_RANKS))
    assert [row.decoded for row in decoded_df.collect()] == [
        b"ab",
        None,
        None,
        None,
        None,
        b"",
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.BacktrackingEncoder({b"a": 0})


def test_empty_corpus_returns_no_token_ids(spark):
    path = resolve_tokenizer_path(BYTE_PAIR_RANKS)
    assert bpe.decode(bpe.encode(make_corpus(spark, []), path), path).collect() == []
