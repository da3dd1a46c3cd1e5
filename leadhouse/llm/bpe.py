"""Linear-time byte-level byte-pair encoding (BPE) and decoding.

A token sequence is the encoding of its bytes if and only if every adjacent pair, encoded on its own, yields the
same two tokens. So instead of merging, the encoder takes the longest Aho-Corasick match at each position and
backtracks to shorter ones when adjacent tokens are incompatible. Each prefix has a unique encoding, so no
position is reached twice. Bytes are represented as Latin-1 strings because the automaton searches strings.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from ahocorasick import Automaton
from pyspark.sql import DataFrame

from leadhouse.llm.corpus import text_as_bytes
from leadhouse.llm.tasks import ShippedFile, derive_columns
from leadhouse.llm.token_ids import ids_type, packed_lengths, unpack
from leadhouse.llm.word_cache import WordCache

# Pre-tokenization pattern: contractions; words, numbers and symbols with an optional leading space; other whitespace.
# No match crosses a `split_words` boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers assigned after Unicode 16. Token ids must match tiktoken, which splits these as symbols.
LATER_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF
    18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81
    1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
LATER_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
PAIR_CACHE_SIZE = 400_000
DECODE_BATCH_SIZE = 256


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping. Each line holds a base64-encoded token and its rank."""
    entries = (line.rpartition(b" ") for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in entries}


class BacktrackingEncoder:
    """BPE encoder equivalent to merging adjacent pairs by lowest rank, with ties broken leftmost first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        if not all(chr(byte) in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._automaton = Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._known_pairs: dict[int, bool] = {}

    def _compatible(self, left: str, right: str) -> bool:
        cache_key = self._ranks[left] << 32 | self._ranks[right]
        if (is_compatible := self._known_pairs.get(cache_key)) is None:
            if len(self._known_pairs) == PAIR_CACHE_SIZE:
                self._known_pairs.clear()
            is_compatible = self._known_pairs[cache_key] = self._merged(
                left + right
            ) == [left, right]
        return is_compatible

    def _merged(self, pair_text: str) -> list[str]:
        """Apply standard rank-based BPE merges to the concatenated bytes of two tokens."""
        parts = list(pair_text)
        while merges := [
            (self._ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in self._ranks
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _shorter(self, token: str) -> str:
        """Return the longest proper prefix of `token` that is in the vocabulary, or an empty string."""
        token = token[:-1]
        while token and token not in self._ranks:
            token = token[:-1]
        return token

    def encode(self, data: bytes) -> list[int]:
        """Encode one split pattern match as token ranks. A match that is in the vocabulary becomes a single token."""
        text = data.decode("latin-1")
        if text in self._ranks:
            return [self._ranks[text]]
        longest_matches = [""] * (len(text) + 1)
        for end_index, token in self._automaton.iter(text):
            longest_matches[end_index + 1 - len(token)] = token
        tokens: list[str] = []
        position, candidate = 0, longest_matches[0]
        while position < len(text):
            if not candidate:
                rejected_token = tokens.pop()
                position = position - len(rejected_token)
                candidate = self._shorter(rejected_token)
            elif not tokens or self._compatible(tokens[-1], candidate):
                tokens.append(candidate)
                position += len(candidate)
                candidate = longest_matches[position]
            else:
                candidate = self._shorter(candidate)
        return [self._ranks[token] for token in tokens]


def _unicode_16_pattern() -> regex.Pattern:
    """Compile `SPLIT_PATTERN` with its letter and number classes restricted to Unicode 16."""
    pattern = SPLIT_PATTERN
    for category, excluded_codes in (
        (r"\p{L}", LATER_LETTERS),
        (r"\p{N}", LATER_NUMBERS),
    ):
        ranges = (
            "-".join(chr(int(code, 16)) for code in span.split("-"))
            for span in excluded_codes.split()
        )
        pattern = pattern.replace(category, f"[{category}--[{''.join(ranges)}]]")
    return regex.compile(pattern, regex.VERSION1)


@lru_cache(maxsize=1)
def _build_encoding_cache(ranks: ShippedFile) -> WordCache:
    encoder = BacktrackingEncoder(parse_ranks(ranks.content.value))
    # The patterns are equivalent on ASCII input, where the base pattern is faster.
    base_pattern = regex.compile(SPLIT_PATTERN)
    pinned_pattern = _unicode_16_pattern()

    def encode_word(word: bytes) -> bytes:
        matches = (base_pattern if word.isascii() else pinned_pattern).findall(
            word.decode(errors="replace")
        )
        ids = [rank for match in matches for rank in encoder.encode(match.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    return WordCache(lambda words: list(map(encode_word, words)), pa.binary())


@lru_cache(maxsize=1)
def _build_decoding_table(ranks: ShippedFile) -> pa.Array:
    tokens_by_rank = {
        rank: token for token, rank in parse_ranks(ranks.content.value).items()
    }
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )


def _encode_batch(ranks: ShippedFile, packed: bool, texts: pa.Array) -> list:
    ids = pc.binary_join(_build_encoding_cache(ranks).results(texts), b"")
    return [ids if packed else unpack(ids), packed_lengths(ids)]


def _decode_batch(ranks: ShippedFile, ids: pa.Array) -> list[pa.Array]:
    vocab = _build_decoding_table(ranks)

    def decode_chunk(chunk: pa.Array) -> pa.Array:
        id_lists = unpack(chunk) if pa.types.is_binary(chunk.type) else chunk
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = vocab.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocab)))
        )
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=chunk.is_null()), b""
        )

    chunks = (
        ids.slice(start, DECODE_BATCH_SIZE)
        for start in range(0, len(ids), DECODE_BATCH_SIZE)
    )
    return [pa.concat_arrays(list(map(decode_chunk, chunks)))]


def encode(docs_df: DataFrame, ranks_path: str, packed: bool = False) -> DataFrame:
    """Replace each row's `text` with `token_ids` and `n_tokens`, overwriting existing columns with those names.

    Each `SPLIT_PATTERN` match is encoded independently, without truncation. Letter and number classes follow
    Unicode 16. There are no special tokens, and a null or empty text produces no ids. Duplicate rows are each
    encoded, other columns pass through, and empty input produces empty output. See `token_ids` for `packed`.
    """
    encode_fn = partial(
        _encode_batch, ShippedFile.of(docs_df.sparkSession, ranks_path), packed
    )
    derived_schema = f"token_ids {ids_type(packed)}, n_tokens bigint"
    return derive_columns(
        docs_df, text_as_bytes(docs_df), derived_schema, encode_fn, ["text"]
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's packed or unpacked `token_ids` to bytes, adding or overwriting the `decoded` column.

    The result is null if `token_ids` is null or contains a null or out-of-vocabulary id.
    """
    decode_fn = partial(
        _decode_batch, ShippedFile.of(encoded_df.sparkSession, ranks_path)
    )
    return derive_columns(
        encoded_df, encoded_df["token_ids"], "decoded binary", decode_fn
    )


def encode_and_decode(
    docs_df: DataFrame, ranks_path: str, packed: bool = False
) -> DataFrame:
    """Apply `encode` then `decode` in a single pass, using one Python worker per task instead of two."""
    ranks = ShippedFile.of(docs_df.sparkSession, ranks_path)

    def encode_and_decode_batch(texts: pa.Array) -> list:
        ids, n_tokens = _encode_batch(ranks, packed, texts)
        return [ids, n_tokens, *_decode_batch(ranks, ids)]

    derived_schema = f"token_ids {ids_type(packed)}, n_tokens bigint, decoded binary"
    return derive_columns(
        docs_df,
        text_as_bytes(docs_df),
        derived_schema,
        encode_and_decode_batch,
        ["text"],
    )
