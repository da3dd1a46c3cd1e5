"""WordPiece token counting in a single pass over each word, without materializing the tokens.

Greedy longest-match tokenization normally backtracks after every piece. Here the vocabulary trie has failure
links, and each node stores the number of pieces emitted when its link is followed (Song et al., "Fast
WordPiece tokenization", 2021), so each character is read once and only a counter is updated.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from leadhouse.llm.corpus import text_as_bytes
from leadhouse.llm.tasks import ShippedFile, derive_columns
from leadhouse.llm.word_cache import WordCache

CONTINUATION_MARK = "##"
WORD_START_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Each punctuation mark, symbol and Han character counts as a separate word.
WORD = regex.compile(r"[^\s\p{P}\p{S}\p{Han}]+|\S")

_COUNTS_TYPE = pa.struct(
    {"n_words": pa.int32(), "n_tokens": pa.int32(), "n_unknown": pa.int32()}
)
_START, _CONTINUE = 0, 1


class PieceCounter:
    """A longest-match automaton that counts pieces, built from word-initial and continuation pieces."""

    def __init__(self, initial_pieces: Iterable[str], continuations: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_START, piece) for piece in initial_pieces}
        terminal_nodes |= {self._insert(_CONTINUE, piece) for piece in continuations}
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_START, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for symbol, node in self._edges[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _CONTINUE, 1
                else:
                    self._failure[node], num_pieces = self._walk(
                        self._failure[parent], symbol
                    )
                    self._popped[node] = self._popped[parent] + num_pieces
                queue.append(node)

    def _insert(self, node: int, piece: str) -> int:
        for symbol in piece:
            node = self._edges[node].setdefault(symbol, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _walk(self, node: int | None, symbols: str) -> tuple[int | None, int]:
        """Consume `symbols` and return the node reached (None if matching fails) and the number of pieces emitted."""
        edges, num_pieces = self._edges, 0
        for symbol in symbols:
            while node is not None and symbol not in edges[node]:
                node, num_pieces = self._failure[node], num_pieces + self._popped[node]
            if node is None:
                break
            node = edges[node][symbol]
        return node, num_pieces

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or None if greedy matching cannot tokenize it."""
        node, num_pieces = self._walk(_START, word)
        while node not in (_CONTINUE, None):
            node, num_pieces = self._failure[node], num_pieces + self._popped[node]
        return None if node is None else num_pieces


def parse_pieces(content: bytes, is_model: bool) -> tuple[list[str], list[str]]:
    """Parse word-initial and continuation pieces from a SentencePiece model or a list with one piece per line.

    SentencePiece can emit a standalone space before any character, so in a model every single-character piece
    can also start a word.
    """
    if not is_model:
        pieces = content.decode().split()
        continuations = [
            piece.removeprefix(CONTINUATION_MARK)
            for piece in pieces
            if piece.startswith(CONTINUATION_MARK)
        ]
        return [
            piece for piece in pieces if not piece.startswith(CONTINUATION_MARK)
        ], continuations
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    special_token_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    initial_pieces = [piece[1:] for piece in pieces if piece[0] == WORD_START_MARK]
    continuations = [piece for piece in pieces if piece[0] != WORD_START_MARK]
    return [
        *filter(None, initial_pieces),
        *(piece for piece in continuations if len(piece) == 1),
    ], continuations


@lru_cache(maxsize=1)
def _build_count_cache(vocabulary: ShippedFile, is_model: bool) -> WordCache:
    counter = PieceCounter(*parse_pieces(vocabulary.content.value, is_model))

    def count_span(span: bytes) -> tuple[int, int, int]:
        counts = list(map(counter.count, WORD.findall(span.decode(errors="replace"))))
        num_unknown = counts.count(None)
        return len(counts), sum(filter(None, counts)) + num_unknown, num_unknown

    return WordCache(lambda spans: list(map(count_span, spans)), _COUNTS_TYPE)


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Replace `text` with per-row `n_words`, `n_tokens` and `n_unknown`, overwriting columns with those names.

    Matching is case-sensitive. A word that cannot be tokenized is unknown and counts as one token. Words and texts
    are not truncated, and a null or empty text has zero counts. Duplicate rows are counted independently, other
    columns pass through, and empty input yields empty output. The vocabulary is a SentencePiece `.model` file or
    a list of pieces; see `parse_pieces`.
    """
    vocabulary = ShippedFile.of(docs.sparkSession, vocabulary_path)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        span_counts = _build_count_cache(
            vocabulary, vocabulary_path.endswith(".model")
        ).results(texts)
        return [
            np.diff(np.append(0, np.cumsum(field))[span_counts.offsets])
            for field in span_counts.values.flatten()
        ]

    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNTS_TYPE.names)
    return derive_columns(docs, text_as_bytes(docs), counts_ddl, count_batch, ["text"])
