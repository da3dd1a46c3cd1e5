"""Arrow-backed memoization of per-word computations over batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_BYTES = 48 << 20

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Also includes the UTF-8 lead bytes of non-ASCII whitespace characters.
_MAY_START_SPACE = _IS_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def split_words(texts: pa.BinaryArray) -> pa.ListArray:
    """Split UTF-8 texts before the ASCII whitespace character that precedes a word. Zero-copy and lossless.

    A space stays attached to the following word, while any other such character becomes a separate element.
    """
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    spaces = np.flatnonzero(data[:-1] <= ord(" "))
    spaces = spaces[
        _IS_SPACE[data[spaces]]
        & ~_MAY_START_SPACE[data[1:][spaces]]
        & ~is_boundary[1:][spaces]
    ]
    is_boundary[spaces] = True
    is_boundary[spaces[data[spaces] != ord(" ")] + 1] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, text_offsets), words)


class WordCache:
    """Caches the result of `compute` per word, evicting all but the current batch once it exceeds `CACHE_BYTES`."""

    def __init__(
        self, compute: Callable[[list[bytes]], Sequence], result_type: pa.DataType
    ):
        self._compute = compute
        self._result_type = result_type
        self._known: list[tuple[pa.Array, pa.Array]] = []

    def results(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return a list of results for each text, one per word produced by `split_words`."""
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        return pa.ListArray.from_arrays(
            words.offsets, self._look_up(encoded.dictionary).take(encoded.indices)
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        cached_words = pa.chunked_array(
            [words for words, _ in self._known], pa.binary()
        )
        cached_results = pa.chunked_array(
            [results for _, results in self._known], self._result_type
        )
        positions = pc.index_in(cached_words, distinct_words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_results = pa.array(self._compute(new_words.to_pylist()), self._result_type)
        take_indices = np.empty(len(distinct_words), np.int32)
        take_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(distinct_words)
        )
        results = pa.concat_arrays(
            [*cached_results.filter(positions.is_valid()).chunks, new_results]
        ).take(take_indices)
        if cached_words.nbytes + cached_results.nbytes > CACHE_BYTES:
            self._known = [(distinct_words, results)]
        elif len(new_words):
            self._known.append((new_words, new_results))
        return results
