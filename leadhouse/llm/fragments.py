"""Split a corpus into fragments, bucketed so that identical byte windows land in the same small bucket.

A window's *anchor* is its minimizer: the fixed-length substring with the smallest hash (Roberts et al., "Reducing
storage requirements for biological sequence comparison", 2004). A *fragment* is the text covered by consecutive
windows that share an anchor. Identical windows have identical anchors, so a fragment whose anchor occurs only
once contains no duplicate windows.

Identical fragments are deduplicated by a downstream aggregation. A skewed bucket with too many distinct fragments,
such as at the boundary of a frequent passage, is split again using longer anchors, if necessary until each window
is its own anchor. No windows are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_DDL,
    store,
    materialize_for_join,
)
from leadhouse.llm.tasks import flat_map, map_chunks
from leadhouse.operators.joins import lookup_join
from leadhouse.operators.shaping import union_all

BUCKET_FRAGMENTS = 512
BLOCK_WINDOWS = 1 << 15
# `offset` is the anchor's position in the fragment. `copies` counts consecutive duplicates caused by periodic text.
_PLACEMENT_DDL = "start int, length int, copies int, offset int, anchor bigint"
_FRAGMENT_DDL = f"{DOC_KEY_DDL}, {_PLACEMENT_DDL}, bytes binary"
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _reduce_sliding_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    word_size = min(length, 8)
    words = np.ndarray(
        len(data) - word_size + 1, "<u8", data + bytes(8), strides=(1,)
    ) & np.uint64(256**word_size - 1)
    return (
        _reduce_sliding_windows(
            _mix_bits(words),
            word_size,
            length,
            lambda left, right: _mix_bits(left) + right,
        )
        * _HASH_MULTIPLIER
    )


def _collapse_consecutive_duplicates(
    block: bytes, placements: np.ndarray
) -> np.ndarray:
    """Run-length encode identical consecutive fragments, keeping the first placement and the number of copies."""
    start, length, _, _, anchor = placements.T
    candidate_idx = np.flatnonzero(
        (anchor[1:] == anchor[:-1]) & (length[1:] == length[:-1])
    )
    if not len(candidate_idx):
        return placements
    adjacent_pairs = zip(
        start[candidate_idx].tolist(),
        start[candidate_idx + 1].tolist(),
        length[candidate_idx].tolist(),
    )
    is_first = np.ones(len(placements), bool)
    is_first[candidate_idx + 1] = [
        block[a : a + size] != block[b : b + size] for a, b, size in adjacent_pairs
    ]
    collapsed = placements[is_first]
    collapsed[:, 2] = np.diff(np.flatnonzero(is_first), append=len(placements))
    return collapsed


def locate_fragments(data: bytes, window: int, anchor_length: int) -> np.ndarray:
    """Return one (start, length, copies, offset, anchor hash) row per fragment of `data`."""
    results = [np.empty((0, 5), np.int64)]
    block_start = 0
    while block_start + window <= len(data):
        block = data[block_start : block_start + BLOCK_WINDOWS + 2 * window]
        hashes = _hash_substrings(block, anchor_length)
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _reduce_sliding_windows(
            sort_keys, 1, window - anchor_length + 1, np.minimum
        )
        # The last fragment may cross the block boundary, so the next block starts with that fragment.
        last_end = [len(minimizers)] if block_start + len(block) == len(data) else []
        bounds = np.concatenate(
            [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, last_end]
        ).astype(np.int64)
        start = bounds[:-1]
        anchor_pos = (minimizers[start] & _POSITION_MASK).view(np.int64)
        length = bounds[1:] - start + window - 1
        anchor = hashes[anchor_pos].view(np.int64)
        placements = _collapse_consecutive_duplicates(
            block,
            np.array(
                [start, length, np.ones_like(start), anchor_pos - start, anchor]
            ).T,
        )
        placements[:, 0] += block_start
        results.append(placements)
        block_start += int(bounds[-1])
    return np.concatenate(results)


def _locate_fragments_batch(
    window: int, anchor_length: int, texts: pa.RecordBatch
) -> list:
    placements = [
        locate_fragments(text, window, anchor_length)
        for text in texts["text"].to_pylist()
    ]
    row_indices = np.repeat(
        np.arange(len(placements)),
        [len(doc_placements) for doc_placements in placements],
    )
    return [
        *(texts[name].take(row_indices) for name in DOC_KEY_COLUMNS),
        *np.concatenate(placements).T,
    ]


def _extract_fragments(
    doc_id: int | None, text_hash: int, text: bytes, placements: list[list[int]]
) -> Iterator[tuple]:
    for start, length, *rest in placements:
        yield doc_id, text_hash, start, length, *rest, text[start : start + length]


def _subdivide_fragments(
    fragments: DataFrame, window: int, max_offset: int
) -> DataFrame:
    """Split fragments into groups of at most `max_offset + 1` windows, by the anchor's offset in each window.

    The substring shared by all windows in a group becomes its new anchor.
    """
    group_size = max_offset + 1
    return (
        fragments.selectExpr(
            "*",
            f"explode(sequence((offset - length + {window}) DIV {group_size}, offset DIV {group_size})) AS n",
        )
        .selectExpr("*", f"int(offset - n * {group_size}) AS anchor_at")
        .selectExpr(
            "*",
            f"greatest(anchor_at - {max_offset}, 0) AS begin",
            f"least(anchor_at + {window}, length) AS end",
        )
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "start + begin AS start",
            "copies",
            "stride",
            "anchor_at - begin AS offset",
            f"xxhash64(anchor, n, substring(bytes, anchor_at + 1, {window - max_offset})) AS anchor",
            "substring(bytes, begin + 1, end - begin) AS bytes",
            "end - begin AS length",
        )
    )


def find_candidate_fragments(texts: DataFrame, window: int) -> DataFrame:
    """Return fragments that may contain a duplicate window, bucketed by `anchor`.

    `texts` is the output of `select_keyed_texts`. Each result row has the document key, the placement columns,
    the fragment's `bytes`, and their hash as `content`. Consecutive `copies` start `stride` bytes apart. No anchor
    has more than `BUCKET_FRAGMENTS` distinct `content` values.
    """
    max_offset = 2 * window // 3
    placements = store(
        map_chunks(
            texts,
            f"{DOC_KEY_DDL}, {_PLACEMENT_DDL}",
            partial(_locate_fragments_batch, window, window - max_offset),
        )
    )
    repeated_anchors = store(
        placements.groupBy("anchor")
        .agg(F.sum("copies").alias("total"))
        .where("total > 1")
        .select("anchor")
    )
    candidates = store(
        placements.join(repeated_anchors, "anchor", "left_semi")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.collect_set(
                F.array("start", "length", "copies", "offset", "anchor")
            ).alias("placements")
        )
    )
    extracted = flat_map(
        lookup_join(texts, candidates, *DOC_KEY_COLUMNS, how="inner"),
        _FRAGMENT_DDL,
        _extract_fragments,
    )
    pending = extracted.withColumn("stride", F.col("length") - (window - 1))
    completed = []
    while True:
        fragments = store(pending.withColumn("content", F.xxhash64("bytes")))
        bucket_sizes = fragments.groupBy("anchor").agg(
            F.count_distinct("content").alias("size")
        )
        skewed_anchors = (
            materialize_for_join(
                bucket_sizes.where(F.col("size") > BUCKET_FRAGMENTS).select("anchor")
            )
            if max_offset
            else None
        )
        if skewed_anchors is None or skewed_anchors.isEmpty():
            return union_all([*completed, fragments])
        completed.append(fragments.join(skewed_anchors, "anchor", "left_anti"))
        max_offset //= 4
        pending = _subdivide_fragments(
            fragments.join(skewed_anchors, "anchor", "left_semi"), window, max_offset
        )
