"""Near-duplicate document detection using SimHash, with pigeonring candidate pruning.

The 64 fingerprint bits are split into a ring of segments. If two fingerprints differ in at most `d` bits, there
is a starting segment from which every chain of consecutive segments differs by at most its proportional share of
`d` (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018). Spark buckets the
fingerprints by the chain's prefix, and the rest of the chain prunes candidate pairs before the Hamming check.

Identical fingerprints are deduplicated first. Buckets are split into tiles of bounded size, and each task emits
a spanning forest of the matches in its tiles instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from leadhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    join_on_doc_key,
    store,
    materialize_and_count,
    materialize_for_join,
)
from leadhouse.llm.tasks import derive_columns, map_chunks, map_partitions
from leadhouse.operators.graphs import connected_components
from leadhouse.operators.joins import lookup_join

FINGERPRINT_BITS = 64
HASH_SEED = 42
VOTE_BATCH_SIZE = 1 << 15
TILE_MEMBERS = 1024
COLLISIONS_PER_BUCKET = 32
EDGES_AT_ONCE = 500_000
BUCKET_COLUMNS = ["start", "mask", "key"]
EDGE_DDL = "a bigint, b bigint"


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit fingerprint whose bits are those set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `shingle_words` words
    is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, i, None) for i in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, VOTE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


@dataclass(frozen=True)
class SegmentRing:
    """Splits the fingerprint bits into `2 * max_distance + 1` segments, `key_segments` of which form a bucket key."""

    max_distance: int
    key_segments: int

    @classmethod
    def sized(cls, max_distance: int, num_fingerprints: int) -> SegmentRing:
        """Create a ring with keys long enough to limit bucket collisions. Key length does not affect the matches."""
        key_bits = log2(max(num_fingerprints / COLLISIONS_PER_BUCKET, 1))
        required_segments = ceil(key_bits * (2 * max_distance + 1) / FINGERPRINT_BITS)
        return cls(max_distance, min(max(required_segments, 3), max_distance + 1))

    @property
    def segments(self) -> int:
        """The number of segments in the ring."""
        return 2 * self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: range | tuple[int, ...]) -> int:
        """Return the bitmask covering the segments at the given offsets from `start`."""
        selected = {(start + offset) % self.segments for offset in offsets}
        return sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit * self.segments // FINGERPRINT_BITS in selected
        )

    def probes(self) -> list[tuple[int, int]]:
        """Return a (start, key mask) pair for each placement of the first equal segments in a chain within budget."""
        key_offsets = [
            offsets
            for offsets in combinations(
                range(min(2 * self.key_segments, self.segments)), self.key_segments
            )
            if all(
                offset - i <= self.budget(offset) for i, offset in enumerate(offsets)
            )
        ]
        return [
            (start, self.mask(start, offsets))
            for start in range(self.segments)
            for offsets in key_offsets
        ]

    def chains(self) -> list[tuple[np.ndarray, int]]:
        """Return the masks (indexed by start segment) and budget for each chain length shorter than the ring."""
        starts = range(self.segments)
        return [
            (
                np.array(
                    [self.mask(start, range(length)) for start in starts], np.uint64
                ),
                self.budget(length),
            )
            for length in range(1, self.segments)
        ]


class _UnionFind:
    """Vectorized union-find over a bounded array of values. The root of each set is its minimum value."""

    def __init__(self, values: np.ndarray):
        self._values, self._node = np.unique(values, return_inverse=True)
        self._root = np.arange(len(self._values))

    def roots(self, indices: np.ndarray) -> np.ndarray:
        return self._root[self._node[indices]]

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots(left) != self.roots(right)).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            endpoint_roots = self.roots(left), self.roots(right)
            np.minimum.at(
                self._root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def edges(self) -> list[np.ndarray]:
        is_child = self._root != np.arange(len(self._root))
        return [self._values[self._root[is_child]], self._values[is_child]]


def _link_tiles(
    chains: list[tuple[np.ndarray, int]], max_distance: int, tiles: pa.RecordBatch
) -> list[np.ndarray]:
    """Return a spanning forest of the matches within each tile, vectorized across tiles for each pair offset."""
    sizes = tiles["members"].value_lengths().to_numpy()
    members = tiles["members"].flatten().to_numpy()
    start = np.repeat(tiles["start"].to_numpy(), sizes)
    tile_end = np.repeat(np.cumsum(sizes), sizes)
    union_find = _UnionFind(members)
    bits = members.view(np.uint64)
    indices = np.arange(len(members))
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < tile_end[indices]]
        candidates = indices[
            union_find.roots(indices) != union_find.roots(indices + offset)
        ]
        diff_bits = bits[candidates] ^ bits[candidates + offset]
        for masks, budget in chains:
            within_budget = (
                np.bitwise_count(diff_bits & masks[start[candidates]]) <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        candidates = candidates[np.bitwise_count(diff_bits) <= max_distance]
        union_find.link(candidates, candidates + offset)
    return union_find.edges()


def _to_star_edges(edge_chunks: list[pa.RecordBatch]) -> list[np.ndarray]:
    endpoints = np.concatenate(
        [chunk[column].to_numpy() for column in ("a", "b") for chunk in edge_chunks]
    )
    union_find = _UnionFind(endpoints)
    union_find.link(*np.split(np.arange(len(endpoints)), 2))
    return union_find.edges()


def _contract_edges(partition: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Contract each batch of about `EDGES_AT_ONCE` edges into star graphs to reduce later join iterations."""
    buffer, num_edges = [], 0
    for chunk in partition:
        buffer.append(chunk)
        num_edges += chunk.num_rows
        if num_edges >= EDGES_AT_ONCE:
            yield _to_star_edges(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(buffer)


def _find_components(edges: DataFrame) -> DataFrame:
    edges, num_edges = materialize_and_count(edges)
    star_edges = map_partitions(
        edges.coalesce(num_edges // EDGES_AT_ONCE + 1), EDGE_DDL, _contract_edges
    )
    return connected_components(star_edges).toDF("fingerprint", "component")


def _assign_tile(size: Column) -> Column:
    return F.pmod(F.xxhash64("fingerprint", "mask"), F.ceil(size / TILE_MEMBERS)).alias(
        "tile"
    )


def _find_unresolved_tile_pairs(skewed: DataFrame, components: DataFrame) -> DataFrame:
    """Return the tile pairs to compare in skewed buckets, skipping pairs within a bucket's largest component."""
    labelled = skewed.join(components, "fingerprint", "left")
    labelled = store(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    sizes = labelled.groupBy(*BUCKET_COLUMNS, "component").count()
    largest = materialize_for_join(
        sizes.groupBy(*BUCKET_COLUMNS).agg(
            F.max(F.struct("count", "component")).alias("largest")
        )
    )
    in_largest = F.col("component") == F.col("largest.component")
    size = F.when(in_largest, F.col("largest.count")).otherwise(
        F.col("size") - F.col("largest.count")
    )
    tiles = store(
        labelled.join(largest, BUCKET_COLUMNS)
        .groupBy(*BUCKET_COLUMNS, in_largest.alias("settled"), _assign_tile(size))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    unresolved = tiles.where("NOT settled").selectExpr(
        *BUCKET_COLUMNS, "tile AS loose_tile", "members AS loose_members"
    )
    return (
        tiles.join(unresolved, BUCKET_COLUMNS)
        .where("settled OR loose_tile <= tile")
        .select("start", F.array_union("members", "loose_members").alias("members"))
        .repartition(
            int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")), "members"
        )
    )


def cluster_fingerprints(fingerprints: DataFrame, ring: SegmentRing) -> DataFrame:
    """Cluster distinct fingerprints, returning `fingerprint` and `component` for those with a near duplicate."""
    probes = [
        F.struct(
            F.lit(start).alias("start"),
            F.lit(np.uint64(mask).astype(np.int64)).alias("mask"),
        )
        for start, mask in ring.probes()
    ]
    keyed = fingerprints.select("fingerprint", F.inline(F.array(*probes)))
    keyed = keyed.withColumn("key", F.expr("fingerprint & mask"))
    skewed = materialize_for_join(
        keyed.groupBy(*BUCKET_COLUMNS)
        .agg(F.count("*").alias("size"))
        .where(f"size > {TILE_MEMBERS}")
    )
    tiles = (
        keyed.join(skewed, BUCKET_COLUMNS, "left")
        .groupBy(*BUCKET_COLUMNS, _assign_tile(F.col("size")))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where("size(members) > 1")
        .select("start", "members")
    )
    find_edges = partial(_link_tiles, ring.chains(), ring.max_distance)
    components = _find_components(map_chunks(tiles, EDGE_DDL, find_edges))
    if skewed.isEmpty():
        return components
    cross_tile_edges = map_chunks(
        _find_unresolved_tile_pairs(keyed.join(skewed, BUCKET_COLUMNS), components),
        EDGE_DDL,
        find_edges,
    )
    return _find_components(cross_tile_edges.union(components))


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's document key and `fingerprint`, with the smallest document key in its group as `first`."""
    if shingle_words < 1 or not 0 <= 2 * max_distance < FINGERPRINT_BITS:
        raise ValueError(
            "shingle_words must be positive, and max_distance between 0 and 31"
        )
    fingerprints = store(
        derive_columns(
            select_keyed_texts(docs),
            F.col("text"),
            "fingerprint bigint",
            lambda texts: [
                [simhash(text, shingle_words) for text in texts.to_pylist()]
            ],
            drop=["text"],
        )
    )
    nulls_last_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOC_KEY_COLUMNS)
    distinct, count = materialize_and_count(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first"))
    )
    labelled = distinct.join(
        cluster_fingerprints(distinct, SegmentRing.sized(max_distance, count)),
        "fingerprint",
        "left",
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return lookup_join(
        fingerprints,
        lookup_join(labelled.drop("first"), representatives, "component"),
        "fingerprint",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for each input row.

    Fingerprints match if their Hamming distance is at most `max_distance`. `component_id` is the smallest `doc_id`
    in the connected component, and is null only if every ID in it is null. Null texts and texts without words have
    fingerprint zero and are matched like any other. Long texts are not truncated. Rows that share an ID are
    fingerprinted independently. Other columns are ignored regardless of name, and empty input yields empty output.
    """
    return _with_group_representative(docs, shingle_words, max_distance).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate each group from `near_duplicate_groups`, keeping the row with the smallest ID (nulls last).

    Ties are broken by text hash. Among rows with the same ID and text, an arbitrary one is kept. All columns
    are preserved.
    """
    is_first = F.expr("doc_id <=> first.doc_id AND text_hash = first.text_hash").alias(
        "is_first"
    )
    key_counts = (
        _with_group_representative(docs, shingle_words, max_distance)
        .groupBy(*DOC_KEY_COLUMNS, is_first)
        .count()
    )
    duplicate_keys = materialize_for_join(key_counts.where("NOT is_first OR count > 1"))
    unique_docs = join_on_doc_key(docs, duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.where("is_first")
    if tied_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_on_doc_key(docs, tied_keys, "left_semi").dropDuplicates(["doc_id", "text"])
    )
