"""Exact substring deduplication: find and remove long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus would not fit on one machine, so Spark partitions the suffixes into small
buckets, colocating those with the same first `min_length` bytes (see `fragments`). Each bucket's enhanced suffix
array is scanned for maximal repeats and all their occurrences (see `suffix_array`). A repeat longer than its
fragments is emitted as overlapping segments that cover the same bytes, and `find_maximal_repeats` merges them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from leadhouse.llm.corpus import DOC_KEY_COLUMNS, select_keyed_texts, store
from leadhouse.llm.fragments import find_candidate_fragments
from leadhouse.llm.intervals import merge_intervals
from leadhouse.llm.suffix_array import (
    Fragment,
    Suffix,
    common_prefix_length,
    find_maximal_intervals,
    build_suffix_array,
)
from leadhouse.llm.tasks import flat_map
from leadhouse.operators.joins import lookup_join
from leadhouse.operators.shaping import union_all

MIN_LENGTH = 200
INITIAL_EXTENSION_BYTES = 64
_LAST_COPY_START = "start + (copies - 1) * stride"
# A `layout` identifies a set of (document, shift) pairs. A span is a byte range with identical content at each pair.
_SPAN_DDL = "layout string, begin int, end int"


def _find_bucket_repeats(
    bucket: list[dict], min_length: int
) -> Iterator[tuple[int, Sequence[Suffix]]]:
    """Find maximal repeats in a bucket of distinct fragments. Two entries represent any number of duplicates."""
    entries = [
        Fragment(row["content"], row["bytes"], row["offset"])
        for row in bucket
        for _ in range(row["entries"])
    ]
    return find_maximal_intervals(build_suffix_array(entries, min_length), min_length)


def _emit_repeat_segments(
    min_length: int, anchor: int, bucket: list[dict]
) -> Iterator[tuple]:
    for length, occurrences in _find_bucket_repeats(bucket, min_length):
        segment_hash = xxh3_128_digest(occurrences[0].data[:length])
        for content_id, start in {
            (suffix.content, suffix.start) for suffix in occurrences
        }:
            yield anchor, content_id, start, start + length, segment_hash


def _emit_covered_ranges(
    min_length: int, anchor: int, bucket: list[dict]
) -> Iterator[tuple]:
    """Emit the byte range covered by repeats in each fragment. All contain the anchor, so the range is contiguous."""
    ranges: dict[int, tuple[int, int]] = {}
    for length, occurrences in _find_bucket_repeats(bucket, min_length):
        for _, content_id, start, _ in occurrences:
            begin, end = ranges.get(content_id, (start, start))
            ranges[content_id] = min(begin, start), max(end, start + length)
    return (
        (anchor, content_id, *byte_range) for content_id, byte_range in ranges.items()
    )


def _scan_fragments(
    texts: DataFrame,
    min_length: int,
    emit: Callable[..., Iterator[tuple]],
    emit_ddl: str,
) -> DataFrame:
    """Join candidate fragments with the rows that `emit` produces for their anchor and content."""
    if min_length < 1:
        raise ValueError("min_length must be positive")
    fragments = find_candidate_fragments(texts, min_length)
    buckets = (
        fragments.groupBy("anchor", "content", "offset", "bytes")
        .agg(F.least(F.sum("copies"), F.lit(2)).alias("entries"))
        .groupBy("anchor")
        .agg(
            F.collect_list(F.struct("content", "bytes", "offset", "entries")).alias(
                "bucket"
            )
        )
        .where("size(bucket) > 1 OR bucket[0].entries > 1")
    )
    matches = store(
        flat_map(
            buckets,
            f"anchor bigint, content bigint, {emit_ddl}",
            partial(emit, min_length),
        )
    )
    return fragments.drop("bytes").join(matches, ["anchor", "content"])


def _cut(
    doc_id: int | None, text: bytes, covers: list[list[int]] | None
) -> Iterator[tuple]:
    removed_spans = merge_intervals(covers or [])
    boundaries = [0, *(offset for span in removed_spans for offset in span), len(text)]
    remaining_bytes = b"".join(
        text[begin:end] for begin, end in zip(boundaries[::2], boundaries[1::2])
    )
    yield doc_id, len(text), [tuple(span) for span in removed_spans], remaining_bytes


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes`, `removed` (merged byte ranges, as `start` and `end`) and
    `kept`. Matching operates on UTF-8 bytes, so `kept` is binary and may contain partial characters.

    Matches never cross document boundaries, but may occur and overlap within one document. All occurrences are
    removed, including the first, and duplicate rows count as separate occurrences. Null or empty texts produce an
    empty `kept`, and long texts are not truncated. IDs do not affect matching, other columns are ignored
    regardless of their names, and empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    covered_ranges = store(
        _scan_fragments(texts, min_length, _emit_covered_ranges, "begin int, end int")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.expr(
                f"collect_set(array(start + begin, {_LAST_COPY_START} + end)) AS covers"
            )
        )
    )
    return flat_map(
        lookup_join(texts, covered_ranges, *DOC_KEY_COLUMNS).drop("text_hash"),
        "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary",
        _cut,
    )


def _merge_overlapping_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge overlapping segments that share a layout. Return the merged spans and each layout's members."""
    min_starts = segments.groupBy("piece").agg(F.min("start").alias("begin"))
    shifted = store(
        lookup_join(segments, min_starts, "piece").withColumn(
            "shift", F.expr("start - begin")
        )
    )
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *DOC_KEY_COLUMNS, "shift").cast("decimal(38)"))
        for seed in range(2)
    ]
    layouts = store(
        shifted.groupBy("piece", "begin", "length")
        .agg(F.concat_ws(":", *hash_sums).alias("layout"))
        .groupBy("layout")
        .agg(
            F.min("piece").alias("piece"),
            F.expr("collect_list(array(begin, begin + length)) AS ranges"),
        )
    )
    spans = flat_map(
        layouts.select("layout", "ranges"),
        _SPAN_DDL,
        lambda layout, ranges: ((layout, *span) for span in merge_intervals(ranges)),
    )
    return store(spans), store(
        shifted.join(layouts, "piece").select("layout", *DOC_KEY_COLUMNS, "shift")
    )


def _extend_spans(
    texts: DataFrame, spans: DataFrame, members: DataFrame, max_extension: int
) -> DataFrame:
    """Extend each span by up to `max_extension` bytes in each direction, as long as all its occurrences match.

    The common prefix of all contexts equals that of their lexicographic minimum and maximum, which avoids
    collecting each group.
    """

    def extract_contexts(text: bytes, locations: list[dict]) -> Iterator[tuple]:
        for location in locations:
            begin = location["begin"] + location["shift"]
            end = location["end"] + location["shift"]
            before = text[max(begin - max_extension, 0) : begin][::-1]
            after = text[end : end + max_extension]
            yield location["layout"], location["begin"], location["end"], before, after

    def extend_span(
        layout: str, begin: int, end: int, *bounds: bytes
    ) -> Iterator[tuple]:
        left = common_prefix_length(*bounds[:2])
        right = common_prefix_length(*bounds[2:])
        yield layout, begin - left, end + right, max(left, right) < max_extension

    locations = (
        members.join(spans, "layout")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("layout", "begin", "end", "shift")).alias("places"))
    )
    occurrences = lookup_join(texts, locations, *DOC_KEY_COLUMNS, how="inner").select(
        "text", "places"
    )
    context_bounds = (
        flat_map(
            occurrences, f"{_SPAN_DDL}, before binary, after binary", extract_contexts
        )
        .groupBy("layout", "begin", "end")
        .agg(F.min("before"), F.max("before"), F.min("after"), F.max("after"))
    )
    return store(
        flat_map(context_bounds, f"{_SPAN_DDL}, is_maximal boolean", extend_span)
    )


def find_maximal_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Find maximal repeats of at least `min_length` bytes.

    Returns one row per occurrence: `group`, `length`, `doc_id` and `start`. A group's occurrences cannot all be
    extended left or right by the same byte. Every repeated substring of `min_length` bytes is contained in a group
    with exactly the same occurrences. A repeat made up entirely of more frequent repeats may be reported only as
    those repeats. Edge cases such as null texts and duplicate rows are handled as in `remove_repeats`.
    """
    texts = select_keyed_texts(docs)
    matches = _scan_fragments(
        texts, min_length, _emit_repeat_segments, "begin int, end int, piece binary"
    )
    matches = matches.withColumn(
        "start", F.expr(f"explode(sequence(start, {_LAST_COPY_START}, stride))")
    )
    segments = store(
        matches.selectExpr(
            "piece", *DOC_KEY_COLUMNS, "start + begin AS start", "end - begin AS length"
        )
    )
    pending, members = _merge_overlapping_segments(segments)
    maximal_spans = []
    max_extension = INITIAL_EXTENSION_BYTES
    while not maximal_spans or not pending.isEmpty():
        extended = _extend_spans(texts, pending, members, max_extension)
        maximal_spans.append(extended.where("is_maximal"))
        pending = extended.where("NOT is_maximal")
        max_extension = 16 * max_extension
    return lookup_join(
        members, union_all(maximal_spans).distinct(), "layout", how="inner"
    ).select(
        F.md5(F.concat_ws(":", "layout", "begin")).alias("group"),
        F.expr("end - begin AS length"),
        "doc_id",
        F.expr("begin + shift AS start"),
    )
