"""Detect benchmark items in a training corpus, including edited or reworded copies.

Word n-grams from the corpus are joined to the benchmark n-grams. Each shared n-gram identifies a candidate
passage, which is aligned with the item at the word level (Smith and Waterman, 1981).

Every n-gram is used as a seed regardless of its frequency, so each result depends only on the document and the
item. Alignment is skipped only when a passage contains too few of the item's words to reach the score threshold.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from leadhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_DDL,
    text_as_bytes,
    select_keyed_texts,
    join_on_doc_key,
    store,
    materialize_for_join,
)
from leadhouse.llm.intervals import merge_intervals
from leadhouse.llm.tasks import flat_map
from leadhouse.operators.joins import lookup_join

MATCH, MISMATCH, GAP = 2, -1, -1
# The filter prunes most corpus n-grams before the join and is capped at 32 MB. Saturation only adds false positives.
FILTER_BITS_PER_NGRAM = 1024
MAX_FILTER_BITS = 1 << 28
# Chinese and Japanese are written without spaces, so each of their characters counts as a word.
_WORD = re.compile(r"[^\W\u3040-\u9fff]+|\w")
_NGRAM_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


@dataclass(frozen=True)
class LeakCriteria:
    """Seed length and score thresholds for leak detection.

    A seed is any sequence of `seed_words` consecutive words shared by a document and an item.

    A leak must reach both `min_score`, as a fraction of an exact copy's score, and the score of `min_words`
    matching words (or of the whole item, if shorter). An alignment that reaches the score of `enough_words`
    matching words is a leak regardless of item length.
    """

    seed_words: int = 3
    min_score: float = 0.5
    min_words: int = 8
    enough_words: int = 20

    def needed_points(self, item_length: int) -> float:
        """Return the minimum alignment score for a leak of an item with `item_length` words."""
        return MATCH * min(
            max(self.min_score * item_length, self.min_words),
            self.enough_words,
            item_length,
        )


def hash_words(text: bytes) -> np.ndarray:
    """Hash each word after Unicode normalization and case folding, ignoring punctuation."""
    words = _WORD.findall(
        unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    )
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    ).view(np.int64)


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    ngrams = words
    for n in range(1, length):
        ngrams = ngrams[:-1] * _NGRAM_HASH_MULTIPLIER + words[n:]
    return ngrams


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment as (score, item end, passage end), keeping one matrix row in memory."""
    gap_costs = -GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
            ),
            0,
        )
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = int(row[passage_end]), item_end, passage_end
    return best


def _build_ngram_filter(ngrams: DataFrame) -> np.ndarray:
    """Build a bitset indexed by the low bits of each `gram` hash, packed into 64-bit words."""
    num_bits = min(
        1 << (max(ngrams.count(), 1) * FILTER_BITS_PER_NGRAM).bit_length(),
        MAX_FILTER_BITS,
    )
    bitmasks = (
        ngrams.groupBy(F.expr(f"shiftright(gram & {num_bits - 1}, 6) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(gram & 63))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitset


def _probe_ngram_filter(
    gram_filter: Broadcast,
    seed_words: int,
    doc_id: int | None,
    text_hash: int,
    text: bytes,
) -> Iterator[tuple]:
    """Yield the document key, hash and word position of each n-gram that passes the filter."""
    ngrams = _hash_ngrams(hash_words(text), seed_words)
    bitset = gram_filter.value
    positions = np.flatnonzero(
        bitset[(ngrams >> 6) & (len(bitset) - 1)] >> (ngrams & 63) & 1
    )
    for hit in zip(ngrams[positions].tolist(), positions.tolist()):
        yield doc_id, text_hash, *hit


def alignment_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the alignment score: the best span's score when word order is ignored."""
    sorted_item = np.sort(item)
    in_item = sorted_item.searchsorted(passage, "right") > sorted_item.searchsorted(
        passage
    )
    prefix_sums = np.concatenate(
        [[0], np.where(in_item, MATCH, max(MISMATCH, GAP)).cumsum()]
    )
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _align_candidates(
    criteria: LeakCriteria,
    doc_id: int | None,
    text_hash: int,
    text: bytes,
    candidates: list[dict],
) -> Iterator[tuple]:
    """Align each candidate item with the passages around its seeds and yield its best alignment if it is a leak."""
    words = hash_words(text)
    for candidate in candidates:
        item = np.frombuffer(candidate["words"], np.int64)
        threshold = criteria.needed_points(len(item))
        # A leak spans at most the item length plus the insertions possible before the score falls below the threshold.
        max_span = len(item) + int((MATCH * len(item) - threshold) / -GAP)
        passages = merge_intervals(
            (max(pos - max_span, 0), pos + max_span) for pos in candidate["places"]
        )
        alignments = (
            (*smith_waterman(item, words[start:end]), start)
            for start, end in passages
            if alignment_upper_bound(item, words[start:end]) >= threshold
        )
        score, item_end, passage_end, start = max(
            alignments, key=lambda alignment: alignment[0], default=(0, 0, 0, 0)
        )
        if score >= threshold:
            end = start + passage_end
            _, _, aligned_length = smith_waterman(
                item[:item_end][::-1], words[start:end][::-1]
            )
            yield doc_id, text_hash, candidate["item"], score / (
                MATCH * len(item)
            ), end - aligned_length, end


def _find_leaks_by_doc_key(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria
) -> tuple[DataFrame, DataFrame]:
    """Return leaks by document key and `item` (a hash of the item's words), and the `item` to `item_id` mapping."""

    def tokenize_item(item_id: int | None, text: bytes) -> Iterator[tuple]:
        words = hash_words(text)
        yield item_id, words.tobytes(), np.unique(
            _hash_ngrams(words, criteria.seed_words)
        )

    texts = benchmark.select(
        benchmark["item_id"].cast("bigint"), text_as_bytes(benchmark).alias("text")
    )
    items = flat_map(
        texts, "item_id bigint, words binary, grams array<bigint>", tokenize_item
    )
    items = store(items.withColumn("item", F.xxhash64("words")))
    item_ngrams = materialize_for_join(
        items.select("item", F.explode("grams").alias("gram")).distinct()
    )

    find_hits = partial(
        _probe_ngram_filter,
        docs.sparkSession.sparkContext.broadcast(_build_ngram_filter(item_ngrams)),
        criteria.seed_words,
    )
    hits = store(
        flat_map(
            select_keyed_texts(docs),
            f"{DOC_KEY_DDL}, gram bigint, place int",
            find_hits,
        )
    )
    seed_matches = hits.join(item_ngrams, "gram")
    pairs = store(
        seed_matches.groupBy(*DOC_KEY_COLUMNS, "item").agg(
            F.collect_set("place").alias("places")
        )
    )
    candidates = (
        lookup_join(pairs, items.select("item", "words").distinct(), "item")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("item", "words", "places")).alias("candidates"))
    )
    candidate_docs = join_on_doc_key(
        docs,
        materialize_for_join(pairs.select(*DOC_KEY_COLUMNS).distinct()),
        "left_semi",
    )
    leaks = flat_map(
        lookup_join(
            select_keyed_texts(candidate_docs),
            candidates,
            *DOC_KEY_COLUMNS,
            how="inner",
        ),
        f"{DOC_KEY_DDL}, item bigint, score double, word_start int, word_end int",
        partial(_align_candidates, criteria),
    )
    return leaks, items.select("item", "item_id").distinct()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per document and leaked item. `benchmark` must have `item_id` and `text` columns.

    The output has `doc_id`, `item_id`, `score` (1 for an exact copy), and the aligned word range from
    `word_start` to `word_end` (exclusive). Ties go to the first passage. Texts are searched in full. Null texts,
    empty texts and items shorter than a seed never match. Duplicate rows in either input count once, and null IDs
    are included. Other columns are ignored regardless of name. The result is empty if either input is empty.
    """
    leaks, item_ids = _find_leaks_by_doc_key(docs, benchmark, criteria)
    return lookup_join(leaks.distinct(), item_ids, "item").select(
        "doc_id", "item_id", "score", "word_start", "word_end"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop rows flagged by `find_leaks`, keeping all columns. Rows that share an ID are evaluated independently."""
    leaks, _ = _find_leaks_by_doc_key(docs, benchmark, criteria)
    return join_on_doc_key(
        docs,
        materialize_for_join(leaks.select(*DOC_KEY_COLUMNS).distinct()),
        "left_anti",
    )
