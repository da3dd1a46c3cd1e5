import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from leadhouse.llm import fragments, repeats
from leadhouse.llm.corpus import select_keyed_texts
from leadhouse.llm.suffix_array import Suffix, find_maximal_intervals
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_corpus, random_text


def reference_remove_repeats(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[n : n + min_length]
        for text in texts
        for n in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for n in range(len(text) - min_length + 1):
            if window_counts[text[n : n + min_length]] > 1:
                removal_mask[n : n + min_length] = b"x" * min_length
        removed_spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(text), removed_spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_removes_exactly(spark, rows, min_length):
    result = repeats.remove_repeats(make_corpus(spark, rows), min_length).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in result
    ]
    assert_same_rows(actual, reference_remove_repeats(rows, min_length))


def generate_repetitive_rows(seed):
    """Generate near-duplicates, a passage in many contexts, periodic text and random repeats over a small alphabet."""
    rng = random.Random(seed)

    def make_noise(size, alphabet="abcdefgh"):
        return "".join(rng.choices(alphabet, k=size))

    original = make_noise(400)
    passage = make_noise(45)
    texts = [
        original[:pos] + make_noise(2) + original[pos + 3 :]
        for pos in rng.sample(range(400), 8)
    ]
    texts += [
        make_noise(rng.randint(0, 30), "ab")
        + passage
        + make_noise(rng.randint(0, 30), "ab")
        for _ in range(40)
    ]
    texts += [
        original + passage + original,
        "z" * 90,
        "q" + "xyz" * 40 + "q",
        make_noise(2000, "ab"),
        make_noise(23) * 2,
    ]
    return list(enumerate(texts))


def occurrences(texts, substring):
    return {
        (n, pos)
        for n, text in texts.items()
        for pos in range(len(text))
        if text.startswith(substring, pos)
    }


def test_removal_matches_brute_force_reference(spark, sample_rows, odd_rows):
    long_text = odd_rows[-1][1]
    boundary_rows = [
        (1, random_text(7, 100).encode()[:size].decode(errors="ignore"))
        for size in (199, 199, 200, 201)
    ]
    assert_removes_exactly(
        spark,
        [
            *sample_rows,
            *odd_rows,
            *boundary_rows,
            (2, long_text[30_000:70_000]),
            (3, "-" * 100_000),
        ],
        200,
    )


@pytest.mark.parametrize("length, bucket_fragments", [(24, 512), (24, 2), (1, 512)])
def test_removal_is_exact_regardless_of_bucket_size(
    spark, monkeypatch, length, bucket_fragments
):
    monkeypatch.setattr(fragments, "BUCKET_FRAGMENTS", bucket_fragments)
    assert_removes_exactly(spark, generate_repetitive_rows(1), length)


def test_buckets_do_not_exceed_size_limit(spark, monkeypatch):
    monkeypatch.setattr(fragments, "BUCKET_FRAGMENTS", 4)
    fragments_df = fragments.find_candidate_fragments(
        select_keyed_texts(make_corpus(spark, generate_repetitive_rows(2))), 24
    )
    assert (
        fragments_df.groupBy("anchor")
        .agg(F.count_distinct("content").alias("size"))
        .where("size > 4")
        .isEmpty()
    )


def test_fragments_span_many_windows():
    text = random_text(6, 20_000).encode()
    assert len(fragments.locate_fragments(text, 200, 67)) < len(text) / 60


def test_fragment_boundaries_are_independent_of_block_size(monkeypatch):
    text = random_text(5, 3000).encode()
    expected = fragments.locate_fragments(text, 50, 17)
    monkeypatch.setattr(fragments, "BLOCK_WINDOWS", 7)
    assert fragments.locate_fragments(text, 50, 17).tolist() == expected.tolist()


def test_stack_scan_finds_each_maximal_repeat_with_all_occurrences():
    rng = random.Random(3)
    for text in (bytes(rng.choices(b"ab", k=40)) for _ in range(50)):
        expected = {}
        for substring in {
            text[start:end] for start in range(40) for end in range(start + 3, 41)
        }:
            starts = {pos for _, pos in occurrences({0: text}, substring)}
            left_contexts, right_contexts = (
                {text[max(pos + offset, 0) : pos + offset + 1] for pos in starts}
                for offset in (-1, len(substring))
            )
            if len(left_contexts) > 1 and len(right_contexts) > 1:
                expected[substring] = starts
        suffixes = sorted(
            Suffix(text[n:], 0, n, text[n - 1] if n else -1) for n in range(40)
        )
        actual = [
            (group[0].data[:length], {s.start for s in group})
            for length, group in find_maximal_intervals(suffixes, 3)
        ]
        assert dict(actual) == expected and len(actual) == len(expected)


def test_groups_are_maximal_and_complete(spark, monkeypatch):
    monkeypatch.setattr(fragments, "BUCKET_FRAGMENTS", 16)
    texts = dict(generate_repetitive_rows(4))
    groups = defaultdict(list)
    for row in repeats.find_maximal_repeats(
        make_corpus(spark, list(texts.items())), 24
    ).collect():
        groups[row.group, texts[row.doc_id][row.start : row.start + row.length]].append(
            (row.doc_id, row.start)
        )
    assert (
        len({group_id for group_id, _ in groups})
        == len({substring for _, substring in groups})
        == len(groups)
    )

    covered_windows = set()
    for (_, substring), locations in groups.items():
        assert (
            sorted(locations) == sorted(occurrences(texts, substring))
            and len(locations) > 1
        )
        for offset in (-1, len(substring)):
            assert (
                len(
                    {
                        texts[n][max(pos + offset, 0) : pos + offset + 1] or (n, pos)
                        for n, pos in locations
                    }
                )
                > 1
            )
        covered_windows |= {
            (substring[n : n + 24], len(locations)) for n in range(len(substring) - 23)
        }
    window_counts = Counter(
        text[n : n + 24] for text in texts.values() for n in range(len(text) - 23)
    )
    assert {
        (window, count) for window, count in window_counts.items() if count > 1
    } <= covered_windows


def test_empty_corpus_returns_no_repeats(spark):
    assert repeats.remove_repeats(make_corpus(spark, [])).collect() == []
    assert repeats.find_maximal_repeats(make_corpus(spark, [])).collect() == []
