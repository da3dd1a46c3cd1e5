"""Tests for benchmark decontamination. The benchmark items and their edited copies are synthetic."""

import random

import numpy as np

from leadhouse.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    LeakCriteria,
    drop_contaminated,
    find_leaks,
    alignment_upper_bound,
    smith_waterman,
    hash_words,
)
from leadhouse.llm.queries import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_corpus, random_text

BENCHMARK_ITEM = random_text(100, 40).replace(".", "").split()


def reference_score(item, passage):
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal_score = scores[i - 1][j - 1] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            scores[i][j] = max(
                0, diagonal_score, scores[i - 1][j] + GAP, scores[i][j - 1] + GAP
            )
    return max(map(max, scores))


def embed_in_random_text(words, seed=0, before=24):
    return (
        f"{random_text(seed, before)} {' '.join(words)} {random_text(seed + 1000, 30)}"
    )


def items(spark, rows):
    return make_corpus(spark, rows, key="item_id")


def test_smith_waterman_scores_match_reference():
    rng = random.Random(0)
    for _ in range(300):
        item, passage = (rng.choices(range(4), k=rng.randint(0, 25)) for _ in range(2))
        assert smith_waterman(np.array(item), np.array(passage))[0] == reference_score(
            item, passage
        )


def test_alignment_score_never_exceeds_upper_bound():
    rng = random.Random(0)
    for _ in range(1000):
        item, passage = (
            rng.choices(range(rng.randint(1, 30)), k=rng.randint(0, 25))
            for _ in range(2)
        )
        assert alignment_upper_bound(
            np.array(item), np.array(passage)
        ) >= reference_score(item, passage)


def test_leaks_match_all_pairs_alignment(spark, sample_rows, sample_dir):
    benchmark_df = read_table(spark, sample_dir("sf0.001"), "benchmark")
    hashed_items = [
        (row.item_id, hash_words(row.text.encode())) for row in benchmark_df.collect()
    ]
    expected = [
        (doc_id, item_id, raw_score / (MATCH * len(item)))
        for doc_id, words in (
            (doc_id, hash_words(text.encode())) for doc_id, text in sample_rows
        )
        for item_id, item in hashed_items
        if (raw_score := smith_waterman(item, words)[0])
        >= LeakCriteria().needed_points(len(item))
    ]
    assert expected
    assert_same_rows(
        find_leaks(make_corpus(spark, sample_rows), benchmark_df).select(
            "doc_id", "item_id", "score"
        ),
        expected,
    )


def test_detects_edited_copies_and_ignores_short_overlaps(spark, odd_rows):
    doc_rows = [
        (1, embed_in_random_text(BENCHMARK_ITEM)),
        (1, embed_in_random_text(BENCHMARK_ITEM)),
        (2, embed_in_random_text([word.upper() + "," for word in BENCHMARK_ITEM])),
        (
            3,
            embed_in_random_text(
                [
                    "other" if n % 5 == 2 else word
                    for n, word in enumerate(BENCHMARK_ITEM)
                ]
            ),
        ),
        (
            4,
            embed_in_random_text(
                [
                    *BENCHMARK_ITEM[:10],
                    "two",
                    "more",
                    *BENCHMARK_ITEM[10:25],
                    *BENCHMARK_ITEM[27:],
                ]
            ),
        ),
        (5, embed_in_random_text(BENCHMARK_ITEM[:7])),
        (6, embed_in_random_text(BENCHMARK_ITEM[::-1])),
        (None, embed_in_random_text(BENCHMARK_ITEM, before=50_000)),
    ]
    benchmark_df = items(
        spark,
        [
            (7, " ".join(BENCHMARK_ITEM)),
            (7, " ".join(BENCHMARK_ITEM)),
            (8, None),
            (9, ""),
            (10, "two words"),
        ],
    )
    expected = [
        (1, 7, 1.0, 24, 64),
        (2, 7, 1.0, 24, 64),
        (3, 7, (32 * 2 - 8) / 80, 24, 64),
        (4, 7, (38 * 2 - 4) / 80, 24, 64),
        (None, 7, 1.0, 50_000, 50_040),
    ]
    assert_same_rows(
        find_leaks(make_corpus(spark, doc_rows + odd_rows), benchmark_df), expected
    )


def test_drops_frequent_edited_copies_but_keeps_preamble_only_matches(spark):
    preamble = "which of the following is true".split()
    benchmark_rows = [
        (n, " ".join(preamble) + " " + random_text(n + 500, 30)) for n in range(20)
    ] + [(None, " ".join(BENCHMARK_ITEM))]
    edited_item = [
        "other" if n % 8 == 0 else word for n, word in enumerate(BENCHMARK_ITEM)
    ]
    clean_rows = [(n, embed_in_random_text(preamble, n)) for n in range(50)] + [
        (None, None),
        (None, None),
        (1, ""),
    ]
    docs_df = make_corpus(
        spark,
        clean_rows + [(n, embed_in_random_text(edited_item, n)) for n in range(90)],
    )
    decontaminated_df = drop_contaminated(docs_df, items(spark, benchmark_rows))
    assert decontaminated_df.columns == docs_df.columns
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    rows = [(1, " ".join(BENCHMARK_ITEM))]
    assert find_leaks(make_corpus(spark, []), items(spark, rows)).collect() == []
    assert drop_contaminated(make_corpus(spark, rows), items(spark, [])).count() == 1


def test_detects_passage_or_template_shared_by_many_items(spark):
    passage = random_text(200, 60).split()

    def make_problem(n):
        return [
            f"{n}x{pos}" if pos in (8, 20, 32) else word
            for pos, word in enumerate(BENCHMARK_ITEM)
        ]

    questions = [
        (n, " ".join(passage) + " " + random_text(n + 300, 12)) for n in range(9)
    ]
    problems = [(n, " ".join(make_problem(n))) for n in range(10, 19)]
    docs_df = make_corpus(
        spark,
        [
            (1, embed_in_random_text(passage)),
            (2, embed_in_random_text(make_problem(99))),
            (3, embed_in_random_text(passage[:10])),
        ],
    )
    leaks_df = find_leaks(docs_df, items(spark, questions + problems)).select(
        "doc_id", "item_id", "score"
    )
    assert_same_rows(
        leaks_df,
        [(1, n, 120 / 144) for n, _ in questions]
        + [(2, n, 71 / 80) for n, _ in problems],
    )


def test_detects_all_leaks_among_many_distinct_edited_copies(spark):
    rng = random.Random(0)
    item = hash_words(" ".join(BENCHMARK_ITEM).encode())
    copies = [
        [f"edit{n}" if rng.random() < 0.2 else word for word in BENCHMARK_ITEM]
        for n in range(1000)
    ]
    # Each of these copies preserves exactly one word trigram from the item.
    copies += [
        [
            (
                "edit"
                if pos % 3 == (2 if pos < trigram_start else 0) and pos != trigram_start
                else word
            )
            for pos, word in enumerate(BENCHMARK_ITEM)
        ]
        for trigram_start in range(0, 36, 3)
    ]
    doc_rows = [(n, embed_in_random_text(copy, n)) for n, copy in enumerate(copies)]
    scores = [
        (n, smith_waterman(item, hash_words(text.encode()))[0] / 80)
        for n, text in doc_rows
    ]
    leaks_df = find_leaks(
        make_corpus(spark, doc_rows), items(spark, [(1, " ".join(BENCHMARK_ITEM))])
    ).select("doc_id", "score")
    assert_same_rows(leaks_df, [(n, score) for n, score in scores if score >= 0.5])


def test_fully_aligns_copy_with_many_insertions_from_single_seed(spark):
    item = [f"word{n}" for n in range(100)]
    copy = item[:3] + [
        word for n in range(3, 100, 2) for word in ("and", "so", "on", *item[n : n + 2])
    ]
    leaks_df = find_leaks(
        make_corpus(spark, [(1, " ".join(copy))]), items(spark, [(2, " ".join(item))])
    )
    assert_same_rows(leaks_df, [(1, 2, 54 / 200, 0, 243)])
