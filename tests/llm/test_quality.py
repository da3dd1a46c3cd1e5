"""Tests for quality filtering. The low-quality texts are synthetic."""

import re
import time
from collections import Counter

import pytest

from leadhouse.llm.quality import (
    RULES,
    RuleProfile,
    QualityRule,
    TextMetrics,
    drop_low_quality,
    evaluate_quality,
    profile_rules,
)
from leadhouse.llm.queries import quality_verdicts, read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_corpus, random_text

CLEAN_TEXT = random_text(1, 240)
LOW_QUALITY_TEXTS = {
    "too_short": random_text(1, 49),
    "repeated_phrases": "buy it now " * 100 + CLEAN_TEXT,
    "odd_word_length": CLEAN_TEXT.replace(" ", "abcdefgh "),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": CLEAN_TEXT + "\nmenu" * 12,
    "few_letters": CLEAN_TEXT + " ".join(map(str, range(1000, 1100))),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_list": "• " + CLEAN_TEXT.replace("\n", "\n• "),
    "cut_lines": CLEAN_TEXT.replace(".", "..."),
    "placeholder": CLEAN_TEXT + " Lorem ipsum",
}
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_metrics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigram_counts = Counter(tuple(words[n : n + 3]) for n in range(len(words) - 2))
    repeated_positions = {
        n + k
        for n in range(len(words) - 2)
        if trigram_counts[tuple(words[n : n + 3])] > 1
        for k in range(3)
    }
    n_dup_lines = sum(count - 1 for count in Counter(lines).values())
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(repeated_positions),
    )


@pytest.mark.parametrize("name", LOW_QUALITY_TEXTS)
def test_low_quality_text_fails_only_expected_rule(name):
    assert [
        rule.name
        for rule in RULES
        if rule.rejects(TextMetrics(LOW_QUALITY_TEXTS[name].encode()))
    ] == [name]


def test_metrics_and_verdicts_match_exhaustive_rule_evaluation(
    spark, sample_rows, odd_rows
):
    rows = [
        *sample_rows,
        *odd_rows,
        *enumerate(LOW_QUALITY_TEXTS.values()),
        (1, "a\r\na\n \n \na\na a a a"),
    ]

    def expected(text):
        return *reference_metrics(text), not any(
            rule.rejects(TextMetrics(text.encode())) for rule in RULES
        )

    quality_df = evaluate_quality(
        make_corpus(spark, rows), measures=METRIC_COLUMNS, sample_rows=50
    )
    assert_same_rows(
        quality_df.select("doc_id", *METRIC_COLUMNS, "kept"),
        [(n, *expected(text or "")) for n, text in rows],
    )


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [QualityRule(name, bool) for name in ("idle", "slow", "shadowed", "cheap")]
    seconds = {"idle": 5.0, "slow": 10.0, "shadowed": 2.0, "cheap": 1.0}
    rejections = {
        frozenset({"cheap", "shadowed"}): 30,
        frozenset({"slow"}): 40,
        frozenset(): 30,
    }
    assert [rule.name for rule in RuleProfile(seconds, rejections).order(rules)] == [
        "cheap",
        "slow",
        "shadowed",
        "idle",
    ]


def test_cascade_runs_slow_rule_last_and_short_circuits(spark):
    rules = [
        QualityRule("slow", lambda metrics: time.sleep(0.01) is None),
        QualityRule("quick", lambda metrics: not metrics.data),
    ]
    docs_df = make_corpus(spark, [(n, "x" * (n % 2)) for n in range(40)])
    assert profile_rules(docs_df, rules).rejections == {
        frozenset({"slow"}): 20,
        frozenset({"slow", "quick"}): 20,
    }
    assert_same_rows(
        evaluate_quality(docs_df, rules).groupBy("rejected_by").count(),
        [("quick", 20), ("slow", 20)],
    )


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    labelled_df = quality_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        labelled_df.where("n_words >= 50")
        .selectExpr("avg(int(kept = (quality = 1)))")
        .first()[0]
        > 0.99
    )


def test_filtering_leaves_passing_rows_unchanged(spark):
    clean_rows = [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, random_text(2, 50_000))]
    docs_df = make_corpus(
        spark, [*clean_rows, (1, None), (2, ""), (3, LOW_QUALITY_TEXTS["shouting"])]
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df, make_corpus(spark, clean_rows))


def test_empty_corpus_returns_no_verdicts(spark):
    assert evaluate_quality(make_corpus(spark, [])).collect() == []
