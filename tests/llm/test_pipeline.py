"""Tests for the corpus pipeline. The documents, benchmark item and email address are synthetic."""

import hashlib

import pytest

import corpus_pipeline
from leadhouse.llm import corpus as corpus_steps
from leadhouse.operators.shaping import literal_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_corpus, random_text, with_clashing_columns

DOCUMENT_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = random_text(50, 30)


def documents(spark, rows):
    return with_clashing_columns(
        literal_rows(spark, [(*row, None, "web", None) for row in rows], DOCUMENT_DDL)
    )


@pytest.fixture
def folder(spark, tmp_path):
    make_corpus(spark, [(1, BENCHMARK_ITEM)], key="item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages_without_broadcasts(spark, folder, monkeypatch):
    monkeypatch.setattr(corpus_steps, "MAX_BROADCAST_ROWS", -1)
    long_text = random_text(1, 4000)
    pii_template = random_text(2, 80) + " Write to {} today."
    rows = [
        (1, long_text.upper()),
        (2, long_text),
        (3, long_text),
        (4, long_text + " indeed"),
        (5, f"{random_text(3, 80)} {BENCHMARK_ITEM}"),
        (6, pii_template.format("someone@mail.example")),
        (7, "too short"),
    ]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    expected = [(2, long_text), (6, pii_template.format("[EMAIL]"))]
    assert_same_rows(
        corpus_pipeline.run(spark, folder).select(
            "doc_id", "n_chars", "decoded_sha256", "round_trip"
        ),
        [
            (n, len(text), hashlib.sha256(text.encode()).hexdigest(), True)
            for n, text in expected
        ],
    )


@pytest.mark.parametrize("number, rows_left", list(enumerate([5, 8, 12, 12, 12])))
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, folder, odd_rows, number, rows_left
):
    docs_df = documents(spark, odd_rows)
    result_df = corpus_pipeline.STAGES[number][1](spark, docs_df, folder)
    assert len(result_df.collect()) == rows_left
    assert (
        result_df.dtypes == docs_df.dtypes or number == len(corpus_pipeline.STAGES) - 1
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
