"""Shared corpus fixtures for the training-data operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import random_text


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return (doc_id, text) pairs from the smallest sample corpus."""
    table = pq.read_table(f"{sample_dir('sf0.001')}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def odd_rows():
    """Return synthetic rows with nulls, blanks, duplicate rows and IDs, unusual characters and one very long text."""
    duplicate_text = random_text(1, 80)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\v\f "),
        (-4, "one"),
        (-5, "Two  WORDS"),
        (-6, duplicate_text),
        (-6, duplicate_text),
        (-6, random_text(2, 90)),
        (None, random_text(3, 70)),
        (None, None),
        (
            -7,
            "Ünïcödé İß ΑΣ \u00a0\u2003\x1c\x85 漢字かな 😀 e\u0301 it's <|endoftext|> \x00 12٣ "
            * 3,
        ),
        (-8, random_text(4, 40_000)),
    ]
