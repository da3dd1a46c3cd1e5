"""Tests for PII detection and masking. All addresses and numbers are synthetic or examples from published standards."""

import random
import re

from leadhouse.llm import pii
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_corpus


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(reversed(extract_digits(match)))
    )
    return 12 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(octet) < 256 for octet in match.split(".")),
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
]


def reference_spans(text):
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, is_valid) in enumerate(REFERENCE_PII_RULES)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def detect_spans(spark, *texts):
    return [
        row.spans
        for row in pii.find_personal_data(make_corpus(spark, list(enumerate(texts))))
        .sort("doc_id")
        .collect()
    ]


def test_conclusive_spans_match_reference_regexes(spark, sample_rows, odd_rows):
    parts = [
        "a@b.c",
        "x_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "+1 (790) 555-2115",
        "4111 1111 1111 1111",
        "10.0.0.1",
        "256",
        "0",
    ]
    parts += ["é", "😀", "\n", "(", "0000000000007", "99999999999999999999"]
    rng = random.Random(0)
    rows = (
        sample_rows
        + odd_rows
        + [(n, "".join(rng.choices(parts, k=14))) for n in range(1500)]
    )
    actual = [
        (
            row.doc_id,
            [
                (span.kind, span.start, span.end)
                for span in row.spans
                if span.conclusive
            ],
        )
        for row in pii.find_personal_data(make_corpus(spark, rows)).collect()
    ]
    assert_same_rows(actual, [(doc_id, reference_spans(text)) for doc_id, text in rows])


def test_validates_iban_and_card_checksums(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "DE89370400440532013000": ["iban"],
        "4111 1111 1111 1111": ["card"],
        "4111 1111 1111 1112": [],
        "4111 1111 1111 1111 12 2030": ["embedded_card"],
    }
    assert [
        [span.kind for span in spans] for spans in detect_spans(spark, *cases)
    ] == list(cases.values())


def test_context_words_adjust_confidence_score(spark):
    cases = {
        "at 10.1.2.3": [0.6],
        "the Server 10.1.2.3": [0.9],
        "version 10.1.2.3": [0.3],
        "212-555-0187": [],
        "call 212-555-0187": [0.6],
        "212-555-0187 is my phone": [0.6],
        "call" + " far" * 20 + " 212-555-0187": [],
        "SSN: 123-45-6789": [0.6],
        "SSN: 000-45-6789": [],
    }
    assert [
        [span.score for span in spans] for spans in detect_spans(spark, *cases)
    ] == list(cases.values())


def test_context_window_extends_past_adjacent_matches_and_is_measured_in_characters(
    spark,
):
    cases = {
        "SSN: 123-45-6789, 234-56-7890": "SSN: [SSN], [SSN]",
        "phone 555-123-4567 or 555-765-4321": "phone [LOCAL_PHONE] or [LOCAL_PHONE]",
        "555-123-4567 or 555-765-4321 by phone": "[LOCAL_PHONE] or [LOCAL_PHONE] by phone",
        "SSN: 000-45-6789, 234-56-7890": "SSN: 000-45-6789, [SSN]",
    }
    for char in "xé漢😀":
        for width, expected_ssn in ((22, "[SSN]"), (23, "234-56-7890")):
            padding, gap = char * 200, char * width
            cases[f"{padding} ssn 123-45-6789, {gap} 234-56-7890"] = (
                f"{padding} ssn [SSN], {gap} {expected_ssn}"
            )
            cases[f"234-56-7890 {gap} 123-45-6789, ssn {padding}"] = (
                f"{expected_ssn} {gap} [SSN], ssn {padding}"
            )
    masked_df = pii.mask_personal_data(make_corpus(spark, list(enumerate(cases))))
    assert_same_rows(
        masked_df.select("doc_id", "text"), list(enumerate(cases.values()))
    )


def test_masking_replaces_only_pii_spans(spark):
    cases = {
        "😀 é a@b.example, \ufeff10.0.0.1!": "😀 é [EMAIL], \ufeff[IP]!",
        "x@10.0.0.1.example +1 (790) 555-2115": "[EMAIL] [PHONE]",
        "4111111111111111": "[CARD]",
        "nothing 12 here": "nothing 12 here",
        "": "",
        None: None,
    }
    docs_df = make_corpus(spark, [(1, text) for text in cases] * 2)
    masked_df = pii.mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert_same_rows(masked_df.select("text"), [(text,) for text in cases.values()] * 2)


def test_masks_iban_regardless_of_trailing_text(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "AT611904300234573201",
        "ES91 2100 0418 4502 0005 1332",
        "PL61 1090 1014 0000 0712 1981 2874",
        "LC55 HEMM 0001 0001 0012 0012 0002 3015",
        "DE89 3704 0044 0532 0130 00",
    ]
    suffixes = ["", " BIC", " 2024", " 50 EUR"]
    rows = [
        (n, iban + suffix)
        for n, iban in enumerate(ibans)
        for suffix in [*suffixes, f" {iban}"]
    ]
    expected = [
        (n, "[IBAN]" + suffix)
        for n in range(len(ibans))
        for suffix in [*suffixes, " [IBAN]"]
    ]
    assert_same_rows(
        pii.mask_personal_data(make_corpus(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_long_runs_and_many_spans_do_not_overflow_or_hang(spark):
    runs = ["1" * 300_000, "1 " * 150_000, "a" * 300_000 + "@", "+1" + "(" * 300_000]
    texts = [*runs, "a@b" + ".c" * 100_000, "é a@b.example " * 20_000]
    masked_df = pii.mask_personal_data(
        make_corpus(spark, list(enumerate(texts)))
    ).select("doc_id", "text")
    assert [text for _, text in sorted(masked_df.collect())] == [
        *runs,
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_plan_has_no_python_udfs_or_shuffles(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir('sf0.001')}/documents.parquet")
    plan = (
        pii.mask_personal_data(pii.find_personal_data(docs_df))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_corpus_returns_no_spans(spark):
    assert detect_spans(spark) == []
