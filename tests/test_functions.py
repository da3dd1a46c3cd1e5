"""Tests for column expressions on hand-picked values."""

import math
import random
import re
from datetime import date, datetime

from pyspark.sql import functions as F

from leadhouse.functions import amounts, dates, text
from leadhouse.functions.call_time import call_time_category
from leadhouse.operators.shaping import date_series, literal_rows

CATEGORY_CASES = {
    None: "NA",
    "": "NA",
    " \t ": "NA",
    " Any Time ": "ANYTIME",
    "all day": "ANYTIME",
    "all time": "ANYTIME",
    "أي وقت": "ANYTIME",
    "اي وقت": "ANYTIME",
    "company line, 9am to 5pm": "ANYTIME",
    "9am to 5pm": "WORKING_HOURS",
    "10 - 6 PM": "WORKING_HOURS",
    "8:45 pm": "WORKING_HOURS",
    "9 to 5 pm": "WORKING_HOURS",
    "9 to\r5pm": "WORKING_HOURS",
    "9 \n 5pm": "WORKING_HOURS",
    "9 to\n5pm": "EVENING",
    "Morning": "MORNING",
    "before noon": "MORNING",
    "صباحا": "MORNING",
    "after 11 am": "MORNING",
    "10am-2pm": "MORNING",
    "same number": "MORNING",
    "Evening": "EVENING",
    "1 pm": "EVENING",
    "afternoon": "EVENING",
    "مساء": "EVENING",
    " 9-5 ": "NA -  9-5 ",
    "???": "NA - ???",
    "١٢٣": "NA - ١٢٣",
    "By Email": "NA - By Email",
    "َ": "NA - َ",
    "لا": "NA",
    "_": "NA",
    "²": "NA",
    "9 to 5": "NA",
    "5 p.m.": "NA",
    "night": "NA",
    "WORKING_HOURS": "NA",
    "note " * 5000 + "evening": "EVENING",
    "9" * 200_000 + " pm": "EVENING",
}


def evaluate(spark, dtype, values, expression):
    """Evaluate `expression` for each of `values`, supplied as column `x`."""
    return [
        row[0]
        for row in literal_rows(spark, [(v,) for v in values], f"x {dtype}")
        .select(expression)
        .collect()
    ]


def test_call_time_categories(spark):
    assert (
        dict(
            zip(
                CATEGORY_CASES,
                evaluate(spark, "string", CATEGORY_CASES, call_time_category("x")),
            )
        )
        == CATEGORY_CASES
    )


def test_working_hours_detection_matches_backtracking_regex(spark):
    rng = random.Random(0)
    tokens = ["8", "1", "0", "5", "pm", "pm", " ", "\n", "\r", "\x85", "x"]
    texts = ["".join(rng.choices(tokens, k=9)) for _ in range(20_000)]
    expected = [
        bool(re.search(r"(8|9|10)\s*.*[456]\s*pm", preference)) for preference in texts
    ]
    assert (
        evaluate(spark, "string", texts, call_time_category("x") == "WORKING_HOURS")
        == expected
    )


def test_amounts_are_truncated_and_invalid_values_become_null_or_zero(spark):
    values = [2.9, -2.9, 0.5, 2.0**31 - 0.5, 2.0**31, math.nan, math.inf, None]
    int_max = 2**31 - 1
    assert evaluate(spark, "double", values, amounts.to_int_amount("x")) == [
        2,
        -2,
        0,
        int_max,
        *[None] * 4,
    ]
    assert evaluate(spark, "double", values, amounts.amount_or_zero("x")) == [
        2,
        -2,
        0,
        int_max,
        0,
        0,
        0,
        0,
    ]
    assert evaluate(spark, "double", values, amounts.positive_amount("x")) == [
        2,
        None,
        None,
        int_max,
        *[None] * 4,
    ]


def test_ceil_percent_is_exact(spark):
    counts = [0, 1, 10, 100, 10**16 + 1]
    assert evaluate(spark, "bigint", counts, amounts.ceil_percent(F.col("x"), 90)) == [
        0,
        1,
        9,
        90,
        9 * 10**15 + 1,
    ]


def test_date_keys_round_trip(spark):
    days = date_series(spark, date(1899, 12, 1), date(2033, 3, 1))
    assert days.where(
        dates.date_from_key(dates.date_key("full_date")) != F.col("full_date")
    ).isEmpty()
    timestamps = [datetime(2022, 12, 3, 23, 59), None]
    assert evaluate(spark, "timestamp_ntz", timestamps, dates.date_key("x")) == [
        20221203,
        None,
    ]


def test_truncate_to_hour_preserves_hour_in_dst_gap(spark):
    dst_gap_time = datetime(2022, 3, 27, 0, 30)
    assert evaluate(
        spark, "timestamp_ntz", [dst_gap_time], dates.truncate_to_hour("x")
    ) == [datetime(2022, 3, 27)]


def test_phone_formats_normalise_to_same_key(spark):
    # These phone numbers are synthetic.
    numbers = [
        "+999 012 345 6789",
        "(999) 01234-56789",
        "٠٠٩٩٩٠١٢٣٤٥٦٧٨٩",
        "123456789",
        "+9990000000000",
        "n/a",
        None,
    ]
    assert (
        evaluate(spark, "string", numbers, text.phone_key("x"))
        == ["0123456789"] * 3 + [None] * 4
    )


def test_text_normalisation(spark):
    names = ["  A   b ", "a\tb", " ", None]
    assert evaluate(spark, "string", names, text.normalise_text("x")) == [
        "a b",
        "a\tb",
        None,
        None,
    ]
    assert evaluate(spark, "string", [" \n To  Night　\x1f"], text.phrase("x")) == [
        "to  night"
    ]
