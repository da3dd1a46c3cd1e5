"""Tests for parsing hours and weekdays from free-text call-time preferences."""

import pytest

from leadhouse.operators.shaping import literal_rows
from leadhouse.reports.call_windows import call_windows
from leadhouse.reports.queries import parse_call_windows
from tests.comparing import run_sql

EVERY_DAY = "sun,mon,tue,wed,thu,fri,sat"

HOUR_CASES = {
    "9am-5pm": ("range", 9, 17),
    "from 10 to 6 PM": ("range", 10, 18),
    "9:30 - 4 pm": ("range", 9.5, 16),
    "7 till 7 pm": ("range", 7, 19),
    "10 until\n6pm": ("range", 10, 18),
    "9\n5 pm": ("range", 9, 17),
    "9-5": ("range", 9, 17),
    "7-7": ("range", 7, 19),
    "9-11": ("range", 9, 11),
    "10 to 12": ("range", 10, 12),
    "12-2": ("range", 12, 14),
    "2-4": ("range", 14, 16),
    "6-9 pm": ("range", 18, 21),
    "14:00-18:30": ("range", 14, 18.5),
    "between 3 and 5": ("range", 15, 17),
    "after 10 but before 3": ("range", 10, 15),
    "من ٩ صباحاً إلى ٥ مساءً": ("range", 9, 17),
    "after 5": ("after", 17, 22),
    "after 7 am": ("after", 7, 22),
    "after 12 please": ("after", 12, 22),
    "بعد الساعة ٦": ("after", 18, 22),
    "before 11": ("before", 8, 11),
    "7:30am": ("at", 7.5, 8.5),
    "6 p.m.": ("at", 18, 19),
    "12 pm": ("at", 12, 13),
    "not before 5pm": ("refusal", 17, 22),
    "not after 6pm": ("refusal", 8, 18),
    "anytime except mornings": ("any_time", 12, 22),
    "never in the morning": ("refusal", 12, 22),
    "ليس في الصباح": ("refusal", 12, 22),
    "mornings are bad": ("refusal", 12, 22),
    "no calls except in the morning": ("day_part", 8, 12),
    "not mornings but evenings": ("day_part", 17, 21),
    "evening, not by email": ("day_part", 17, 21),
    "2-3 bedrooms, call in the evening": ("day_part", 17, 21),
    "evening after 8": ("after", 20, 22),
    "anytime after 5": ("after", 17, 22),
    "no later than 6": ("before", 8, 18),
    "9-11 or 10-12": ("range", 9, 12),
    "8pm to midnight": ("range", 20, 24),
    "17:00": ("at", 17, 18),
    "５ｐｍ": ("at", 17, 18),
    "٥": ("at", 17, 18),
    "١٠ صباحاً": ("at", 10, 11),
    "٧ مساءً": ("at", 19, 20),
    "Mornings": ("day_part", 8, 12),
    "evning": ("day_part", 17, 21),
    "after work": ("day_part", 17, 21),
    "after noon": ("day_part", 12, 17),
    "just before noon": ("day_part", 10, 12),
    "tonight": ("day_part", 19, 22),
    "الصباح الباكر": ("day_part", 7, 9),
    "في المساء": ("day_part", 17, 21),
    "بعد الظهر": ("day_part", 12, 17),
    "garden view " * 1000 + "any evening": ("day_part", 17, 21),
    "anytime!": ("any_time", 8, 22),
    "في أي وقت": ("any_time", 8, 22),
    "ASAP": ("at_once", 8, 22),
}
DAY_CASES = {
    "any day but Friday": "sun,mon,tue,wed,thu,sat",
    "do not call on Friday": "sun,mon,tue,wed,thu,sat",
    "not mon, tue or wed": "sun,thu,fri,sat",
    "weekdays, 9-5": "sun,mon,tue,wed,thu",
    "Weekend ": "fri,sat",
    "weekdays 9-5": "sun,mon,tue,wed,thu",
    "evenings, not on the weekend": "sun,mon,tue,wed,thu",
    "Monday or Wednesday after 5": "mon,wed",
    "thu-sun": "sun,thu,fri,sat",
    "weekdays except tue and wed": "sun,mon,thu",
    "أي وقت ما عدا الجمعة والسبت": "sun,mon,tue,wed,thu",
    "الأحد صباحاً": "sun",
}
MULTI_WINDOW_CASES = {
    "9-11 or 5-7pm": [(9, 11, EVERY_DAY), (17, 19, EVERY_DAY)],
    "10pm-1am": [(0, 1, EVERY_DAY), (22, 24, EVERY_DAY)],
    "sat 10pm-1am": [(0, 1, "sun"), (22, 24, "sat")],
    "11:15pm": [(0, 0.25, EVERY_DAY), (23.25, 24, EVERY_DAY)],
    "mon 9-11, thu 4-6pm": [(9, 11, "mon"), (16, 18, "thu")],
    "9-11 on mon or 4-6 on thu": [(9, 11, "mon"), (16, 18, "thu")],
    "9-5 but not at lunch": [(9, 12, EVERY_DAY), (14, 17, EVERY_DAY)],
    "mornings or after 6": [(8, 12, EVERY_DAY), (18, 22, EVERY_DAY)],
    "weekends, not friday morning": [(8, 22, "sat"), (12, 22, "fri")],
    "not at any time": [(None, None, None)],
}
# The contact details in these cases are synthetic.
NO_WINDOW_CASES = [
    "",
    "?",
    "00",
    "same as before",
    "ring the company",
    "+999 0123456789",
    "box12@mail.example",
    "2022-12-05",
]


@pytest.fixture(scope="module")
def windows(spark):
    preferences = literal_rows(
        spark,
        [
            (text,)
            for text in [*HOUR_CASES, *DAY_CASES, *MULTI_WINDOW_CASES, *NO_WINDOW_CASES]
        ],
        "wish string",
    )
    windows_by_text = {}
    for text, *window in call_windows(preferences, "wish").collect():
        windows_by_text.setdefault(text, []).append(tuple(window))
    return windows_by_text


def test_parses_hours(windows):
    assert {text: windows[text] for text in HOUR_CASES} == {
        text: [(*hours, EVERY_DAY)] for text, hours in HOUR_CASES.items()
    }


def test_parses_weekdays(windows):
    assert {
        text: " ".join(window[-1] for window in windows[text]) for text in DAY_CASES
    } == DAY_CASES


def test_parses_multiple_windows_per_preference(windows):
    assert {
        text: sorted(window[1:] for window in windows[text])
        for text in MULTI_WINDOW_CASES
    } == MULTI_WINDOW_CASES


def test_text_without_time_is_marked_unparsed(windows):
    assert {text: windows[text] for text in NO_WINDOW_CASES} == dict.fromkeys(
        NO_WINDOW_CASES, [("unparsed", None, None, None)]
    )


def test_most_sample_leads_have_valid_window(spark, sample_dir):
    data_dir = sample_dir("sf0.001")
    rows = parse_call_windows(spark, data_dir).collect()
    preferences = run_sql(
        data_dir,
        "WITH ${leads} SELECT id, best_time_to_call FROM leads WHERE best_time_to_call IS NOT NULL",
    )
    assert sorted({row[:2] for row in rows}) == sorted(preferences)
    parsed = [row for row in rows if row.wish_kind != "unparsed"]
    assert len(parsed) > 0.75 * len(rows)
    assert all(
        0 <= row.from_hour < row.to_hour <= 24 and row.weekdays for row in parsed
    )
