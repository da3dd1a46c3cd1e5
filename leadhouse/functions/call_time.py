"""Classify a lead's free-text preferred call time into a category."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadhouse.functions.text import SPACE_CLASS

ANYTIME = "ANYTIME"
WORKING_HOURS = "WORKING_HOURS"
MORNING = "MORNING"
EVENING = "EVENING"
UNKNOWN = "NA"

# English and Arabic keywords for each category. They match as substrings, so "company" matches "any".
ANYTIME_WORDS = ("any", "all day", "all time", "أي وقت", "اي وقت")
MORNING_WORDS = ("morning", "am", "before noon", "صباح")
EVENING_WORDS = ("evening", "pm", "after", "مساء")
MAIL_WORDS = ("mail",)

# Working hours start at 8, 9 or 10 and end at 4, 5 or 6 pm.
OPENING_HOUR = "(8|9|10)"
CLOSING_HOUR = f"[456]{SPACE_CLASS}*+pm"

# A letter, a numeral that is not a decimal digit, or an underscore.
WORD_CHARACTER = r"[\p{L}\p{Nl}\p{No}_]"

# The inclusive range of hours of the day that satisfies each call preference.
PREFERRED_HOURS = {
    ANYTIME: (0, 23),
    WORKING_HOURS: (8, 17),
    MORNING: (0, 11),
    EVENING: (12, 23),
}


def _contains_any(text: Column, keywords: Iterable[str]) -> Column:
    return reduce(operator.or_, (text.contains(keyword) for keyword in keywords))


def _spans_working_hours(text: Column) -> Column:
    """Match an opening hour, optional whitespace (including newlines), then a closing hour later on that line.

    Only the first opening hour on each line is tried, which keeps matching linear on digit-heavy text.
    """
    collapsed_text = F.regexp_replace(text, f"{OPENING_HOUR}{SPACE_CLASS}++", "$1")
    return text.contains("pm") & collapsed_text.rlike(
        f"(?dm)^(?>.*?{OPENING_HOUR}).*{CLOSING_HOUR}"
    )


def parse_call_preference(column: str) -> Column:
    """Return the first of the four call preferences that matches the text, or null if none does."""
    text = F.lower(column)
    return (
        F.when(_contains_any(text, ANYTIME_WORDS), ANYTIME)
        .when(_spans_working_hours(text), WORKING_HOURS)
        .when(_contains_any(text, MORNING_WORDS), MORNING)
        .when(_contains_any(text, EVENING_WORDS), EVENING)
    )


def call_time_category(column: str) -> Column:
    """Return the call preference, or "NA" if none matches.

    An email address or a text of only digits and symbols is likely a contact detail entered in the wrong
    field, so it is preserved as "NA - <text>". Apply this to raw source text only, because it is not
    idempotent.
    """
    text = F.lower(column)
    is_symbols_only = ~text.rlike(WORD_CHARACTER) & ~text.rlike(rf"\A{SPACE_CLASS}*+\z")
    contact_label = F.when(
        _contains_any(text, MAIL_WORDS) | is_symbols_only,
        F.concat(F.lit(f"{UNKNOWN} - "), column),
    )
    return F.coalesce(parse_call_preference(column), contact_label, F.lit(UNKNOWN))


def has_unknown_wording(lowercase_text: Column) -> Column:
    """Return whether the lowercased text contains words but matches no keyword."""
    keywords = ANYTIME_WORDS + MORNING_WORDS + EVENING_WORDS + MAIL_WORDS
    # Combine the keywords into one regex, because a filter re-evaluates `lowercase_text` for every predicate.
    return ~lowercase_text.rlike("|".join(keywords)) & lowercase_text.rlike(
        WORD_CHARACTER
    )
