"""Detect and mask personally identifiable information (PII) using only built-in functions, with no shuffle.

For each PII type, a regex finds candidate spans, a validator such as Luhn or mod-97 checks them, and context
words raise or lower their scores. The patterns avoid excessive backtracking and offsets are computed with prefix
sums, so the cost stays close to linear in the text length regardless of the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadhouse.llm.corpus import text_or_empty

CONTEXT_CHARS = 40
MAX_CHAR_BYTES = 4
CONTEXT_WEIGHT = 0.3
MIN_SCORE = 0.5
# Words suggesting that a nearby number identifies a product or document rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
)
# Countries whose IBANs end in a full group of four, keyed by IBAN length. Only the length shows where these end.
FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT BA EE KZ LT LU MN XK",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    32: "LC",
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often lambdas in `body` reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan in log2(size) steps. The identity of `combine` must be 0."""

    def step(totals: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    return _let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int")), arr, step
        ),
    )


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""
    terms = F.transform(
        F.split(F.reverse(_extract_digits(match)), ""),
        lambda digit, i: F.when(
            i % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term.cast("int"))
    return F.when(F.length(_extract_digits(match)).between(12, 19), checksum % 10 == 0)


def _is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 characters and a valid mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the remainder must be 1.
    """
    compact = F.replace(match, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )
    return F.length(compact).between(15, 34) & (remainder == 1)


def _iban_pattern() -> str:
    """Build a regex for a country code, check digits and groups of four, excluding a trailing short word or number."""
    group = "(?: ?[A-Z0-9]{4})"
    fixed_length_patterns = [
        f"(?<=(?:{countries.replace(' ', '|')})..){group}{{{length // 4 - 1}}}"
        for length, countries in FULL_GROUP_IBANS.items()
    ]
    account_pattern = "|".join(
        [*fixed_length_patterns, group + "{2,7}(?: ?[A-Z0-9]{1,3})?"]
    )
    return "(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:" + account_pattern + ")(?![A-Za-z0-9])"


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """Detection settings for one PII type.

    A validated match has a base score of `score`. Matches of a `conclusive` recognizer are reported regardless of
    context; others must reach the score threshold. Texts that do not contain the literal `marker` are skipped.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context_words: tuple[str, ...]
    conclusive: bool = False
    marker: str = ""


_CARD_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "telephone",
    "mobile",
    "cell",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.8,
        ("email", "mail", "contact", "write", "courriel", "correo"),
        conclusive=True,
        marker="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.6,
        ("ip", "address", "host", "server"),
        conclusive=True,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", _is_card, 0.7, _CARD_WORDS, conclusive=True
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.7,
        _PHONE_WORDS,
        conclusive=True,
        marker="+",
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        _is_iban,
        0.9,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    # Catches card numbers that "card" misses because of adjacent digits, such as an expiry date.
    Recognizer(
        "embedded_card",
        r"(?<![0-9])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        _is_card,
        0.5,
        _CARD_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _is_phone,
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_ssn,
        0.3,
        ("ssn", "social security"),
        marker="-",
    ),
)


def _extract_context(
    text_bytes: Column, byte_start: Column, byte_end: Column
) -> Column:
    """Return `CONTEXT_CHARS` characters on each side of a span. Slicing by byte offset avoids scanning the text."""
    window_bytes = F.lit(MAX_CHAR_BYTES * CONTEXT_CHARS)
    lookback = F.least(byte_start, window_bytes)
    before = F.make_valid_utf8(
        F.substr(text_bytes, byte_start - lookback + 1, lookback).cast("string")
    )
    after = F.make_valid_utf8(
        F.substr(text_bytes, byte_end + 1, window_bytes).cast("string")
    )
    return F.concat_ws(
        " ",
        F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS),
        F.substring(after, 1, CONTEXT_CHARS),
    )


def _score_with_context(recognizer: Recognizer, context: Column) -> Column:
    """Adjust the base score for positive and negative context words, clamping it to [0, 1]."""

    def has_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?iU)\b(?:{'|'.join(words) or '(?!)'})\b").cast("int")

    score = recognizer.score + CONTEXT_WEIGHT * (
        has_any(recognizer.context_words) - has_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 2)


def _find_spans(
    text: Column, recognizer: Recognizer, rank: int, min_score: float
) -> Column:
    """Return one recognizer's accepted spans as structs that sort by `start`, then `rank`."""

    def build_spans(matches: Column, gaps: Column, text_bytes: Column) -> Column:
        def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            return _prefix_scan(
                F.transform(
                    matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
                ),
                add,
            )

        def to_span(end: Column, i: Column) -> Column:
            byte_start = end["bytes"] - F.octet_length(matches[i])
            fields = {
                "start": end["chars"] - F.length(matches[i]),
                "rank": F.lit(rank),
                "end": end["chars"],
                "kind": F.lit(recognizer.kind),
                "score": _score_with_context(
                    recognizer, _extract_context(text_bytes, byte_start, end["bytes"])
                ),
                "conclusive": F.lit(recognizer.conclusive),
                "byte_start": byte_start,
                "byte_end": end["bytes"],
            }
            return F.when(
                recognizer.confirms(matches[i]),
                F.struct(*(v.alias(k) for k, v in fields.items())),
            )

        offsets = F.zip_with(
            end_offsets(F.length),
            end_offsets(F.octet_length),
            lambda a, b: F.struct(a.alias("chars"), b.alias("bytes")),
        )
        return F.filter(
            F.transform(offsets, to_span),
            lambda span: span["conclusive"] | (span["score"] >= min_score),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        def build_from_gaps(gaps: Column) -> Column:
            return _let(
                text.cast("binary"),
                lambda text_bytes: build_spans(matches, gaps, text_bytes),
            )

        return F.when(
            F.size(matches) > 0,
            _let(F.split(text, recognizer.pattern), build_from_gaps),
        )

    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.coalesce(
        F.when(
            text.contains(recognizer.marker), _let(candidates, build_spans_if_matched)
        ),
        F.array(),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum `byte_end` of the spans preceding each span, followed by the overall maximum."""
    return _prefix_scan(F.array_prepend(spans["byte_end"], 0), F.greatest)


def _spans(text: Column, recognizers: Sequence[Recognizer], min_score: float) -> Column:
    """Return all spans in sorted order, dropping inconclusive spans nested inside another span."""

    def drop_nested(spans: Column) -> Column:
        return _let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: span["conclusive"] | (span["byte_end"] > max_ends[i]),
            ),
        )

    spans_by_kind = [
        _find_spans(text, recognizer, rank, min_score)
        for rank, recognizer in enumerate(recognizers)
    ]
    return _let(F.sort_array(F.concat(*spans_by_kind)), drop_nested)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with one label. Slicing by byte offset avoids scanning the text."""

    def redact(data: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = span["byte_start"] - max_ends[i]
            label = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                gap >= 0,
                F.concat(F.substr(data, max_ends[i] + 1, gap).cast("string"), label),
            )

        tail = F.substr(data, F.element_at(max_ends, -1) + 1).cast("string")
        return F.concat_ws("", F.transform(spans, build_segment), tail)

    return _let(
        text.cast("binary"),
        lambda data: _let(
            _running_max_end(spans), lambda max_ends: redact(data, max_ends)
        ),
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Detect PII and add or replace `spans`, an array of (`kind`, `start`, `end`, `score`, `conclusive`) structs.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start, with ties broken
    by the order of `recognizers`. Each recognizer uses its leftmost non-overlapping matches, and a match that
    fails validation is not retried. Each row is processed independently and without truncation. Null or empty
    texts have no spans. Other columns are preserved, and empty input produces empty output.
    """

    def select_public_fields(span: Column) -> Column:
        return F.struct(
            *(
                span[name].alias(name)
                for name in ("kind", "start", "end", "score", "conclusive")
            )
        )

    spans = _let(
        F.make_valid_utf8(text_or_empty(docs)),
        lambda text: _spans(text, recognizers, min_score),
    )
    return docs.withColumn("spans", F.transform(spans, select_public_fields))


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a label such as `[EMAIL]`.

    Overlapping spans use the first span's label. Null texts stay null. All rows and other columns are preserved.
    """

    def mask(text: Column) -> Column:
        return _let(
            _spans(text, recognizers, min_score), lambda spans: _mask_spans(text, spans)
        )

    return docs.withColumn(
        "text",
        F.when(
            docs["text"].isNotNull(), _let(F.make_valid_utf8(text_or_empty(docs)), mask)
        ),
    )
