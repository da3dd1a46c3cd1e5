"""Heuristic quality filters, applied as a cascade that short-circuits on the first rule to reject a text.

Each rule is first profiled on a sample. The rules are then ordered greedily by how many of the remaining sampled
texts they reject per second. The order affects performance but never whether a text is kept. The default
thresholds follow Rae et al., "Scaling language models", 2021, excluding the English-specific rules.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.llm.corpus import text_as_bytes
from leadhouse.llm.tasks import derive_columns, flat_map

SAMPLE_ROWS = 1000
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
BULLETS = tuple(bullet.encode() for bullet in "-*•‣◦")
ELLIPSES = (b"...", "…".encode())
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_LETTER = regex.compile(r"\p{L}")


class TextMetrics:
    """Lazily computed metrics for a UTF-8 encoded text."""

    def __init__(self, data: bytes):
        self.data = data

    def occurrences(self, characters: bytes) -> int:
        """Count the occurrences of the given ASCII characters in the text."""
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self.data.decode(errors="replace")) - self.occurrences(SPACES)

    @cached_property
    def n_symbols(self) -> int:
        """The number of characters that belong to `SYMBOLS`."""
        return self.occurrences(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_letterless_words(self) -> int:
        """The number of words that contain no Unicode letter."""
        candidates = (word for word in self.words if not word[:1].isalpha())
        return sum(
            not _LETTER.search(word.decode(errors="replace")) for word in candidates
        )

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a repeated trigram, including its first occurrence."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        is_repeated = (
            np.fromiter(map(counts.__getitem__, trigrams), np.int64, len(trigrams)) > 1
        )
        return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


@dataclass(frozen=True)
class QualityRule:
    """A named predicate for rejecting texts. It must handle arbitrary text, since any rule may run first."""

    name: str
    rejects: Callable[[TextMetrics], bool]


BASE_RULES = (
    QualityRule("too_short", lambda t: t.n_words < 50),
    QualityRule("repeated_phrases", lambda t: 2 * t.n_repeat_words > t.n_words),
)
RULES = (
    *BASE_RULES,
    QualityRule(
        "odd_word_length", lambda t: not 3 * t.n_words <= t.word_chars <= 10 * t.n_words
    ),
    QualityRule("many_symbols", lambda t: 10 * t.n_symbols > t.n_words),
    QualityRule(
        "repeated_lines",
        lambda t: t.n_dup_lines > 2 and 10 * t.n_dup_lines > 3 * len(t.lines),
    ),
    QualityRule("few_letters", lambda t: 5 * t.n_letterless_words > t.n_words),
    QualityRule("shouting", lambda t: 2 * t.occurrences(CAPITALS) > t.word_chars),
    QualityRule(
        "bullet_list",
        lambda t: 10 * sum(line.lstrip().startswith(BULLETS) for line in t.lines)
        > 9 * len(t.lines),
    ),
    QualityRule(
        "cut_lines",
        lambda t: 10 * sum(line.rstrip().endswith(ELLIPSES) for line in t.lines)
        > 3 * len(t.lines),
    ),
    QualityRule("placeholder", lambda t: b"lorem ipsum" in t.data.lower()),
)


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: each rule's runtime, and text counts keyed by the set of failed rules."""

    seconds: dict[str, float]
    rejections: dict[frozenset[str], int]

    def order(self, rules: Sequence[QualityRule]) -> list[QualityRule]:
        """Order rules greedily by marginal rejections per second. Break ties by lower cost, then input order."""
        cascade, pending_rules, remaining_counts = [], list(rules), self.rejections

        def score_rule(rule: QualityRule) -> tuple[float, float]:
            cost = max(self.seconds[rule.name], 1e-9)
            return (
                sum(
                    count
                    for names, count in remaining_counts.items()
                    if rule.name in names
                )
                / cost,
                -cost,
            )

        while pending_rules:
            cascade.append(best := max(pending_rules, key=score_rule))
            pending_rules.remove(best)
            remaining_counts = {
                names: count
                for names, count in remaining_counts.items()
                if best.name not in names
            }
        return cascade


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> RuleProfile:
    """Profile each rule independently on a uniform sample of about `sample_rows` texts from the whole corpus."""

    def profile_text(data: bytes) -> Iterator[tuple]:
        failed_rules, seconds = [], []
        for rule in rules:
            start_time = time.perf_counter()
            if rule.rejects(TextMetrics(data)):
                failed_rules.append(rule.name)
            seconds.append(time.perf_counter() - start_time)
        yield failed_rules, seconds

    sample = docs.select(text_as_bytes(docs)).sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    total_seconds = F.array(*(F.sum(F.col("seconds")[i]) for i in range(len(rules))))
    results = flat_map(
        sample.toDF("text"),
        "rejecting array<string>, seconds array<double>",
        profile_text,
    )
    stats = (
        results.groupBy("rejecting")
        .agg(F.count("*").alias("texts"), total_seconds.alias("seconds"))
        .collect()
    )
    return RuleProfile(
        {
            rule.name: sum(row.seconds[i] for row in stats)
            for i, rule in enumerate(rules)
        },
        {frozenset(row.rejecting): row.texts for row in stats},
    )


def _first_rejection(
    cascade: Sequence[QualityRule], metrics: TextMetrics
) -> str | None:
    return next((rule.name for rule in cascade if rule.rejects(metrics)), None)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    measures: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Replace `text` with the `TextMetrics` attributes listed in `measures`, plus `kept` and `rejected_by`.

    `rejected_by` names the first rule in the cascade to reject the text. If several rules would reject it, the
    value depends on the profiled costs and may vary between runs. Each row is evaluated independently, with no
    truncation or length limit. Null or empty texts have no words, so the default rules reject them.

    Existing columns with the same names as the outputs are overwritten, and other columns are preserved. Empty
    input produces empty output.
    """
    cascade = profile_rules(docs, rules, sample_rows).order(rules)

    def evaluate_text(metrics: TextMetrics) -> tuple:
        rejected_by = _first_rejection(cascade, metrics)
        return (
            *(getattr(metrics, measure) for measure in measures),
            rejected_by is None,
            rejected_by,
        )

    def evaluate_batch(texts: pa.Array) -> Iterator[tuple]:
        return zip(*(evaluate_text(TextMetrics(data)) for data in texts.to_pylist()))

    derived_schema = (
        "".join(f"{measure} bigint, " for measure in measures)
        + "kept boolean, rejected_by string"
    )
    return derive_columns(
        docs, text_as_bytes(docs), derived_schema, evaluate_batch, ["text"]
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all their original columns."""
    cascade = profile_rules(docs, rules, sample_rows).order(rules)

    def evaluate_batch(texts: pa.Array) -> list[list[bool]]:
        return [
            [
                _first_rejection(cascade, TextMetrics(data)) is None
                for data in texts.to_pylist()
            ]
        ]

    temp_col = "kept" + "_" * max(map(len, docs.columns))
    return (
        derive_columns(docs, text_as_bytes(docs), f"{temp_col} boolean", evaluate_batch)
        .where(temp_col)
        .drop(temp_col)
    )
