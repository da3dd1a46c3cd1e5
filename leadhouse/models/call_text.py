"""Classify call-time phrases that the keyword rules do not recognise, such as "mornng".

Training labels come from the keyword rules and from the call-window parser. The parser adds words
such as "tonight" that do not resemble any keyword.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.call_time import (
    ANYTIME,
    EVENING,
    MORNING,
    UNKNOWN,
    PREFERRED_HOURS,
    WORKING_HOURS,
    parse_call_preference,
    has_unknown_wording,
)
from leadhouse.functions.text import SPACE_CLASS, normalise_characters
from leadhouse.models.store import ModelStore
from leadhouse.operators.shaping import literal_rows
from leadhouse.operators.versions import keep_first
from leadhouse.reports.call_windows import call_windows
from leadhouse.reports.calls import phrase_counts
from leadhouse.scratch import materialize

CATEGORIES = (*PREFERRED_HOURS, UNKNOWN)
NGRAM_SIZES = (3, 4)
HASHED_FEATURES = 1 << 14
# Expected effect of one text on the log odds. Sets the L2 penalty, which weakens as the training set grows.
TYPICAL_EFFECT = 4.0
MIN_CONFIDENCE = 0.6
# A prediction must clearly beat the uniform probability assigned to a text with no known features.
CHANCE_THRESHOLD = 2 / len(CATEGORIES)
MIN_MISSPELLING_LENGTH = 5


def _extract_char_ngrams(text_column: str) -> Column:
    """Extract character 3-grams and 4-grams from the whole text, plus skip-grams that omit one inner character.

    A word with one insertion, deletion or substitution thus shares nearly all its n-grams with the correct spelling.
    """
    padded = F.concat(
        F.lit(" "),
        F.regexp_replace(normalise_characters(text_column), f"{SPACE_CLASS}+", " "),
        F.lit(" "),
    )

    def extract_ngrams(size: int) -> Column:
        return F.array_distinct(
            F.regexp_extract_all(padded, F.lit(f"(?=(.{{{size}}}))"))
        )

    def extract_skip_grams(size: int, position: int) -> Column:
        return F.transform(
            extract_ngrams(size + 1),
            lambda ngram: F.overlay(ngram, F.lit(""), position, 1),
        )

    skip_grams = [
        extract_skip_grams(size, position)
        for size in NGRAM_SIZES
        for position in range(2, size + 1)
    ]
    return F.concat(*map(extract_ngrams, NGRAM_SIZES), *skip_grams)


def _explode_phrases_and_words(phrases: DataFrame) -> DataFrame:
    """Explode each phrase into `text` rows: one for the full phrase and one per distinct word."""
    words = F.array_remove(F.split("phrase", f"(?:{SPACE_CLASS}|,)++"), "")
    return phrases.withColumn(
        "text", F.explode(F.array_union(F.array("phrase"), words))
    )


def _categorise_by_hours(texts: DataFrame) -> DataFrame:
    """Derive a `by_hours` category for each `text` that requests specific hours or any time."""
    start_hour = F.min("from_hour")
    end_hour = F.max("to_hour")
    category = (
        F.when(end_hour <= 12, MORNING)
        .when(start_hour >= 12, EVENING)
        .when(F.bool_and(F.col("wish_kind") == "any_time"), ANYTIME)
        .when(F.bool_and(F.col("wish_kind") == "range"), WORKING_HOURS)
    )
    return (
        call_windows(texts, "text")
        .groupBy("text")
        .agg(category.alias("by_hours"))
        .where("by_hours IS NOT NULL")
    )


def label_texts(phrases: DataFrame) -> DataFrame:
    """Build training rows (`text`, `weight`, `category`) from the recognised phrases and each of their words.

    Labelling words individually teaches the model that "please" in "morning please" carries no signal.
    """
    texts = _explode_phrases_and_words(phrases)
    hour_categories = materialize(_categorise_by_hours(texts))
    recognised = texts.join(
        hour_categories.withColumnRenamed("text", "phrase"), "phrase", "left"
    ).where(F.col("by_hours").isNotNull() | ~has_unknown_wording(F.col("phrase")))
    weighted = recognised.groupBy("text").agg(
        F.sqrt(F.sum("lead_count")).alias("weight")
    )
    category = F.coalesce(parse_call_preference("text"), "by_hours", F.lit(UNKNOWN))
    return weighted.join(hour_categories, "text", "left").select(
        "text", "weight", category.alias("category")
    )


def generate_misspellings(labelled: DataFrame) -> DataFrame:
    """Generate misspellings of labelled time words by deleting, doubling or transposing a letter.

    Variants already covered by the rules or the training labels are excluded. Returns `phrase` and `category`
    as a labelled evaluation set that mimics the model's real input.
    """
    words = labelled.where(
        F.col("text").rlike(rf"\A\p{{L}}{{{MIN_MISSPELLING_LENGTH},30}}\z")
    )
    edits_expr = "array(next, concat(letter, letter, next), concat(next, letter))"
    return (
        words.where(F.col("category") != UNKNOWN)
        .selectExpr("*", "explode(sequence(1, length(text) - 1)) AS at")
        .selectExpr(
            "*", "substr(text, at, 1) AS letter", "substr(text, at + 1, 1) AS next"
        )
        .selectExpr(
            "category",
            f"explode(transform({edits_expr}, slip -> overlay(text, slip, at, 2))) AS phrase",
        )
        .where(parse_call_preference("phrase").isNull())
        .join(labelled.selectExpr("text AS phrase"), "phrase", "left_anti")
        .distinct()
    )


def fit_text_classifier(labelled: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression on the output of `label_texts`.

    There is no intercept, so a text with no known features gets uniform probabilities.
    """
    # Add an empty text per category so the model includes every class, even those absent from the training data.
    placeholders = [("", 1.0, category) for category in CATEGORIES]
    train = labelled.union(
        literal_rows(
            labelled.sparkSession,
            placeholders,
            "text string, weight double, category string",
        )
    )
    label = F.array_position(F.lit(list(CATEGORIES)), F.col("category")) - 1
    train = materialize(
        train.select(
            _extract_char_ngrams("text").alias("grams"), label.alias("label"), "weight"
        ).hint("rebalance")
    )
    stages = [
        HashingTF(
            inputCol="grams",
            outputCol="present",
            numFeatures=HASHED_FEATURES,
            binary=True,
        ),
        Normalizer(inputCol="present", outputCol="features"),
        LogisticRegression(
            family="multinomial",
            weightCol="weight",
            fitIntercept=False,
            regParam=1 / (TYPICAL_EFFECT**2 * train.agg(F.sum("weight")).first()[0]),
            standardization=False,
            maxIter=50,
            tol=1e-3,
        ),
    ]
    return Pipeline(stages=stages).fit(train)


def suggest_categories(model: PipelineModel, phrases: DataFrame) -> DataFrame:
    """Add each phrase's predicted category (`best_guess`), `confidence` and `time_to_call` (NA at low confidence).

    The full-phrase prediction is used if it meets `MIN_CONFIDENCE`. Otherwise the most confident prediction for
    the phrase or any of its words is used, since a long note dilutes the signal of a single word.
    `best_guess` is null unless its confidence exceeds `CHANCE_THRESHOLD`.
    """
    probabilities = F.slice(
        vector_to_array(F.col("probability")), 1, len(PREFERRED_HOURS)
    )
    predictions = model.transform(
        _explode_phrases_and_words(phrases).withColumn(
            "grams", _extract_char_ngrams("text")
        )
    ).withColumn("odds", probabilities)
    confidence = F.array_max("odds")
    top_category = F.element_at(
        F.lit(list(CATEGORIES)), F.array_position("odds", confidence).cast("int")
    )
    predictions = predictions.select(
        *phrases.columns,
        top_category.alias("best_guess"),
        confidence.alias("confidence"),
        "text",
    )
    is_confident = f"confidence >= {MIN_CONFIDENCE}"
    best_predictions = keep_first(
        predictions,
        ["phrase"],
        [f"text = phrase AND {is_confident} DESC", "confidence DESC"],
    )
    return best_predictions.drop("text").withColumns(
        {
            "best_guess": F.when(
                F.col("confidence") > CHANCE_THRESHOLD, F.col("best_guess")
            ),
            "time_to_call": F.expr(f"if({is_confident}, best_guess, '{UNKNOWN}')"),
        }
    )


def classify_unknown_phrases(leads: DataFrame, store: ModelStore) -> DataFrame:
    """Train on the recognised phrases and suggest a category for each phrase that the rules leave as NA.

    Each distinct phrase is processed once. Metrics are reported on held-out data from `generate_misspellings`:
    the fraction assigned a category, the fraction assigned the correct one, and the accuracy of `best_guess`.
    """
    phrases = materialize(phrase_counts(leads).where("phrase != ''"))
    labelled = materialize(label_texts(phrases))
    store.save(fit_text_classifier(labelled))
    model = store.load()
    store.report(
        suggest_categories(model, generate_misspellings(labelled)).selectExpr(
            "count(*) AS phrase_count",
            f"avg(int(time_to_call != '{UNKNOWN}')) AS classified",
            "avg(int(time_to_call = category)) AS accuracy",
            "avg(int(best_guess <=> category)) AS best_guess_accuracy",
        )
    )
    return suggest_categories(
        model, phrases.where(has_unknown_wording(F.col("phrase")))
    )
