"""Lead conversion models: propensity scoring, survival analysis and win probability by status."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadhouse.functions.dates import days_between, timestamp_ntz_literal
from leadhouse.functions.leads import LOST, WON, is_set, lead_type_or_default
from leadhouse.history.statuses import status_changes
from leadhouse.models.store import ModelStore
from leadhouse.operators.graphs import absorption_probability
from leadhouse.operators.quantiles import value_distribution
from leadhouse.operators.shaping import literal_rows, union_all
from leadhouse.reports.funnel import leads_with_conversion_day
from leadhouse.scratch import materialize

# Only features known at enquiry time. Status, meetings, budget and later dates would cause target leakage.
PREDICTORS = (
    "source",
    "method_of_contact",
    "lead_type_id",
    "role",
    "commercial",
    "has_campaign",
    "user_id",
)
HASHED_FEATURES = 1 << 14
# Expected effect of one feature value on the log odds. Sets the L2 penalty, which shrinks rare values' coefficients.
TYPICAL_EFFECT = 0.3


def build_conversion_dataset(
    leads: DataFrame,
    sales: DataFrame,
    test_from: date,
    live_from: date,
    horizon_days: int = 90,
) -> DataFrame:
    """Return each dated lead with its predictors, its `data_split` by creation date, and its `converted` label."""
    input_columns = "user_id lead_type_id buyer seller commercial lead_source campaign method_of_contact".split()
    created_at = F.col("created_at")
    split = F.when(created_at < timestamp_ntz_literal(test_from), "train").when(
        created_at < timestamp_ntz_literal(live_from), "test"
    )
    return leads_with_conversion_day(leads, sales, *input_columns).select(
        "lead_id",
        split.otherwise("live").alias("data_split"),
        F.coalesce(
            days_between(created_at, "converted_on") <= horizon_days, F.lit(False)
        ).alias("converted"),
        F.coalesce(F.trim(F.lower("lead_source")), F.lit("")).alias("source"),
        "method_of_contact",
        lead_type_or_default(),
        F.when(F.col("seller"), "seller").when(F.col("buyer"), "buyer").alias("role"),
        is_set("commercial").alias("commercial"),
        F.expr("(campaign != '') IS TRUE").alias("has_campaign"),
        "user_id",
    )


def fit_conversion_model(train: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed categorical features, so model size is independent of cardinality."""
    # One placeholder row per class keeps the log odds finite when the training set has a single class or is empty.
    prior = literal_rows(train.sparkSession, [(False,), (True,)], "converted boolean")
    examples = union_all([train, prior]).withColumn(
        "label", F.col("converted").cast("double")
    )
    hasher = FeatureHasher(
        inputCols=list(PREDICTORS),
        categoricalCols=list(PREDICTORS),
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    regression = LogisticRegression(
        regParam=1 / (TYPICAL_EFFECT**2 * examples.count()),
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def score_conversion(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each lead's predicted conversion probability as `score`."""
    score = vector_to_array(F.col("probability"))[1]
    return model.transform(examples).select(
        "lead_id", "data_split", "converted", score.alias("score")
    )


def compute_auc(scored: DataFrame) -> DataFrame:
    """Return `lead_count`, `converted` and the exact ROC AUC, computed from the rank sum of the converted leads."""
    score_distribution = value_distribution(
        scored, [], "score", F.count_if("converted").alias("converted")
    )
    totals = score_distribution.selectExpr(
        "coalesce(sum(copies), 0) AS lead_count",
        "coalesce(sum(converted), 0) AS converted",
        "sum(converted * (smaller + (copies + 1) / 2)) AS ranks",
    )
    auc_expr = "try_divide(ranks - converted / 2 * (converted + 1), double(converted) * (lead_count - converted))"
    return totals.selectExpr("lead_count", "converted", f"{auc_expr} AS roc_area")


def train_and_score(examples: DataFrame, store: ModelStore) -> DataFrame:
    """Fit on the train split, save the model and its test metrics, and score every lead with the reloaded model."""
    examples = materialize(examples)
    store.save(fit_conversion_model(examples.where("data_split = 'train'")))
    scored = score_conversion(store.load(), examples)
    store.report(compute_auc(scored.where("data_split = 'test'")))
    return scored


def survival(leads: DataFrame, sales: DataFrame, as_of: date) -> DataFrame:
    """Estimate the Kaplan-Meier curve per lead type: the share of leads with no reservation at each age in days.

    Leads with no reservation before `as_of` are right-censored at the age they had reached.
    """
    censor_date = F.lit(as_of - timedelta(days=1))
    age = days_between("created_at", F.least("converted_on", censor_date))
    event_table = (
        leads_with_conversion_day(leads, sales, "lead_type_id")
        .where(F.col("created_at") < timestamp_ntz_literal(as_of))
        .groupBy(lead_type_or_default(), age.alias("age_days"))
        .agg(
            F.count("*").alias("ended"),
            F.count_if(F.col("converted_on") <= censor_date).alias("conversions"),
        )
    )
    # The window partitions are small: aggregation leaves one row per lead type and age in days.
    type_window = Window.partitionBy("lead_type_id")
    conditional_survival = 1 - F.col("conversions") / F.col("at_risk")
    return (
        event_table.withColumn(
            "at_risk", F.sum("ended").over(type_window.orderBy(F.desc("age_days")))
        )
        .where("conversions > 0")
        .withColumn(
            "survival",
            F.product(conditional_survival).over(type_window.orderBy("age_days")),
        )
        .select("lead_type_id", "age_days", "at_risk", "conversions", "survival")
    )


def win_probability(leads: DataFrame) -> DataFrame:
    """Estimate the win probability per lead type and status from a Markov chain of observed status transitions."""
    transitions = materialize(
        status_changes(leads, "lead_type_id")
        .rows.where("before IS NOT NULL")
        .selectExpr(
            "before.lead_type_id",
            "before.status_name AS source",
            "status_name AS target",
        )
        .groupBy(lead_type_or_default(), "source", "target")
        .agg(F.count("*").alias("weight"))
    )
    statuses = (
        transitions.selectExpr(
            "lead_type_id", "stack(2, source, weight, target, 0L) AS (source, weight)"
        )
        .groupBy("lead_type_id", "source")
        .agg(F.sum("weight").alias("moves_out"))
    )
    probabilities = absorption_probability(
        transitions.where(~F.col("source").isin(WON, LOST)), "lead_type_id", WON
    )
    return statuses.join(probabilities, ["lead_type_id", "source"], "left").select(
        "lead_type_id",
        F.col("source").alias("status_name"),
        "moves_out",
        F.coalesce("probability", (F.col("source") == WON).cast("double")).alias(
            "win_probability"
        ),
    )
