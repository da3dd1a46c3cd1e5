"""Named queries that run the models on a source directory. `model_dir` must not already exist."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadhouse.models import (
    call_text,
    compounds,
    conversion,
    forecast,
    prices,
    segments,
)
from leadhouse.models.store import ModelStore
from leadhouse.sources.dataset import REPORT_DATE, Dataset


def lead_conversion_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2022, 7, 1),
    live_from: date = date(2022, 10, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each lead's probability of reserving a unit within 90 days."""
    source = Dataset(spark, data_dir)
    examples = conversion.build_conversion_dataset(
        source.leads, source.sales, test_from, live_from
    )
    return conversion.train_and_score(examples, ModelStore.at(spark, model_dir))


def conversion_survival(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return a survival curve per lead type: the share of leads without a reservation, by lead age."""
    source = Dataset(spark, data_dir)
    return conversion.survival(source.leads, source.sales, as_of)


def status_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a lead is eventually won, by status and lead type."""
    return conversion.win_probability(Dataset(spark, data_dir).leads)


def unit_price_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2022, 10, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each sale's price from its location, type and date."""
    source = Dataset(spark, data_dir)
    examples = prices.build_price_dataset(source.sales, source.compounds, test_from)
    return prices.train_and_predict(examples, ModelStore.at(spark, model_dir))


def area_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's yearly price growth, controlling for its mix of property types."""
    return prices.area_price_trend(Dataset(spark, data_dir).sales)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, number of enquiries and budget."""
    return segments.customer_segments(Dataset(spark, data_dir).leads, as_of)


def compound_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank compounds by the transitions between customers' consecutive enquiries."""
    return compounds.compound_rank(Dataset(spark, data_dir).leads)


def compound_recommendations(
    spark: SparkSession, data_dir: str, before: date = date(2022, 7, 1)
) -> DataFrame:
    """Recommend five new compounds to each customer, based on enquiries before the cutoff date."""
    source = Dataset(spark, data_dir)
    return compounds.recommend_compounds(source.leads, source.compounds, before)


def lead_volume_forecast(
    spark: SparkSession, data_dir: str, first: date = date(2022, 12, 1), days: int = 31
) -> DataFrame:
    """Return each region's out-of-sample forecast and actual daily new leads, for one month by default."""
    source = Dataset(spark, data_dir)
    return forecast.forecast_lead_volume(source.leads, source.areas, first, days)


def call_time_text_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict a category for each call-time phrase that the rules classify as NA."""
    return call_text.classify_unknown_phrases(
        Dataset(spark, data_dir).leads, ModelStore.at(spark, model_dir)
    )
