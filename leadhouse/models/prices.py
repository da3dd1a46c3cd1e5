"""Unit price prediction and price trend estimation."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.amounts import positive_amount
from leadhouse.functions.dates import days_between, timestamp_ntz_literal
from leadhouse.functions.leads import has_reservation_date
from leadhouse.models.store import ModelStore
from leadhouse.operators.shaping import complete_rows
from leadhouse.operators.versions import current_sales
from leadhouse.scratch import materialize

CATEGORIES = (
    "property_type_id",
    "area_id",
    "compound_id",
    "developer_id",
    "sale_category",
)
HASHED_FEATURES = 1 << 16
# Regularization strength: a location or type with about this many sales has its coefficient shrunk by half.
PRIOR_SALES = 4
MAX_PRICE = 2**31 - 1


def _years_since(origin: date) -> Column:
    return days_between(F.lit(origin), "date_of_reservation") / 365


def build_price_dataset(
    sales: DataFrame, compounds: DataFrame, test_from: date
) -> DataFrame:
    """Return the features, `price` (if known) and `data_split` of each sale with a reservation date."""
    compound_lookup = compounds.selectExpr(
        "compound_id", "area_id AS listed_area", "developer_id"
    )
    input_columns = "date_of_reservation property_type_id unit_value sale_category area_id compound_id".split()
    price = positive_amount("unit_value")
    in_train_period = F.col("date_of_reservation") < timestamp_ntz_literal(test_from)
    return (
        current_sales(sales, *input_columns)
        .where(has_reservation_date())
        .join(compound_lookup, "compound_id", "left")
        .withColumn("area_id", F.coalesce("listed_area", "area_id"))
        .select(
            "sale_id",
            F.when(price.isNull(), "unpriced")
            .when(in_train_period, "train")
            .otherwise("test")
            .alias("data_split"),
            price.alias("price"),
            _years_since(test_from).alias("years"),
            *CATEGORIES,
        )
    )


def fit_price_model(train: DataFrame, sale_count: int) -> PipelineModel:
    """Fit a ridge regression on log price, so location, type and time have multiplicative effects."""
    hasher = FeatureHasher(
        inputCols=[*CATEGORIES, "years"],
        categoricalCols=list(CATEGORIES),
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    regression = LinearRegression(
        solver="l-bfgs",
        regParam=PRIOR_SALES / sale_count,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(
        train.withColumn("label", F.log("price"))
    )


def predict_prices(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each sale's `predicted_price`, clamped to the range 1 to `MAX_PRICE`."""
    predicted = F.least(
        F.greatest(F.exp("prediction"), F.lit(1.0)), F.lit(float(MAX_PRICE))
    )
    return model.transform(examples).select(
        "sale_id", "data_split", "price", predicted.alias("predicted_price")
    )


def train_and_predict(examples: DataFrame, store: ModelStore) -> DataFrame:
    """Fit on the train split, save the model and its test error, and score every sale with the saved model.

    If the train split is empty, no model is saved and the predictions are null.
    """
    examples = materialize(examples)
    train = examples.where("data_split = 'train'")
    sale_count = train.count()
    if not sale_count:
        return examples.selectExpr(
            "sale_id", "data_split", "price", "double(NULL) AS predicted_price"
        )
    store.save(fit_price_model(train, sale_count))
    predictions = predict_prices(store.load(), examples)
    store.report(
        predictions.where("data_split = 'test'").selectExpr(
            "count(*) AS sale_count",
            "percentile_approx(abs(predicted_price - price) / price, 0.5) AS median_relative_error",
        )
    )
    return predictions


def area_price_trend(sales: DataFrame, min_sales: int = 10) -> DataFrame:
    """Estimate each area's yearly price growth factor by least squares, with an intercept per property type.

    The slope is the ratio of the summed within-type co-moments, so one aggregation fits all areas.
    """
    priced_sales = (
        current_sales(
            sales, "date_of_reservation", "property_type_id", "unit_value", "area_id"
        )
        .where(has_reservation_date())
        .select(
            "area_id",
            "property_type_id",
            F.log(positive_amount("unit_value")).alias("log_price"),
            _years_since(date(2022, 1, 1)).alias("years"),
        )
    )
    type_stats = (
        complete_rows(priced_sales)
        .groupBy("area_id", "property_type_id")
        .agg(
            F.count("*").alias("sales"),
            F.regr_sxy("log_price", "years").alias("sxy"),
            F.regr_sxx("log_price", "years").alias("sxx"),
            (F.min("years") < F.max("years")).alias("spans_days"),
        )
    )
    can_fit = (F.sum("sales") >= min_sales) & F.bool_or("spans_days")
    return type_stats.groupBy("area_id").agg(
        F.sum("sales").alias("sale_count"),
        F.count("*").alias("type_count"),
        F.when(can_fit, F.exp(F.try_divide(F.sum("sxy"), F.sum("sxx")))).alias(
            "yearly_factor"
        ),
    )
