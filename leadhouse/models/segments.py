"""Customer segmentation by recency, frequency and budget."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.functions.amounts import positive_amount
from leadhouse.functions.dates import days_between
from leadhouse.operators.shaping import complete_rows
from leadhouse.operators.versions import current_leads
from leadhouse.scratch import materialize_with_count


def customer_segments(
    leads: DataFrame, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers who have specified a budget using k-means.

    The three features are log-transformed and standardised, so that neither their units nor a few very
    large accounts dominate the distances.
    """
    latest_leads = current_leads(leads, "customer_id", "budget", "created_at")
    customers, customer_count = materialize_with_count(
        complete_rows(latest_leads.withColumn("budget", positive_amount("budget")))
        .groupBy("customer_id")
        .agg(
            F.greatest(days_between(F.max("created_at"), F.lit(as_of)), F.lit(0)).alias(
                "recency_days"
            ),
            F.count("*").alias("lead_count"),
            F.avg("budget").alias("mean_budget"),
        )
    )
    if customer_count < 2:
        return customers.withColumn("segment", F.lit(0))

    log_features = F.array(
        F.log1p("recency_days"), F.log("lead_count"), F.log("mean_budget")
    )
    features_df = customers.withColumn("point", array_to_vector(log_features))
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, predictionCol="segment", seed=seed, maxIter=100, tol=0.01
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features_df)
        .transform(features_df)
        .select(*customers.columns, "segment")
    )
