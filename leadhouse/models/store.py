"""Storage for a fitted model and its evaluation metrics in a single directory."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from leadhouse.scratch import publish, new_scratch_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelStore:
    """A write-once directory for one model version."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> ModelStore:
        """Return the store in `folder`, defaulting to a new one in the session's shared scratch directory."""
        return cls(spark, folder or new_scratch_dir(spark, "model"))

    def save(self, model: PipelineModel) -> None:
        """Save the fitted pipeline, including its feature stages."""
        model.save(f"{self.folder}/pipeline")

    def load(self) -> PipelineModel:
        """Load the saved pipeline for scoring."""
        return PipelineModel.load(f"{self.folder}/pipeline")

    def report(self, metrics_df: DataFrame) -> None:
        """Save and log one row of metrics computed on held-out data."""
        metrics = publish(metrics_df, f"{self.folder}/quality").first()
        log.info("held-out quality of %s: %s", self.folder, metrics.asDict())

    def quality(self) -> dict:
        """Return the model's saved evaluation metrics."""
        return self.spark.read.parquet(f"{self.folder}/quality").first().asDict()
