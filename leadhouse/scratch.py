"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

They are written as Parquet tables. Such a table outlives any executor, cuts the lineage of iterative
jobs, and gives the optimizer a measured size on which to choose the next join.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path accessible to all executors."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadhouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def write_with_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    """Call `write_fn` with a writer for `df` and return the number of rows written, without a second pass."""
    observation = Observation()
    write_fn(df.observe(observation, F.count("*").alias("rows")).write)
    return observation.get["rows"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return the result with its row count."""
    path = new_scratch_dir(df.sparkSession, "step")
    row_count = write_with_count(df, lambda writer: writer.parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path), row_count


def materialize_with_metrics(df: DataFrame, *agg_exprs: str) -> tuple[DataFrame, list]:
    """Materialize `df` and return the result with the given SQL aggregates, computed in the same pass."""
    observation = Observation()
    metrics = [F.expr(expr).alias(str(i)) for i, expr in enumerate(agg_exprs)]
    materialized_df = materialize(df.observe(observation, *metrics))
    return materialized_df, [observation.get[str(i)] for i in range(len(agg_exprs))]


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch directory and read it back, so it is computed only once."""
    return publish(df, new_scratch_dir(df.sparkSession, "step"))


def publish(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist yet, and read it back.

    With `partition_by`, the output is partitioned and rebalanced so multiple tasks write a large partition.
    """
    if partition_by:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)
