"""Run Structured Streaming jobs over Parquet landing zones."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadhouse.scratch import new_scratch_dir
from leadhouse.sources.folders import UNLIMITED_FILE_AGE_OPTIONS, Folder
from leadhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LandingZone:
    """A directory where the nightly import writes Parquet files with the declared schema."""

    spark: SparkSession
    path: str
    ddl: str

    def deliver(self, df: DataFrame) -> None:
        """Append rows as new Parquet files."""
        df.write.mode("append").parquet(self.path)

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream existing and newly added files, reading at most `max_files` per micro-batch."""
        Folder(self.spark, self.path).make(".")
        reader = self.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.schema(self.ddl).parquet(self.path)


def _identity(stream: DataFrame) -> DataFrame:
    return stream


@dataclass(frozen=True)
class StreamJob:
    """A streaming job made up of a stateless transformation and a micro-batch handler."""

    name: str
    # Applies one micro-batch to the warehouse, given its unique name. Must be idempotent.
    apply: Callable[[Warehouse, DataFrame, str], None]
    # Statelessly filters, projects and combines the input streams into one.
    select: Callable[..., DataFrame] = _identity
    # Preprocesses each micro-batch while its rows are still in source file order.
    on_arrival: Callable[[DataFrame], DataFrame] = _identity

    def start(
        self, warehouse: Warehouse, *streams: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes", or with `availableNow` if none is given.

        Offsets are checkpointed in the warehouse, so the next run resumes from them.
        """
        spark = warehouse.spark
        staging_dir = Folder(spark, new_scratch_dir(spark, "micro-batches"))

        def process_batch(df: DataFrame, batch_id: int) -> None:
            # Stage the batch so the source is scanned once and its size is known. The staged copy is also
            # planned by the warehouse's session, where adaptive query execution is enabled.
            df = self.on_arrival(df)
            batch = f"{self.name}-{batch_id}"
            df.write.parquet(f"{staging_dir.path}/{batch}")
            self.apply(
                warehouse,
                spark.read.schema(df.schema).parquet(f"{staging_dir.path}/{batch}"),
                batch,
            )
            staging_dir.remove(batch)

        return (
            self.select(*streams)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{warehouse.root}/streams/{self.name}")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(self, warehouse: Warehouse, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(warehouse, *streams).awaitTermination()
