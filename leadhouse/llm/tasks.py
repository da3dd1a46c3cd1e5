"""Helpers for running Python functions on executors over size-bounded Arrow batches."""

from __future__ import annotations

import hashlib
import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice
from pathlib import Path

import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadhouse.scratch import new_scratch_dir

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 5 << 20
OUTPUT_ROWS = 20_000
MAX_SHIPPED_BYTES = 128 << 20

_PACKAGE = Path(__file__).resolve().parents[1]
_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def resolve_file_system(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the file system and path for a URI, or for a local path that is mounted on every node."""
    if location.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + location.removeprefix(
            "file:"
        ).lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(location)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    if sc in _contexts_with_library or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    location = f"{new_scratch_dir(spark, _PACKAGE.name)}.zip"
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(location)
    _contexts_with_library.add(sc)


@dataclass(frozen=True)
class ShippedFile:
    """A local file, such as a vocabulary, broadcast to executors. Compared by digest, so it works as a cache key."""

    digest: str
    content: Broadcast[bytes] = field(compare=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> ShippedFile:
        """Broadcast a file of at most `MAX_SHIPPED_BYTES`."""
        if Path(path).stat().st_size > MAX_SHIPPED_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        content = Path(path).read_bytes()
        return cls(
            hashlib.sha256(content).hexdigest(), spark.sparkContext.broadcast(content)
        )


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most `CHUNK_BYTES`. A row that exceeds the limit gets its own chunk."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > CHUNK_BYTES:
            midpoint = batch.num_rows // 2
            yield from chunks([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch


def tuples(chunk: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a chunk as tuples of Python values."""
    return zip(*(column.to_pylist() for column in chunk.columns))


def map_partitions(
    df: DataFrame,
    schema: str | StructType,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Apply `func` to each partition's iterator of chunks. It must yield lists of columns matching `schema`.

    Spark's default batches are large for text rows, and both the JVM and Python buffer them, so this sets
    a batch byte limit on the session if none is configured.
    """
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(chunks(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame, schema: str | StructType, func: Callable[[pa.RecordBatch], Sequence]
) -> DataFrame:
    """Apply `func` to each chunk. It must return columns matching `schema`."""
    return map_partitions(df, schema, lambda partition: map(func, partition))


def flat_map(
    df: DataFrame, schema: str, func: Callable[..., Iterable[tuple]]
) -> DataFrame:
    """Call `func` with each row's values as arguments and flatten the rows it yields."""

    def flat_map_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in partition:
            results = (result for row in tuples(chunk) for result in func(*row))
            while batch := list(islice(results, OUTPUT_ROWS)):
                yield list(zip(*batch))

    return map_partitions(df, schema, flat_map_partition)


def derive_columns(
    df: DataFrame,
    source: Column,
    derived_ddl: str,
    func: Callable[[pa.Array], Iterable],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the columns declared in `derived_ddl`, computed by applying `func` to `source`.

    Existing columns with the same names are replaced, and columns listed in `drop` are removed.
    """
    derived_schema = StructType.fromDDL(derived_ddl)
    dropped_names = {name.lower() for name in (*derived_schema.names, *drop)}
    passthrough_columns = {
        f"_{i}": name
        for i, name in enumerate(df.columns)
        if name.lower() not in dropped_names
    }
    aliased = df.select("*", source).toDF(
        *(f"_{i}" for i in range(len(df.columns))), "_source"
    )
    inputs = aliased.select(*passthrough_columns, "_source")
    schema = StructType([*inputs.schema.fields[:-1], *derived_schema.fields])
    derived = map_chunks(
        inputs, schema, lambda chunk: [*chunk.columns[:-1], *func(chunk.columns[-1])]
    )
    return derived.toDF(*passthrough_columns.values(), *derived_schema.names)
