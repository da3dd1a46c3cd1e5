"""Storage for a tokenized corpus in seekable Zstandard files, with random access to individual documents.

    FOLDER/tokens/*.zst   packed token IDs in `doc_id` order, each file with a directory of its documents
    FOLDER/documents      Parquet: each document's file and its position in that file
    FOLDER/files          Parquet: file manifest with each file's global token offset; written last

Every task attempt writes to unique file names, and only attempts that Spark commits are recorded in the two
tables. A lost executor or a speculative task can leave an orphaned file, but readers never open it.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadhouse.llm.corpus import DOC_KEY_COLUMNS, select_keyed_texts
from leadhouse.llm.seekable import SeekableReader, SeekableWriter
from leadhouse.llm.tasks import (
    CHUNK_BYTES,
    ShippedFile,
    resolve_file_system,
    map_partitions,
    tuples,
)
from leadhouse.llm.token_ids import ID_BYTES, ids_type, unpack
from leadhouse.llm.word_cache import WordCache
from leadhouse.operators.joins import join_null_safe
from leadhouse.operators.ordered import OrderedGroups, running_sum
from leadhouse.scratch import publish

ENCODE_BATCH_SIZE = 256
FRAME_TOKENS = 1 << 16
FILE_TOKENS = 1 << 27
FILE_DOCUMENTS = 1 << 18
DIRECTORY_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
DOCUMENTS_DDL = "doc_id bigint, file string, place int, n_tokens bigint"
FILES_DDL = "file string, n_tokens bigint, start bigint"


@dataclass(frozen=True)
class TokenizerConfig:
    """The path to a `tokenizers` file, applied without adding special tokens, and the end-of-document token ID.

    Set `by_word` only for a tokenizer that drops ASCII whitespace and never uses context across it. Each distinct
    word is then encoded once, which produces the same IDs many times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


@lru_cache(maxsize=1)
def _build_encoder(
    definition: ShippedFile, by_word: bool
) -> Callable[[pa.Array], list[bytes]]:
    # Spark allocates one core per task, but `tokenizers` would otherwise start a thread for every core on the node.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition.content.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_and_pack(texts: list[bytes]) -> list[bytes]:
        packed = []
        for start in range(0, len(texts), ENCODE_BATCH_SIZE):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + ENCODE_BATCH_SIZE]
            ]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                packed.append(struct.pack(f"<{len(encoding)}I", *encoding.ids))
        return packed

    if not by_word:
        return lambda texts: encode_and_pack(texts.to_pylist())
    cache = WordCache(encode_and_pack, pa.binary())
    return lambda texts: pc.binary_join(cache.results(texts), b"").to_pylist()


def _fill_file(
    writer: SeekableWriter,
    documents: Iterator[tuple[int | None, bytes]],
    file_tokens: int,
) -> np.ndarray:
    """Write documents until the file reaches its token or document limit, and return its directory."""
    entries, num_tokens = [], 0
    for doc_id, token_ids in documents:
        writer.write(token_ids)
        entries.append((doc_id or 0, doc_id is not None, len(token_ids) // ID_BYTES))
        num_tokens += len(token_ids) // ID_BYTES
        if num_tokens >= file_tokens or len(entries) == FILE_DOCUMENTS:
            break
    directory = np.array(entries, DIRECTORY_ENTRY)
    writer.finish(directory.tobytes())
    return directory


def _doc_ids(directory: np.ndarray) -> pa.Array:
    return pa.array(directory["doc_id"].copy(), mask=~directory["has_id"])


def _write_files(
    folder: str,
    frame_tokens: int,
    file_tokens: int,
    documents: Iterator[tuple[int | None, bytes]],
) -> Iterator[Sequence]:
    fs, path = resolve_file_system(f"{folder}/tokens")
    fs.create_dir(path)
    for file_index, first_doc in enumerate(documents):
        file_name = f"{TaskContext.get().partitionId():08}-{file_index:06}-{uuid.uuid4().hex}.zst"
        with fs.open_output_stream(f"{path}/{file_name}", compression=None) as stream:
            writer = SeekableWriter(stream, frame_tokens * ID_BYTES)
            directory = _fill_file(writer, chain([first_doc], documents), file_tokens)
        yield _doc_ids(directory), [file_name] * len(directory), range(
            len(directory)
        ), directory["n_tokens"].copy()


def write_token_files(
    docs: DataFrame,
    folder: str,
    config: TokenizerConfig,
    frame_tokens: int = FRAME_TOKENS,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize every row and write the token IDs to a new `folder` on shared storage, in ascending `doc_id` order.

    Null document IDs sort first, and ties are broken by text hash. Duplicate rows are all written. A null or empty
    text is encoded as just the end-of-document token. A long document can span frames but never files, and a file
    is closed once it reaches `file_tokens`. An empty corpus produces a readable folder with no token files.
    Other columns are ignored regardless of name.
    """
    definition = ShippedFile.of(docs.sparkSession, config.path)
    end_token = struct.pack("<I", config.end_id)

    def write_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        encode = _build_encoder(definition, config.by_word)
        encoded = chain.from_iterable(
            zip(chunk["doc_id"].to_pylist(), encode(chunk["text"]))
            for chunk in partition
        )
        return _write_files(
            folder,
            frame_tokens,
            file_tokens,
            ((doc_id, ids + end_token) for doc_id, ids in encoded),
        )

    sorted_docs = (
        select_keyed_texts(docs)
        .repartitionByRange(*DOC_KEY_COLUMNS)
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
        .drop("text_hash")
    )
    doc_index = publish(
        map_partitions(sorted_docs, DOCUMENTS_DDL, write_partition),
        f"{folder}/documents",
    )
    file_sizes = doc_index.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    manifest = OrderedGroups.of(file_sizes, [], ["file"]).with_scans(
        start=running_sum("n_tokens", inclusive=False)
    )
    publish(manifest.rows, f"{folder}/files")


def _read_file(
    location: str, file_start: int, positions: list[int] | None, packed: bool
) -> Iterator[Sequence]:
    fs, path = resolve_file_system(location)
    with fs.open_input_file(path) as file:
        reader = SeekableReader(file)
        directory = np.frombuffer(reader.directory(), DIRECTORY_ENTRY)
        sizes = directory["n_tokens"]
        starts = np.cumsum(sizes) - sizes
        selected = (
            np.arange(len(directory)) if positions is None else np.sort(positions)
        )
        split_points = (
            np.flatnonzero(
                np.diff(np.cumsum(sizes[selected]) * ID_BYTES // CHUNK_BYTES)
            )
            + 1
        )
        for batch in np.split(selected, split_points):
            byte_ranges = zip(
                (starts[batch] * ID_BYTES).tolist(),
                ((starts[batch] + sizes[batch]) * ID_BYTES).tolist(),
            )
            ids = pa.array(
                [reader.read(start, end) for start, end in byte_ranges], pa.binary()
            )
            yield _doc_ids(directory[batch]), file_start + starts[batch], sizes[
                batch
            ], (ids if packed else unpack(ids))


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `token_ids` for all documents, or only those listed in `doc_ids`.

    `start` is the document's token offset in the corpus. Only frames containing requested documents are fetched,
    and a checksum mismatch fails the job. Unknown IDs are ignored. See the `token_ids` module for `packed`.
    """
    manifest = (
        spark.read.schema(FILES_DDL).parquet(f"{folder}/files").select("file", "start")
    )
    if doc_ids is None:
        requests = manifest.withColumn("places", F.lit(None).cast("array<int>"))
    else:
        doc_index = spark.read.schema(DOCUMENTS_DDL).parquet(f"{folder}/documents")
        matched_docs = join_null_safe(
            doc_index, doc_ids.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        requests = manifest.join(
            matched_docs.groupBy("file").agg(F.collect_list("place").alias("places")),
            "file",
        )

    def read_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for file_name, start, positions in chain.from_iterable(map(tuples, partition)):
            yield from _read_file(
                f"{folder}/tokens/{file_name}", start, positions, packed
            )

    # Each small row represents a whole file, so base parallelism on the file count rather than the data size.
    repartitioned = requests.repartition(max(manifest.count(), 1))
    return map_partitions(
        repartitioned,
        f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type(packed)}",
        read_partition,
    )
