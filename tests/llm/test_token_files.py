import io
import struct
from itertools import accumulate

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from leadhouse.llm.corpus import resolve_tokenizer_path
from leadhouse.llm.queries import WORD_TOKENIZER
from leadhouse.llm.seekable import DamagedFileError, SeekableReader, SeekableWriter
from leadhouse.llm.token_files import (
    TokenizerConfig,
    read_token_files,
    write_token_files,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_corpus, random_text

WORD_TOKENIZATION = TokenizerConfig(
    resolve_tokenizer_path(WORD_TOKENIZER), end_id=1, by_word=True
)


def make_seekable_file(content, frame_bytes):
    stream = io.BytesIO()
    writer = SeekableWriter(stream, frame_bytes)
    writer.write(content)
    writer.finish(b"directory")
    return stream.getvalue()


@pytest.mark.parametrize(
    "tokenization",
    [
        WORD_TOKENIZATION,
        TokenizerConfig(resolve_tokenizer_path("byte_bpe_50k.json"), end_id=50256),
    ],
)
def test_round_trip_preserves_tokens_in_doc_id_order(
    spark, tmp_path, sample_rows, odd_rows, tokenization
):
    rows = sample_rows[::-1] + odd_rows
    write_token_files(
        make_corpus(spark, rows),
        str(tmp_path),
        tokenization,
        frame_tokens=500,
        file_tokens=20_000,
    )
    stored_rows = read_token_files(spark, str(tmp_path)).collect()
    stored_rows.sort(key=lambda row: row.start)

    tokenizer = Tokenizer.from_file(tokenization.path)
    eos_ids = [tokenization.end_id]
    expected = [
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids + eos_ids)
        for n, text in rows
    ]
    assert_same_rows([(row.doc_id, row.token_ids) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(row.token_ids) for row in stored_rows)
    )

    files = sorted((tmp_path / "tokens").iterdir())
    concatenated = io.BytesIO(b"".join(file.read_bytes() for file in files))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .read()
    )
    assert len(files) > 3
    assert decompressed == b"".join(
        struct.pack(f"<{row.n_tokens}I", *row.token_ids) for row in stored_rows
    )


def test_reads_only_frames_of_requested_documents(spark, tmp_path):
    write_token_files(
        make_corpus(spark, [(n, random_text(n, 200)) for n in range(20)]),
        str(tmp_path),
        WORD_TOKENIZATION,
        frame_tokens=300,
    )
    expected = (
        read_token_files(spark, str(tmp_path)).where("doc_id IN (7, 19)").collect()
    )
    first_file = min((tmp_path / "tokens").iterdir())
    # Simulate corruption in the first frame and an orphan file left by a failed task attempt.
    first_file.write_bytes(
        first_file.read_bytes()[:40] + bytes(20) + first_file.read_bytes()[60:]
    )
    (tmp_path / "tokens" / "00000000-000000-abandoned.zst").write_bytes(b"half")

    requested_df = make_corpus(
        spark, [(7, ""), (7, ""), (19, ""), (99, ""), (None, "")]
    )
    assert_same_rows(read_token_files(spark, str(tmp_path), requested_df), expected)
    with pytest.raises(PythonException, match="DamagedFileError"):
        read_token_files(spark, str(tmp_path)).collect()


def test_seekable_reader_reads_any_byte_range():
    content = bytes(range(40))
    reader = SeekableReader(pa.BufferReader(make_seekable_file(content, 8)))
    assert reader.directory() == b"directory"
    assert all(
        reader.read(start, end) == content[start:end]
        for end in range(41)
        for start in range(end + 1)
    )


def test_detects_corrupted_or_truncated_file():
    file_bytes = make_seekable_file(b"abcdefgh", 8)
    # Simulate corruption. A frame this short is stored uncompressed, so it still decompresses after the edit.
    with pytest.raises(DamagedFileError, match="checksum"):
        SeekableReader(pa.BufferReader(file_bytes.replace(b"abcd", b"abXd"))).read(0, 8)
    for truncated in (file_bytes[:-1], b""):
        with pytest.raises(DamagedFileError, match="seek table"):
            SeekableReader(pa.BufferReader(truncated))


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(make_corpus(spark, []), str(tmp_path), WORD_TOKENIZATION)
    assert read_token_files(spark, str(tmp_path)).collect() == []
