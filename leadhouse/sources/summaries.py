"""Per-file Parquet aggregates, cached so that each file is scanned only once.

Entries are identified by path, size and modification time, so modified files are rescanned and deleted files
are excluded. The cache is only an optimization: results are the same without it.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadhouse.sources.folders import Folder

_CACHE_FILE_GLOB = "[0-9]*.json"


class Summary(NamedTuple):
    """The aggregated `rows` of all files, and a `version` hash that changes whenever any file does."""

    rows: list[list]
    version: str


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def list_stale_summaries(cache_dir: Folder) -> list[str]:
    """Return the paths of all cache files except the latest."""
    return [
        f"{cache_dir.path}/{name}" for name in cache_dir.glob(_CACHE_FILE_GLOB)[:-1]
    ]


def summarise_files(
    scan_df: DataFrame,
    cache_dir: Folder,
    agg_exprs: Sequence[str],
    by: Sequence[str] = (),
) -> Summary:
    """Compute `agg_exprs` for each file of an unfiltered scan, grouped by the `by` expressions.

    All SQL expressions must evaluate to numbers or strings. The collected result has one row per file and group,
    so with few groups per file it is comparable in size to the file listing that Spark already holds.
    """
    uris = scan_df.inputFiles()
    listing = {}
    for parent in {unquote(uri.rpartition("/")[0]) for uri in uris}:
        listing |= Folder(scan_df.sparkSession, parent).file_stamps()
    file_stats = {path: listing[path] for path in sorted(map(_uri_to_path, uris))}

    cache_files = cache_dir.glob(_CACHE_FILE_GLOB)
    cached_entries = (
        json.loads(cache_dir.read_text(cache_files[-1])) if cache_files else {}
    )
    entries = {
        path: entry
        for path, entry in cached_entries.items()
        if entry["stamp"] == file_stats.get(path)
    }
    new_entries = {
        path: {"stamp": stats, "rows": []}
        for path, stats in file_stats.items()
        if path not in entries
    }
    if new_entries:
        min_mtime = F.timestamp_millis(
            F.lit(min(file_stats[path]["modified"] for path in new_entries))
        )
        grouped = scan_df.where(
            F.col("_metadata.file_modification_time") >= min_mtime
        ).groupBy("_metadata.file_path", *map(F.expr, by))
        for uri, *values in grouped.agg(*map(F.expr, agg_exprs)).collect():
            if _uri_to_path(uri) not in entries:
                new_entries[_uri_to_path(uri)]["rows"].append(values)
        entries |= new_entries
        sequence_number = (
            int(cache_files[-1].removesuffix(".json")) + 1 if cache_files else 1
        )
        cache_dir.write_text(f"{sequence_number:08d}.json", json.dumps(entries))
    version = hashlib.sha256(json.dumps(file_stats).encode()).hexdigest()[:16]
    return Summary(
        [row for entry in entries.values() for row in entry["rows"]], version
    )
