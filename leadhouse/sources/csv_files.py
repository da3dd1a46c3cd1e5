"""Strict parsing of CSV files with one record per line against a declared schema.

Spark's CSV reader tolerates input that must be quarantined here: it accepts stray and unclosed quotes, pads
and trims numbers, and silently drops blank lines. Files are therefore read as text, split by split, and each
line is validated and cast with SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadhouse.operators.merge import anti_join
from leadhouse.operators.shaping import union_all
from leadhouse.schema import parse_column_types
from leadhouse.scratch import materialize
from leadhouse.sources.folders import UNLIMITED_FILE_AGE_OPTIONS

# An RFC 4180 field: either quoted with inner quotes doubled, or free of quotes, commas and line breaks.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'

# Accepted formats for each data type. Strings are not validated.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]++",
    "double": r"-?[0-9]++(?:\.[0-9]++)?|NaN",
    "boolean": r"(?i:t|true|1|f|false|0)",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d(?:\.\d{1,6})?)?",
}

# Line separators in order of preference. The last is a fallback for records containing both LF and CRLF.
LINE_SEPARATORS = ("\n", "\r\n", "\x1e\n")
LINES_PER_PART = 500_000
REPEATED_HEADER = "repeated header"


@dataclass(frozen=True)
class CsvFolder:
    """The CSV files under `path`. If `line_end` is unset, LF, CRLF and CR are all line separators.

    The first line of a file is its header. A large file may be split into part files, each with a header,
    under a `file_name=<name>` subdirectory.
    """

    path: str
    line_end: str | None = None

    def add_files(self, lines: DataFrame, ddl: str) -> None:
        """Reconstruct CSV files from a DataFrame of `file_name`, `line_no` and `line_text`.

        Large files are split into parts, each starting with a header generated from `ddl`.
        """
        lines = lines.withColumn("part", F.floor(F.col("line_no") / LINES_PER_PART))
        headers_df = (
            lines.select("file_name", "part")
            .distinct()
            .withColumn("line_text", F.lit(_build_header(ddl)))
        )
        parts_df = union_all([headers_df, lines.where("line_no != 1")]).repartition(
            "file_name", "part"
        )
        sorted_df = parts_df.sortWithinPartitions("file_name", "part", "line_no").drop(
            "line_no"
        )
        sorted_df.write.mode("append").partitionBy("file_name", "part").text(
            self.path, lineSep=self.line_end
        )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read each line as `file_name` and `line_text`, plus `file_start` and `line_id` to identify headers."""
        return number_lines(
            _with_file_metadata(
                spark.read.text(
                    self.path, lineSep=self.line_end, recursiveFileLookup=True
                )
            )
        )

    def line_stream(self, spark: SparkSession) -> DataFrame:
        """Stream lines from files as they arrive. Unlike `lines`, each micro-batch still needs `number_lines`."""
        reader = spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
        return _with_file_metadata(
            reader.text(self.path, lineSep=self.line_end, recursiveFileLookup=True)
        )


def find_unused_line_separator(lines: DataFrame) -> str:
    """Return the first supported line separator that does not occur in any `line_text` value."""
    match_counts = lines.agg(
        *[F.count_if(F.col("line_text").contains(sep)) for sep in LINE_SEPARATORS]
    ).first()
    for sep, count in zip(LINE_SEPARATORS, match_counts):
        if not count:
            return sep
    raise ValueError("the lines contain every supported line end")


def _build_header(ddl: str) -> str:
    return ",".join(parse_column_types(ddl))


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    # The path is a URI and Spark also escapes partition directory names, so those must be decoded twice.
    path = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    partition_value = F.url_decode(
        F.substring_index(F.substring_index(path, "/file_name=", -1), "/", 1)
    )
    file_name = (
        F.when(
            ~path.contains("/file_name="),
            F.url_decode(F.substring_index(path, "/", -1)),
        )
        .when(path.contains("/file_name=__HIVE_DEFAULT_PARTITION__/"), "")
        .otherwise(F.url_decode(F.replace(partition_value, F.lit("+"), F.lit("%2B"))))
    )
    file_start = F.expr(
        "if(_metadata.file_block_start = 0, _metadata.file_path, NULL) AS file_start"
    )
    return text_df.select(
        file_name.alias("file_name"), file_start, F.col("value").alias("line_text")
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a `line_id` that increases within each input split. `lines` must come directly from the file scan."""
    return lines.withColumn("line_id", F.monotonically_increasing_id())


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _fields(line: Column) -> Column:
    """Split a line into fields, or return null for invalid quoting. Most lines take the unquoted fast path."""
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    return F.when(is_plain, F.split(line, ",")).when(
        line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"),
        F.transform(raw_fields, _unquote),
    )


def _strict_cast_sql(expr: str, dtype: str) -> str:
    if dtype == "string":
        return f"if({expr} = '', NULL, {expr})"
    return rf"if({expr} RLIKE r'\A(?:{TYPE_PATTERNS[dtype]})\z', try_cast({expr} AS {dtype}), NULL)"


def _parse_lines(lines: DataFrame, ddl: str) -> DataFrame:
    """Parse lines into typed columns with file metadata, setting `reason` and `rejected_line` if malformed."""
    column_types = parse_column_types(ddl)
    line = F.col("line_text")
    field_exprs = {name: f"get(_fields, {i})" for i, name in enumerate(column_types)}
    typed_df = lines.withColumn("_fields", _fields(line)).selectExpr(
        "*",
        *[
            f"{_strict_cast_sql(field_exprs[name], dtype)} AS {name}"
            for name, dtype in column_types.items()
        ],
    )
    type_checks = [
        f"WHEN {name} IS NULL AND {field_exprs[name]} != '' THEN '{name} is not a {dtype}'"
        for name, dtype in column_types.items()
        if dtype in TYPE_PATTERNS
    ]
    reason = (
        F.when(line == _build_header(ddl), REPEATED_HEADER)
        .when(F.col("_fields").isNull(), "invalid quoting")
        .when(F.size("_fields") != len(column_types), f"not {len(column_types)} fields")
        .otherwise(F.expr(f"CASE {' '.join(type_checks)} END"))
    )
    return typed_df.withColumn("reason", reason).selectExpr(
        "file_name",
        "file_start",
        "line_id",
        "reason",
        "if(reason IS NULL, NULL, line_text) AS rejected_line",
        *column_types,
    )


def parse_records(lines: DataFrame, ddl: str) -> tuple[DataFrame, DataFrame]:
    """Parse lines once and return the valid records and the malformed lines, both with their `file_name`.

    Empty fields become null, whitespace is preserved, and backslashes are literal. Empty lines and the first
    line of each file, regardless of content, are skipped. A header anywhere else is treated as malformed.
    """
    parsed_df = materialize(_parse_lines(lines, ddl))
    headers_df = (
        parsed_df.where("file_start IS NOT NULL")
        .groupBy("file_start")
        .agg(F.min("line_id").alias("line_id"))
    )
    body_df = anti_join(
        parsed_df, materialize(headers_df.select("line_id")), ["line_id"]
    )
    valid_df = body_df.where("reason IS NULL").selectExpr(
        "file_name", *parse_column_types(ddl)
    )
    return valid_df, body_df.where("rejected_line != ''").select(
        "file_name", "reason", "rejected_line"
    )
