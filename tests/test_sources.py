"""Test parsing and ingestion of branch office CSV files."""

from datetime import date, datetime

import pytest

from leadhouse import schema
from leadhouse.plans import csv_import
from leadhouse.schema import parse_column_types
from leadhouse.sources.csv_files import CsvFolder, parse_records
from tests.building import december
from tests.comparing import assert_same_rows

RECORD_DDL = "id bigint, note string, amount double, flag boolean, at timestamp_ntz"
HEADER = "id,note,amount,flag,at"
JUST_PAST_MIDNIGHT = datetime(2022, 12, 1, microsecond=500_000)
VALID_LINES = {
    '1,"a, ""b""",-1.5,T,2022-12-01': (1, 'a, "b"', -1.5, True, december(1)),
    '"2", back\\slash ,7,0,2022-12-01 00:00:00.5': (
        2,
        " back\\slash ",
        7.0,
        False,
        JUST_PAST_MIDNIGHT,
    ),
    ',"",,,': (None,) * 5,
    '3,"' + 'x""' * 20_000 + '",,,': (3, 'x"' * 20_000, None, None, None),
}
# Intentionally malformed lines, mapped to their expected rejection reasons.
MALFORMED_LINES = {
    HEADER: "repeated header",
    " ": "not 5 fields",
    "1,,,,,": "not 5 fields",
    '1,"open,,,': "invalid quoting",
    '1,a"b,,,': "invalid quoting",
    "9223372036854775808,,,,": "id is not a bigint",
    "1,,1e3,,": "amount is not a double",
    "1,,,yes,": "flag is not a boolean",
    "1,,,,2022-02-30": "at is not a timestamp_ntz",
}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_every_line_is_parsed_or_rejected_with_reason(spark, tmp_path, line_end):
    lines = [HEADER, *MALFORMED_LINES, "", *VALID_LINES]
    (tmp_path / "week 1+2.csv").write_text(
        line_end.join(lines), encoding="utf-8-sig", newline=""
    )
    records, malformed = parse_records(
        CsvFolder(str(tmp_path)).lines(spark), RECORD_DDL
    )
    assert_same_rows(
        records, [("week 1+2.csv", *values) for values in VALID_LINES.values()]
    )
    assert_same_rows(
        malformed,
        [("week 1+2.csv", reason, line) for line, reason in MALFORMED_LINES.items()],
    )


def test_first_line_of_each_file_is_skipped_regardless_of_content(
    spark, tmp_path, warehouse
):
    header = ",".join(parse_column_types(schema.SALE_RECORD_DDL))
    quoted_header = '"' + header.replace(",", '","') + '"'

    def make_sale_line(sale_id, reservation_date="2022-12-02"):
        return f"{sale_id},1,{reservation_date},,1{',' * 9}"

    files = {
        "leads/none.csv": [],
        "sales/quoted.csv": [
            quoted_header,
            make_sale_line(1),
            header,
            make_sale_line(1),
            "",
            make_sale_line(""),
        ],
        "sales/upper.csv": [
            header.upper(),
            make_sale_line(2, reservation_date=""),
            *map(make_sale_line, range(100, 300)),
        ],
        "sales/blank.csv": ["", make_sale_line(3)],
        "sales/headless.csv": [make_sale_line(4), make_sale_line(5)],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    counts = csv_import.first_import(
        session, str(tmp_path), warehouse.root, date(2023, 1, 1)
    )
    assert_same_rows(
        counts, [("fct_leads", 0, 0, 0, 0, 0, 0), ("fct_sales", 207, 1, 1, 1, 1, 203)]
    )


def test_batch_ingestion_is_idempotent(spark, tmp_path, warehouse):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/sales.csv").write_text(
        ",".join(parse_column_types(schema.SALE_RECORD_DDL))
        + "\n1"
        + "," * 13
        + "\n2\n"
    )
    lines = CsvFolder(str(tmp_path / "in")).lines(spark)
    for _ in range(2):
        csv_import.ingest(
            warehouse, csv_import.SALE_FILES, lines, date(2023, 1, 1), "monday"
        )
    assert_same_rows(
        warehouse[schema.SOURCE_SALES].read().select("id", "imported_on"),
        [(1, date(2023, 1, 1))],
    )
    assert_same_rows(
        warehouse[schema.MALFORMED_SALE_LINES].read(),
        [("monday", "not 14 fields", "sales.csv", "2")],
    )
