"""Tests for the CLI, run in-process with the test Spark session."""

import shutil

from leadhouse import schema
from leadhouse.catalog import get_named_queries
from leadhouse.cli import main
from leadhouse.plans.monthly_sales import MONTHLY_SALES


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines)


def test_warehouse_commands_end_to_end(warehouse, awkward_dir, capsys):
    folders = [awkward_dir, warehouse.root]
    assert main(["setup", *folders, "--developer", "500", "Hill Homes"]) == 0
    assert (500, "Hill Homes") in warehouse[schema.DIM_DEVELOPER].read().collect()
    assert main(["load-dimensions", *folders, "--after", "2022-12-31"]) == 0
    recent_customer_count = warehouse[schema.DIM_CUSTOMER].read().count()
    assert main(["load-dimensions", *folders]) == 0
    assert warehouse[schema.DIM_CUSTOMER].read().count() > recent_customer_count > 0
    assert main(["audit", warehouse.root]) == 0
    assert main(["load", *folders, "--fail-on-invalid-rows"]) == 1
    assert warehouse[schema.FCT_LEADS].read().isEmpty()

    assert main(["catch-up", *folders, "2022-11-30", "2022-11-30"]) == 0
    assert main(["load", *folders, "--date", "2022-12-01", "--register", "daily"]) == 0
    loaded_sales_count = warehouse.spark.table("daily_warehouse.fct_sales").count()
    assert main(["merge-edits", *folders, "--after", "2022-12-01"]) == 0
    assert warehouse[schema.FCT_SALES].read().count() > loaded_sales_count > 0
    assert main(["refresh-months", *folders]) == 0
    assert not warehouse[MONTHLY_SALES].read().isEmpty()

    quarantined_count = warehouse[schema.REJECTED_SALES].read().count()
    assert main(["reload-corrected", *folders]) == 0
    assert warehouse[schema.REJECTED_SALES].read().count() < quarantined_count
    assert main(["erase-dormant", *folders, "2030-01-01"]) == 0
    assert f"{warehouse.root}/warehouse/dim_customer/" in capsys.readouterr().out

    assert main(["compact", warehouse.root]) == 0
    capsys.readouterr()
    assert main(["superseded", warehouse.root]) == 0
    assert f"{warehouse.root}/warehouse/fct_sales/00000001-" in capsys.readouterr().out


def test_stream_ingests_files_from_source_folder(warehouse, awkward_dir, tmp_path):
    (tmp_path / "source/raw_sales.parquet").mkdir(parents=True)
    shutil.copy(
        f"{awkward_dir}/raw_sales.parquet",
        tmp_path / "source/raw_sales.parquet/monday.parquet",
    )
    assert (
        main(["stream", str(tmp_path / "source"), warehouse.root, "sale-append"]) == 0
    )
    assert not warehouse[schema.FCT_SALES].read().isEmpty()


def test_watch_csv_ingests_new_files_after_initial_import(warehouse, tmp_path):
    files = {
        "first/leads": (schema.LEAD_RECORD, "1" + "," * 21 + "2022-12-01,,,"),
        "first/sales": (schema.SALE_RECORD_DDL, "1,1,2022-12-02,,1" + "," * 9),
        "later": (schema.SALE_RECORD_DDL, "2,1,2022-12-03,,1" + "," * 9),
    }
    for folder, (ddl, line) in files.items():
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "export.csv").write_text(
            f"{','.join(schema.parse_column_types(ddl))}\n{line}\n"
        )
    assert main(["import-csv", str(tmp_path / "first"), warehouse.root]) == 0
    assert main(["watch-csv", str(tmp_path / "later"), warehouse.root]) == 0
    row_counts = dict(
        warehouse.row_counts(
            [schema.FCT_LEADS, schema.DIM_DATE, schema.SOURCE_SALES]
        ).collect()
    )
    assert row_counts == {"fct_leads": 1, "dim_date": 31, "sales": 2}


def test_query_writes_parquet_to_output_folder(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "query",
                awkward_dir,
                "source_profile",
                "--output",
                str(tmp_path / "profile"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 39
