"""Test warehouse table writes, including atomicity on failure."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from leadhouse import schema
from leadhouse.errors import SchemaMismatchError
from leadhouse.operators.constraints import find_duplicate_keys
from leadhouse.operators.shaping import literal_rows, union_all
from leadhouse.plans import setup
from leadhouse.quality.keys import audit_warehouse
from leadhouse.schema import TableSpec, by_id_range
from leadhouse.scratch import new_scratch_dir
from leadhouse.sources.dataset import Dataset
from leadhouse.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows

NOTES = TableSpec(
    "warehouse", "notes", "id bigint, note string", ("id",), slicing=by_id_range("id")
)
LARGE_ID = 2**30


@pytest.fixture
def notes(spark):
    return lambda *rows: literal_rows(spark, rows, NOTES.ddl)


def test_upsert_rewrites_only_affected_partitions(warehouse, notes):
    table = warehouse[NOTES]
    table.replace(notes((1, "a"), (LARGE_ID, "b")))
    snapshot = table.read()
    unaffected_folders = table.live_folders({"0"})
    table.upsert(notes((LARGE_ID, None), (LARGE_ID + 1, "c")))
    assert_same_rows(table.read(), [(1, "a"), (LARGE_ID, None), (LARGE_ID + 1, "c")])
    assert table.live_folders({"0"}) == unaffected_folders
    assert warehouse.superseded_folders() == [
        f"{table.folder.path}/00000001-all/slice={LARGE_ID}"
    ]
    assert_same_rows(snapshot, [(1, "a"), (LARGE_ID, "b")])


def test_replace_with_no_rows_clears_partition(warehouse, notes):
    table = warehouse[NOTES]
    table.append(notes((1, "a"), (LARGE_ID, "b")))
    table.replace(notes(), {"0"})
    assert_same_rows(table.read(), [(LARGE_ID, "b")])


def test_failed_write_leaves_table_unchanged(spark, warehouse, notes):
    table = warehouse[NOTES]
    table.replace(notes((1, "a")))
    failing_df = spark.range(8).selectExpr(
        "id", "if(id = 7, raise_error('disk full'), 'x') AS note"
    )
    for write in (table.replace, table.append, table.upsert):
        with pytest.raises(Exception, match="disk full"):
            write(failing_df)
    # Simulate an interrupted write: the data files exist, but the _SUCCESS marker was never written.
    uncommitted_writer = notes((2, "half")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{table.folder.path}/00000009-all/slice=0")
    assert_same_rows(table.read(), [(1, "a")])
    table.append(notes((3, "c")))
    assert_same_rows(table.read(), [(1, "a"), (3, "c")])
    assert "00000009-all" in table.superseded_folders()


def test_compaction_rewrites_only_fragmented_partitions(warehouse, notes):
    table = warehouse[NOTES]
    rows = [(LARGE_ID, "alone"), (1, "a"), (2, "b"), (3, "c")]
    for row in rows:
        table.append(notes(row))
    unaffected_folders = table.live_folders({str(LARGE_ID)})
    (stored_table,) = warehouse.stored_tables()
    assert stored_table.compact() == (4, 2)
    assert table.live_folders() == [*unaffected_folders, "00000005-slices/slice=0"]
    assert_same_rows(table.read(), rows)


def test_compacting_unpartitioned_table_preserves_batch_idempotency(warehouse, notes):
    table = warehouse[replace(NOTES, slicing=None)]
    rows = [(n % 4, "a") for n in range(5)]
    for day, row in enumerate(rows):
        table.append(notes(row).coalesce(1), f"day-{day}")
    assert table.compact(target_file_bytes=1) == (5, 5)
    assert table.compact() == (5, 1)
    assert warehouse.discard_own_superseded(table) == []
    table.append(notes(rows[4]), "day-4")
    assert len(list(Path(table.folder.path).glob("*/*.parquet"))) == 1
    assert_same_rows(table.read(), rows)


def test_partition_width_is_configurable_and_immutable_once_set(
    spark, warehouse, notes
):
    warehouse.create(id_slice_bits=4)
    assert Warehouse(spark, warehouse.root)[NOTES].slices_of(
        notes((1, "a"), (17, "b"))
    ) == {"0", "16"}
    with pytest.raises(SchemaMismatchError):
        warehouse.create(id_slice_bits=5)


def test_replace_rejects_rows_outside_target_partitions(warehouse, notes):
    table = warehouse[NOTES]
    table.append(notes((LARGE_ID, "a")))
    with pytest.raises(Exception, match="outside the slices"):
        table.replace(notes((LARGE_ID + 1, "b")), {"0"})
    assert_same_rows(table.read(), [(LARGE_ID, "a")])


def test_batch_append_is_idempotent(warehouse, notes):
    table = warehouse[NOTES]
    assert [table.append(notes((n, "a")), f"day-{n}") for n in (1, 11, 1)] == [1, 1, 1]
    assert table.append_new(notes((1, "b"), (2, "b"))) == 1
    assert_same_rows(table.read(), [(1, "a"), (11, "a"), (2, "b")])
    assert_same_rows(table.read_batch("day-1"), [(1, "a")])
    with pytest.raises(ValueError, match="batch name"):
        table.append(notes(), "../elsewhere")


def test_write_raises_on_schema_mismatch(warehouse, notes):
    warehouse[NOTES].create()
    with pytest.raises(SchemaMismatchError):
        warehouse[replace(NOTES, ddl="id int, note string")].append(notes((1, "a")))


def test_sparse_ids_map_to_bounded_number_of_partitions(spark, warehouse):
    sparse_ids = spark.range(500_000).selectExpr(
        "shiftright(xxhash64(id), int(id % 64)) AS id"
    )
    assert len(warehouse[NOTES].slices_of(sparse_ids)) == 2624


def test_scratch_dirs_are_unique_and_under_shared_checkpoint_dir(spark):
    scratch_dirs = {new_scratch_dir(spark, "trial") for _ in range(2)}
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert len(scratch_dirs) == 2 and all(
        path.startswith(checkpoint_dir) for path in scratch_dirs
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(session, "trial")


def test_setup_creates_namespaces_that_spark_sql_can_query(
    spark, warehouse, awkward_dir
):
    setup.set_up(warehouse, Dataset(spark, awkward_dir))
    assert setup.seed_developers(warehouse, {1: "Other", 5: "Five"}) == 1
    setup.set_up(warehouse, Dataset(spark, awkward_dir), catalog_prefix="trial")
    assert all(
        Path(warehouse.root, name).is_dir()
        for name in ("source", "staging", "warehouse")
    )
    assert_same_rows(
        spark.table("trial_warehouse.dim_developer"),
        [(1, "One"), (5, "Five"), (8, None)],
    )
    assert spark.table("trial_warehouse.fct_leads").columns == schema.FCT_LEADS.columns


def test_seed_calendar_inserts_only_missing_dates(warehouse):
    ranges = [(4, 1), (3, 4), (1, 5)]
    assert [
        setup.seed_calendar(warehouse, *(date(2022, 12, day) for day in days))
        for days in ranges
    ] == [0, 2, 3]
    sunday = warehouse[schema.DIM_DATE].read().where("date_id = 20221204")
    assert_same_rows(sunday, [(20221204, date(2022, 12, 4), 4, 12, 2022, 4, 0)])


def test_audit_detects_violations_of_every_key_constraint(spark, warehouse):
    expected = [("fct_sales", "lead_id", "missing_value", None, 1)]
    for spec in schema.WAREHOUSE_TABLES:
        (key,), foreign_keys = spec.key, list(spec.foreign_keys)
        ddl = ", ".join(f"{name} int" for name in [key, *foreign_keys])
        bad_rows = [
            (1, *[99] * len(foreign_keys)),
            (1, *[1] * len(foreign_keys)),
            (None, *[None] * len(foreign_keys)),
        ]
        warehouse[spec].replace(
            union_all([warehouse[spec].read(), literal_rows(spark, bad_rows, ddl)])
        )
        assert_same_rows(
            find_duplicate_keys(warehouse[spec].read(), key).drop("distinct_rows"),
            [(1, 2), (None, 1)],
        )
        expected += [
            (spec.name, key, "duplicate_key", 1, 2),
            (spec.name, key, "missing_value", None, 1),
        ]
        expected += [(spec.name, column, "orphan", 99, 1) for column in foreign_keys]
    assert sum(violation[2] == "orphan" for violation in expected) == 11
    assert_same_rows(audit_warehouse(warehouse), expected)
