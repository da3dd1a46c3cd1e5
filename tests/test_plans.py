"""Test the physical plan properties that the jobs rely on to scale."""

import re

from leadhouse.operators import merge
from leadhouse.operators.joins import lookup_join
from leadhouse.operators.versions import current_leads, keep_first
from leadhouse.plans import daily, extract, facts
from leadhouse.reports.funnel import leads_with_sales
from leadhouse.sources.dataset import Dataset
from tests.building import december, make_source_df, write_source
from tests.measuring import measure_io_rows


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def make_session(spark, **settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name.replace('_', '.')}", value)
    return session


def test_watermark_filters_are_pushed_down_to_source_scan(
    spark, warehouse, awkward_dir
):
    source = Dataset(make_session(spark, maxMetadataStringLength=1000), awkward_dir)
    leads = extract.filter_after_watermarks(
        source.leads, facts.progress(warehouse, facts.LEADS).marks
    )
    sales = extract.filter_after_watermarks(
        source.sales, facts.progress(warehouse, facts.SALES).marks
    )
    assert re.search(
        r"PushedFilters: \[Or\(GreaterThan\(updated_at,.*GreaterThan\(created_at,",
        get_executed_plan(leads),
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(date_of_reservation,",
        get_executed_plan(sales),
    )


def test_daily_load_io_is_proportional_to_batch_size(spark, warehouse, tmp_path):
    source = write_source(tmp_path / "source")
    (tmp_path / "source/raw_leads.parquet").unlink()

    def measure_load(day, ids):
        rows = [
            {"id": n, "updated_at": december(day), "imported_on": december(day).date()}
            for n in ids
        ]
        make_source_df(spark, "raw_leads", rows).write.parquet(
            f"{source}/raw_leads.parquet", mode="append"
        )
        return measure_io_rows(
            spark, lambda: daily.run_daily_load(spark, source, warehouse.root)
        )

    warehouse.create(id_slice_bits=10)
    measure_load(1, range(20_480))
    rows_read, rows_written = measure_load(2, range(10))
    assert rows_read < 2 * 1024 + 200 and rows_written < 1024 + 100
    rows_read, rows_written = measure_load(3, [])
    assert rows_read < 50 and rows_written < 20
    assert facts.progress(warehouse, facts.LEADS).row_count == 20_480


def test_file_statistics_are_refreshed_when_source_file_changes(
    spark, warehouse, tmp_path
):
    rows = [{"id": day, "updated_at": december(day)} for day in (1, 2)]
    for count in (1, 2):
        leads = Dataset(
            spark, write_source(tmp_path / "a source+1", raw_leads=rows[:count])
        ).leads
        result = facts.load_facts(
            warehouse,
            facts.LEADS,
            facts.source_files(warehouse, facts.LEADS, leads),
            "run",
        )
        assert result.extracted == 1


def test_current_leads_deduplicates_before_single_shuffle_and_prunes_columns(
    spark, awkward_dir
):
    plan = get_executed_plan(
        current_leads(Dataset(spark, awkward_dir).leads, "customer_id")
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit.*Final", after_shuffle)
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)
    assert (
        "struct<id:bigint,user_id:bigint,customer_id:bigint,updated_at:timestamp_ntz>"
        in before_shuffle
    )


def test_sales_join_does_not_reshuffle_leads(spark, awkward_dir):
    source = Dataset(make_session(spark, autoBroadcastJoinThreshold=-1), awkward_dir)
    assert (
        get_executed_plan(leads_with_sales(source.leads, source.sales, "budget")).count(
            "Exchange"
        )
        == 3
    )


def test_lookup_join_splits_skewed_partition(spark):
    session = make_session(
        spark,
        autoBroadcastJoinThreshold=-1,
        adaptive_forceOptimizeSkewedJoin=False,
        adaptive_advisoryPartitionSizeInBytes="8k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="8k",
        adaptive_skewJoin_skewedPartitionFactor=2,
    )
    sales = session.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 1, id % 500) AS lead_id"
    )
    leads = keep_first(
        session.range(1000).selectExpr("id % 500 AS lead_id", "id AS version"),
        ["lead_id"],
    )
    joined = lookup_join(sales, leads, "lead_id")
    assert len(joined.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined)


def test_small_batch_merges_without_shuffling_target_table(spark):
    target = spark.range(10**12)
    batch = spark.range(10)
    assert "Exchange hashpartitioning" not in get_executed_plan(
        merge.upsert(target, batch, ["id"])
    )
    assert re.search(
        "BroadcastHashJoin.*LeftSemi",
        get_executed_plan(merge.filter_new_rows(batch, target, ["id"])),
    )
