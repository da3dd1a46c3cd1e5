"""Run every named query against the sample, edge-case and empty datasets.

A query with a SQL definition must match its result. The others only need to run here and are tested separately.
No intermediate result written by a query may use a Cartesian product, a nested loop join or a Python UDF.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from leadhouse.catalog import get_named_queries
from leadhouse.definitions import load_sql_definition, has_sql_definition
from leadhouse.operators import joins, ordered, pairs
from tests.comparing import assert_matches_sql

QUERIES = get_named_queries()
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def write_if_scalable(writer, *arguments, write=DataFrameWriter.parquet, **options):
    assert_scalable(writer._df)
    write(writer, *arguments, **options)


def check(spark, query, data_dir):
    result = query(spark, data_dir)
    assert_scalable(result)
    if has_sql_definition(query):
        assert_matches_sql(result, data_dir, load_sql_definition(query))
    else:
        result.collect()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def checks(request, spark, sample_dir, awkward_dir, empty_dir):
    """Check the selected queries on one dataset concurrently, since a single query leaves most cores idle."""
    data_dir = {
        "sample": sample_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["checks"] == request.param
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        if request.param == "awkward":
            patch.setattr(DataFrameWriter, "parquet", write_if_scalable)
            # Lower the thresholds so this small dataset exercises the code paths for large tables and hot keys.
            patch.setattr(ordered, "PIECE_ROWS", 20)
            patch.setattr(pairs, "TILE_MEMBERS", 3)
            patch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
        yield {
            name: pool.submit(check, spark, QUERIES[name], data_dir)
            for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name):
    checks[name].result()
