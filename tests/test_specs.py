"""Test that every query with a SQL spec returns exactly the same rows as that spec.

Each query runs on sample, empty and edge-case tables. The edge-case run forces large-table query
plans and uses a non-default Spark session config.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from tests.support import (
    NON_DEFAULT_SPARK_CONF,
    get_data_dir,
    large_table_plans,
    settings,
    written_plans,
)
from tradekeel.catalog import discover_queries
from tradekeel.specs import has_spec

QUERIES = {name: query for name, query in discover_queries().items() if has_spec(name)}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def runs(request, spark, odd_folder, empty_folder):
    """Run selected queries concurrently; yield the data directory and (rows, plan) futures."""
    data_dirs = {
        "sample": get_data_dir("sf0.01"),
        "odd": odd_folder,
        "empty": empty_folder,
    }
    data_dir = data_dirs[request.param]
    selected_tests = request.session.items
    cases = (
        test.callspec.params for test in selected_tests if "runs" in test.fixturenames
    )
    names = [case["name"] for case in cases if case["runs"] == request.param]

    def run_query(name):
        result = QUERIES[name](spark, data_dir)
        return result.toArrow(), result._jdf.queryExecution().executedPlan().toString()

    with ExitStack() as stack:
        if request.param == "odd":
            stack.enter_context(large_table_plans(spark))
            stack.enter_context(settings(spark, NON_DEFAULT_SPARK_CONF))
        pool = ThreadPoolExecutor(4)
        stack.callback(pool.shutdown, cancel_futures=True)
        yield data_dir, {name: pool.submit(run_query, name) for name in names}


def test_daily_run_plans_have_no_unscalable_operators(spark, odd_folder):
    with large_table_plans(spark), written_plans() as plans:
        QUERIES["daily_run"](spark, odd_folder)
    assert len(plans) > 20
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]
