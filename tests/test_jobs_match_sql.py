"""Compare every job with its equivalent SQL on ordinary, edge-case and empty tables.

The edge-case ("odd") tables run with broadcast joins disabled, to exercise the large-input paths.
Jobs without equivalent SQL are only smoke-tested here; other modules verify their results.
Every table a job writes must be declared, or a reload would fail to drop it.
"""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import TABLES, assert_matches_sql
from tillhouse.jobs import get_all_jobs, get_equivalent_sql
from tillhouse.sources.derived import get_derived_tables
from tillhouse.sources.warehouse import Warehouse

JOBS = get_all_jobs()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
SORT_KEYS_BY_JOB = {
    "sales_by_year_category": ["year_no", "category_name"],
    "sales_by_quarter_store": ["quarter_no", "store_name"],
    "star_spot_check": ["sale_id"],
    "volume_check": ["table_name"],
    "run_root_values": ["statement_id"],
}


def check(function, session, folder):
    warehouse = Warehouse(session)
    has_output_dir = "output_dir" in inspect.signature(function).parameters
    result = function(session, folder, *[warehouse.folder] * has_output_dir)
    assert set(warehouse.entries()) <= {*TABLES, *get_derived_tables()}
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    table = result.toArrow()
    if keys := SORT_KEYS_BY_JOB.get(function.__name__):
        assert table.select(keys) == table.select(keys).sort_by(
            [(k, "ascending") for k in keys]
        )
    if get_equivalent_sql(function):
        assert_matches_sql(table, function, folder)


@pytest.fixture(scope="module")
def checks(request, spark, at_scale, medium_dir, odd_dir, empty_dir):
    """Run the selected cases in a thread pool, since a single case leaves most cores idle."""
    inputs = {
        "ordinary": (spark, medium_dir),
        "odd": (at_scale, odd_dir),
        "empty": (spark.newSession(), empty_dir),
    }
    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, tables): pool.submit(check, JOBS[name], *inputs[tables])
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "odd", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job(checks, name, tables):
    checks[name, tables].result()
