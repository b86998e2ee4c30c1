"""Stale tables are detected by comparing their contents, and only those are rebuilt."""

import pytest

from tests.support import assert_results_equal, list_data_files, rows_of
from tillhouse.operators.dimensional import Star
from tillhouse.plans.layout.bitmaps import bitmap_summary
from tillhouse.plans.layout.clustered import layout_multi_key, star_row_selection
from tillhouse.plans.layout.copies import layout_partitioned
from tillhouse.plans.nested.upkeep import nested_table_io
from tillhouse.plans.summaries.choosing import choose_summaries
from tillhouse.plans.summaries.definitions import (
    CATEGORY_REGION,
    REGION_MONTH,
    YEAR_CATEGORY,
    refresh_summaries,
    refresh_statistics,
    get_statistics_table_name,
)
from tillhouse.plans.summaries.stored import sales_cube, summary_category_region
from tillhouse.plans.workflows.freshness import Drift, find_stale_tables, measure_drift
from tillhouse.session import run_concurrently
from tillhouse.sources.readers import literal_rows, read_table
from tillhouse.sources.tables import DIM_PRODUCT, DIM_STORE
from tillhouse.sources.warehouse import Warehouse

MATERIALIZING_JOBS = [
    *(layout_multi_key, layout_partitioned, star_row_selection, bitmap_summary),
    *(sales_cube, choose_summaries, nested_table_io),
]


def get_table_statuses(report) -> dict[str, str]:
    return dict(rows_of(report.select("table_name", "status")))


@pytest.mark.parametrize(
    "stored, expected, drift",
    [
        ([(1, [2]), (None, None)], [(None, None), (1, [2])], Drift(2, 0, 0)),
        ([(1, [2])] * 3 + [(2, [])], [(1, [2]), (3, [])], Drift(4, 1, 3)),
        ([(1, [None, 2])], [(1, [2, None])], Drift(1, 1, 1)),
        ([], [(1, None)], Drift(0, 1, 0)),
    ],
    ids=["reordered", "repeated", "nested null", "empty"],
)
def test_measure_drift_counts_missing_and_extra_rows(at_scale, stored, expected, drift):
    dfs = (
        literal_rows(at_scale, rows, "id int, ids array<int>")
        for rows in (stored, expected)
    )
    assert measure_drift(*dfs) == drift


def test_all_table_types_are_fresh_after_materialization(spark, odd_dir, out_dir):
    run_concurrently(
        spark, lambda job: job(spark, odd_dir, out_dir), MATERIALIZING_JOBS
    )
    names = Warehouse(spark, out_dir).names()
    assert get_table_statuses(
        find_stale_tables(spark, odd_dir, out_dir)
    ) == dict.fromkeys(names, "fresh")


def test_only_tables_whose_rows_would_change_are_stale_and_rebuilt(
    spark, odd_dir, out_dir
):
    warehouse = Warehouse(spark, out_dir)
    refresh_summaries(warehouse, Star.read(spark, odd_dir))
    refresh_statistics(warehouse, REGION_MONTH.name)
    stores, products = (
        read_table(spark, odd_dir, table) for table in (DIM_STORE, DIM_PRODUCT)
    )
    updated_stores = stores.withColumn("region_name", stores.store_id.cast("string"))
    warehouse.write(DIM_STORE.name, updated_stores)
    warehouse.write(
        DIM_PRODUCT.name, products.withColumn("brand_name", products.product_name)
    )
    files_before = {name: list_data_files(out_dir, name) for name in warehouse.names()}

    def run_freshness_check(action):
        statuses = get_table_statuses(
            find_stale_tables(spark, odd_dir, out_dir, action=action)
        )
        rewritten = {
            name
            for name, files in files_before.items()
            if list_data_files(out_dir, name) != files
        }
        assert statuses.pop(YEAR_CATEGORY.name) == "fresh"
        return statuses, rewritten

    stale = {REGION_MONTH.name, CATEGORY_REGION.name}
    rebuilt = stale | {get_statistics_table_name(REGION_MONTH.name)}
    assert run_freshness_check("report") == (dict.fromkeys(stale, "stale"), set())
    assert run_freshness_check("refresh") == (
        dict.fromkeys(stale, "refreshed"),
        rebuilt,
    )
    assert run_freshness_check("report") == (dict.fromkeys(stale, "fresh"), rebuilt)


def test_refresh_rebuilds_corrupt_summary_but_not_its_fresh_dependent(
    spark, odd_dir, out_dir
):
    warehouse = Warehouse(spark, out_dir)
    summary_category_region(spark, odd_dir, out_dir)
    original_df = warehouse.read(YEAR_CATEGORY.name)
    warehouse.append(YEAR_CATEGORY.name, original_df)
    report = find_stale_tables(spark, odd_dir, out_dir, action="refresh")
    expected_row = (
        YEAR_CATEGORY.name,
        2 * original_df.count(),
        0,
        original_df.count(),
        "refreshed",
    )
    assert rows_of(report.where("status != 'fresh'")) == [expected_row]
    assert_results_equal(warehouse.read(YEAR_CATEGORY.name), original_df)


def test_unknown_action_raises(spark, odd_dir):
    with pytest.raises(ValueError, match="not drop"):
        find_stale_tables(spark, odd_dir, action="drop")
