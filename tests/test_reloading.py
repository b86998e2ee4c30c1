"""Tests that a reload discards all tables and state derived from the previous load."""

import pytest

from tests.support import assert_results_equal, query, rows_of, write_tables
from tests.test_dependents import REFRESHED_JOBS
from tillhouse.plans.layout.copies import layout_sorted, reload_period
from tillhouse.plans.loading.corrections import merge_sale_changes, sale_version_history
from tillhouse.plans.loading.extracts import snowflake_load, star_load
from tillhouse.plans.loading.feed import feed_append_load
from tillhouse.plans.nested.upkeep import nested_table_io
from tillhouse.plans.summaries import stored
from tillhouse.plans.summaries.incremental import summary_incremental_refresh
from tillhouse.plans.workflows.snowflake_nested import snowflake_nested_job
from tillhouse.plans.workflows.star_warehouse import star_warehouse_job
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import SNOWFLAKE_TABLES, STAR_TABLES
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import totals

STAR_DEPENDENT_JOBS = [
    *REFRESHED_JOBS,
    *(
        summary_incremental_refresh,
        totals.stream_region_month_summary,
        sale_version_history,
    ),
]
SNOWFLAKE_DEPENDENT_JOBS = [
    *(layout_sorted, reload_period, nested_table_io),
    *(totals.stream_daily_store_units, totals.stream_high_volume_regions),
]


def expected_table_names(tables):
    return sorted(
        table.name + suffix for table in tables for suffix in ("", "_rejected")
    )


def test_star_reload_clears_derived_tables_and_state(
    spark, small_dir, odd_dir, out_dir
):
    warehouse = Warehouse(spark, out_dir)
    write_tables(out_dir, sale_changes=rows_of(query(small_dir, "FROM sale_changes")))
    star_warehouse_job(spark, odd_dir, out_dir)
    feed_append_load(spark, odd_dir, out_dir)
    run_concurrently(
        spark, lambda job: job(spark, out_dir, out_dir), STAR_DEPENDENT_JOBS
    )

    star_load(spark, small_dir, out_dir)
    assert warehouse.names() == expected_table_names(STAR_TABLES)
    with pytest.raises(LookupError):
        totals.get_region_month_totals_table(warehouse)

    incremental_df = summary_incremental_refresh(spark, out_dir, out_dir)
    for update_job in (merge_sale_changes, feed_append_load):
        totals.stream_region_month_summary(spark, out_dir, out_dir)
        update_job(spark, small_dir, out_dir)
        streamed_df = totals.stream_region_month_summary(spark, out_dir, out_dir)
        assert_results_equal(streamed_df, stored.summary_region_month(spark, out_dir))
        if update_job is merge_sale_changes:
            assert_results_equal(
                incremental_df, stored.summary_year_category(spark, out_dir)
            )


def test_snowflake_reload_clears_derived_tables_and_state(
    spark, small_dir, odd_dir, out_dir
):
    warehouse = Warehouse(spark, out_dir)
    snowflake_nested_job(spark, odd_dir, out_dir)
    run_concurrently(
        spark, lambda job: job(spark, out_dir, out_dir), SNOWFLAKE_DEPENDENT_JOBS
    )

    snowflake_load(spark, small_dir, out_dir)
    assert warehouse.names() == expected_table_names(SNOWFLAKE_TABLES)
    for get_streaming_table in (totals.store_day_totals, totals.region_day_units):
        with pytest.raises(LookupError):
            get_streaming_table(warehouse)


def test_incremental_summary_is_rebuilt_when_fact_source_changes(
    spark, small_dir, odd_dir, out_dir
):
    summary_incremental_refresh(spark, odd_dir, out_dir)
    refreshed_df = summary_incremental_refresh(spark, small_dir, out_dir)
    assert_results_equal(refreshed_df, summary_incremental_refresh(spark, small_dir))
