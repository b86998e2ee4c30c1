"""Tests that refreshes and drops cascade through the declared dependencies of derived tables."""

from functools import partial
from itertools import combinations

import pytest

from tests.support import assert_results_equal, list_data_files, rows_of
from tillhouse.operators.dimensional import Star
from tillhouse.plans.layout.bitmaps import bitmap_intersection, bitmap_summary
from tillhouse.plans.layout.clustered import (
    CLUSTERED_FACTS,
    layout_multi_key,
    star_row_selection,
)
from tillhouse.plans.layout.copies import layout_partitioned, star_indexed_report
from tillhouse.plans.loading.corrections import sale_version_history
from tillhouse.plans.loading.feed import feed_append_load
from tillhouse.plans.quality.profiles import profile_table, volume_check
from tillhouse.plans.summaries import stored
from tillhouse.plans.summaries.choosing import choose_summaries
from tillhouse.plans.summaries.definitions import (
    CATEGORY_REGION,
    REGION_MONTH,
    SUMMARY_NAMES,
    YEAR_CATEGORY,
    refresh_summaries,
)
from tillhouse.plans.workflows.dependents import drop_tables, refresh_after_change
from tillhouse.session import run_concurrently
from tillhouse.sources import derived, versions
from tillhouse.sources.derived import (
    DerivedTable,
    DerivedTableKind,
    get_derived_tables,
    get_downstream_tables,
)
from tillhouse.sources.joblog import read_job_log
from tillhouse.sources.readers import read_tables
from tillhouse.sources.tables import ALL_TABLES, DIM_STORE, FACT_SALES, STAR_TABLES
from tillhouse.sources.warehouse import Warehouse

REFRESHED_JOBS = [
    *(stored.sales_cube, stored.distinct_products_summary, stored.answer_named_grain),
    *(
        stored.refresh_one_summary,
        partial(choose_summaries, columns=["year_no"], row_budget=99),
    ),
    *(bitmap_summary, bitmap_intersection, layout_partitioned, star_indexed_report),
    *(partial(layout_multi_key, key_columns=["store_id"]), star_row_selection),
    partial(volume_check, fact_rows=7),
]
# These columns differ between builds even when the input rows are identical.
NONDETERMINISTIC_COLUMNS = ("block_no", "generated_at", "products")


@pytest.fixture
def warehouse(spark, odd_dir, out_dir):
    """Return a warehouse with the raw star schema tables and the three standard summary tables."""
    warehouse = Warehouse(spark, out_dir)
    warehouse.write_all(read_tables(spark, odd_dir, STAR_TABLES))
    refresh_summaries(warehouse, Star.read(spark, out_dir))
    return warehouse


@pytest.fixture
def own_declarations(monkeypatch):
    """Restore the derived table registry after the test."""
    monkeypatch.setattr(derived, "_declared", get_derived_tables())


def inject_commit_failure(patch: pytest.MonkeyPatch, table_name: str) -> None:
    def failing_commit(spark, path, contents):
        return (
            1 / 0
            if f"/{table_name}/" in path
            else versions.make_current(spark, path, contents)
        )

    patch.setattr("tillhouse.sources.warehouse.make_current", failing_commit)


def test_tables_are_topologically_sorted_and_every_copy_is_rebuildable():
    ordered = get_downstream_tables([table.name for table in ALL_TABLES])
    assert not [
        earlier
        for earlier, later in combinations(ordered, 2)
        if later.name in earlier.inputs
    ]
    assert {table.kind for table in ordered if not table.recipe} == {
        DerivedTableKind.REPORT,
        DerivedTableKind.RECORD,
    }


def test_refresh_matches_full_rebuild(spark, warehouse, tmp_path):
    def run_all_jobs(output_dir):
        run_concurrently(
            spark, lambda job: job(spark, warehouse.folder, output_dir), REFRESHED_JOBS
        )

    run_all_jobs(warehouse.folder)
    warehouse.write(
        FACT_SALES.name, warehouse.read(FACT_SALES.name).where("sale_id % 3 > 0")
    )
    refresh_results = refresh_after_change(
        spark, "/no/such/folder", warehouse.folder
    ).collect()
    rebuilt = Warehouse(spark, str(tmp_path / "fresh"))
    run_all_jobs(rebuilt.folder)

    assert {row.table_name for row in refresh_results} == {
        *rebuilt.names(),
        *SUMMARY_NAMES,
    }
    for name in rebuilt.names():
        assert_results_equal(
            *(
                side.read(name).drop(*NONDETERMINISTIC_COLUMNS)
                for side in (warehouse, rebuilt)
            )
        )
    assert CLUSTERED_FACTS.settings(warehouse)["keys"] == ["store_id"]
    job_log_df = (
        read_job_log(warehouse)
        .where("job = 'refresh_dependents'")
        .select("step", "seconds")
    )
    assert dict(rows_of(job_log_df)) == {
        row.table_name: row.seconds for row in refresh_results
    }


def test_refresh_rewrites_only_downstream_tables(spark, warehouse, out_dir):
    files_before = {name: list_data_files(out_dir, name) for name in warehouse.names()}
    result_df = refresh_after_change(spark, out_dir, out_dir, tables=[DIM_STORE.name])
    rewritten = [
        name
        for name, files in files_before.items()
        if list_data_files(out_dir, name) != files
    ]
    assert rewritten == [CATEGORY_REGION.name, REGION_MONTH.name]
    assert [row[1] for row in rows_of(result_df)] == rewritten[::-1]


def test_refresh_keeps_record_tables_and_drops_non_rebuildable_reports(
    spark, warehouse, odd_dir
):
    sale_version_history(spark, odd_dir, warehouse.folder)
    profile_table(
        spark, warehouse.folder, warehouse.folder, stored=[YEAR_CATEGORY.name]
    )
    tables_before = warehouse.names()
    result_df = refresh_after_change(spark, odd_dir, warehouse.folder)
    assert rows_of(result_df)[0] == (1, "column_statistics", "dropped", None)
    assert set(tables_before) - set(warehouse.names()) == {"column_statistics"}


def test_failed_refresh_can_be_retried(spark, warehouse, out_dir, monkeypatch):
    warehouse.write(FACT_SALES.name, warehouse.read(FACT_SALES.name).distinct())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        inject_commit_failure(patch, YEAR_CATEGORY.name)
        refresh_after_change(spark, out_dir, out_dir)
    refresh_after_change(spark, out_dir, out_dir)
    expected_df = stored.summary_category_region(spark, out_dir)
    assert_results_equal(warehouse.read(CATEGORY_REGION.name), expected_df)


def test_failed_drop_leaves_no_orphans_and_can_be_retried(
    spark, warehouse, out_dir, monkeypatch
):
    drop = partial(drop_tables, spark, out_dir, tables=["dim_product", "snow_sale"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        inject_commit_failure(patch, YEAR_CATEGORY.name)
        drop()
    assert warehouse.has("dim_product") and not warehouse.has(CATEGORY_REGION.name)
    assert [row[1] for row in rows_of(drop())] == [YEAR_CATEGORY.name, "dim_product"]
    assert warehouse.names() == [
        "dim_calendar",
        "dim_store",
        "fact_sales",
        REGION_MONTH.name,
    ]
    assert rows_of(drop()) == []
    with pytest.raises(ValueError, match="dim_produce"):
        drop(tables=["dim_produce"])


def test_totals_match_across_grains_after_append_and_refresh(spark, small_dir, out_dir):
    def get_grand_totals():
        aggregates_df = stored.answer_named_grain(spark, out_dir, out_dir)
        return {
            total
            for _, total in rows_of(aggregates_df.groupBy("grain").sum("cnt_rows"))
        }

    Warehouse(spark, out_dir).write_all(read_tables(spark, small_dir, STAR_TABLES))
    (total_before,) = get_grand_totals()
    feed_append_load(spark, small_dir, out_dir)
    stored.summary_category_region(spark, out_dir, out_dir)
    (total_after,) = get_grand_totals()
    assert total_after > total_before
    stats_df = stored.refresh_one_summary(
        spark, out_dir, out_dir, name="region_month_complete"
    )
    assert stats_df.where("column_name = 'cnt_rows'").first().column_sum == total_after


def test_custom_table_can_be_added_to_dependency_graph(
    spark, warehouse, out_dir, own_declarations
):
    def build_large_groups(read, least):
        return read(YEAR_CATEGORY).where(f"cnt_rows >= {least}")

    custom_table = DerivedTable(
        "large_groups", DerivedTableKind.REPORT, [YEAR_CATEGORY], build_large_groups
    )
    assert custom_table.store(warehouse, warehouse.tables(out_dir), least=2).count()
    warehouse.write(FACT_SALES.name, warehouse.read(FACT_SALES.name).limit(1))
    refresh_after_change(spark, out_dir, out_dir)
    assert warehouse.read(custom_table.name).count() == 0


def test_rejects_duplicate_declarations_and_undeclared_inputs(
    spark, odd_dir, own_declarations
):
    with pytest.raises(ValueError, match="twice"):
        DerivedTable("sales_cube", DerivedTableKind.COPY, [FACT_SALES])
    invalid_table = DerivedTable(
        "untrue", DerivedTableKind.COPY, [FACT_SALES], lambda read: read(DIM_STORE)
    )
    with pytest.raises(LookupError, match="dim_store is not a declared input"):
        invalid_table.store(Warehouse(spark), Warehouse(spark).tables(odd_dir))
