from datetime import date

import pytest

from tests.support import (
    assert_matches_sql,
    assert_results_equal,
    query,
    rows_of,
    write_tables,
)
from tillhouse.operators.auditing import AuditResult
from tillhouse.plans.layout.copies import write_sorted_copy
from tillhouse.plans.loading import staging
from tillhouse.plans.loading.staging import audited_staging_job, stage_table
from tillhouse.plans.quality.checks import check_not_null, check_rules
from tillhouse.plans.quality.profiles import row_counts
from tillhouse.sources.tables import FACT_SALES, FLAT_TABLES, SNOW_SALE
from tillhouse.sources.warehouse import Warehouse


def write_extracts(data_dir, *quantities):
    sales = [(n, 1, 1, qty, date(2020, 1, 1)) for n, qty in enumerate(quantities)]
    return write_tables(
        data_dir, **{table.name: [] for table in FLAT_TABLES} | {"snow_sale": sales}
    )


def test_staging_audit_counts_match_standalone_checks(spark, odd_dir, out_dir):
    audit_df = audited_staging_job(spark, odd_dir, out_dir)
    warehouse = Warehouse(spark, out_dir)
    flat_counts_df = row_counts(spark, odd_dir).where(
        "table_name NOT LIKE 'region_objects%'"
    )
    assert_results_equal(audit_df.select("table_name", "row_count"), flat_counts_df)
    assert_results_equal(
        warehouse.read("staging_nulls"), check_not_null(spark, odd_dir)
    )
    assert_results_equal(warehouse.read("staging_ranges"), check_rules(spark, odd_dir))
    for table in FLAT_TABLES:
        assert_results_equal(
            warehouse.read(f"{table.name}_staged"), query(odd_dir, f"FROM {table.name}")
        )


def test_staging_and_audit_run_as_one_single_stage_job(spark, odd_dir, out_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", out_dir)
    try:
        audit = stage_table(Warehouse(spark, out_dir), odd_dir, FACT_SALES)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    (job_id,) = sc.statusTracker().getJobIdsForGroup(out_dir)
    assert (
        len(sc.statusTracker().getJobInfo(job_id).stageIds) == 1 and audit.faulty_rows
    )


def test_audit_threshold_is_inclusive_and_unrounded():
    def passes(invalid_count, row_count, max_percent):
        return AuditResult(row_count, invalid_count, 0, invalid_count, [], []).passes(
            max_percent
        )

    assert passes(1, 80, 1.25) and passes(0, 0, 0) and passes(57, 10_000, 0.57)
    assert not passes(1, 79, 1.25)


def test_table_is_replaced_and_copies_refreshed_only_if_audit_passes(
    spark, tmp_path, out_dir
):
    warehouse = Warehouse(spark, out_dir)

    def run_staging(day, *quantities):
        data_dir = write_extracts(tmp_path / day, *quantities)
        audit_df = audited_staging_job(spark, data_dir, out_dir, max_faulty_percent=50)
        return rows_of(audit_df.where("table_name = 'snow_sale'").drop("table_name"))[0]

    def read_quantities(table_name):
        return [qty for (qty,) in rows_of(warehouse.read(table_name).select("qty"))]

    assert run_staging("monday", 5) == (1, 0, 0, 0, True, 1)
    write_sorted_copy(warehouse, SNOW_SALE, warehouse.read("snow_sale"), "qty")
    assert run_staging("tuesday", 6, 0, None) == (3, 1, 1, 2, False, 0)
    assert (read_quantities("snow_sale"), read_quantities("snow_sale_staged")) == (
        [5],
        [0, 6, None],
    )
    assert run_staging("wednesday", 7, -1) == (2, 0, 1, 1, True, 2)
    assert (
        read_quantities("snow_sale") == read_quantities("snow_sale_by_qty") == [-1, 7]
    )


def test_staging_can_be_rerun_after_failure(spark, small_dir, out_dir, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(staging, "literal_rows", lambda *_: 1 / 0)
        audited_staging_job(spark, small_dir, out_dir)
    audit_df = audited_staging_job(spark, small_dir, out_dir)
    assert_matches_sql(audit_df, audited_staging_job, small_dir)
    warehouse = Warehouse(spark, out_dir)
    assert all(
        warehouse.has(row.table_name) == row.released for row in audit_df.collect()
    )
