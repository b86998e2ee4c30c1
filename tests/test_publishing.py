from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_sql,
    assert_results_equal,
    list_data_files,
    get_query_plan,
    query,
    rows_of,
    count_rows_per_task,
    write_tables,
)
from tillhouse.plans.loading.extracts import recreate_tables
from tillhouse.plans.snowflake import publishing, reports
from tillhouse.plans.snowflake.publishing import snowflake_publish_job
from tillhouse.session import default_setting
from tillhouse.sources.catalog import Buckets
from tillhouse.sources.tables import SNOWFLAKE_TABLES
from tillhouse.sources.warehouse import Warehouse

FLAT_REPORTS = [
    *(reports.region_value, reports.region_line_counts, reports.region_subset_stats),
    *(reports.period_qty, reports.high_volume_regions),
]


@pytest.fixture(scope="module")
def shop_dir(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("shop"))
    snowflake_publish_job(spark, small_dir, output_dir, name="shop", buckets=4)
    return output_dir


def test_new_session_resolves_published_tables_and_functions(
    spark, small_dir, shop_dir
):
    session = spark.newSession()
    for table in SNOWFLAKE_TABLES:
        assert_results_equal(
            session.table(f"shop.{table.name}"), query(small_dir, f"FROM {table.name}")
        )
        assert (
            session.catalog.getTable(f"shop.{table.name}").description == table.comment
        )
    functions_sql = "SELECT shop.line_value(-1.005, 1), shop.line_value(NULL, 2), shop.region_label(1234)"
    assert rows_of(session.sql(functions_sql)) == [(Decimal("-1.01"), 0, "REG-123")]


def test_load_registers_functions_with_tables(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    recreate_tables(warehouse, SNOWFLAKE_TABLES)
    label_df = spark.newSession().sql(f"SELECT {warehouse.database}.region_label(NULL)")
    assert rows_of(label_df) == [("REG-000",)]


def test_bucketed_sales_product_join_has_no_shuffle(unaided, shop_dir):
    joined_df = unaided.sql(
        "SELECT * FROM shop.snow_sale JOIN shop.snow_product USING (product_id)"
    )
    assert "SortMergeJoin" in get_query_plan(
        joined_df
    ) and "Exchange" not in get_query_plan(joined_df)


@pytest.mark.parametrize("report", FLAT_REPORTS, ids=lambda report: report.__name__)
def test_flat_reports_on_published_tables_match_without_shuffling_sales(
    at_scale, small_dir, shop_dir, report
):
    result_df = report(at_scale, "/no/such/folder", published="shop")
    assert "hashpartitioning(product_id" not in get_query_plan(result_df)
    assert_matches_sql(result_df, report, small_dir)


def test_report_only_writes_nothing_and_output_is_readable_as_warehouse(
    spark, small_dir, shop_dir
):
    files_before = list_data_files(shop_dir, "snow_sale")
    report_df = snowflake_publish_job(
        spark, "/no/such/folder", name="shop", report_only=True
    )
    assert_matches_sql(report_df, snowflake_publish_job, small_dir)
    assert list_data_files(shop_dir, "snow_sale") == files_before
    assert_matches_sql(
        reports.region_value(spark, shop_dir), reports.region_value, small_dir
    )


def test_republish_replaces_all_tables_or_none_on_failure(
    spark, small_dir, odd_dir, out_dir, monkeypatch
):
    snowflake_publish_job(spark, small_dir, out_dir)
    old_files = list_data_files(out_dir, "snow_sale")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Buckets, "writer", lambda *_: 1 / 0)
        snowflake_publish_job(spark, odd_dir, out_dir)
    unchanged_df = snowflake_publish_job(spark, odd_dir, out_dir, report_only=True)
    assert_matches_sql(unchanged_df, snowflake_publish_job, small_dir)

    replaced_df = snowflake_publish_job(spark, odd_dir, out_dir)
    assert_matches_sql(replaced_df, snowflake_publish_job, odd_dir)
    assert (
        len(replaced_df.sparkSession.catalog.listTables()) == len(SNOWFLAKE_TABLES) + 1
    )
    assert all(path.exists() for path in old_files)


def test_view_distributes_hot_product_across_tasks(unaided, in_dir, out_dir):
    for part in range(6):
        sale_ids = range(3_000 * part, 3_000 * (part + 1))
        sales = [(n, 1, n % 500 if n % 3 else 7, 1, date(2020, 1, 1)) for n in sale_ids]
        write_tables(in_dir, snow_sale=sales)
    products = [(n, "Tea", Decimal(1)) for n in range(500)]
    input_dir = write_tables(
        in_dir, snow_product=products, snow_store=[], snow_region=[]
    )
    session = unaided.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    snowflake_publish_job(session, input_dir, out_dir, name="crowded", buckets=8)

    def get_max_rows_per_task(from_clause):
        with default_setting(unaided, "spark.sql.files.maxPartitionBytes", "1m"):
            return max(count_rows_per_task(unaided.sql(f"SELECT * FROM {from_clause}")))

    assert (
        get_max_rows_per_task(
            "crowded.snow_sale JOIN crowded.snow_product USING (product_id)"
        )
        > 6_000
    )
    assert get_max_rows_per_task("crowded.priced_sales") < 4_000


@pytest.mark.parametrize(
    "sale_count, product_count",
    [(8_000, 2_000), (2_000, 8_000)],
    ids=["sales", "products"],
)
def test_report_task_size_stays_bounded_as_larger_table_grows(
    unaided, in_dir, out_dir, monkeypatch, sale_count, product_count
):
    monkeypatch.setattr(publishing, "ROWS_PER_BUCKET", 200, raising=False)
    sold_product_ids = [n % product_count if n % 10 else 7 for n in range(sale_count)]
    input_dir = write_tables(
        in_dir,
        snow_sale=[
            (n, n % 97, product_id, 1, date(2020, 1, 1))
            for n, product_id in enumerate(sold_product_ids)
        ],
        snow_product=[(n, "Tea", Decimal(1)) for n in range(product_count)],
        snow_store=[(n, n, "Corner") for n in range(97)],
        snow_region=[(n, "Coast") for n in range(97)],
    )
    report_df = snowflake_publish_job(unaided, input_dir, out_dir)
    assert_matches_sql(report_df, snowflake_publish_job, input_dir)
    assert max(count_rows_per_task(report_df)) < 400
    for table in ("snow_sale", "snow_product"):
        product_ids_df = (
            report_df.sparkSession.table(table).select("product_id").distinct()
        )
        assert (
            "Exchange" not in get_query_plan(product_ids_df)
            and len(count_rows_per_task(product_ids_df)) >= 40
        )
    assert unaided.conf.get("spark.sql.shuffle.partitions") == "16"


def test_report_shuffles_only_hot_product(spark, in_dir, out_dir):
    input_dir = write_tables(
        in_dir,
        snow_sale=[(n, 1, n if n % 2 else 7, 1, date(2020, 1, 1)) for n in range(500)],
        snow_product=[(n, "Tea", Decimal(1)) for n in range(500)],
        snow_store=[(1, 1, "Corner")],
        snow_region=[(1, "Coast")],
    )
    report_df = snowflake_publish_job(spark, input_dir, out_dir, buckets=4)
    assert_matches_sql(report_df, snowflake_publish_job, input_dir)
    hot_row_count, *bucket_row_counts = sorted(count_rows_per_task(report_df))
    assert hot_row_count == 1 and len(bucket_row_counts) == 4


def test_publish_preserves_conflicting_managed_table_and_rejects_invalid_names(
    spark, odd_dir
):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.snow_sale")
    with pytest.raises(ValueError, match="in the way"):
        snowflake_publish_job(spark, odd_dir, name="taken")
    assert spark.table("taken.snow_sale").count() == 3
    with pytest.raises(ValueError, match="no plain name"):
        snowflake_publish_job(spark, odd_dir, name="a b")
