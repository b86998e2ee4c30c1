from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tests.support import (
    assert_results_equal,
    list_data_files,
    query,
    rows_of,
    write_tables,
)
from tillhouse.operators.screening import (
    get_accepted_rows,
    find_rejected_rows,
    with_defaults,
)
from tillhouse.plans.loading.conversion import snowflake_to_star
from tillhouse.plans.loading.corrections import add_missing_products, merge_sale_changes
from tillhouse.plans.loading.extracts import star_load
from tillhouse.plans.loading.feed import feed_append_load
from tillhouse.plans.star.reports import sales_detail
from tillhouse.plans.summaries.stored import summary_year_category
from tillhouse.sources.readers import literal_rows
from tillhouse.sources.tables import FACT_SALES, SNOW_REGION
from tillhouse.sources.warehouse import Warehouse


def make_fact_row(sale_id, store_id=1, quantity=1, discount=D(0), product_id=1):
    return (sale_id, 1, product_id, store_id, quantity, D(2), discount, D(99))


@pytest.fixture
def star_dir(in_dir):
    return write_tables(
        in_dir,
        dim_calendar=[(1, date(2019, 1, 1), 2019, 1, 1, 1, None)],
        dim_product=[(1, "Tea", "Drinks", "Hot", "Leaf", None)],
        dim_store=[
            (1, "🛒" * 120, "", "North", "Land", None),
            (2, "x" * 121, "", "North", "Land", None),
        ],
    )


def test_star_load_keeps_valid_rows_and_records_rejection_reasons(
    spark, star_dir, out_dir
):
    valid_rows = [make_fact_row(1), make_fact_row(2, discount=None)]
    invalid_rows = {
        make_fact_row(None): "not_null",
        make_fact_row(10**12, quantity=-1): "width",
        make_fact_row(3, quantity=-1): "range",
        make_fact_row(3): "primary_key",
        make_fact_row(4, store_id=2): "foreign_key",
    }
    write_tables(
        star_dir,
        fact_sales=[*valid_rows, *invalid_rows, make_fact_row(1), make_fact_row(1)],
    )
    first_run = rows_of(star_load(spark, star_dir, out_dir))
    assert ("fact_sales", 1, "loaded", 3) in first_run

    warehouse = Warehouse(spark, out_dir)
    table = f"{warehouse.database}.fact_sales"
    assert rows_of(spark.table(table)) == valid_rows
    assert "one row per sale line" in spark.catalog.getTable(table).description
    expected = {(*row, reason, 1) for row, reason in invalid_rows.items()} | {
        (*make_fact_row(1), "extra_copy", 2)
    }
    assert set(rows_of(warehouse.read("fact_sales_rejected"))) == expected

    summary_year_category(spark, out_dir, out_dir)
    assert rows_of(star_load(spark, star_dir, out_dir)) == first_run
    assert rows_of(spark.table(table)) == valid_rows
    assert not warehouse.has("summary_year_category")

    spark.sql(f"INSERT INTO {table} VALUES (10, 1, 1, 1, 1, 2, DEFAULT, 99)")
    for row in (make_fact_row(8), make_fact_row(9)):
        warehouse.append(
            FACT_SALES.name, literal_rows(spark, [row], FACT_SALES.schema.toDDL())
        )
    assert rows_of(spark.table(table)) == [
        *valid_rows,
        make_fact_row(8),
        make_fact_row(9),
        make_fact_row(10),
    ]
    assert "one row per sale line" in spark.catalog.getTable(table).description

    star_load(spark, star_dir, out_dir)
    assert rows_of(spark.table(table)) == valid_rows


def test_primary_keys_are_enforced_on_dimensions(spark):
    input_rows = [(1, "A"), (1, "A"), (2, "B"), (2, "b"), (None, "C"), (3, "D")]
    df = literal_rows(spark, input_rows, SNOW_REGION.schema.toDDL())
    rejected = find_rejected_rows(SNOW_REGION, df, {})
    assert rows_of(get_accepted_rows(SNOW_REGION, df, rejected)) == [(1, "A"), (3, "D")]
    reasons = [reason for _, _, reason, _ in rows_of(rejected)]
    assert reasons == ["extra_copy", "primary_key", "primary_key", "not_null"]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    missing_column_df = literal_rows(spark, [(1,)], "sale_id bigint")
    explicit_null_df = literal_rows(
        spark, [make_fact_row(1, discount=None)], FACT_SALES.schema.toDDL()
    )
    assert with_defaults(FACT_SALES, missing_column_df).first().discount_pct == 0
    assert with_defaults(FACT_SALES, explicit_null_df).first().discount_pct is None


@pytest.mark.parametrize("after_append", [False, True])
def test_feed_is_loaded_exactly_once_after_failure(
    spark, star_dir, out_dir, monkeypatch, after_append
):
    original_append = Warehouse.append

    def failing_append(warehouse, name, df):
        if after_append:
            original_append(warehouse, name, df)
        raise ZeroDivisionError

    # Synthetic point-of-sale messages: orphan, valid, duplicate sale ID, already loaded, malformed.
    payloads = ["7;1;1;9;1;1", "7;1;1;1;2;1.50", "7;1;1;1;5;1", "1;1;1;1;1;1", "junk"]
    feed = [
        (feed_id, datetime(2020, 10, 1), payload)
        for feed_id, payload in enumerate(payloads)
    ]
    write_tables(star_dir, fact_sales=[make_fact_row(1)], sale_feed=feed * 2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "append", failing_append)
        feed_append_load(spark, star_dir, out_dir)
    original_files = set(list_data_files(out_dir, "fact_sales"))

    outcomes = [row[1] for row in rows_of(feed_append_load(spark, star_dir, out_dir))]
    valid_row_outcome = "duplicate" if after_append else "appended"
    assert outcomes == [
        "orphan",
        valid_row_outcome,
        "duplicate",
        "duplicate",
        "malformed",
    ]

    assert (
        feed_append_load(spark, star_dir, out_dir)
        .where("outcome = 'appended'")
        .isEmpty()
    )
    rejected = query(out_dir, "SELECT feed_id, payload FROM sale_feed_rejected")
    assert rows_of(rejected) == [
        (feed_id, payloads[feed_id]) for feed_id in (0, 2, 3, 4)
    ]
    loaded = query(out_dir, "SELECT sale_id, line_amount FROM fact_sales")
    assert rows_of(loaded) == [(1, 99), (7, 3)]
    assert original_files < set(list_data_files(out_dir, "fact_sales"))


def test_subsequent_feed_is_validated_against_loaded_star_schema(
    spark, star_dir, tmp_path, out_dir
):
    star_load(spark, write_tables(star_dir, fact_sales=[make_fact_row(1)]), out_dir)
    # Synthetic point-of-sale messages; the second references the store that the load rejected.
    feed = [
        (store, datetime(2020, 10, 1), f"7{store};1;1;{store};1;1") for store in (1, 2)
    ]
    feed_dir = write_tables(tmp_path / "delivery", sale_feed=feed)

    outcomes = feed_append_load(spark, feed_dir, out_dir).select("sale_id", "outcome")
    assert rows_of(outcomes) == [(71, "appended"), (72, "orphan")]
    products = add_missing_products(spark, feed_dir, out_dir).select(
        "product_id", "line_count"
    )
    assert rows_of(products) == [(-1, 0), (1, 2)]


def test_merge_is_idempotent_even_after_failure(spark, odd_dir, out_dir, monkeypatch):
    first_run = merge_sale_changes(spark, odd_dir, out_dir).toArrow()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tillhouse.sources.warehouse.make_current", lambda *_: 1 / 0)
        merge_sale_changes(spark, odd_dir, out_dir)
    assert_results_equal(query(out_dir, "FROM fact_sales"), first_run)
    assert_results_equal(merge_sale_changes(spark, odd_dir, out_dir), first_run)


def test_merges_apply_incrementally(spark, tmp_path, out_dir):
    def make_delete_record(sale_id):
        return (sale_id, datetime(2020, 1, sale_id), "D", sale_id, *[None] * 6)

    facts = [make_fact_row(1), make_fact_row(2), make_fact_row(3)]
    monday_dir = write_tables(
        tmp_path / "monday", fact_sales=facts, sale_changes=[make_delete_record(1)]
    )
    tuesday_dir = write_tables(
        tmp_path / "tuesday", sale_changes=[make_delete_record(2)]
    )
    merge_sale_changes(spark, monday_dir, out_dir)
    assert rows_of(merge_sale_changes(spark, tuesday_dir, out_dir)) == [
        make_fact_row(3)
    ]


def test_placeholder_products_are_added_only_once(spark, star_dir, out_dir):
    write_tables(
        star_dir,
        fact_sales=[
            make_fact_row(1),
            make_fact_row(2, product_id=8),
            make_fact_row(3, product_id=8),
        ],
    )
    columns = ["product_id", "added", "line_count"]
    first_run = rows_of(add_missing_products(spark, star_dir, out_dir).select(*columns))
    second_run = rows_of(
        add_missing_products(spark, star_dir, out_dir).select(*columns)
    )
    assert first_run == [(-1, True, 0), (1, False, 1), (8, True, 2)]
    assert second_run == [
        (product_id, False, line_count) for product_id, _, line_count in first_run
    ]


def test_star_reports_run_on_converted_snowflake_schema(spark, odd_dir, out_dir):
    facts = snowflake_to_star(spark, odd_dir, out_dir)
    common_columns = ["sale_id", "region_name", "unit_price", "line_amount"]
    assert_results_equal(
        sales_detail(spark, out_dir).select(*common_columns),
        facts.select(*common_columns),
    )
    calendar = query(out_dir, "SELECT calendar_id FROM dim_calendar")
    assert_results_equal(calendar, facts.select("calendar_id").distinct())
