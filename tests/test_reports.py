"""Edge-case tests for the reports, with hand-calculated expected results."""

from datetime import date
from decimal import Decimal as D

import pytest

from tests.support import get_query_plan, rows_of, write_tables
from tillhouse.plans.nested.reports import nested_period_qty, nested_region_subset_stats
from tillhouse.plans.runlog.reports import latest_run_pivot, run_root_values
from tillhouse.plans.snowflake.reports import (
    high_volume_regions,
    period_qty,
    region_line_counts,
)
from tillhouse.plans.star.products import category_price_spread, product_abc_classes
from tillhouse.plans.star.reports import (
    sales_by_quarter_store,
    sales_by_year_category,
    star_spot_check,
)
from tillhouse.plans.star.trends import region_year_over_year, store_running_totals

DAYS = [
    date(2018, 3, 1),
    date(2018, 3, 7),
    date(2018, 3, 8),
    date(2019, 3, 1),
    date(2021, 3, 1),
]


@pytest.fixture(scope="module")
def star_dir(tmp_path_factory):
    sales = [(0, 1, 1, 40), (1, 1, 1, 40), (2, 2, 1, 15), (3, 3, 2, 4), (4, 4, 2, 1)]
    return write_tables(
        tmp_path_factory.mktemp("star"),
        dim_calendar=[
            (key, day, day.year, 1, 3, day.day, None) for key, day in enumerate(DAYS)
        ],
        dim_product=[
            (key, "Tea", "Drinks", "Hot", "Leaf", None) for key in range(1, 6)
        ],
        dim_store=[(key, "Corner", "Town", "North", "Land", None) for key in (1, 2)],
        fact_sales=[
            (1, *keys, 1, D(amount), D(0), D(amount)) for *keys, amount in sales
        ],
    )


@pytest.fixture(scope="module")
def snowflake_dir(tmp_path_factory):
    sale_date = date(2019, 3, 1)
    refund_product = (2, "Refund", D(-1))
    return write_tables(
        tmp_path_factory.mktemp("snowflake"),
        snow_region=[(123, "East"), (1234, "West")],
        snow_store=[(1, 123, "A"), (2, 1234, "B"), (3, 9, "Regionless")],
        snow_product=[(1, "Tea", D(1)), refund_product],
        snow_sale=[
            (1, 1, 1, 15000, None),
            (2, 2, 1, 14996, None),
            (3, 2, 2, 5, sale_date),
            (4, 3, 1, 9, sale_date),
        ],
        region_objects=[
            (
                1234,
                "West",
                [
                    (
                        2,
                        "B",
                        [(3, 5, sale_date, refund_product), (5, 2, sale_date, None)],
                    )
                ],
            )
        ],
    )


def test_quarterly_sales_aggregate_across_years_and_same_name_stores(spark, star_dir):
    assert rows_of(sales_by_quarter_store(spark, star_dir)) == [(1, "Corner", 5, 5)]


def test_prior_year_is_exactly_one_year_earlier(spark, star_dir):
    monthly_df = region_year_over_year(spark, star_dir).select(
        "year_no", "amount", "prior_amount"
    )
    assert rows_of(monthly_df) == [(2018, 95, None), (2019, 4, 95), (2021, 1, None)]


def test_trailing_week_window_uses_calendar_days(spark, star_dir):
    daily_df = (
        store_running_totals(spark, star_dir).where("store_id = 1").drop("store_id")
    )
    assert rows_of(daily_df) == [
        (DAYS[0], 40, 40, 40, None),
        (DAYS[1], 40, 80, 80, 6),
        (DAYS[2], 15, 55, 95, 1),
    ]


def test_abc_boundary_values_fall_into_next_class(spark, star_dir):
    classes_df = product_abc_classes(spark, star_dir).select("product_id", "abc_class")
    assert rows_of(classes_df) == [(1, "A"), (2, "B"), (3, "C"), (4, "C")]


def test_price_quartiles_are_not_interpolated(spark, star_dir):
    spread_df = category_price_spread(spark, star_dir).where("year_no = 2018")
    assert rows_of(spread_df) == [(2018, "Drinks", 3, 15, 40, 40)]


def test_volume_threshold_is_exclusive(spark, snowflake_dir):
    assert rows_of(high_volume_regions(spark, snowflake_dir)) == [(1234, 15001)]


def test_regions_with_same_label_are_counted_separately(spark, snowflake_dir):
    assert rows_of(region_line_counts(spark, snowflake_dir)) == [
        ("REG-123", 1),
        ("REG-123", 2),
    ]


def test_only_nested_period_report_excludes_negative_value_lines(spark, snowflake_dir):
    assert rows_of(period_qty(spark, snowflake_dir)) == [(5,)]
    assert rows_of(nested_period_qty(spark, snowflake_dir)) == [(2,)]


def test_period_without_sales_returns_null(spark, snowflake_dir):
    assert rows_of(period_qty(spark, snowflake_dir, start=date(2019, 3, 2))) == [
        (None,)
    ]


def test_latest_run_does_not_fall_back_to_older_run(spark, in_dir):
    steps = [
        ("Q1_NO_IDX", 1, None, 70),
        ("Q1_NO_IDX", 2, None, None),
        ("Q1_BTREE", 1, None, 30),
        ("Q1_BTREE", 2, 0, 20),
    ]
    log_rows = [
        (
            statement_id,
            run_id,
            None,
            "SELECT STATEMENT",
            None,
            1,
            parent_id,
            cost,
            None,
            None,
        )
        for statement_id, run_id, parent_id, cost in steps
    ]
    input_dir = write_tables(in_dir, run_log=log_rows)
    pivot_df = latest_run_pivot(spark, input_dir, subjects=["Q9"])
    assert rows_of(pivot_df) == [("Q1", 0, None, None), ("Q9", None, None, None)]
    assert rows_of(run_root_values(spark, input_dir, statement_ids=["Q1_BTREE"])) == [
        ("Q1_BTREE", 30)
    ]


def test_filters_are_pushed_down_to_parquet_scan(spark, small_dir):
    assert "LessThanOrEqual(sale_id,5)" in get_query_plan(
        star_spot_check(spark, small_dir)
    )
    assert "GreaterThanOrEqual(sale_date,2019-03-01)" in get_query_plan(
        period_qty(spark, small_dir)
    )
    assert "In(region_id, [1,2,3])" in get_query_plan(
        nested_region_subset_stats(spark, small_dir)
    )


def test_scans_prune_unused_columns(spark, small_dir):
    assert "unit_price" not in get_query_plan(sales_by_year_category(spark, small_dir))
    assert "p_name" not in get_query_plan(nested_period_qty(spark, small_dir))
