"""Run jobs on small inputs and compare with results calculated by hand from their specs."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tests.support import sort_rows, rows_of, write_tables
from tillhouse.operators.changes import get_facts_as_of
from tillhouse.plans.loading.corrections import sale_version_history
from tillhouse.plans.loading.extracts import snowflake_load
from tillhouse.plans.nested.flattening import (
    nested_to_snowflake,
    sales_at_historic_prices,
)
from tillhouse.plans.nested.reports import store_total_value, unnest_sales
from tillhouse.plans.quality import checks, consistency, profiles
from tillhouse.plans.runlog.reports import latest_per_key, run_cost_changes
from tillhouse.plans.star import rollups
from tillhouse.plans.star.products import dormant_products, top_products_by_region
from tillhouse.plans.summaries.stored import sales_cube
from tillhouse.sources.tables import ALL_TABLES

_ = None
# The second date is 90 days after the first.
JANUARY = date(2019, 1, 1)
APRIL = date(2019, 4, 1)
TEA_PRODUCT = (1, "Tea", D(2))


@pytest.fixture
def tables(in_dir):
    """Return a function that writes the given tables and creates all others empty."""
    return lambda **overrides: write_tables(
        in_dir, **{t.name: [] for t in ALL_TABLES} | overrides
    )


@pytest.fixture
def star(tables):
    """Star schema with a duplicate sale, a sale with null dimension attributes and an orphan."""
    return tables(
        dim_calendar=[(1, JANUARY, 2019, 1, 1, 1, _), (2, APRIL, 2019, _, 4, 1, _)],
        dim_product=[
            (1, "Tea", "Drinks", "Hot", "", _),
            (2, "Soup", _, "Hot", "", _),
            (3, "Jam", "Food", "Cold", "", _),
        ],
        dim_store=[(1, "", "Town", "North", "Land", _), (2, "", "Town", _, "Land", _)],
        fact_sales=[
            *[(1, 1, 1, 1, 2, D(2), D(25), D(3))] * 2,
            (2, 2, 2, 2, _, D(4), D(0), D(4)),
            (3, 9, 9, 9, 1, D(1), D(0), D(100)),
        ],
    )


@pytest.fixture
def archive():
    """Nested rows with a duplicate store, a null store, a null line and a null product."""
    first_store = (
        10,
        "A",
        [(1, 3, JANUARY, TEA_PRODUCT), _, (2, -1, APRIL, (1, "Old tea", D("0.5")))],
    )
    return [(1, "North", [first_store, _, (10, "B", [(1, 4, _, _)])]), (2, _, _)]


def step(statement_id, plan_id, cost, parent=_):
    return (statement_id, plan_id, _, "SELECT STATEMENT", _, 0, parent, cost, _, _)


def test_region_rejection_cascades_to_stores_and_sales(spark, tables):
    data_dir = tables(
        snow_region=[(1, ""), (1_000_000, "Wide")],
        snow_store=[
            (1, 1, "Kept"),
            (2, 1_000_000, "Orphan"),
            (3, 1_000, _),
            (4, 5, "Orphan"),
        ],
        snow_product=[(1, "Free", D(0)), (2, "Negative", D(-1))],
        snow_sale=[
            *[(1, 1, 1, 1, APRIL)] * 2,
            (2, 4, 1, 1, APRIL),
            (3, 1, 2, 1, APRIL),
        ],
    )
    write_tables(data_dir, snow_region=[(5, _)], snow_sale=[(4, 4, 1, 0, APRIL)])
    assert rows_of(snowflake_load(spark, data_dir)) == [
        ("snow_product", 1, "loaded", 1),
        ("snow_product", 2, "range", 1),
        ("snow_region", 1, "loaded", 1),
        ("snow_region", 5, "not_null", 1),
        ("snow_region", 1_000_000, "width", 1),
        ("snow_sale", 1, "loaded", 2),
        ("snow_sale", 2, "foreign_key", 1),
        ("snow_sale", 3, "foreign_key", 1),
        ("snow_sale", 4, "range", 1),
        ("snow_store", 1, "loaded", 1),
        ("snow_store", 2, "width", 1),
        ("snow_store", 3, "not_null", 1),
        ("snow_store", 4, "foreign_key", 1),
    ]


def test_primary_key_check_flags_duplicates_conflicts_and_nulls(spark, star):
    write_tables(star, snow_region=[(1, "a"), (1, "A"), (1, "a"), (_, "b"), (2, _)])
    assert rows_of(checks.check_primary_key(spark, star)) == [
        ("fact_sales", 1, 2, 1),
        ("snow_region", 1, 3, 2),
        ("snow_region", _, 1, 1),
    ]


def test_nulls_are_counted_in_required_columns_only(spark, star):
    null_counts = rows_of(checks.check_not_null(spark, star))
    assert len(null_counts) == 36 and ("snow_sale", "qty", 0, 0) in null_counts
    assert [row for row in null_counts if row[3]] == [
        ("dim_calendar", "quarter_no", 2, 1),
        ("dim_product", "category_name", 3, 1),
        ("dim_store", "region_name", 2, 1),
        ("fact_sales", "quantity_sold", 4, 1),
    ]


def test_width_check_counts_code_points_and_digits_excluding_sign(spark, tables):
    data_dir = tables(
        dim_store=[
            (10**8, "", "", "", "", "🛒" * 40),
            *[(_, "", "", "", "", " " * 41)] * 2,
        ],
        snow_store=[(10**8, -999_999, _), (1, -1_000_000, "")],
    )
    assert rows_of(checks.check_width(spark, data_dir)) == [
        *[("dim_store", "store_type", _, 40, 41)] * 2,
        ("snow_store", "region_id", 1, 6, 7),
        ("snow_store", "store_id", 10**8, 8, 9),
    ]


def test_hierarchy_check_flags_names_with_multiple_parents(spark, tables):
    locations = [
        ("Town", "b", "X"),
        ("Town", "B", "X"),
        ("Town", _, "X"),
        *[(_, "b", "")] * 2,
    ]
    data_dir = tables(
        dim_store=[(key, "", *location, _) for key, location in enumerate(locations)]
    )
    assert rows_of(checks.check_hierarchies(spark, data_dir)) == [
        ("city", "Town", 2, 2, "B"),
        ("region", "b", 2, 3, ""),
    ]


def test_line_amount_audit_rounds_half_away_from_zero(spark, tables):
    qty_amount_pairs = [(1, D("0.03")), (-1, D("-0.02")), (1, _), (_, D(9))]
    facts = [
        (n, 1, 1, 7, qty, D("0.05"), D(50), amount)
        for n, (qty, amount) in enumerate(qty_amount_pairs)
    ]
    assert rows_of(checks.line_amount_audit(spark, tables(fact_sales=facts))) == [
        (1, 7, D("-0.02"), D("-0.03"), D("0.01")),
        (2, 7, _, D("0.03"), _),
    ]


def test_calendar_check_flags_invalid_rows(spark, star):
    write_tables(
        star, dim_calendar=[(3, JANUARY, 2020, 1, 1, 2, _), (4, _, 2019, 1, 1, 1, _)]
    )
    assert rows_of(consistency.check_calendar(spark, star)) == [
        (2, APRIL, "quarter_no", 1),
        (3, JANUARY, "repeated_date,year_no,day_no", 0),
        (4, _, "no_date", 0),
    ]


def test_name_variants_map_to_most_frequent_spelling(spark, tables):
    names = ["hot drinks", "hot drinks", " Hot  Drinks", "hotdrinks", "tea", "Tea", _]
    data_dir = tables(
        dim_product=[(key, "", name, _, _, _) for key, name in enumerate(names)]
    )
    variants_df = consistency.check_name_variants(spark, data_dir).select(
        "name", "usual_name"
    )
    assert rows_of(variants_df) == [(" Hot  Drinks", "hot drinks"), ("tea", "Tea")]


def test_table_profile_computes_min_and_max_using_column_type(spark, star):
    assert set(rows_of(profiles.profile_table(spark, star))) > {
        ("fact_sales", "line_amount", 4, 0, 3, "3.00", "100.00"),
        ("fact_sales", "quantity_sold", 4, 1, 2, "1", "2"),
        ("dim_calendar", "full_date", 2, 0, 2, "2019-01-01", "2019-04-01"),
        ("dim_product", "brand_name", 3, 0, 1, "", ""),
        ("dim_product", "sku_code", 3, 3, 0, _, _),
        ("snow_sale", "qty", 0, 0, 0, _, _),
    }


def test_calendar_rollup_distinguishes_null_quarter_from_subtotal(spark, star):
    assert rows_of(rollups.calendar_rollup(spark, star)) == [
        (0, _, _, _, _, 10, 3, 4),
        (1, 2019, _, _, _, 10, 3, 4),
        (2, 2019, 1, _, _, 6, 2, 4),
        (2, 2019, _, _, _, 4, 1, _),
        (3, 2019, 1, 1, _, 6, 2, 4),
        (3, 2019, _, 4, _, 4, 1, _),
        (4, 2019, 1, 1, 1, 6, 2, 4),
        (4, 2019, _, 4, 1, 4, 1, _),
    ]


def test_product_rollup_separates_same_named_subcategories_by_category(spark, star):
    assert rows_of(rollups.product_rollup(spark, star)) == [
        (0, _, _, _, 10, 3, 2, 2),
        (1, "Drinks", _, _, 6, 2, 2, 1),
        (1, _, _, _, 4, 1, _, 1),
        (2, "Drinks", "Hot", _, 6, 2, 2, 1),
        (2, _, "Hot", _, 4, 1, _, 1),
        (3, "Drinks", "Hot", 1, 6, 2, 2, 1),
        (3, _, "Hot", 2, 4, 1, _, 1),
    ]


def test_geography_rollup_resolves_parent_of_null_group(spark, star):
    assert rows_of(rollups.geography_rollup(spark, star)) == [
        (0, _, _, _, _, 10, 3, _),
        (1, "Land", _, _, _, 10, 3, 1),
        (2, "Land", "North", _, _, 6, 2, 0.6),
        (2, "Land", _, _, _, 4, 1, 0.4),
        (3, "Land", "North", "Town", _, 6, 2, 1),
        (3, "Land", _, "Town", _, 4, 1, 1),
        (4, "Land", "North", "Town", 1, 6, 2, 1),
        (4, "Land", _, "Town", 2, 4, 1, 1),
    ]


def test_cube_distinguishes_null_groups_from_subtotals(spark, star):
    rows_per_year = [
        *[
            (0, "Drinks", "North", 6, 2, 4),
            (1, "Drinks", _, 6, 2, 4),
            (2, _, "North", 6, 2, 4),
        ],
        *[(grouping_id, _, _, 4, 1, _) for grouping_id in (0, 1, 2)],
        (3, _, _, 10, 3, 4),
    ]
    assert rows_of(sales_cube(spark, star)) == sort_rows(
        (grouping_id + year_bit, year, *rest)
        for year_bit, year in ((0, 2019), (4, _))
        for grouping_id, *rest in rows_per_year
    )


def test_top_products_breaks_ties_by_id_and_limits_to_ten(spark, star):
    products = [(key, "Same", _, _, _, _) for key in range(10, 22)]
    sales = [
        (key, 1, key, 1, 1, _, _, D(7 if key == 21 else 6)) for key in range(10, 22)
    ]
    write_tables(
        star, dim_product=products, fact_sales=[*sales, (9, 1, 3, 2, 1, _, _, _)]
    )
    assert rows_of(top_products_by_region(spark, star)) == [
        (2019, "North", 1, 21, "Same", 7),
        (2019, "North", 2, 1, "Tea", 6),
        *[(2019, "North", rank, rank + 7, "Same", 6) for rank in range(3, 11)],
        (2019, _, 1, 2, "Soup", 4),
    ]


def test_product_is_dormant_after_ninety_days_without_sales(spark, star):
    write_tables(star, fact_sales=[(4, 2, 9, 1, 1, _, _, _), (5, 2, 3, 1, 0, _, _, _)])
    assert rows_of(dormant_products(spark, star)) == [
        (1, "Drinks", JANUARY, 90),
        (2, _, _, _),
        (3, "Food", _, _),
    ]


def test_unnest_positions_include_null_elements(spark, tables, archive):
    assert rows_of(unnest_sales(spark, tables(region_objects=archive))) == [
        (1, "North", 1, 10, "A", 1, 1, 3, JANUARY, 1, "Tea", 2, 6),
        (1, "North", 1, 10, "A", 2, _, _, _, _, _, _, 0),
        (1, "North", 1, 10, "A", 3, 2, -1, APRIL, 1, "Old tea", D("0.5"), D("-0.5")),
        (1, "North", 3, 10, "B", 1, 1, 4, _, _, _, _, 0),
    ]


def test_duplicate_store_entries_have_separate_totals(spark, tables, archive):
    assert rows_of(store_total_value(spark, tables(region_objects=archive))) == [
        (1, 1, 10, 3, D("5.5")),
        (1, 2, _, 0, 0),
        (1, 3, 10, 1, 0),
    ]


def test_nested_profile_reports_statistics_per_level(spark, tables, archive):
    assert rows_of(profiles.profile_nested(spark, tables(region_objects=archive))) == [
        ("line", "p_name", 4, 2, 2, "Old tea", "Tea"),
        ("line", "product_id", 4, 2, 1, "1", "1"),
        ("line", "qty", 4, 1, 3, "-1", "4"),
        ("line", "sale_date", 4, 2, 2, "2019-01-01", "2019-04-01"),
        ("line", "sale_id", 4, 1, 2, "1", "2"),
        ("line", "unit_price", 4, 2, 2, "0.50", "2.00"),
        ("region", "r_name", 2, 1, 1, "North", "North"),
        ("region", "region_id", 2, 0, 2, "1", "2"),
        ("store", "s_name", 3, 1, 2, "A", "B"),
        ("store", "store_id", 3, 1, 1, "10", "10"),
    ]


def test_reconciliation_reports_only_rows_a_merge_would_change(spark, tables):
    lines = [(sale_id, 1, APRIL, TEA_PRODUCT) for sale_id in (1, 2, 3)]
    data_dir = tables(
        region_objects=[(1, "", [(10, "", [*lines, (4, 1, APRIL, (1, "Tea", D(1)))])])],
        snow_region=[(1, ""), (2, "")],
        snow_store=[(10, 1, ""), (20, 2, "")],
        snow_product=[TEA_PRODUCT],
        snow_sale=[
            (n, store_id, 1, 1, APRIL) for n, store_id in enumerate([10, 20, 99, 10], 1)
        ]
        * 2,
    )
    assert rows_of(consistency.reconcile_archive(spark, data_dir)) == [
        (1, 1, 2, 2, "region_id,store_id"),
        (1, 1, 4, 4, "unit_price"),
    ]


def test_latest_per_key_keeps_all_rows_with_max_plan_id(spark, tables):
    log = [
        step("a", 1, 5),
        *[step("a", 2, 7)] * 2,
        step("a", _, 8),
        step("A", 1, 9),
        step(_, 3, 1),
    ]
    latest_df = latest_per_key(spark, tables(run_log=log)).select(
        "statement_id", "plan_id", "cost"
    )
    assert rows_of(latest_df) == [("A", 1, 9), ("a", 2, 7), ("a", 2, 7)]


def test_cost_changes_compare_last_two_runs_and_skip_missing_costs(spark, tables):
    log = [
        *[step("dearer", 1, 1), step("dearer", 2, 10), step("dearer", 3, 15)],
        *[step("was free", 1, 0), step("was free", 2, 4)],
        *[
            step("rootless", 1, 1),
            step("rootless", 2, 2),
            step("rootless", 3, 3, parent=0),
        ],
        *[step("unknown", 1, 5), step("unknown", 2, _)],
    ]
    assert rows_of(run_cost_changes(spark, tables(run_log=log))) == [
        ("dearer", 3, 15, 2, 10, 1.5),
        ("was free", 2, 4, 1, 0, _),
    ]


def test_nested_to_snowflake_keeps_first_sale_and_latest_product(
    spark, tables, archive
):
    assert rows_of(nested_to_snowflake(spark, tables(region_objects=archive))) == [
        ("snow_product", 1, "Old tea", _, _, _, _, D("0.5"), 2),
        ("snow_region", 1, "North", _, _, _, _, _, 1),
        ("snow_region", 2, _, _, _, _, _, _, 1),
        ("snow_sale", 1, _, 10, 1, 3, JANUARY, _, 2),
        ("snow_sale", 2, _, 10, 1, -1, APRIL, _, 1),
        ("snow_store", 10, "A", 1, _, _, _, _, 2),
    ]


def test_historic_price_is_latest_price_as_of_sale_date(spark, tables, archive):
    sale_dates = [date(2018, 12, 31), JANUARY, date(2019, 3, 31), APRIL, _]
    sales = [
        (sale_id, _, 1, 2, sale_date) for sale_id, sale_date in enumerate(sale_dates)
    ]
    data_dir = tables(
        region_objects=archive, snow_product=[(1, "", D(9))], snow_sale=sales * 2
    )
    assert [row[4:] for row in rows_of(sales_at_historic_prices(spark, data_dir))] == [
        (_, _, 9, 18, 18),
        *[(JANUARY, 2, 9, 4, 18)] * 2,
        (APRIL, D("0.5"), 9, 1, 18),
        (_, _, 9, 18, 18),
    ]


def test_version_history_supports_point_in_time_queries(spark, tables):
    def make_change(change_id, day, operation, quantity):
        return (
            change_id,
            datetime(2020, 1, day),
            operation,
            1,
            1,
            1,
            1,
            quantity,
            D(1),
            D(0),
        )

    data_dir = tables(
        fact_sales=[(1, 1, 1, 1, 1, D(1), D(0), D(1))],
        sale_changes=[
            make_change(9, 2, "U", 2),
            make_change(3, 4, "U", 3),
            make_change(4, 4, "D", _),
        ]
        * 2,
    )
    history_df = sale_version_history(spark, data_dir)
    versions_df = history_df.select("line_amount", "change_id", "ended_by")
    assert rows_of(versions_df) == [(1, _, "U"), (2, 9, "U"), (3, 3, "D")]
    snapshots = (
        get_facts_as_of(history_df, datetime(2020, 1, day)) for day in (1, 2, 4)
    )
    assert [rows_of(df.select("line_amount")) for df in snapshots] == [
        [(1,)],
        [(2,)],
        [],
    ]
