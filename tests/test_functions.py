from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql.functions import col, expr

from tests.support import assert_results_equal, rows_of
from tillhouse.functions import objects
from tillhouse.functions.dates import to_date_key, in_period, list_month_starts
from tillhouse.functions.labels import region_label
from tillhouse.functions.money import TOTAL_TYPE, line_value, net_amount, rounded_mean
from tillhouse.functions.sql import register_functions
from tillhouse.operators.nesting import line_objects, explode_stores
from tillhouse.sources.readers import literal_rows, read_table
from tillhouse.sources.tables import REGION_OBJECTS


def assert_evaluates_to(spark, expression, columns, cases):
    actual = literal_rows(spark, cases, columns).select("*", expression).collect()
    assert {tuple(row[:-1]): row[-1] for row in actual} == cases


def test_net_amount_is_exact_and_rounds_half_away_from_zero(spark):
    cases = {
        (1, D("0.05"), D(50)): D("0.03"),
        (-1, D("0.05"), D(50)): D("-0.03"),
        (3, D("19.99"), D("33.33")): D("39.98"),
        (2, D(10), D(250)): D(-30),
        (None, D(1), D(0)): None,
        (1, None, D(0)): None,
        (1, D(1), None): None,
    }
    largest = (2**31 - 1, D("9999999999.99"), D("-999.99"))
    cases[largest] = (largest[0] * largest[1] * (1 - largest[2] / 100)).quantize(
        D("0.01")
    )
    columns = "quantity_sold int, unit_price decimal(12,2), discount_pct decimal(5,2)"
    assert_evaluates_to(spark, net_amount(), columns, cases)


def test_line_value_treats_null_as_zero_and_preserves_input_precision(spark):
    register_functions(spark)
    cases = {
        (D("1.005"), 3): D("3.02"),
        (D("-1.005"), 3): D("-3.02"),
        (None, 3): 0,
        (D(2), None): 0,
    }
    for expression in (line_value("price", "qty"), expr("line_value(price, qty)")):
        assert_evaluates_to(spark, expression, "price decimal(9,3), qty int", cases)


def test_region_label_pads_and_truncates(spark):
    register_functions(spark)
    cases = {(None,): "REG-000", (5,): "REG-005", (123,): "REG-123", (1234,): "REG-123"}
    for expression in (region_label("id"), expr("region_label(id)")):
        assert_evaluates_to(spark, expression, "id bigint", cases)


def test_rounded_mean_avoids_double_rounding(spark):
    cases = {
        (D("0.01"), 201): D("0.0000"),
        (D("0.01"), 200): D("0.0001"),
        (D("-0.01"), 200): D("-0.0001"),
        (D("499999999999.99"), 10**16): D("0.0000"),
        (None, 0): None,
    }
    assert_evaluates_to(
        spark, rounded_mean("total", "n", 4), "total decimal(38,2), n bigint", cases
    )


def test_periods_include_start_and_exclude_end(spark):
    start, end = date(2019, 3, 1), date(2019, 5, 1)
    cases = {
        (date(2019, 2, 28),): False,
        (start,): True,
        (date(2019, 4, 30),): True,
        (end,): False,
    }
    assert_evaluates_to(spark, in_period(col("day"), start, end), "day date", cases)
    assert_evaluates_to(
        spark, to_date_key(col("day")), "day date", {(date(2019, 3, 7),): 20190307}
    )


def test_list_month_starts_spans_years_and_rejects_partial_months():
    december = date(2019, 12, 1)
    january = date(2020, 1, 1)
    february = date(2020, 2, 1)
    assert list_month_starts(december, february) == [december, january]
    with pytest.raises(ValueError, match="whole months"):
        list_month_starts(date(2019, 3, 2), date(2019, 5, 1))


def test_region_totals_skip_null_stores_lines_and_fields(spark):
    def make_line(qty, price):
        return (1, qty, None, (1, "Tea", price))

    lines = [
        make_line(2, D("1.50")),
        None,
        make_line(None, D(9)),
        make_line(4, None),
        (2, 1, None, None),
    ]
    regions = [
        (1, None, None),
        (2, None, []),
        (3, None, [None, (1, "", None), (2, "", lines)]),
    ]
    stores = col("stores")
    totals = literal_rows(spark, regions, REGION_OBJECTS.schema.toDDL()).select(
        "region_id",
        objects.region_total_value(stores),
        objects.region_total_qty(stores),
    )
    assert rows_of(totals) == [(1, 0, 0), (2, 0, 0), (3, D("3.00"), 7)]


def test_object_functions_match_sql_equivalents(spark, odd_dir):
    register_functions(spark)
    regions = read_table(spark, odd_dir, REGION_OBJECTS)
    cases = [
        (regions, "region_total_value", "stores"),
        (regions, "region_total_qty", "stores"),
        (explode_stores(regions), "store_value", "store.lines"),
        (line_objects(regions), "sale_line_value", "line"),
    ]
    for df, name, argument in cases:
        sql_expr = expr(f"{name}({argument})").cast(TOTAL_TYPE).alias("result")
        python_expr = (
            getattr(objects, name)(col(argument)).cast(TOTAL_TYPE).alias("result")
        )
        assert_results_equal(
            df.select("region_id", sql_expr), df.select("region_id", python_expr)
        )
