from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import LONG_IDS
from tests.support import (
    assert_matches_sql,
    assert_results_equal,
    list_data_files,
    count_scanned_rows,
    get_query_plan,
    query,
    rows_of,
    write_tables,
)
from tillhouse.operators.bitmaps import (
    build_bitmaps,
    flag_members,
    intersect,
    count_bitmap_members,
)
from tillhouse.plans.layout.copies import (
    LOOKUP_COLUMNS,
    layout_partitioned,
    layout_sorted,
    reload_period,
    star_indexed_report,
    write_sorted_copy,
)
from tillhouse.plans.snowflake.reports import period_qty
from tillhouse.sources.readers import literal_rows, read_table
from tillhouse.sources.tables import FACT_SALES, SNOW_SALE
from tillhouse.sources.warehouse import Warehouse


def test_sorted_copies_contain_all_rows_in_non_overlapping_files(
    at_scale, odd_dir, out_dir
):
    layout_sorted(at_scale, odd_dir, out_dir)
    sales = query(odd_dir, "FROM snow_sale")
    for column in LOOKUP_COLUMNS:
        assert_results_equal(query(out_dir, f"FROM snow_sale_by_{column}"), sales)
        values_per_file = [
            [
                (value is None, value)
                for value in pq.read_table(path)[column].to_pylist()
            ]
            for path in list_data_files(out_dir, f"snow_sale_by_{column}")
        ]
        assert len(values_per_file) > 1
        assert all(values == sorted(values) for values in values_per_file)
        assert all(
            earlier[-1] <= later[0] for earlier, later in pairwise(values_per_file)
        )


def test_lookup_in_sorted_copy_scans_fewer_rows(spark, medium_dir, out_dir):
    sales = read_table(spark, medium_dir, SNOW_SALE)
    sorted_df = write_sorted_copy(
        Warehouse(spark, out_dir), SNOW_SALE, sales, "sale_date"
    )
    date_filter = "sale_date = DATE '2019-03-07'"
    assert sorted_df.where(date_filter).collect()
    assert (
        count_scanned_rows(sorted_df.where(date_filter))
        < count_scanned_rows(sales.where(date_filter)) / 3
    )


@pytest.mark.parametrize("max_listed", [1, 5_000])
def test_period_query_prunes_other_partitions(
    spark, odd_dir, out_dir, monkeypatch, max_listed
):
    monkeypatch.setattr("tillhouse.plans.layout.copies.MAX_LISTED_KEYS", max_listed)
    result = layout_partitioned(spark, odd_dir, out_dir)
    assert_matches_sql(result, layout_partitioned, odd_dir)
    stored = Warehouse(spark, out_dir).read("fact_sales_per_day")
    assert_results_equal(stored, read_table(spark, odd_dir, FACT_SALES))

    period_rows = rows_of(result.where("scope = 'period'"))
    period_partitions = {f"calendar_id={row[1]}" for row in period_rows}
    files = list_data_files(out_dir, "fact_sales_per_day")
    other_files = [path for path in files if path.parent.name not in period_partitions]
    assert period_rows and other_files
    for path in other_files:
        path.write_bytes(b"spoilt on purpose, so that reading this file fails")
    assert rows_of(result.where("scope = 'period'")) == period_rows


def test_partitioned_copy_uses_bloom_filters_and_is_not_overwritten_by_sorted_copy(
    spark, in_dir, out_dir
):
    # Every day spans the full product_id range, so min/max statistics cannot skip any data.
    key_pairs = [(day, product) for day in range(20) for product in (0, 100 + day, 999)]
    facts = [
        (n, day, product, 1, 1, None, None, None)
        for n, (day, product) in enumerate(key_pairs)
    ]
    input_dir = write_tables(in_dir, fact_sales=facts, dim_calendar=[], dim_product=[])
    layout_partitioned(spark, input_dir, out_dir)
    star_indexed_report(spark, input_dir, out_dir, key_columns=["calendar_id"])
    assert (
        len({path.parent for path in list_data_files(out_dir, "fact_sales_per_day")})
        == 20
    )
    stored = Warehouse(spark, out_dir).read("fact_sales_per_day")
    assert count_scanned_rows(stored.where("product_id = 107")) == 3


def test_reload_overwrites_only_target_partitions_and_can_clear_one(
    spark, in_dir, out_dir
):
    february, march, april = (date(2019, month, 1) for month in (2, 3, 4))
    sales = [
        (1, 1, 1, -1, february),
        (2, 1, 1, 5, march),
        (3, 1, 1, 0, april),
        (4, 1, 1, 7, None),
    ]
    input_dir = write_tables(in_dir, snow_sale=sales * 2)
    expected = [(february, 1, 2, -2), (march, 1, 1, 5), (None, 1, 2, 14)]
    assert rows_of(reload_period(spark, input_dir, out_dir)) == expected

    files_before = set(list_data_files(out_dir, "snow_sale_by_month_start"))
    assert rows_of(reload_period(spark, input_dir, out_dir)) == expected
    files_after = set(list_data_files(out_dir, "snow_sale_by_month_start"))
    assert {path.parent.name for path in files_before ^ files_after} == {
        f"month_start={march}"
    }


def test_period_qty_returns_same_result_from_date_sorted_copy(
    spark, small_dir, out_dir
):
    layout_sorted(spark, small_dir, out_dir)
    result = period_qty(spark, small_dir, layout_dir=out_dir)
    assert "snow_sale_by_sale_date" in get_query_plan(
        result
    ) and "snow_sale.p" not in get_query_plan(result)
    assert_matches_sql(result, period_qty, small_dir)


def test_subsequent_lookups_push_key_filter_down_to_stored_copy(
    spark, small_dir, out_dir
):
    full_report = star_indexed_report(spark, small_dir, out_dir)
    files = list_data_files(out_dir, "fact_sales_by_store_id")
    lookup_df = star_indexed_report(
        spark, small_dir, out_dir, key_columns=["store_id"], look_up_only=True
    )
    assert list_data_files(out_dir, "fact_sales_by_store_id") == files
    assert "In(store_id, [1,2,3])" in get_query_plan(
        lookup_df
    ) and "fact_sales.p" not in get_query_plan(lookup_df)
    assert_results_equal(
        lookup_df, full_report.where("key_column = 'store_id' AND scope = 'lookup'")
    )


def test_bitmaps_represent_64_bit_ids_exactly(spark):
    left = [*LONG_IDS, 63, 64, 65, -65]
    right = [*LONG_IDS, 1, 63, 128, -63, None]

    def make_bitmaps(key_column, ids):
        df = literal_rows(
            spark,
            [(None, member) for member in ids * 2],
            f"{key_column} int, id bigint",
        )
        return build_bitmaps(df, [key_column], "id")

    assert rows_of(count_bitmap_members(make_bitmaps("a", left), "size")) == [
        (None, len(left))
    ]
    intersection = intersect(make_bitmaps("a", left), make_bitmaps("b", right))
    assert rows_of(count_bitmap_members(intersection, "size")) == [
        (None, None, len(set(left) & set(right)))
    ]

    probe_df = literal_rows(spark, [(member,) for member in right], "id bigint")
    flagged = flag_members(probe_df, "id", make_bitmaps("a", left).drop("a"), "found")
    assert dict(rows_of(flagged)) == {member: member in left for member in right}
