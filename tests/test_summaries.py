from datetime import date, datetime
from decimal import Decimal as D
from itertools import product

import pytest

from tests.support import (
    assert_matches_sql,
    assert_results_equal,
    with_read_counter,
    get_query_plan,
    rows_of,
    write_tables,
)
from tillhouse.operators.dimensional import Star
from tillhouse.operators.subtotals import precompute_subtotals
from tillhouse.plans.quality.profiles import profile_table
from tillhouse.plans.summaries.definitions import (
    BASE_SUMMARIES,
    CATEGORY_REGION,
    SUMMARY_NAMES,
    YEAR_CATEGORY,
    refresh_summaries,
    summary_measures,
)
from tillhouse.plans.summaries.incremental import summary_incremental_refresh
from tillhouse.plans.summaries.stored import (
    answer_from_summary,
    answer_named_grain,
    refresh_one_summary,
)
from tillhouse.plans.workflows.star_update import star_update_job
from tillhouse.sources.joblog import read_job_log
from tillhouse.sources.readers import read_table
from tillhouse.sources.warehouse import Warehouse

BASE_GRAINS = [summary.keys for summary in BASE_SUMMARIES]


@pytest.fixture
def star_dir(in_dir):
    """Dimensions with one year, two months, two categories and two regions."""
    return write_tables(
        in_dir,
        dim_calendar=[
            (key, date(2019, key, 1), 2019, 1, key, 1, None) for key in (1, 2)
        ],
        dim_product=[(key, "Tea", f"Category {key}", "", "", None) for key in (1, 2)],
        dim_store=[(key, "Corner", "", f"Region {key}", "", None) for key in (1, 2)],
    )


def test_summaries_stay_stale_until_refreshed(spark, star_dir, out_dir):
    sales = [(1, *keys, 1, D(1), D(0), D(1)) for keys in product((1, 2), repeat=3)]
    write_tables(star_dir, fact_sales=sales)
    warehouse = Warehouse(spark, out_dir)
    durations = refresh_summaries(warehouse, Star.read(spark, star_dir))
    assert tuple(durations) == SUMMARY_NAMES
    assert dict(rows_of(read_job_log(warehouse).select("step", "seconds"))) == durations

    category_region_rows = rows_of(warehouse.read(CATEGORY_REGION.name))
    assert (len(category_region_rows), len(set(category_region_rows))) == (8, 4)

    write_tables(star_dir, fact_sales=sales)
    stale_df = YEAR_CATEGORY.answer(warehouse, ["year_no"])
    assert rows_of(stale_df) == [(2019, 8, 8, 8)]
    assert "fact_sales" not in get_query_plan(stale_df)
    assert {
        row.cnt_rows for row in answer_from_summary(spark, star_dir, out_dir).collect()
    } == {4}
    refresh_summaries(warehouse, Star.read(spark, star_dir))
    assert rows_of(YEAR_CATEGORY.answer(warehouse, ["year_no"])) == [(2019, 16, 16, 16)]


def test_star_update_scans_facts_once_per_refresh(spark, odd_dir, monkeypatch):
    read_stats, original_around = [], Star.around

    def around_with_counter(facts_df, data_dir):
        counted_df, read_counter = with_read_counter(facts_df)
        read_stats.append((read_counter, facts_df.count()))
        return original_around(counted_df, data_dir)

    monkeypatch.setattr(Star, "around", around_with_counter)
    assert_matches_sql(star_update_job(spark, odd_dir), star_update_job, odd_dir)
    assert [
        read_counter.value / row_count for read_counter, row_count in read_stats
    ] == [1, 1]


def disable_broadcast_for(monkeypatch, *join_keys):
    patch_target = "tillhouse.operators.subtotals.fits_broadcast"
    monkeypatch.setattr(patch_target, lambda dim_df: dim_df.columns[0] not in join_keys)


@pytest.mark.parametrize(
    ("large", "copies"), [("product_id", 2), ("store_id", 2), (None, 0)]
)
def test_preaggregation_preserves_summaries_for_null_duplicate_and_empty_facts(
    spark, star_dir, monkeypatch, large, copies
):
    disable_broadcast_for(monkeypatch, large)
    sales = [
        (1, *keys, 1, D(1), D(0), D(sum(keys))) for keys in product((1, 2), repeat=3)
    ]
    write_tables(
        star_dir,
        dim_product=[(3, "Tea", None, "", "", None)],
        dim_store=[(3, "Corner", "", None, "", None)],
        fact_sales=[*sales, (None, 1, 3, 3, None, None, None, None)] * copies,
    )
    star = Star.read(spark, star_dir)
    preaggregated = precompute_subtotals(star, BASE_GRAINS, summary_measures())
    for summary in BASE_SUMMARIES:
        assert "line_amount" not in get_query_plan(summary.compute(preaggregated))
        assert_results_equal(summary.compute(preaggregated), summary.compute(star))


def test_preaggregation_is_skipped_for_two_grains_with_large_dimensions(
    spark, star_dir, monkeypatch
):
    disable_broadcast_for(monkeypatch, "product_id", "store_id")
    star = Star.read(spark, write_tables(star_dir, fact_sales=[]))
    assert precompute_subtotals(star, BASE_GRAINS, summary_measures()) is star


def test_refreshes_single_summary_by_name_after_failure(
    spark, star_dir, out_dir, monkeypatch
):
    sale = (1, 1, 1, 1, 2, D(1), D(0), D(5))
    warehouse = Warehouse(spark, out_dir)
    refresh_summaries(
        warehouse, Star.read(spark, write_tables(star_dir, fact_sales=[sale]))
    )
    write_tables(star_dir, fact_sales=[sale])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tillhouse.sources.warehouse.make_current", lambda *_: 1 / 0)
        refresh_one_summary(spark, star_dir, out_dir, name="year_category")
    assert rows_of(warehouse.read(YEAR_CATEGORY.name)) == [
        (2019, "Category 1", 5, 1, 2)
    ]

    for name in ("year_category", "category_region"):
        stats_df = refresh_one_summary(spark, star_dir, out_dir, name=name)
    sums = dict(rows_of(stats_df.select("column_name", "column_sum")))
    assert (sums["qty_by_category"], sums["qty_by_region_month"], sums["year_no"]) == (
        4,
        2,
        None,
    )
    refresh_log_df = read_job_log(warehouse).where(
        "job = 'refresh_one_summary' AND seconds > 0"
    )
    assert rows_of(refresh_log_df.select("step")) == [
        (CATEGORY_REGION.name,),
        (YEAR_CATEGORY.name,),
    ]
    profile_df = profile_table(spark, out_dir, stored=[CATEGORY_REGION.name]).drop(
        "table_name"
    )
    assert rows_of(profile_df) == rows_of(stats_df.select(profile_df.columns))
    with pytest.raises(ValueError, match="No summary"):
        refresh_one_summary(spark, star_dir, out_dir, name="weekly")


def test_named_grain_query_uses_matching_summary_when_available(
    spark, star_dir, out_dir
):
    sales = [(1, 1, 1, store_id, 2, D(1), D(0), D(5)) for store_id in (1, 2, 99)]
    requests = ["month_no", "product_name"]
    result_df = answer_named_grain(
        spark, write_tables(star_dir, fact_sales=sales), out_dir, requests=requests
    )
    assert rows_of(result_df) == [
        ("month_no", 1, None, "region_month", 10, 2, 4),
        ("product_name", None, "Tea", "facts", 10, 2, 4),
    ]
    summary_only_df = answer_named_grain(
        spark, "/no/such/folder", out_dir, requests=["year_no"]
    )
    assert rows_of(summary_only_df) == [("year_no", 2019, "year_category", 10, 2, 4)]
    with pytest.raises(ValueError, match="weekday"):
        answer_named_grain(spark, star_dir, requests=["year_no,weekday"])


def test_summary_rejects_unsupported_grouping_column(spark):
    with pytest.raises(ValueError, match="cannot answer by .'region_name'."):
        YEAR_CATEGORY.answer(Warehouse(spark), ["year_no", "region_name"])


def test_incremental_refresh_handles_null_sums_and_deleted_groups(spark, star_dir):
    changed_at = datetime(2020, 1, 1, 12)
    write_tables(
        star_dir,
        fact_sales=[(key, 1, key, 1, 2, D(3), D(0), D(6)) for key in (1, 2)],
        sale_changes=[
            (1, changed_at, "U", 1, 1, 1, 1, None, D(3), D(0)),
            (2, changed_at, "D", 2, *[None] * 6),
        ],
    )
    summary_df = summary_incremental_refresh(spark, star_dir)
    assert rows_of(summary_df) == [(2019, "Category 1", None, 1, None)]
