"""Tests that approximate results match exact values within each job's documented error bound."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import get_query_plan, query, rows_of
from tillhouse.plans.models.demand import sampled_category_estimate
from tillhouse.plans.quality.profiles import (
    amount_histogram_approx,
    frequent_keys_approx,
    profile_distinct_approx,
)
from tillhouse.plans.summaries.stored import distinct_products_summary


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_non_null_values(folder, column, table="fact_sales"):
    return (
        query(folder, f"SELECT {column} FROM {table}")[column].drop_null().to_pylist()
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    profile = rows_of(profile_distinct_approx(spark, folder))
    assert len(profile) == 13
    tables = {
        name: query(folder, f"FROM {name}") for name in ("fact_sales", "snow_sale")
    }
    for table, column, row_count, null_count, estimate in profile:
        values = tables[table][column]
        assert (row_count, null_count) == (len(values), values.null_count)
        assert estimate == pytest.approx(len(values.drop_null().unique()), rel=0.05)


def test_percentiles_are_within_rank_error_bound(spark, folder):
    histograms = rows_of(amount_histogram_approx(spark, folder))
    for column in ("quantity_sold", "unit_price", "discount_pct", "line_amount"):
        values = sorted(get_non_null_values(folder, column))
        buckets = [row[1:] for row in histograms if row[0] == column]
        assert [bucket[:2] for bucket in buckets] == [
            (pct, len(values)) for pct in range(101) if values
        ]
        endpoints = [bucket[2] for bucket in buckets]
        assert endpoints == sorted(endpoints)
        assert endpoints[:1] + endpoints[-1:] == values[:1] + values[-1:]
        for percentile, count, endpoint in buckets:
            min_rank = bisect_left(values, endpoint) + 1
            max_rank = bisect_right(values, endpoint)
            tolerance = count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= count * percentile / 100
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("share", [0.001, 0.08])
def test_finds_all_frequent_keys_and_excludes_rare_keys(spark, folder, share):
    frequent_keys = rows_of(frequent_keys_approx(spark, folder, share=share))
    for column in ("calendar_id", "product_id", "store_id"):
        exact_counts = Counter(get_non_null_values(folder, column))
        threshold = exact_counts.total() * share
        estimates = {
            key: (total, count)
            for name, key, total, count in frequent_keys
            if name == column
        }
        assert {
            key for key, count in exact_counts.items() if count >= threshold
        } <= set(estimates)
        for key, (total, count) in estimates.items():
            assert total == exact_counts.total() and exact_counts[key] >= threshold / 2
            assert abs(count - exact_counts[key]) <= threshold / 4


def test_product_sketches_merge_at_every_rollup_level(spark, folder):
    exact = query(
        folder,
        """
        SELECT 3 - bit_count(grouping(year_no, month_no)), region_name, year_no, month_no,
               count(*), count(DISTINCT product_id)
        FROM fact_sales JOIN dim_calendar USING (calendar_id) JOIN dim_store USING (store_id)
        WHERE product_id IS NOT NULL
        GROUP BY region_name, ROLLUP (year_no, month_no)
        """,
    )
    result_df = distinct_products_summary(spark, folder)
    assert "fact_sales" not in get_query_plan(result_df)
    expected = [(*row[:-1], pytest.approx(row[-1], rel=0.05)) for row in rows_of(exact)]
    assert rows_of(result_df) == expected


def test_sampled_estimate_is_accurate_and_independent_of_partitioning(spark, folder):
    exact = query(
        folder,
        """
        SELECT category_name, count(line_amount), coalesce(sum(line_amount), 0),
               coalesce(sum(line_amount::DOUBLE ** 2), 0)
        FROM dim_product LEFT JOIN fact_sales USING (product_id)
        GROUP BY ALL
        """,
    )
    estimates = rows_of(sampled_category_estimate(spark, folder))
    for estimate, (category, line_count, amount, sum_of_squares) in zip(
        estimates, rows_of(exact), strict=True
    ):
        assert estimate[0] == category and estimate[1] % 10 == 0
        assert abs(estimate[1] - line_count) <= 20 * line_count**0.5
        assert abs(estimate[2] - amount) <= 20 * sum_of_squares**0.5

    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    assert (
        rows_of(sampled_category_estimate(small_partition_session, folder)) == estimates
    )
