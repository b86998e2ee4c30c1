from statistics import median

import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tests.support import assert_results_equal, get_query_plan, count_rows_per_task
from tillhouse.operators import hot_keys as module
from tillhouse.operators.dimensional import Snowflake, Star
from tillhouse.operators.hot_keys import (
    hot_keys,
    join_dimension,
    salted_join,
    skew_join,
)
from tillhouse.operators.selection import select_facts
from tillhouse.plans.star.reports import star_spot_check
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DIM_STORE


def sales(spark, *skewed_keys):
    """Build sales of 5,000 products, giving each of ``skewed_keys`` a third of the rows."""
    product_id = pmod(xxhash64("id"), lit(5_000))
    for index, key in enumerate(skewed_keys):
        product_id = when(col("id") % 3 == index, lit(key)).otherwise(product_id)
    return spark.range(30_000, numPartitions=16).withColumn("product_id", product_id)


def products(spark):
    return spark.range(4_900).selectExpr("id AS product_id", "2 * id AS unit_price")


def test_task_sizes_stay_below_three_times_median_without_aqe(unaided):
    plain_counts = count_rows_per_task(
        sales(unaided, 7).join(products(unaided), "product_id")
    )
    snowflake = Snowflake(sales(unaided, 7), lambda _: products(unaided))
    split_counts = count_rows_per_task(snowflake.priced_sales())
    assert max(plain_counts) > 8 * median(plain_counts)
    assert max(split_counts) < 3 * median(split_counts) and sum(split_counts) == sum(
        plain_counts
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [(7, None), (-1,)], ids=["known and null", "unknown"])
def test_skew_join_and_salted_join_match_plain_join(unaided, how, hot):
    facts = sales(unaided, *hot).where("id < 3000")
    dimension = products(unaided)
    expected = facts.join(dimension, "product_id", how).toArrow()
    assert_results_equal(skew_join(facts, dimension, how), expected)
    assert_results_equal(salted_join(facts, dimension, ["product_id"], how), expected)


def test_salted_join_balances_duplicate_rows_on_composite_key_with_mismatched_types(
    unaided,
):
    keys = ["shelf", "place"]
    facts = sales(unaided, 7).selectExpr(
        "product_id div 100 AS shelf", "product_id % 100 AS place"
    )
    dimension = products(unaided).selectExpr(
        "int(product_id div 100) AS shelf",
        "smallint(product_id % 100) AS place",
        "unit_price",
    )
    counts = count_rows_per_task(salted_join(facts, dimension, keys))
    assert (
        max(counts) < 3 * median(counts)
        and sum(counts) == facts.join(dimension, keys).count()
    )


def make_skewed_star(spark, transform=lambda facts: facts):
    """Build a star schema where one product has a third of the sales and one store has half."""
    store_id = when(col("id") % 2 == 0, 1).otherwise(col("id") % 6_001)
    facts = transform(sales(spark, 7).withColumn("store_id", store_id))
    columns_by_table = {DIM_STORE.name: ("store_id", "store_name")}

    def make_dimension(table):
        df = spark.range(6_001).select("id", col("id").cast("string").alias("name"))
        return df.toDF(
            *columns_by_table.get(table.name, ("product_id", "product_name"))
        )

    return Star(facts, make_dimension)


def test_chained_joins_stay_balanced_and_scan_facts_only_twice(unaided):
    joined = make_skewed_star(unaided).rows_with("product_name", "store_name")
    assert get_query_plan(joined).count("Range (0, 30000") == 2
    counts = count_rows_per_task(
        joined.where("product_name = product_id AND store_name = store_id")
    )
    assert max(counts) < 3 * median(counts) and sum(counts) == 30_000


def test_select_facts_pushes_down_filters_when_two_conditions_need_joins(unaided):
    star = make_skewed_star(unaided, materialize)
    broad_filters = [
        {"dim_product": "product_id > 7"},
        {"dim_store": "store_id < 5900"},
    ]
    or_branches = [
        {"all": [{"fact_sales": "id < 900"}, *broad_filters]},
        {"fact_sales": "id > 29990"},
    ]
    actual = select_facts(star, {"any": or_branches})
    assert (
        get_query_plan(actual).count("Or(LessThan(id,900),GreaterThan(id,29990))") == 2
    )
    predicate = "id < 900 AND product_id > 7 AND store_id < 5900 OR id > 29990"
    assert_results_equal(actual, star.facts.where(predicate))


def test_spot_check_pushes_filter_into_every_fact_scan_without_broadcast(
    unaided, small_dir
):
    plan = get_query_plan(star_spot_check(unaided, small_dir))
    assert (
        1
        <= plan.count("fact_sales.parquet")
        == plan.count("LessThanOrEqual(sale_id,5)")
        <= 2
    )


def test_hot_keys_returns_only_skewed_keys_up_to_limit(unaided, monkeypatch):
    assert set(hot_keys(sales(unaided, 7, None), "product_id")) == {7, None}
    assert hot_keys(sales(unaided), "product_id") == []
    assert hot_keys(sales(unaided).limit(0), "product_id") == []
    monkeypatch.setattr(module, "MAX_HOT_KEYS", 3)
    top_keys = hot_keys(sales(unaided, 7), "product_id", tasks=10_000)
    assert len(top_keys) == 3 and top_keys[0] == 7


def test_join_dimension_skips_skew_handling_when_not_needed(spark, unaided):
    assert "Union" not in get_query_plan(
        join_dimension(sales(spark, 7), products(spark))
    )
    assert "Broadcast" not in get_query_plan(
        join_dimension(sales(unaided), products(unaided))
    )


def test_full_and_right_outer_joins_raise(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(sales(spark), products(spark), "full")
    with pytest.raises(ValueError, match="right"):
        salted_join(sales(spark), products(spark), ["product_id"], "right")
