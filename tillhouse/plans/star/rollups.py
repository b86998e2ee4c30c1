"""Rollups over the calendar, product and geography hierarchies.

``depth`` is the number of levels a row is grouped by (0 for the grand total) and distinguishes a
subtotal from a group whose name is null. Rows are grouped by their full hierarchy path, because a
name may occur under several parents. The facts are aggregated once at the finest grain, and only
those aggregates are rolled up.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    grouping_id,
    lit,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.money import total
from tillhouse.jobs import job
from tillhouse.operators.bitmaps import build_bitmaps, count_bitmap_members
from tillhouse.operators.dimensional import Star
from tillhouse.operators.joins import union_all
from tillhouse.plans.star.reports import sales_measures
from tillhouse.sources.scratch import materialize


def _rollup_depth(levels: Sequence[str]) -> Column:
    return (len(levels) - bit_count(grouping_id())).alias("depth")


def _roll_up_totals(
    totals: DataFrame, levels: Sequence[str], measures: Collection[str]
) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in measures)
    return (
        totals.rollup(*levels)
        .agg(_rollup_depth(levels), *sums)
        .select("depth", *levels, *measures)
    )


def _roll_up_bitmaps(bitmaps: DataFrame, levels: Sequence[str]) -> DataFrame:
    grouping_sets = [["word_no", *levels[:depth]] for depth in range(len(levels) + 1)]
    merged_bits = bit_or("bits").alias("bits")
    return bitmaps.groupingSets(grouping_sets, "word_no", *levels).agg(
        _rollup_depth(levels), merged_bits
    )


@job
def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by year, quarter, month and day."""
    levels = ["year_no", "quarter_no", "month_no", "day_no"]
    measures = sales_measures()
    return _roll_up_totals(
        Star.read(spark, data_dir).totals(levels, measures), levels, measures
    )


@job
def product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, discounts and distinct store counts by category, subcategory and product.

    ``store_count`` is exact. Distinct counts are not additive across levels, so each product's
    stores are encoded as a bitmap and the bitmaps are merged with a bitwise OR.
    """
    star = Star.read(spark, data_dir)
    levels = ["category_name", "subcategory_name", "product_id"]
    discount = col("quantity_sold") * col("unit_price") - col("line_amount")
    measures = {
        "sum_amount": total("line_amount"),
        "cnt_rows": count("*"),
        "discount_given": total(discount),
    }
    product_totals = star.over(star.totals(["product_id"], measures)).rows_with(*levels)
    store_bitmaps = star.over(
        build_bitmaps(star.facts, ["product_id"], "store_id")
    ).rows_with(*levels)
    partial_results = [
        _roll_up_totals(product_totals, levels, measures).withColumn(
            "store_count", lit(0)
        ),
        count_bitmap_members(
            _roll_up_bitmaps(store_bitmaps, levels[:-1]), "store_count"
        ),
        count_bitmap_members(store_bitmaps, "store_count").withColumn(
            "depth", lit(len(levels))
        ),
    ]
    merge_aggs = (F.max(name).alias(name) for name in (*measures, "store_count"))
    return union_all(partial_results).groupBy("depth", *levels).agg(*merge_aggs)


@job
def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by country, region, city and store, with each group's share of its parent.

    The share is null for the grand total and where the parent's amount is null or zero.
    """
    levels = ["country_name", "region_name", "city_name", "store_id"]
    measures = {"sum_amount": total("line_amount"), "cnt_rows": count("*")}
    store_totals = materialize(Star.read(spark, data_dir).totals(levels, measures))

    def build_parent_key(depth: Column) -> Column:
        path_fields = (
            when(depth > i, col(name)).alias(name) for i, name in enumerate(levels[:-1])
        )
        return struct(depth.alias("depth"), *path_fields).alias("parent")

    # Use a join because a window would shuffle all of a city's stores into one partition.
    parents = _roll_up_totals(store_totals, levels[:-1], ["sum_amount"]).select(
        build_parent_key(col("depth")),
        col("sum_amount").cast("double").alias("parent_amount"),
    )
    groups = _roll_up_totals(store_totals, levels, measures).select(
        "*", build_parent_key(col("depth") - 1)
    )
    share = try_divide(col("sum_amount").cast("double"), "parent_amount")
    return groups.join(parents, "parent", "left").select(
        "depth", *levels, *measures, share.alias("share_of_parent")
    )
