"""Standard sales reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, date_format, lit

from tillhouse.functions.money import rounded_mean, total
from tillhouse.jobs import job
from tillhouse.operators.dimensional import Star
from tillhouse.operators.hot_keys import skew_join
from tillhouse.operators.ordering import sort_with_skew_handling
from tillhouse.sources.tables import DIM_PRODUCT, FACT_SALES


def sales_measures() -> dict[str, Column]:
    """Return aggregate expressions for sales amount, line count and units sold."""
    return {
        "sum_amount": total("line_amount"),
        "cnt_rows": count("*"),
        "sum_qty": F.sum("quantity_sold"),
    }


def aggregate_sales_with_avg_price(star: Star, keys: Sequence[str]) -> DataFrame:
    """Aggregate sales by ``keys`` and add ``avg_price``, the unweighted mean to four decimals."""
    price_aggs = {"price_sum": F.sum("unit_price"), "price_count": count("unit_price")}
    avg_price = rounded_mean("price_sum", "price_count", 4).cast("decimal(16,4)")
    return (
        star.totals(keys, sales_measures() | price_aggs)
        .withColumn("avg_price", avg_price)
        .drop(*price_aggs)
    )


@job
def sales_by_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report amount, line count and units by year and product category, sorted by both."""
    keys = ["year_no", "category_name"]
    totals = Star.read(spark, data_dir).totals(keys, sales_measures())
    return totals.orderBy(*map(asc_nulls_last, keys))


@job
def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average unit price, total amount and line count by store region."""
    totals = aggregate_sales_with_avg_price(Star.read(spark, data_dir), ["region_name"])
    return totals.select("region_name", "avg_price", "sum_amount", "cnt_rows")


@job
def sales_by_quarter_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line count and units by quarter and store name, sorted by both.

    Quarters are grouped across years, and stores with the same name are grouped together.
    """
    keys = ["quarter_no", "store_name"]
    measures = {"cnt_sales": count("*"), "sum_qty": F.sum("quantity_sold")}
    return (
        Star.read(spark, data_dir)
        .totals(keys, measures)
        .orderBy(*map(asc_nulls_last, keys))
    )


def _select_sale_details(star: Star) -> DataFrame:
    attributes = ["full_date", "category_name", "region_name"]
    sale_lines = star.rows_with(*attributes)
    return sale_lines.select(
        "sale_id", *attributes, "quantity_sold", "unit_price", "line_amount"
    )


@job
def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every sale line with its date, product category and store region."""
    return _select_sale_details(Star.read(spark, data_dir))


@job
def star_spot_check(
    spark: SparkSession, data_dir: str, *, last_sale_id: int = 5
) -> DataFrame:
    """Return sales up to ``last_sale_id`` with date, category and region to spot-check a load.

    The ``sale_id`` filter is pushed down to the Parquet scan, which skips row groups of higher ids.
    """
    first_sales = _select_sale_details(
        Star.read(spark, data_dir).where(col("sale_id") <= last_sale_id)
    )
    formatted = first_sales.select(
        "sale_id",
        date_format("full_date", "yyyy-MM-dd").alias("sale_day"),
        "category_name",
        "region_name",
        "quantity_sold",
        "line_amount",
    )
    return sort_with_skew_handling(formatted, ["sale_id"])


@job
def sales_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the facts to all product columns, with ``is_listed`` false for unmatched rows.

    The full product dimension is assumed to be too wide to broadcast. Only the rows for hot keys
    (best sellers) are broadcast, so that their sales do not skew a single task.
    """
    star = Star.read(spark, data_dir)
    products = star.table(DIM_PRODUCT).withColumn("is_listed", lit(True))
    joined = skew_join(star.facts, products, "left").fillna(False, "is_listed")
    return joined.select(*FACT_SALES.columns, *products.columns[1:])
