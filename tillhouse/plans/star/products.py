"""Product reports: sales rankings, price distributions, dormant products and duplicate listings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, lit, nullif, when

from tillhouse.functions.money import TOTAL_TYPE, or_zero, total
from tillhouse.jobs import job
from tillhouse.operators.components import group_by_shared_values
from tillhouse.operators.dimensional import Star
from tillhouse.operators.joins import look_up, materialize_unless_small
from tillhouse.operators.ordering import (
    compute_exact_quantiles,
    with_running_totals,
    top_n_per_group,
)
from tillhouse.sources.tables import DIM_PRODUCT

QUARTILES = {
    "lower_quartile": Fraction(1, 4),
    "median_price": Fraction(1, 2),
    "upper_quartile": Fraction(3, 4),
}


@job
def top_products_by_region(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """Rank the best-selling products of each year and region; ties go to the lower id."""
    star = Star.read(spark, data_dir).where(col("line_amount").isNotNull())
    group_cols = ["year_no", "region_name"]
    amounts = star.totals(
        [*group_cols, "product_id"], {"sum_amount": total("line_amount")}
    )
    matched_df = look_up(
        amounts, star.table(DIM_PRODUCT).select("product_id", "product_name")
    )
    top_products = top_n_per_group(
        matched_df, group_cols, [desc("sum_amount"), "product_id"], size
    )
    return top_products.select(
        *group_cols, "place", "product_id", "product_name", "sum_amount"
    )


@job
def product_abc_classes(
    spark: SparkSession, data_dir: str, *, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share.

    A product is in class A if higher-ranked products account for less than ``a_percent`` of the
    revenue, in B if they account for less than ``b_percent``, and otherwise in C.
    """
    star = Star.read(spark, data_dir)
    amounts = star.totals(["product_id"], {"sum_amount": total("line_amount")})
    matched_df = look_up(
        amounts, star.table(DIM_PRODUCT).select("product_id"), "left_semi"
    )
    ranked_df = with_running_totals(
        matched_df.where(col("sum_amount") > 0),
        group=[],
        order=[desc("sum_amount"), "product_id"],
        weights={"place": lit(1), "cumulative_amount": col("sum_amount")},
    )
    scaled_preceding_revenue = (col("cumulative_amount") - col("sum_amount")) * 100
    total_revenue = col("cumulative_amount_total")
    abc_class = (
        when(scaled_preceding_revenue < total_revenue * a_percent, "A")
        .when(scaled_preceding_revenue < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "product_id",
        "sum_amount",
        "place",
        "cumulative_amount",
        abc_class.alias("abc_class"),
    )


@job
def category_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of the prices charged in each year and category.

    Each line counts once regardless of quantity, and quartiles are observed prices, not
    interpolated. Only the aggregated price frequencies are sorted, never the individual lines.
    """
    star = Star.read(spark, data_dir).where(col("unit_price").isNotNull())
    group_cols = ["year_no", "category_name"]
    frequencies = star.totals([*group_cols, "unit_price"], {"cnt_rows": count("*")})
    return compute_exact_quantiles(
        frequencies, group_cols, "unit_price", "cnt_rows", QUARTILES
    )


@job
def dormant_products(
    spark: SparkSession, data_dir: str, *, idle_days: int = 90
) -> DataFrame:
    """List products never sold, or last sold at least ``idle_days`` before the latest sale overall.

    Only lines with a date and a positive quantity count as sales.
    """
    star = Star.read(spark, data_dir).where(col("quantity_sold") > 0)
    dated_sales = star.rows_with("full_date")
    last_sales = materialize_unless_small(
        dated_sales.groupBy("product_id").agg(F.max("full_date").alias("last_sold"))
    )
    as_of_date = last_sales.agg(F.max("last_sold")).scalar()

    products = star.table(DIM_PRODUCT).select("product_id", "category_name")
    recency_df = look_up(products, last_sales, "left").withColumn(
        "idle_days", datediff(as_of_date, "last_sold")
    )
    return recency_df.where(col("last_sold").isNull() | (col("idle_days") >= idle_days))


@job
def product_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate listings of the same product and sum each group's sales.

    Groups are the connected components of listings that share a SKU code or name. Each listing
    is returned with its group's lowest product id, size and amount.
    """
    star = Star.read(spark, data_dir)
    match_cols = ["sku_code", "product_name"]
    listings = star.table(DIM_PRODUCT).select(
        "product_id", *(nullif(col(name), lit("")).alias(name) for name in match_cols)
    )
    components = group_by_shared_values(listings, "product_id", match_cols)
    amounts = star.totals(["product_id"], {"amount": total("line_amount")})
    group_totals = (
        look_up(components, amounts, "left")
        .groupBy("component")
        .agg(
            F.min("product_id").alias("group_id"),
            count("*").alias("group_size"),
            or_zero(F.sum("amount")).cast(TOTAL_TYPE).alias("group_amount"),
        )
    )
    return look_up(components, materialize_unless_small(group_totals)).drop("component")
