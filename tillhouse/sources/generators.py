"""Deterministic generators for synthetic tables of any size.

Each table is a projection of ``spark.range``, so it is generated in parallel without a shuffle,
and a given seed produces the same rows regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import char, col, concat, date_add, floor, get, lit, lpad

from tillhouse.functions.dates import calendar_fields
from tillhouse.functions.draws import RowRandom
from tillhouse.functions.money import net_amount
from tillhouse.sources.tables import AMOUNT, INT, PERCENT, PRICE

# Start date and random seeds for the standard datasets.
START_DATE = date(2019, 1, 1)
STAR_SEED = 42
SNOWFLAKE_SEED = 137

# Values assigned round-robin to generated dimension rows.
COUNTRIES = ("LV", "LT")
STORE_TYPES = ("Hyper", "Mini", "Standard")

# Prefix for each generated name column. The snowflake schema uses Latvian names.
NAME_PREFIXES = {
    "product_name": "Product_",
    "category_name": "CAT",
    "subcategory_name": "SUB",
    "brand_name": "Brand_",
    "sku_code": "SKU",
    "store_name": "Store_",
    "city_name": "City_",
    "region_name": "Region_",
    "r_name": "Reģions_",
    "s_name": "Veikals_",
    "p_name": "Produkts_",
}

# Inclusive ranges for randomly generated measures.
STAR_QUANTITY_RANGE = (1, 12)
STAR_PRICE_RANGE = ("0.50", "250.00")
STAR_DISCOUNT_RANGE = ("0.00", "25.00")
SNOWFLAKE_QUANTITY_RANGE = (1, 19)
SNOWFLAKE_PRICE_RANGE = ("0.50", "500.00")


def generate_row_ids(spark: SparkSession, size: int) -> DataFrame:
    """Generate ``size`` rows with a sequential ``id`` column starting at 1."""
    if size < 0:
        raise ValueError(f"Cannot generate {size} rows")
    return spark.range(1, size + 1, numPartitions=max(1, _task_count(spark, size)))


def _task_count(spark: SparkSession, size: int) -> int:
    """Choose a task count that uses all cores for large tables, avoiding tiny or costly-to-retry tasks."""
    min_rows_per_task = 50_000
    max_rows_per_task = 20_000_000
    return max(
        min(size // min_rows_per_task, spark.sparkContext.defaultParallelism),
        size // max_rows_per_task,
    )


def _prefixed_name_column(column: str, number: Column, *suffix: Column) -> Column:
    return concat(lit(NAME_PREFIXES[column]), number.cast("string"), *suffix).alias(
        column
    )


def _round_robin_value(values: Sequence[str], number: Column) -> Column:
    return get(lit(list(values)), (number % len(values)).cast(INT))


def generate_calendar_dim(
    spark: SparkSession, size: int = 25, start: date = START_DATE
) -> DataFrame:
    """Generate a calendar dimension with one row per day, beginning at ``start``."""
    row_id = col("id")
    calendar_date = date_add(lit(start), (row_id - 1).cast(INT))
    return generate_row_ids(spark, size).select(
        row_id.alias("calendar_id"), *calendar_fields(calendar_date)
    )


def product_dim(
    spark: SparkSession, size: int = 25, seed: int = STAR_SEED
) -> DataFrame:
    """Generate products with random names and round-robin categories, subcategories and brands."""
    row_id = col("id")
    suffix = RowRandom(seed, row_id).code("product_name", 6)
    return generate_row_ids(spark, size).select(
        row_id.alias("product_id"),
        _prefixed_name_column("product_name", row_id, lit("_"), suffix),
        _prefixed_name_column("category_name", char(ord("A") + (row_id - 1) % 5)),
        _prefixed_name_column("subcategory_name", row_id % 4),
        _prefixed_name_column("brand_name", row_id % 7),
        _prefixed_name_column("sku_code", lpad(row_id.cast("string"), 6, "0")),
    )


def generate_store_dim(spark: SparkSession, size: int = 25) -> DataFrame:
    """Generate stores with round-robin cities, regions, countries and store types."""
    row_id = col("id")
    return generate_row_ids(spark, size).select(
        row_id.alias("store_id"),
        _prefixed_name_column("store_name", row_id),
        _prefixed_name_column("city_name", row_id % 6),
        _prefixed_name_column("region_name", row_id % 4),
        _round_robin_value(COUNTRIES, row_id).alias("country_name"),
        _round_robin_value(STORE_TYPES, row_id).alias("store_type"),
    )


def fact_sales(
    spark: SparkSession,
    size: int = 120_000,
    days: int = 25,
    products: int = 25,
    stores: int = 25,
    seed: int = STAR_SEED,
) -> DataFrame:
    """Generate star schema sales facts, including the net amount of each line.

    Foreign keys, quantity, price and discount are uniformly distributed.
    """
    rng = RowRandom(seed, col("id"))
    sales_df = generate_row_ids(spark, size).select(
        col("id").alias("sale_id"),
        rng.whole("calendar_id", 1, days).alias("calendar_id"),
        rng.whole("product_id", 1, products).alias("product_id"),
        rng.whole("store_id", 1, stores).alias("store_id"),
        rng.whole("quantity_sold", *STAR_QUANTITY_RANGE)
        .cast(INT)
        .alias("quantity_sold"),
        rng.hundredths("unit_price", *STAR_PRICE_RANGE).cast(PRICE).alias("unit_price"),
        rng.hundredths("discount_pct", *STAR_DISCOUNT_RANGE)
        .cast(PERCENT)
        .alias("discount_pct"),
    )
    return sales_df.withColumn("line_amount", net_amount().cast(AMOUNT))


def regions(spark: SparkSession, size: int = 5) -> DataFrame:
    """Generate sequentially numbered sales regions."""
    row_id = col("id")
    return generate_row_ids(spark, size).select(
        row_id.alias("region_id"), _prefixed_name_column("r_name", row_id)
    )


def generate_region_stores(
    spark: SparkSession, size: int = 25, per_region: int = 5
) -> DataFrame:
    """Generate stores assigned to regions in consecutive blocks of ``per_region``."""
    row_id = col("id")
    return generate_row_ids(spark, size).select(
        row_id.alias("store_id"),
        (floor((row_id - 1) / per_region) + 1).alias("region_id"),
        _prefixed_name_column("s_name", row_id),
    )


def priced_products(
    spark: SparkSession, size: int = 200, seed: int = SNOWFLAKE_SEED
) -> DataFrame:
    """Generate products with uniformly distributed list prices."""
    row_id = col("id")
    price = RowRandom(seed, row_id).hundredths("list_price", *SNOWFLAKE_PRICE_RANGE)
    return generate_row_ids(spark, size).select(
        row_id.alias("product_id"),
        _prefixed_name_column("p_name", row_id),
        price.cast(AMOUNT).alias("unit_price"),
    )


def sales(
    spark: SparkSession,
    size: int = 120_000,
    stores: int = 25,
    products: int = 200,
    days: int = 240,
    start: date = START_DATE,
    seed: int = SNOWFLAKE_SEED,
) -> DataFrame:
    """Generate snowflake schema sales, assigned round-robin to ``days`` consecutive dates.

    Store, product and quantity are uniformly distributed.
    """
    row_id = col("id")
    rng = RowRandom(seed, row_id)
    return generate_row_ids(spark, size).select(
        row_id.alias("sale_id"),
        rng.whole("store_id", 1, stores).alias("store_id"),
        rng.whole("product_id", 1, products).alias("product_id"),
        rng.whole("qty", *SNOWFLAKE_QUANTITY_RANGE).cast(INT).alias("qty"),
        date_add(lit(start), (row_id % days).cast(INT)).alias("sale_date"),
    )
