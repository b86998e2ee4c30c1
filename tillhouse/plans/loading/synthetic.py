"""Synthetic data generation for load tests and demos.

``generate_star`` and ``generate_snowflake`` accept any size. Unless ``size`` is given, the jobs
match the row count of the corresponding table in ``data_dir``; they use no other input data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import job
from tillhouse.operators.dimensional import Snowflake
from tillhouse.plans.loading.extracts import log_row_counts
from tillhouse.sources import generators, tables
from tillhouse.sources.derived import drop_downstream_tables
from tillhouse.sources.generators import SNOWFLAKE_SEED, STAR_SEED, START_DATE
from tillhouse.sources.readers import read_table
from tillhouse.sources.schema import Table
from tillhouse.sources.warehouse import Warehouse


def generate_star(
    warehouse: Warehouse,
    facts: int = 120_000,
    days: int = 25,
    products: int = 25,
    stores: int = 25,
    start: date = START_DATE,
    seed: int = STAR_SEED,
) -> None:
    """Overwrite the star schema tables with synthetic data and log their row counts."""
    spark = warehouse.spark
    generated = {
        tables.DIM_CALENDAR.name: generators.generate_calendar_dim(spark, days, start),
        tables.DIM_PRODUCT.name: generators.product_dim(spark, products, seed),
        tables.DIM_STORE.name: generators.generate_store_dim(spark, stores),
        tables.FACT_SALES.name: generators.fact_sales(
            spark, facts, days, products, stores, seed
        ),
    }
    drop_downstream_tables(warehouse, tables.STAR_TABLES)
    log_row_counts(warehouse.write_all(generated))


def generate_snowflake(
    warehouse: Warehouse,
    sales: int = 120_000,
    regions: int = 5,
    stores_per_region: int = 5,
    products: int = 200,
    days: int = 240,
    start: date = START_DATE,
    seed: int = SNOWFLAKE_SEED,
) -> None:
    """Overwrite the snowflake schema tables with synthetic data and log their row counts."""
    spark = warehouse.spark
    stores = regions * stores_per_region
    generated = {
        tables.SNOW_REGION.name: generators.regions(spark, regions),
        tables.SNOW_STORE.name: generators.generate_region_stores(
            spark, stores, stores_per_region
        ),
        tables.SNOW_PRODUCT.name: generators.priced_products(spark, products, seed),
        tables.SNOW_SALE.name: generators.sales(
            spark, sales, stores, products, days, start, seed
        ),
    }
    drop_downstream_tables(warehouse, tables.SNOWFLAKE_TABLES)
    log_row_counts(warehouse.write_all(generated))


def _resolve_row_count(
    spark: SparkSession, data_dir: str, table: Table, size: int | None
) -> int:
    return read_table(spark, data_dir, table).count() if size is None else size


@job
def gen_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int | None = None,
    start: date = START_DATE,
) -> DataFrame:
    """Generate a calendar dimension of consecutive days."""
    return generators.generate_calendar_dim(
        spark, _resolve_row_count(spark, data_dir, tables.DIM_CALENDAR, size), start
    )


@job
def gen_product_dim(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int | None = None,
    seed: int = STAR_SEED,
) -> DataFrame:
    """Generate a product dimension with round-robin categories and brands and seeded names."""
    size = _resolve_row_count(spark, data_dir, tables.DIM_PRODUCT, size)
    return generators.product_dim(spark, size, seed)


@job
def gen_store_dim(
    spark: SparkSession, data_dir: str, *, size: int | None = None
) -> DataFrame:
    """Generate a store dimension with round-robin cities, regions, countries and types."""
    return generators.generate_store_dim(
        spark, _resolve_row_count(spark, data_dir, tables.DIM_STORE, size)
    )


@job
def gen_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int | None = None,
    days: int = 25,
    products: int = 25,
    stores: int = 25,
    start: date = START_DATE,
    seed: int = STAR_SEED,
) -> DataFrame:
    """Generate and write deterministic star schema tables, and return the fact table."""
    warehouse = Warehouse(spark, output_dir, apart_from=data_dir)
    fact_count = _resolve_row_count(spark, data_dir, tables.FACT_SALES, size)
    generate_star(warehouse, fact_count, days, products, stores, start, seed)
    return warehouse.read(tables.FACT_SALES.name)


@job
def gen_snowflake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int | None = None,
    regions: int = 5,
    stores_per_region: int = 5,
    products: int = 200,
    days: int = 240,
    start: date = START_DATE,
    seed: int = SNOWFLAKE_SEED,
) -> DataFrame:
    """Generate and write deterministic snowflake schema tables, and return denormalized sales."""
    warehouse = Warehouse(spark, output_dir, apart_from=data_dir)
    sale_count = _resolve_row_count(spark, data_dir, tables.SNOW_SALE, size)
    generate_snowflake(
        warehouse, sale_count, regions, stores_per_region, products, days, start, seed
    )
    lines = Snowflake.read(spark, warehouse.folder).lines()
    dim_columns = [
        "store_id",
        "s_name",
        "region_id",
        "r_name",
        "product_id",
        "p_name",
        "unit_price",
    ]
    return lines.select("sale_id", "sale_date", "qty", *dim_columns)
