"""Convert the snowflake schema to a star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import calendar_fields, to_date_key, from_date_key
from tillhouse.functions.labels import UNKNOWN
from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.jobs import job
from tillhouse.operators.dimensional import Snowflake, Star
from tillhouse.operators.screening import with_defaults
from tillhouse.sources.derived import drop_downstream_tables
from tillhouse.sources.tables import (
    DIM_CALENDAR,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    SNOW_PRODUCT,
    STAR_TABLES,
)
from tillhouse.sources.warehouse import Warehouse


def _build_fact_sales(snowflake: Snowflake) -> DataFrame:
    lines_df = snowflake.over(
        snowflake.sales.dropna(subset="sale_date")
    ).distinct_lines()
    facts_df = lines_df.withColumns(
        {
            "calendar_id": to_date_key(col("sale_date")),
            "quantity_sold": col("qty"),
            "line_amount": (col("qty") * col("unit_price")).cast(TOTAL_TYPE),
        }
    )
    return with_defaults(FACT_SALES, facts_df)


def _build_dim_calendar(facts_df: DataFrame) -> DataFrame:
    full_date = from_date_key(col("calendar_id"))
    return (
        facts_df.select("calendar_id")
        .distinct()
        .select("calendar_id", *calendar_fields(full_date))
    )


def _build_dim_product(snowflake: Snowflake) -> DataFrame:
    placeholders = dict.fromkeys(
        ("category_name", "subcategory_name", "brand_name"), lit(UNKNOWN)
    )
    products_df = snowflake.table(SNOW_PRODUCT).withColumnRenamed(
        "p_name", "product_name"
    )
    return with_defaults(DIM_PRODUCT, products_df.withColumns(placeholders))


def _build_dim_store(snowflake: Snowflake) -> DataFrame:
    placeholders = dict.fromkeys(("city_name", "country_name"), lit(UNKNOWN))
    stores_df = snowflake.stores().withColumnsRenamed(
        {"s_name": "store_name", "r_name": "region_name"}
    )
    return with_defaults(DIM_STORE, stores_df.withColumns(placeholders))


@job
def snowflake_to_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the snowflake schema to a star schema that the star reports and summaries can use.

    Each distinct sales line with a date becomes a fact row at list price, with no discount.
    Hierarchy levels missing from the snowflake schema are set to ``UNKNOWN``. Returns the stored
    facts with their year, store name and region name.
    """
    snowflake = Snowflake.read(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    drop_downstream_tables(warehouse, STAR_TABLES)
    facts_df = warehouse.write(FACT_SALES.name, _build_fact_sales(snowflake))
    warehouse.write_all(
        {
            DIM_CALENDAR.name: _build_dim_calendar(facts_df),
            DIM_PRODUCT.name: _build_dim_product(snowflake),
            DIM_STORE.name: _build_dim_store(snowflake),
        }
    )
    star = Star.read(spark, warehouse.folder)
    return star.rows_with("year_no", "store_name", "region_name").select(
        "sale_id",
        "calendar_id",
        "year_no",
        "product_id",
        "store_id",
        "store_name",
        "region_name",
        "quantity_sold",
        "unit_price",
        "discount_pct",
        "line_amount",
    )
