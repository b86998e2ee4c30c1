"""Retail table definitions, with the constraints used by loads and data quality checks."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillhouse.sources.schema import Field, Table

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PERCENT = DecimalType(5, 2)
PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(14, 2)


def _struct_type(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


DIM_CALENDAR = Table(
    "dim_calendar",
    "One row per calendar entry: year > quarter > month > day.",
    (
        Field("calendar_id", BIGINT, width=10),
        Field("full_date", DATE),
        Field("year_no", INT, width=4),
        Field("quarter_no", INT, width=1, low=1, high=4),
        Field("month_no", INT, width=2, low=1, high=12),
        Field("day_no", INT, width=2, low=1, high=31),
        Field("iso_week_no", INT, width=2, required=False),
    ),
)

DIM_PRODUCT = Table(
    "dim_product",
    "One row per product listing: category > subcategory > product.",
    (
        Field("product_id", BIGINT, width=10),
        Field("product_name", TEXT, width=120),
        Field("category_name", TEXT, width=80),
        Field("subcategory_name", TEXT, width=80),
        Field("brand_name", TEXT, width=80),
        Field("sku_code", TEXT, width=40, required=False),
    ),
)

DIM_STORE = Table(
    "dim_store",
    "One row per store: country > region > city > store.",
    (
        Field("store_id", BIGINT, width=10),
        Field("store_name", TEXT, width=120),
        Field("city_name", TEXT, width=80),
        Field("region_name", TEXT, width=80),
        Field("country_name", TEXT, width=80),
        Field("store_type", TEXT, width=40, required=False),
    ),
)

FACT_SALES = Table(
    "fact_sales",
    "Grain: one row per sale line, that is one product sold in one store on one day.",
    (
        Field("sale_id", BIGINT, width=12),
        Field("calendar_id", BIGINT, width=10, parent=DIM_CALENDAR),
        Field("product_id", BIGINT, width=10, parent=DIM_PRODUCT),
        Field("store_id", BIGINT, width=10, parent=DIM_STORE),
        Field("quantity_sold", INT, width=8, low=0),
        Field("unit_price", PRICE, low=0),
        Field("discount_pct", PERCENT, required=False, low=0, high=100, default=0),
        Field("line_amount", AMOUNT),
    ),
)

SALE_FEED = Table(
    "sale_feed",
    "One row per delivered till message. Rows with the same feed_id are copies.",
    (
        Field("feed_id", BIGINT),
        Field("received_at", TIMESTAMP),
        Field("payload", TEXT, required=False),
    ),
)

SALE_CHANGES = Table(
    "sale_changes",
    "One row per delivered correction to a sale. Rows with the same change_id are copies.",
    (
        Field("change_id", BIGINT),
        Field("changed_at", TIMESTAMP),
        Field("change_kind", TEXT, required=False),
        Field("sale_id", BIGINT, required=False),
        Field("calendar_id", BIGINT, required=False),
        Field("product_id", BIGINT, required=False),
        Field("store_id", BIGINT, required=False),
        Field("quantity_sold", INT, required=False),
        Field("unit_price", PRICE, required=False),
        Field("discount_pct", PERCENT, required=False),
    ),
)

SNOW_REGION = Table(
    "snow_region",
    "One row per sales region.",
    (
        Field("region_id", BIGINT, width=6),
        Field("r_name", TEXT, width=120),
    ),
)

SNOW_STORE = Table(
    "snow_store",
    "One row per store, with its region.",
    (
        Field("store_id", BIGINT, width=8),
        Field("region_id", BIGINT, width=6, parent=SNOW_REGION),
        Field("s_name", TEXT, width=160),
    ),
)

SNOW_PRODUCT = Table(
    "snow_product",
    "One row per product, with its current list price.",
    (
        Field("product_id", BIGINT, width=10),
        Field("p_name", TEXT, width=200),
        Field("unit_price", AMOUNT, low=0),
    ),
)

SNOW_SALE = Table(
    "snow_sale",
    "Grain: one row per sale line. The price is on the product.",
    (
        Field("sale_id", BIGINT, width=12),
        Field("store_id", BIGINT, width=8, parent=SNOW_STORE),
        Field("product_id", BIGINT, width=10, parent=SNOW_PRODUCT),
        Field("qty", INT, width=8, low=1),
        Field("sale_date", DATE),
    ),
)

PRODUCT_STRUCT = _struct_type(product_id=BIGINT, p_name=TEXT, unit_price=AMOUNT)
SALE_LINE_STRUCT = _struct_type(
    sale_id=BIGINT, qty=INT, sale_date=DATE, prod=PRODUCT_STRUCT
)
STORE_STRUCT = _struct_type(
    store_id=BIGINT, s_name=TEXT, lines=ArrayType(SALE_LINE_STRUCT)
)

REGION_OBJECTS = Table(
    "region_objects",
    "Regions holding their stores, which hold their sale lines with a copy of each product.",
    (
        Field("region_id", BIGINT),
        Field("r_name", TEXT, required=False),
        Field("stores", ArrayType(STORE_STRUCT), required=False),
    ),
)

# A region too large for one row is split across several. These columns hold each row's 1-based part
# number and the positions of its stores and lines in the region. See ``operators.nesting.nest``.
PART_NO = "part_no"
PART_COLUMNS = (PART_NO, "store_count", "positions")

RUN_LOG = Table(
    "run_log",
    "One row per step of a logged run of a statement. No column is unique.",
    (
        Field("statement_id", TEXT, required=False),
        Field("plan_id", BIGINT, required=False),
        Field("logged_at", TIMESTAMP, required=False),
        Field("operation", TEXT, required=False),
        Field("object_name", TEXT, required=False),
        Field("step_id", BIGINT, required=False),
        Field("parent_id", BIGINT, required=False),
        Field("cost", BIGINT, required=False),
        Field("est_rows", BIGINT, required=False),
        Field("remarks", TEXT, required=False),
    ),
)

# Listed in dependency order: parent tables precede the tables that reference them.
STAR_TABLES = (DIM_CALENDAR, DIM_PRODUCT, DIM_STORE, FACT_SALES)
SNOWFLAKE_TABLES = (SNOW_REGION, SNOW_STORE, SNOW_PRODUCT, SNOW_SALE)
FLAT_TABLES = STAR_TABLES + SNOWFLAKE_TABLES
ALL_TABLES = (*FLAT_TABLES, REGION_OBJECTS, SALE_FEED, SALE_CHANGES, RUN_LOG)
