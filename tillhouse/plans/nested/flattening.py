"""Jobs that flatten the nested archive to restore or enrich the snowflake schema tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    last,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from tillhouse.functions.money import TOTAL_TYPE, line_value
from tillhouse.jobs import job
from tillhouse.operators.hot_keys import join_dimension, salted_join
from tillhouse.operators.joins import look_up, materialize_unless_small, union_all
from tillhouse.operators.nesting import each_region, each_store, line_objects
from tillhouse.session import run_concurrently
from tillhouse.sources.derived import drop_downstream_tables
from tillhouse.sources.readers import read_region_fields, read_table
from tillhouse.sources.schema import Table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import (
    SNOW_PRODUCT,
    SNOW_REGION,
    SNOW_SALE,
    SNOW_STORE,
    SNOWFLAKE_TABLES,
)
from tillhouse.sources.warehouse import Warehouse

# Common column names used when the restored tables are unioned into one result.
COLUMN_ALIASES = {
    **dict.fromkeys(("r_name", "s_name", "p_name"), "name"),
    **dict.fromkeys(("region_id", "store_id"), "parent_id"),
}


def _deduplicate_by_key(
    table: Table, df: DataFrame, *order_by: Column | str
) -> DataFrame:
    """Keep the first row for each non-null key, and count the key's ``occurrences``."""
    first_row = min_by(struct(*table.columns[1:]), struct(*order_by)).alias("first")
    grouped = df.dropna(subset=table.key).groupBy(table.key)
    return (
        grouped.agg(first_row, count("*").alias("occurrences"))
        .select("*", "first.*")
        .drop("first")
    )


@job
def nested_to_snowflake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the four flat tables from the archive so that the flat jobs can run on its data.

    Stores and sales are deduplicated to their first occurrence, ordered by region id and position.
    Each product is taken from its most recent sale. Returns every written row, with the number of
    times its id occurs in the archive.
    """
    warehouse = Warehouse(spark, output_dir, apart_from=data_dir)

    def read_fields(table: Table, *extra_fields: str) -> DataFrame:
        return read_region_fields(spark, data_dir, *table.columns, *extra_fields)

    def read_lines(table: Table) -> DataFrame:
        return line_objects(read_fields(table, "sale_date")).select(
            "*", "line.*", "line.prod.*"
        )

    position_columns = ("region_id", "store_pos", "line_pos")
    latest_first = (isnull("sale_date"), -unix_date("sale_date"))
    sources = [
        (SNOW_REGION, each_region(read_fields(SNOW_REGION)), "region_id"),
        (
            SNOW_STORE,
            each_store(read_fields(SNOW_STORE)).select("*", "store.*"),
            *position_columns[:2],
        ),
        (SNOW_SALE, read_lines(SNOW_SALE), *position_columns),
        (SNOW_PRODUCT, read_lines(SNOW_PRODUCT), *latest_first, *position_columns),
    ]

    def restore_table(source: tuple) -> DataFrame:
        table = source[0]
        deduplicated = materialize(_deduplicate_by_key(*source))
        written = warehouse.write(table.name, deduplicated.select(*table.columns))
        duplicate_keys = materialize_unless_small(
            deduplicated.where(col("occurrences") > 1).select(table.key, "occurrences")
        )
        with_counts = look_up(written, duplicate_keys, "left").fillna(1, "occurrences")
        renamed = with_counts.withColumnsRenamed(
            COLUMN_ALIASES | {table.key: "row_key"}
        )
        return renamed.withColumn("table_name", lit(table.name))

    drop_downstream_tables(warehouse, SNOWFLAKE_TABLES)
    restored = union_all(run_concurrently(spark, restore_table, sources))
    detail_columns = (
        "name",
        "parent_id",
        "product_id",
        "qty",
        "sale_date",
        "unit_price",
    )
    return restored.select("table_name", "row_key", *detail_columns, "occurrences")


def _join_prices_as_of(price_points: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """As-of join each product and ``sale_date`` to the latest price on or before that date.

    Both sides are first aggregated to one row per product and day, so each window partition is
    bounded by the number of days, regardless of the product's sales volume.
    """
    daily = union_all(
        [price_points, lookup_keys.withColumn("is_wanted", lit(True))]
    ).groupBy(lookup_keys.columns)
    daily = daily.agg(
        F.max("unit_price").alias("historic_price"), F.max("is_wanted").alias("wanted")
    )
    price_point = struct(col("sale_date").alias("price_date"), "historic_price")
    latest_price = last(
        when(isnotnull("historic_price"), price_point), ignorenulls=True
    )
    window = Window.partitionBy("product_id").orderBy("sale_date")
    forward_filled = daily.dropna(subset=lookup_keys.columns).withColumn(
        "point", latest_price.over(window)
    )
    return forward_filled.where(col("wanted") & isnotnull("point")).select(
        *lookup_keys.columns, "point.*"
    )


@job
def sales_at_historic_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each distinct flat sale at the latest archived price as of its sale date.

    A day's price is the highest non-negative price on that day. A sale with no price on or before
    its date falls back to the list price. ``list_value`` is every sale's value at list price.
    """
    sales = read_table(spark, data_dir, SNOW_SALE)
    join_keys = ["product_id", "sale_date"]
    lines = line_objects(read_region_fields(spark, data_dir, *join_keys, "unit_price"))
    price_points = lines.select("line.sale_date", "line.prod.*").where(
        col("unit_price") >= 0
    )
    historic_prices = materialize_unless_small(
        _join_prices_as_of(price_points, sales.select(join_keys))
    )
    products = read_table(spark, data_dir, SNOW_PRODUCT)
    list_prices = products.select("product_id", col("unit_price").alias("list_price"))
    distinct_sales = sales.select("sale_id", *join_keys, "qty").distinct()
    priced_sales = join_dimension(distinct_sales, list_prices, "left", like=sales)
    price = coalesce("historic_price", "list_price")
    return salted_join(
        priced_sales, historic_prices, join_keys, "left", like=sales
    ).select(
        *("sale_id", *join_keys, "qty", "price_date", "historic_price", "list_price"),
        line_value(price, "qty").cast(TOTAL_TYPE).alias("historic_value"),
        line_value("list_price", "qty").cast(TOTAL_TYPE).alias("list_value"),
    )
