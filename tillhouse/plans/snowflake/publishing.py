"""Publish the snowflake schema as a SQL database with tables, a join view and business functions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import create_persistent_functions
from tillhouse.jobs import job
from tillhouse.operators.dimensional import Snowflake
from tillhouse.operators.hot_keys import hot_keys
from tillhouse.operators.joins import fits_broadcast
from tillhouse.session import create_isolated_session
from tillhouse.sources.catalog import Buckets, PublishedDatabase
from tillhouse.sources.derived import refresh_dependents
from tillhouse.sources.readers import TableReader, locate_table, make_table_reader
from tillhouse.sources.tables import (
    SNOW_PRODUCT,
    SNOW_SALE,
    SNOW_STORE,
    SNOWFLAKE_TABLES,
)
from tillhouse.sources.warehouse import Warehouse

PRICED_SALES = "priced_sales"
# View property listing the hot products that bypass the bucketed join.
HOT_PRODUCTS = "hot_products"
# One task joins and aggregates a whole bucket. Its memory scales with rows, not compressed size.
ROWS_PER_BUCKET = 500_000
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

# Pre-aggregate by store so that a hot store enters the join as one row per product. Regions are
# joined only to stores, since joining the totals by region would send a hot region to one task.
PRODUCTS_BY_REGION_SQL = """
    WITH lines AS (
        SELECT *, line_value(unit_price, qty) AS value FROM {priced_sales}
    ), by_store AS (
        SELECT product_id, p_name, store_id,
               count(*) AS line_count, sum(qty) AS total_qty, sum(value) AS total_value
        FROM lines
        GROUP BY product_id, p_name, store_id
    ), stores AS (
        SELECT store_id, region_id FROM snow_store JOIN snow_region USING (region_id)
    )
    SELECT {hint} product_id, region_id, p_name, region_label(region_id) AS region_label,
           sum(line_count) AS line_count, sum(total_qty) AS total_qty,
           sum(total_value) AS total_value
    FROM by_store JOIN stores USING (store_id)
    GROUP BY product_id, region_id, p_name
"""


def publish_snowflake(
    database: PublishedDatabase,
    warehouse: Warehouse,
    read_source: TableReader,
    buckets: int | None = None,
) -> None:
    """Publish the four tables unchanged, with ``line_value``, ``region_label`` and ``priced_sales``.

    Sales and products are bucketed identically on ``product_id``. By default, the bucket count is
    based on the larger table's row count. Warehouse tables derived from the snowflake are refreshed.
    """
    spark = database.spark
    sales = read_source(SNOW_SALE)
    required_buckets = max(
        _compute_bucket_count(sales), _compute_bucket_count(read_source(SNOW_PRODUCT))
    )
    bucket_spec = Buckets(
        "product_id",
        buckets or max(required_buckets, spark.sparkContext.defaultParallelism),
    )
    database.replace(
        warehouse,
        {table: read_source(table) for table in SNOWFLAKE_TABLES},
        bucket_spec,
    )
    create_persistent_functions(spark, database.name)

    hot_products = [
        key
        for key in hot_keys(sales, bucket_spec.column, bucket_spec.number)
        if key is not None
    ]
    sales_path = locate_table(spark, warehouse.folder, SNOW_SALE).pattern
    view_sql = _build_priced_sales_sql(database.name, sales_path, hot_products)
    properties_clause = (
        f"TBLPROPERTIES ({HOT_PRODUCTS} = '{', '.join(map(str, hot_products))}')"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {database.name}.{PRICED_SALES} {properties_clause} AS {view_sql}"
    )
    changed_tables = [table.name for table in SNOWFLAKE_TABLES]
    refresh_dependents(
        warehouse, changed_tables, make_table_reader(spark, warehouse.folder)
    )


def read_published_snowflake(spark: SparkSession, name: str) -> Snowflake:
    """Read a published snowflake schema, whose sales are already joined to their products."""
    database = PublishedDatabase(spark, name)
    database.forget_cached(SNOWFLAKE_TABLES)
    return Snowflake(
        database.read(PRICED_SALES), lambda table: database.read(table.name)
    )


def _compute_bucket_count(rows: DataFrame) -> int:
    return min(math.ceil(rows.count() / ROWS_PER_BUCKET), MAX_BUCKETS)


def _build_priced_sales_sql(
    database: str, sales_path: str, hot_products: Sequence[int]
) -> str:
    """Build SQL for a bucketed join of sales to products, with a broadcast join for hot products.

    Hot product sales are read from the same files without bucketing, since a bucket gets one task.
    """
    join_clause = f"JOIN {database}.snow_product product USING (product_id)"
    bucketed_sql = f"SELECT * FROM {database}.snow_sale {join_clause}"
    if not hot_products:
        return bucketed_sql
    hot_ids = ", ".join(map(str, hot_products))
    return f"""
        {bucketed_sql} WHERE product_id NOT IN ({hot_ids})
        UNION ALL
        SELECT /*+ BROADCAST(product) */ * FROM parquet.`{sales_path}` {join_clause}
        WHERE product.product_id IN ({hot_ids})
    """


def _query_products_by_region(session: SparkSession) -> DataFrame:
    """Query the current database. Changes the session config, so it needs an isolated session.

    Hot products are aggregated separately, so the rest are aggregated by store within their buckets.
    """
    conf_key = "spark.sql.shuffle.partitions"
    min_partitions = _compute_bucket_count(session.table(SNOW_SALE.name))
    session.conf.set(conf_key, max(int(session.conf.get(conf_key)), min_partitions))
    sources = [PRICED_SALES]
    if hot_ids := dict(session.sql(f"SHOW TBLPROPERTIES {PRICED_SALES}").collect()).get(
        HOT_PRODUCTS
    ):
        sources = [
            f"snow_sale JOIN snow_product USING (product_id) WHERE product_id NOT IN ({hot_ids})",
            f"{PRICED_SALES} WHERE product_id IN ({hot_ids})",
        ]
    stores = session.table(SNOW_STORE.name).select("store_id", "region_id")
    hint = "/*+ BROADCAST(stores) */" if fits_broadcast(stores) else ""
    subqueries = (
        f"({PRODUCTS_BY_REGION_SQL.format(priced_sales=source, hint=hint)})"
        for source in sources
    )
    return session.sql(" UNION ALL ".join(subqueries))


@job
def snowflake_publish_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    name: str | None = None,
    buckets: int | None = None,
    report_only: bool = False,
) -> DataFrame:
    """Publish the snowflake schema as the database ``name``, and query it in a new session.

    Joining its sales to its products needs no shuffle, regardless of size. The database stays
    registered permanently with a metastore, and otherwise until the application ends. ``name`` is
    derived from the output directory by default. Returns the line count, units and value per
    product and region. With ``report_only``, nothing is written.
    """
    warehouse = Warehouse(spark, output_dir)
    database = PublishedDatabase(spark, name or f"{warehouse.database}_published")
    if not report_only:
        publish_snowflake(
            database, warehouse, make_table_reader(spark, data_dir), buckets
        )
    session = create_isolated_session(spark)
    session.catalog.setCurrentDatabase(database.name)
    return _query_products_by_region(session)
