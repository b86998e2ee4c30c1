"""Jobs that write the nested region table. Each reads its output back and reports on it."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, max_by, min_by, transform, when

from tillhouse.functions import objects
from tillhouse.functions.dates import PERIOD_END, PERIOD_START, in_period
from tillhouse.jobs import job
from tillhouse.operators import archive
from tillhouse.operators.bitmaps import build_bitmaps, flag_memberships
from tillhouse.operators.dimensional import Snowflake
from tillhouse.operators.joins import (
    look_up,
    materialize_unless_small,
    alias_columns,
    union_all,
)
from tillhouse.operators.nesting import (
    LINES_PER_ROW,
    each_region,
    has_split_rows,
    line_objects,
    nest,
    flatten_nested,
    explode_stores,
)
from tillhouse.operators.pieces import split_into_chunks
from tillhouse.sources.derived import DerivedTable, DerivedTableKind
from tillhouse.sources.readers import read_region_fields, read_regions, read_table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import (
    REGION_OBJECTS,
    SNOW_PRODUCT,
    SNOW_REGION,
    SNOW_STORE,
    SNOWFLAKE_TABLES,
)
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The archive retains sales and prices no longer in the flat tables, so it is never rebuilt.
ARCHIVE = DerivedTable(REGION_OBJECTS.name, DerivedTableKind.RECORD, SNOWFLAKE_TABLES)
REGION_CHUNKS = DerivedTable(
    "region_pieces",
    DerivedTableKind.COPY,
    [REGION_OBJECTS],
    lambda read, piece_size: split_into_chunks(read(REGION_OBJECTS), piece_size),
)
STORE_KEY = ("region_id", "store_pos", "store.store_id")


@job
def nest_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lines_per_row: int = LINES_PER_ROW,
) -> DataFrame:
    """Write the four flat tables as nested region objects with ordered stores and lines.

    Returns one row per line, per store without lines and per region without stores, with
    positions and sizes computed over the whole region and store.
    """
    warehouse = Warehouse(spark, output_dir)
    snowflake = Snowflake.read(spark, data_dir)
    lines = materialize(
        snowflake.priced_sales().select("store_id", objects.line_struct())
    )
    nested = nest(
        snowflake.table(SNOW_REGION), snowflake.table(SNOW_STORE), lines, lines_per_row
    )
    written_df = ARCHIVE.write(warehouse, nested)
    logger.info("Stored %d regions", each_region(written_df).count())
    return flatten_nested(written_df)


@job
def nested_table_io(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    piece_size: int = 100,
) -> DataFrame:
    """Write region objects to ``region_pieces`` in bounded-size chunks and summarize each chunk.

    ``operators.pieces.restore_regions`` reconstructs the exact input from the written table.
    """
    warehouse = Warehouse(spark, output_dir)
    regions = read_regions(spark, data_dir)
    chunks = REGION_CHUNKS.store(warehouse, lambda _: regions, piece_size=piece_size)
    lines = col("lines")
    return chunks.select(
        "region_id",
        "store_pos",
        "piece_no",
        "store_id",
        "shape",
        objects.element_count(lines).alias("line_count"),
        *objects.first_and_last_sale_ids(lines),
        objects.store_qty(lines).alias("total_qty"),
    )


@job
def nested_period_slice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    lines_per_row: int = LINES_PER_ROW,
) -> DataFrame:
    """Filter the lines of region objects to one period, keeping every region and store.

    Returns a summary of each store's remaining lines; ``kept_lines`` is null if its array is null.
    ``lines_per_row`` applies when the input's regions are split across multiple rows.
    """
    regions = read_regions(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, apart_from=data_dir)
    filtered_df = archive.filter_lines(
        regions, lambda line: in_period(line["sale_date"], start, end), lines_per_row
    )
    lines = col("store.lines")
    store_summary = explode_stores(
        warehouse.write(REGION_OBJECTS.name, filtered_df)
    ).select(
        *STORE_KEY,
        "first_line_pos",
        array_size(lines).alias("kept_lines"),
        *objects.first_and_last_sale_ids(lines),
        objects.store_value(lines).alias("kept_value"),
    )
    if not has_split_rows(regions):
        return store_summary.drop("first_line_pos")
    return store_summary.groupBy("region_id", "store_pos", "store_id").agg(
        F.sum("kept_lines").cast("int").alias("kept_lines"),
        min_by("first_sale_id", "first_line_pos").alias("first_sale_id"),
        max_by("last_sale_id", "first_line_pos").alias("last_sale_id"),
        F.sum("kept_value").alias("kept_value"),
    )


@job
def nested_reprice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the denormalized product data in region objects.

    Reads the objects from ``output_dir``, or from the input on the first run. Returns, for each
    store, the number of repriced lines and its value before and after.
    """
    warehouse = Warehouse(spark, output_dir)
    archive_dir = warehouse.home_of(REGION_OBJECTS.name, at_first=data_dir)
    value_fields = ("store_id", "qty", "unit_price")
    lines = col("store.lines")
    archived_product_ids = read_region_fields(spark, archive_dir, "product_id")
    price_lists = archive.build_price_lists(
        archived_product_ids, read_table(spark, data_dir, SNOW_PRODUCT)
    )
    original_df = read_region_fields(spark, archive_dir, "product_id", *value_fields)
    repriced_df = archive.refresh_product_copies(
        read_regions(spark, archive_dir), price_lists
    )
    warehouse.write(REGION_OBJECTS.name, repriced_df)

    def has_price_changed(line: Column) -> Column:
        return ~line["prod"]["unit_price"].eqNullSafe(line["current"]["unit_price"])

    metrics = {
        "line_count": objects.element_count(lines),
        "repriced_lines": objects.element_count(F.filter(lines, has_price_changed)),
        "value_before": objects.store_value(lines),
    }
    products_without_names = transform(
        "price_list", lambda product: product.dropFields("p_name")
    )
    prices = price_lists.withColumn("price_list", products_without_names)
    before_df = explode_stores(
        archive.refresh_product_copies(original_df, prices, field="current")
    )
    after_df = explode_stores(
        read_region_fields(spark, warehouse.folder, *value_fields)
    )
    metric_dfs = [
        before_df.select(*STORE_KEY, *alias_columns(metrics)),
        after_df.select(*STORE_KEY, objects.store_value(lines).alias("value_after")),
    ]
    sum_exprs = (F.sum(name).alias(name) for name in [*metrics, "value_after"])
    return (
        union_all(metric_dfs)
        .groupBy("region_id", "store_pos", "store_id")
        .agg(*sum_exprs)
    )


def merge_flat_sales(
    warehouse: Warehouse, data_dir: str, lines_per_row: int, *, reprice: bool = False
) -> DataFrame:
    """Upsert the input's flat sales into the warehouse's archive, seeded from the input's archive.

    Once the warehouse has nested the archive, only regions that gain or lose a line are rebuilt
    and the rest are copied unchanged, unless ``reprice`` is set. Returns a bitmap of the incoming
    sale ids.
    """
    spark = warehouse.spark
    table_name = REGION_OBJECTS.name
    snowflake = Snowflake.read(spark, data_dir)
    sales = materialize(snowflake.distinct_lines())
    incoming_ids = materialize_unless_small(build_bitmaps(sales, [], "sale_id"))
    incoming = sales.select("region_id", "store_id", objects.line_struct())
    stores = snowflake.stores()
    products = snowflake.table(SNOW_PRODUCT) if reprice else None

    def merge_incoming(regions: DataFrame) -> DataFrame:
        return archive.merge_lines(
            regions, incoming, incoming_ids, stores, lines_per_row, products
        )

    archive_df = read_regions(spark, warehouse.home_of(table_name, at_first=data_dir))
    if warehouse.has(table_name) and has_split_rows(archive_df) and not reprice:
        archived_ids = read_region_fields(spark, warehouse.folder, "sale_id")
        affected_keys = archive.find_regions_to_merge(
            archived_ids, incoming, incoming_ids
        )
        affected_df, unaffected_df = (
            look_up(archive_df, affected_keys, how) for how in ("semi", "anti")
        )
        warehouse.write(
            table_name, merge_incoming(affected_df).unionByName(unaffected_df)
        )
    else:
        warehouse.write(table_name, merge_incoming(archive_df))
    return incoming_ids


@job
def nested_merge_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lines_per_row: int = LINES_PER_ROW,
) -> DataFrame:
    """Upsert the flat sales into the nested archive, creating stores and regions as needed.

    Reads the archive from ``output_dir``, or from the input on the first run. Returns every
    written line with its ``origin``: ``kept`` from the archive, ``updated`` if it replaced
    archived lines, or ``inserted``.
    """
    warehouse = Warehouse(spark, output_dir)
    archive_dir = warehouse.home_of(REGION_OBJECTS.name, at_first=data_dir)
    archived = line_objects(read_region_fields(spark, archive_dir, "sale_id")).select(
        "line.*"
    )
    archived_ids = materialize_unless_small(build_bitmaps(archived, [], "sale_id"))
    incoming_ids = merge_flat_sales(warehouse, data_dir, lines_per_row)

    fields = ["store_id", "sale_id", "qty", "sale_date", "product_id", "unit_price"]
    merged_df = line_objects(read_region_fields(spark, warehouse.folder, *fields))
    id_bitmaps = {"is_incoming": incoming_ids, "was_archived": archived_ids}
    lines = flag_memberships(
        merged_df.select("*", "line.*", "line.prod.*"), "sale_id", id_bitmaps
    )
    origin = when(~col("is_incoming"), "kept").when(col("was_archived"), "updated")
    return lines.select(
        "region_id", *fields, origin.otherwise("inserted").alias("origin")
    )
