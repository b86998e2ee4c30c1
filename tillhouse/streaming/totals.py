"""Streaming aggregations. Each micro-batch is aggregated separately and added to the stored totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, when

from tillhouse.functions.money import line_value, or_zero, total
from tillhouse.jobs import job
from tillhouse.operators.dimensional import Snowflake, Star
from tillhouse.operators.joins import look_up
from tillhouse.plans.snowflake.reports import HIGH_VOLUME_UNITS
from tillhouse.plans.summaries.definitions import REGION_MONTH
from tillhouse.sources.batches import UpsertTable
from tillhouse.sources.derived import DerivedTable, DerivedTableKind
from tillhouse.sources.readers import read_table
from tillhouse.sources.tables import (
    DIM_CALENDAR,
    DIM_STORE,
    FACT_SALES,
    SNOW_PRODUCT,
    SNOW_SALE,
    SNOWFLAKE_TABLES,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import (
    FILES_PER_BATCH,
    StreamSource,
    deduplicate_across_batches,
    run_stream,
)

REGION_MONTH_STATE = DerivedTable(
    "stream_region_month_summary",
    DerivedTableKind.RECORD,
    [FACT_SALES, DIM_CALENDAR, DIM_STORE],
)
STORE_DAY_STATE = DerivedTable(
    "stream_daily_store_units", DerivedTableKind.RECORD, [SNOW_SALE, SNOW_PRODUCT]
)
REGION_DAY_STATE = DerivedTable(
    "stream_high_volume_regions", DerivedTableKind.RECORD, SNOWFLAKE_TABLES
)
HIGH_VOLUME_REGIONS = DerivedTable(
    "high_volume_regions", DerivedTableKind.RECORD, [REGION_DAY_STATE]
)


def get_region_month_totals_table(warehouse: Warehouse) -> UpsertTable:
    """Return the totals table maintained by ``stream_region_month_summary``."""
    schema = (
        "year_no int, month_no int, region_name string, "
        "total_amount decimal(38,2), cnt_rows bigint, sum_qty bigint"
    )
    path = f"{warehouse.state(REGION_MONTH_STATE.name)}/totals"
    return UpsertTable(warehouse.spark, path, schema, REGION_MONTH.keys)


def store_day_totals(warehouse: Warehouse) -> UpsertTable:
    """Return the totals table maintained by ``stream_daily_store_units``."""
    schema = (
        "store_id bigint, sale_date date, "
        "line_count bigint, total_qty bigint, total_value decimal(38,2)"
    )
    path = f"{warehouse.state(STORE_DAY_STATE.name)}/totals"
    return UpsertTable(warehouse.spark, path, schema, ["store_id", "sale_date"])


def region_day_units(warehouse: Warehouse) -> UpsertTable:
    """Return the table of daily units per region used by ``stream_high_volume_regions``."""
    schema = "region_id bigint, sale_date date, qty bigint"
    path = f"{warehouse.state(REGION_DAY_STATE.name)}/totals"
    return UpsertTable(warehouse.spark, path, schema, ["region_id", "sale_date"])


@job
def stream_region_month_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the region and month summary so that it matches a full refresh."""
    warehouse = Warehouse(spark, output_dir)

    # Column pruning is not pushed down from foreachBatch, so select the columns up front.
    def select_columns(facts_df: DataFrame) -> DataFrame:
        return facts_df.select(
            "calendar_id", "store_id", "quantity_sold", "line_amount"
        )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = REGION_MONTH.compute(Star.around(batch_df, data_dir))
        get_region_month_totals_table(warehouse).add(increments_df, batch_id)

    source = StreamSource(data_dir, FACT_SALES, files_per_batch, every)
    run_stream(
        warehouse, REGION_MONTH_STATE.name, source, update_totals, select_columns
    )
    return get_region_month_totals_table(warehouse).read()


@job
def stream_daily_store_units(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily store totals from sales that may arrive late or be duplicated.

    Each sale is counted once, under its sale date. Sales with a null store or date are dropped;
    a null quantity or a missing price is treated as zero.
    """
    warehouse = Warehouse(spark, output_dir)

    def drop_null_keys(sales_df: DataFrame) -> DataFrame:
        return sales_df.dropna(subset=["store_id", "sale_date"])

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = deduplicate_across_batches(
            batch_df, batch_id, "sale_id", warehouse.state(STORE_DAY_STATE.name)
        )
        prices_df = read_table(spark, data_dir, SNOW_PRODUCT).select(
            "product_id", "unit_price"
        )
        priced_df = look_up(deduped_df, prices_df, "left")
        totals_table = store_day_totals(warehouse)
        increments_df = priced_df.groupBy(*totals_table.keys).agg(
            count("*").alias("line_count"),
            F.sum(or_zero("qty")).alias("total_qty"),
            total(line_value("unit_price", "qty")).alias("total_value"),
        )
        totals_table.add(increments_df, batch_id)

    source = StreamSource(data_dir, SNOW_SALE, files_per_batch, every)
    run_stream(warehouse, STORE_DAY_STATE.name, source, update_totals, drop_null_keys)
    return store_day_totals(warehouse).read()


def find_regions_above_threshold(daily_df: DataFrame, threshold: int) -> DataFrame:
    """Return regions whose total units exceed ``threshold`` and the date each first exceeded it."""
    # Null dates sort last, so their units count towards the total but not any day's running sum.
    window = Window.partitionBy("region_id").orderBy(asc_nulls_last("sale_date"))
    flagged_df = daily_df.withColumn("is_above", F.sum("qty").over(window) > threshold)
    region_totals_df = flagged_df.groupBy("region_id").agg(
        F.sum("qty").alias("total_qty"),
        F.min(when(col("is_above"), col("sale_date"))).alias("passed_on"),
    )
    return region_totals_df.where(col("total_qty") > threshold)


@job
def stream_high_volume_regions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: int = HIGH_VOLUME_UNITS,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Track regions above the unit threshold and the date on which each first exceeded it.

    Late-arriving sales can change that date and returns can drop a region below the threshold, so
    units are stored per region and day and the result is recomputed after each micro-batch.
    """
    warehouse = Warehouse(spark, output_dir)

    def prepare_sales(sales_df: DataFrame) -> DataFrame:
        return sales_df.drop("sale_id").dropna(subset="qty")

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        daily_table = region_day_units(warehouse)
        increments_df = Snowflake.around(batch_df, data_dir).totals(
            daily_table.keys, {"qty": F.sum("qty")}
        )
        daily_table.add(increments_df, batch_id)
        warehouse.write(
            HIGH_VOLUME_REGIONS.name,
            find_regions_above_threshold(daily_table.read(), threshold),
        )

    source = StreamSource(data_dir, SNOW_SALE, files_per_batch, every)
    run_stream(warehouse, REGION_DAY_STATE.name, source, update_totals, prepare_sales)
    high_volume_df = find_regions_above_threshold(
        region_day_units(warehouse).read(), threshold
    )
    return warehouse.read_or_start(HIGH_VOLUME_REGIONS.name, high_volume_df)
