"""Regional reports from the flat tables.

They aggregate *lines*: sales whose product, store and store's region all exist, including
duplicates and negative values. ``plans.nested.reports`` builds the same reports from region objects.

If ``published`` names a database created by ``snowflake_publish_job``, a report reads its tables
instead of those in ``data_dir``, and joins sales to products without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tillhouse.functions.dates import PERIOD_END, PERIOD_START, in_period
from tillhouse.functions.labels import region_label
from tillhouse.functions.money import line_value, total
from tillhouse.functions.sql import register_functions
from tillhouse.jobs import job
from tillhouse.operators.dimensional import Snowflake
from tillhouse.operators.joins import look_up
from tillhouse.plans.layout.copies import get_sorted_copy
from tillhouse.plans.snowflake.publishing import read_published_snowflake
from tillhouse.sources.tables import SNOW_PRODUCT, SNOW_SALE, SNOW_STORE
from tillhouse.sources.warehouse import Warehouse

# Default regions and unit threshold for the reports.
DEFAULT_REGION_IDS = (1, 2, 3)
HIGH_VOLUME_UNITS = 15_000


def subset_measures(qty_col: str, unit_price_col: str) -> dict[str, Column]:
    """Return the sum and count aggregates needed for the statistics of a set of regions."""
    return {
        "qty_sum": F.sum(qty_col),
        "qty_count": count(qty_col),
        "sum_price": total(unit_price_col),
    }


def compute_subset_stats(totals_df: DataFrame) -> DataFrame:
    """Compute the mean quantity and the sum of prices from the ``subset_measures`` aggregates."""
    return totals_df.select(
        try_divide("qty_sum", "qty_count").alias("avg_qty"), "sum_price"
    )


def _read_snowflake(
    spark: SparkSession, data_dir: str, published: str | None
) -> Snowflake:
    return (
        read_published_snowflake(spark, published)
        if published
        else Snowflake.read(spark, data_dir)
    )


@job
def region_value(
    spark: SparkSession, data_dir: str, *, published: str | None = None
) -> DataFrame:
    """Sum the list value of sales by region; a null price or quantity counts as zero."""
    measures = {"total_value": total(line_value("unit_price", "qty"))}
    return _read_snowflake(spark, data_dir, published).totals(["region_id"], measures)


@job
def region_line_counts(
    spark: SparkSession, data_dir: str, *, published: str | None = None
) -> DataFrame:
    """Count sale lines per region, shown by label. Regions that share a label are not merged."""
    snowflake = _read_snowflake(spark, data_dir, published)
    counts = snowflake.totals(["region_id"], {"line_count": count("*")})
    return counts.select(region_label("region_id").alias("region_label"), "line_count")


@job
def region_subset_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    region_ids: Sequence[int] = DEFAULT_REGION_IDS,
    published: str | None = None,
) -> DataFrame:
    """Compute the mean quantity and the sum of list prices, one per line, for the given regions."""
    measures = subset_measures("qty", "unit_price")
    return compute_subset_stats(
        _read_snowflake(spark, data_dir, published).totals([], measures, region_ids)
    )


@job
def period_qty(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    layout_dir: str | None = None,
    published: str | None = None,
) -> DataFrame:
    """Sum the units sold from ``start`` (inclusive) to ``end`` (exclusive); null if there are none.

    If ``layout_dir`` is given, sales are read from the date-sorted copy ``layout_sorted`` wrote there.
    """
    snowflake = _read_snowflake(spark, data_dir, published)
    if layout_dir:
        sorted_sales = Warehouse(spark, layout_dir).read(
            get_sorted_copy(SNOW_SALE, "sale_date").name
        )
        snowflake = snowflake.over(sorted_sales)
    snowflake = snowflake.where(in_period(col("sale_date"), start, end))
    return snowflake.totals([], {"total_qty": F.sum("qty")})


@job
def high_volume_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = HIGH_VOLUME_UNITS,
    published: str | None = None,
) -> DataFrame:
    """List the regions that sold strictly more than ``threshold`` units."""
    snowflake = _read_snowflake(spark, data_dir, published)
    region_totals = snowflake.totals(["region_id"], {"total_qty": F.sum("qty")})
    return region_totals.where(col("total_qty") > threshold)


@job
def sale_values_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list value and region label of every sale, including orphaned sales.

    Both are computed by the SQL functions, which stay registered in the session.
    """
    register_functions(spark, "line_value", "region_label")
    snowflake = Snowflake.read(spark, data_dir)
    prices = snowflake.table(SNOW_PRODUCT).select("product_id", "unit_price")
    stores = snowflake.table(SNOW_STORE).select("store_id", "region_id")
    return look_up(look_up(snowflake.sales, prices, "left"), stores, "left").selectExpr(
        "sale_id",
        "region_id",
        "region_label(region_id) AS region_label",
        "line_value(unit_price, qty) AS line_value",
    )
