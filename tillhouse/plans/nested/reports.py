"""Reports on nested region objects.

A *line* is any element of a store's ``lines`` array, including nulls and duplicates, and is valued
at the price in its embedded product. Each report reads only the nested fields that it uses.
Results do not depend on whether a region or store is stored in one row or split across several.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    flatten,
    posexplode,
    transform,
    when,
)

from tillhouse.functions import objects
from tillhouse.functions.dates import PERIOD_END, PERIOD_START, in_period
from tillhouse.functions.labels import region_label
from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.jobs import job
from tillhouse.operators.joins import alias_columns
from tillhouse.operators.nesting import (
    has_split_rows,
    line_field_paths,
    line_objects,
    explode_stores,
)
from tillhouse.plans.snowflake.reports import (
    DEFAULT_REGION_IDS,
    HIGH_VOLUME_UNITS,
    subset_measures,
    compute_subset_stats,
)
from tillhouse.sources.readers import read_region_fields, read_regions


@job
def nested_region_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the sales value by region, for regions that have lines."""
    lines = line_objects(read_region_fields(spark, data_dir, "qty", "unit_price"))
    value = objects.sale_line_value(col("line"))
    return lines.groupBy("region_id").agg(total(value).alias("total_value"))


@job
def nested_region_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and sale line count of each region that has lines."""
    stores = explode_stores(read_region_fields(spark, data_dir, "qty"))
    num_lines = array_size("store.lines")
    counts = (
        stores.where(num_lines > 0)
        .groupBy("region_id")
        .agg(F.sum(num_lines).alias("line_count"))
    )
    return counts.select(
        region_label("region_id").alias("region_label"), "line_count", "region_id"
    )


@job
def nested_region_subset_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    region_ids: Sequence[int] = DEFAULT_REGION_IDS,
) -> DataFrame:
    """Return the mean quantity and sum of embedded prices (one per line) for the given regions."""
    regions = read_region_fields(spark, data_dir, "qty", "unit_price")
    lines = line_objects(regions.where(col("region_id").isin(list(region_ids))))
    return compute_subset_stats(
        lines.agg(*alias_columns(subset_measures("line.qty", "line.prod.unit_price")))
    )


@job
def nested_period_qty(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Sum the units sold in ``[start, end)``, excluding lines with a negative value."""
    lines = line_objects(
        read_region_fields(spark, data_dir, "qty", "sale_date", "unit_price")
    )
    line = col("line")
    is_included = in_period(line["sale_date"], start, end) & (
        objects.sale_line_value(line) >= 0
    )
    return lines.where(is_included).agg(F.sum(line["qty"]).alias("total_qty"))


@job
def nested_high_volume_regions(
    spark: SparkSession, data_dir: str, *, threshold: int = HIGH_VOLUME_UNITS
) -> DataFrame:
    """Return the regions above ``threshold`` units, with two totals that must match.

    ``total_qty`` sums the exploded lines. ``folded_qty`` aggregates the nested arrays directly,
    and is computed once per row rather than once per line.
    """
    regions = read_region_fields(spark, data_dir, "qty")
    with_totals = regions.withColumn("folded", objects.region_total_qty(col("stores")))
    quantities = array_compact(transform("stores", lambda store: store["lines"]["qty"]))
    lines = with_totals.select(
        "*", posexplode(flatten(quantities)).alias("offset", "qty")
    )
    totals = lines.groupBy("region_id").agg(
        F.sum("qty").alias("total_qty"),
        F.sum(when(col("offset") == 0, col("folded"))).alias("folded_qty"),
    )
    return totals.where(col("total_qty") > threshold)


@job
def unnest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten region objects into one row per sale line, with its value and array positions."""
    lines = line_objects(read_regions(spark, data_dir))
    value = objects.sale_line_value(col("line")).cast(TOTAL_TYPE).alias("line_value")
    parent_columns = ["region_id", "r_name", "store_pos", "store_id", "s_name"]
    return lines.select(*parent_columns, "line_pos", *line_field_paths(), value)


@job
def store_total_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nested store's line count and total value, both zero if it has no lines."""
    regions = read_region_fields(spark, data_dir, "store_id", "qty", "unit_price")
    key_columns = ["region_id", "store_pos", "store.store_id"]
    lines = col("store.lines")
    measures = {
        "line_count": objects.element_count(lines).cast("bigint"),
        "total_value": objects.store_value(lines),
    }
    if not has_split_rows(regions):
        return explode_stores(regions).select(*key_columns, *alias_columns(measures))
    sums = (F.sum(measure).alias(name) for name, measure in measures.items())
    return explode_stores(regions).groupBy(*key_columns).agg(*sums)


@job
def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's label, total value and units; totals are zero if it has no lines."""
    regions = read_region_fields(spark, data_dir, "qty", "unit_price")
    totals = regions.groupBy("region_id").agg(
        total(objects.region_total_value(col("stores"))).alias("total_value"),
        F.sum(objects.region_total_qty(col("stores"))).alias("total_qty"),
    )
    label = region_label("region_id").alias("region_label")
    return totals.select("region_id", label, "total_value", "total_qty")
