"""Bitmap indexes of sale IDs, used to count distinct sales without scanning the fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.jobs import job
from tillhouse.operators.bitmaps import build_bitmaps, intersect, count_bitmap_members
from tillhouse.operators.dimensional import Star
from tillhouse.operators.joins import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.derived import DerivedTable, DerivedTableKind
from tillhouse.sources.readers import TableReader, make_table_reader
from tillhouse.sources.schema import Table
from tillhouse.sources.tables import DIM_CALENDAR, DIM_PRODUCT, DIM_STORE, FACT_SALES
from tillhouse.sources.warehouse import Warehouse


def _build_key_bitmaps(read: TableReader) -> DataFrame:
    facts_df = read(FACT_SALES)
    return union_all(
        build_bitmaps(
            facts_df.withColumnRenamed(field.name, "key_value"),
            ["key_value"],
            "sale_id",
        )
        .sortWithinPartitions("key_value")
        .select(lit(field.name).alias("key_column"), "*")
        for field in FACT_SALES.foreign_keys
    )


def _declare_attribute_bitmaps(dimension: Table, attribute: str) -> DerivedTable:
    def build_index(read: TableReader) -> DataFrame:
        df = Star.of(read).rows_with(attribute).dropna(subset=attribute)
        return build_bitmaps(df, [attribute], "sale_id")

    return DerivedTable(
        f"sale_bitmaps_by_{attribute}",
        DerivedTableKind.INDEX,
        [FACT_SALES, dimension],
        build_index,
    )


KEY_BITMAPS = DerivedTable(
    "sale_bitmaps_by_key", DerivedTableKind.INDEX, [FACT_SALES], _build_key_bitmaps
)
# The lowest-cardinality attributes come first to keep the first intersection small.
ATTRIBUTE_BITMAPS = (
    _declare_attribute_bitmaps(DIM_CALENDAR, "year_no"),
    _declare_attribute_bitmaps(DIM_STORE, "country_name"),
    _declare_attribute_bitmaps(DIM_PRODUCT, "category_name"),
)


@job
def bitmap_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a bitmap of sale IDs per day, product and store key, and return their cardinalities."""
    bitmaps_df = KEY_BITMAPS.store(
        Warehouse(spark, output_dir), make_table_reader(spark, data_dir)
    )
    return count_bitmap_members(bitmaps_df, "sale_count")


@job
def bitmap_intersection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the sale IDs per year, category and country by intersecting stored bitmaps.

    An ID belongs to the bitmaps of all of its rows, so conflicting rows with the same ID can
    produce a combination that does not occur in any single row.
    """
    warehouse = Warehouse(spark, output_dir)
    read = make_table_reader(spark, data_dir)
    bitmap_dfs = run_concurrently(
        spark, lambda index: index.store(warehouse, read), ATTRIBUTE_BITMAPS
    )
    counts_df = count_bitmap_members(reduce(intersect, bitmap_dfs), "sale_count")
    return counts_df.select("year_no", "category_name", "country_name", "sale_count")
