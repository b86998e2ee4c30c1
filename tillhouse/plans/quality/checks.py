"""Validate the tables against the constraints declared in ``sources.tables``."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.money import TOTAL_TYPE, net_amount
from tillhouse.jobs import job
from tillhouse.operators import constraints
from tillhouse.operators.joins import union_all
from tillhouse.sources.readers import read_table, read_tables
from tillhouse.sources.schema import Table
from tillhouse.sources.tables import (
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    FLAT_TABLES,
    REGION_OBJECTS,
)

HIERARCHY_LEVELS = {
    "subcategory": (DIM_PRODUCT, "subcategory_name", "category_name"),
    "city": (DIM_STORE, "city_name", "region_name"),
    "region": (DIM_STORE, "region_name", "country_name"),
}


def _run_check_on_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[Table],
    check: Callable[[Table, DataFrame], DataFrame],
) -> DataFrame:
    return union_all(
        check(table, read_table(spark, data_dir, table)) for table in tables
    )


@job
def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null keys. ``version_count`` is 1 for identical rows, more for conflicts."""
    return _run_check_on_tables(
        spark, data_dir, (*FLAT_TABLES, REGION_OBJECTS), constraints.key_violations
    )


@job
def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no parent row, and the row count for each."""
    table_dfs = read_tables(spark, data_dir, FLAT_TABLES)
    return union_all(
        constraints.find_orphan_keys(
            table, table_dfs[table.name], field, table_dfs[field.parent.name]
        )
        for table in FLAT_TABLES
        for field in table.foreign_keys
    )


@job
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column, including columns with none."""
    return _run_check_on_tables(spark, data_dir, FLAT_TABLES, constraints.null_counts)


@job
def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside each declared range, and report their minimum and maximum."""
    tables = [table for table in FLAT_TABLES if table.ranged_fields]
    return _run_check_on_tables(spark, data_dir, tables, constraints.range_violations)


@job
def check_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the strings and integers that exceed their declared column width."""
    return _run_check_on_tables(
        spark, data_dir, FLAT_TABLES, constraints.width_violations
    )


@job
def check_hierarchies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names with multiple parents, which make a rollup by name alone ambiguous."""
    return union_all(
        constraints.find_ambiguous_children(
            read_table(spark, data_dir, table), child, parent
        ).select(lit(level).alias("level"), "*")
        for level, (table, child, parent) in HIERARCHY_LEVELS.items()
    )


@job
def line_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose ``line_amount`` is null or inconsistent with quantity, price and discount."""
    facts = read_table(spark, data_dir, FACT_SALES)
    auditable = facts.dropna(subset=["quantity_sold", "unit_price", "discount_pct"])
    actual = col("line_amount")
    expected = net_amount()
    return auditable.where(~actual.eqNullSafe(expected)).select(
        "sale_id",
        "store_id",
        actual,
        expected.cast(TOTAL_TYPE).alias("expected_amount"),
        (actual - expected).cast(TOTAL_TYPE).alias("difference"),
    )
