"""Full reloads of the star and snowflake schemas from raw extracts, with row validation."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.money import or_zero
from tillhouse.functions.sql import create_persistent_functions
from tillhouse.jobs import job
from tillhouse.operators.joins import look_up, union_all
from tillhouse.operators.profiling import count_rows
from tillhouse.operators.screening import (
    DUPLICATE_REASON,
    get_accepted_rows,
    find_rejected_rows,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.derived import (
    DerivedTable,
    DerivedTableKind,
    drop_tables_cascade,
)
from tillhouse.sources.readers import read_table, read_tables
from tillhouse.sources.schema import Table
from tillhouse.sources.tables import (
    FACT_SALES,
    FLAT_TABLES,
    SALE_CHANGES,
    SALE_FEED,
    SNOWFLAKE_TABLES,
    STAR_TABLES,
)
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Each quarantine table is a dependent of the target table that its rows were rejected from.
QUARANTINE_TABLES = {
    table.name: DerivedTable(
        f"{table.name}_rejected", DerivedTableKind.RECORD, [target]
    )
    for table, target in [
        *zip(FLAT_TABLES, FLAT_TABLES),
        (SALE_FEED, FACT_SALES),
        (SALE_CHANGES, FACT_SALES),
    ]
}


def get_quarantine_name(table: Table) -> str:
    return QUARANTINE_TABLES[table.name].name


def recreate_tables(warehouse: Warehouse, tables: Sequence[Table]) -> None:
    """Drop the tables and their derived tables, dependents first, then recreate the tables.

    Also registers the business functions as persistent functions in the warehouse's database.
    """
    drop_tables_cascade(warehouse, [table.name for table in reversed(tables)])
    for table in tables:
        warehouse.create(table)
    create_persistent_functions(warehouse.spark, warehouse.database)


def load_tables(warehouse: Warehouse, data_dir: str, tables: Sequence[Table]) -> None:
    """Overwrite each table with the valid rows of its extract and quarantine the rest.

    Foreign keys are checked against the loaded parent tables, so rejections cascade to child
    rows. Tables at the same dependency level load concurrently.
    """
    loaded: dict[str, DataFrame] = {}

    def load_table(table: Table) -> tuple[str, DataFrame]:
        extract = read_table(warehouse.spark, data_dir, table)
        rejected = warehouse.write(
            get_quarantine_name(table), find_rejected_rows(table, extract, loaded)
        )
        return table.name, warehouse.write(
            table.name, get_accepted_rows(table, extract, rejected)
        )

    for level in sorted({table.generation for table in tables}):
        level_tables = [table for table in tables if table.generation == level]
        loaded.update(run_concurrently(warehouse.spark, load_table, level_tables))


def log_row_counts(tables: Mapping[str, DataFrame]) -> None:
    for name, row_count in count_rows(tables).collect():
        logger.info("%s holds %d rows", name, row_count)


def read_load_outcomes(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the load outcome and occurrence count of each distinct input row of a table."""
    quarantine = warehouse.read(get_quarantine_name(table))
    is_duplicate = col("reason") == DUPLICATE_REASON
    duplicate_counts = quarantine.where(is_duplicate).select(table.key, "copies")
    loaded = look_up(warehouse.read(table.name), duplicate_counts, "left").withColumns(
        {"reason": lit("loaded"), "copies": or_zero("copies") + 1}
    )
    return loaded.unionByName(quarantine.where(~is_duplicate)).select(
        lit(table.name).alias("table_name"),
        col(table.key).alias("row_key"),
        col("reason").alias("outcome"),
        "copies",
    )


@job
def star_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recreate and reload the star schema tables, dropping all tables derived from them.

    Returns the outcome of each distinct input row: ``loaded``, or the rule that it violated.
    """
    warehouse = Warehouse(spark, output_dir, apart_from=data_dir)
    recreate_tables(warehouse, STAR_TABLES)
    load_tables(warehouse, data_dir, STAR_TABLES)
    return union_all(read_load_outcomes(warehouse, table) for table in STAR_TABLES)


@job
def snowflake_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recreate and reload the snowflake schema tables; rejections cascade from regions to sales.

    Returns the outcome of each distinct input row: ``loaded``, or the rule that it violated.
    """
    warehouse = Warehouse(spark, output_dir, apart_from=data_dir)
    recreate_tables(warehouse, SNOWFLAKE_TABLES)
    load_tables(warehouse, data_dir, SNOWFLAKE_TABLES)
    log_row_counts(read_tables(spark, warehouse.folder, SNOWFLAKE_TABLES))
    return union_all(read_load_outcomes(warehouse, table) for table in SNOWFLAKE_TABLES)
