"""Spark SQL access to a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import register_functions
from tillhouse.sources import files
from tillhouse.sources.readers import get_raw_extract_snapshot
from tillhouse.sources.tables import ALL_TABLES
from tillhouse.sources.warehouse import Warehouse


def register_tables(spark: SparkSession, folder: str) -> None:
    """Register each raw extract and warehouse table in ``folder`` as a temp view of the same name."""
    for table in ALL_TABLES:
        extract = get_raw_extract_snapshot(folder, table)
        if files.exists(spark, *extract.paths):
            extract.scan(spark).createOrReplaceTempView(table.name)
    warehouse = Warehouse(spark, folder)
    for name in warehouse.names():
        warehouse.read(name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """Register the tables in ``folder`` and the business functions, then run a SQL statement."""
    register_tables(spark, folder)
    register_functions(spark)
    return spark.sql(statement)
