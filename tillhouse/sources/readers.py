"""Readers that load declared tables from a directory.

The directory either contains raw extracts, each a Parquet file or directory ``<name>.parquet``, or
is a warehouse written by a job. Neither case triggers a Spark job for schema inference.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources import files
from tillhouse.sources.schema import Table, prune_nested_type
from tillhouse.sources.tables import PART_COLUMNS, REGION_OBJECTS
from tillhouse.sources.versions import TableSnapshot, get_current_snapshot

TableReader = Callable[[Table], DataFrame]


def get_raw_extract_snapshot(folder: str, table: Table) -> TableSnapshot:
    """Return a snapshot pointing to the expected location of a table's raw extract."""
    return TableSnapshot(str(folder), [f"{table.name}.parquet"], table.schema)


def locate_table(spark: SparkSession, folder: str, table: Table) -> TableSnapshot:
    snapshot = get_current_snapshot(
        spark, f"{folder}/{table.name}", get_raw_extract_snapshot(folder, table)
    )
    if snapshot is None:
        raise LookupError(f"Table {table.name} in {folder} is dropped")
    return snapshot


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table's latest version, falling back to its raw extract with the declared schema."""
    return locate_table(spark, folder, table).scan(spark)


def make_table_reader(spark: SparkSession, folder: str) -> TableReader:
    """Return a reader that lazily loads tables from ``folder`` and memoizes the DataFrames."""
    return cache(partial(read_table, spark, folder))


def read_tables(
    spark: SparkSession, folder: str, tables: Iterable[Table]
) -> dict[str, DataFrame]:
    return {table.name: read_table(spark, folder, table) for table in tables}


def read_region_fields(
    spark: SparkSession, folder: str, *field_names: str
) -> DataFrame:
    """Read only the nested table's key, its ``PART_COLUMNS`` and the named fields at any depth.

    Spark does not prune nested columns through two levels of arrays, so without an explicitly
    pruned schema a sum of quantities would also read every product name.
    """
    snapshot = locate_table(spark, folder, REGION_OBJECTS)
    pruned_schema = prune_nested_type(
        snapshot.schema, {REGION_OBJECTS.key, *PART_COLUMNS, *field_names}
    )
    return replace(snapshot, schema=pruned_schema).scan(spark)


def read_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the region objects with all nested fields."""
    return read_region_fields(spark, folder, *REGION_OBJECTS.columns)


def read_snapshot_stream(
    spark: SparkSession, snapshot: TableSnapshot, files_per_batch: int
) -> DataFrame:
    """Read a snapshot as a file stream, with at most ``files_per_batch`` files per micro-batch."""
    path = snapshot.pattern
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(snapshot.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame of literals with known size, without starting Python workers."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
