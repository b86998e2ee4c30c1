"""Publish tables to the session catalog, which stores their bucketing metadata."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tillhouse.session import run_concurrently
from tillhouse.sources.schema import Table
from tillhouse.sources.warehouse import Warehouse


class Buckets(NamedTuple):
    """Hash bucketing on a column. Tables with the same spec join on it without a shuffle."""

    column: str
    number: int

    def writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalance by bucket ID so small buckets get one file and skewed ones are split across tasks.
        bucket_id = pmod(F.hash(self.column), lit(self.number))
        rebalanced_df = (
            df.withColumn("_bucket", bucket_id)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
        return rebalanced_df.write.bucketBy(self.number, self.column).sortBy(
            self.column
        )


class PublishedDatabase:
    """A database accessible by ``name`` from any session that shares the catalog."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(f"{name!r} is no plain name for a database")
        self.spark, self.name = spark, name

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{name}")

    def forget_cached(self, tables: Iterable[Table]) -> None:
        """Invalidate this session's table caches to pick up versions published by any session."""
        for table in tables:
            self.spark.catalog.refreshTable(f"{self.name}.{table.name}")

    def replace(
        self,
        warehouse: Warehouse,
        tables: Mapping[Table, DataFrame],
        bucket_spec: Buckets,
    ) -> None:
        """Write tables to a warehouse and register them, bucketing those with the bucket column.

        Catalog entries are swapped only after all tables are staged. No data files are deleted.
        """
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION :folder",
            {"folder": warehouse.folder},
        )
        qualified_names = {table: f"{self.name}.{table.name}" for table in tables}
        for qualified_name in qualified_names.values():
            self._require_external(qualified_name, f"{qualified_name}_incoming")
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}_incoming")

        def stage_table(table: Table) -> None:
            df = tables[table]
            writer = (
                bucket_spec.writer(df) if bucket_spec.column in df.columns else df.write
            )
            with warehouse.replacing(table.name, df.schema) as path:
                writer.saveAsTable(
                    f"{qualified_names[table]}_incoming", "parquet", path=path
                )

        run_concurrently(self.spark, stage_table, tables)
        for table, qualified_name in qualified_names.items():
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
            self.spark.sql(
                f"ALTER TABLE {qualified_name}_incoming RENAME TO {qualified_name}"
            )
            self.spark.sql(
                f"COMMENT ON TABLE {qualified_name} IS :comment",
                {"comment": table.comment},
            )

    def _require_external(self, *qualified_names: str) -> None:
        """Raise if an existing table is not external, since dropping it could delete its data."""
        for qualified_name in filter(self.spark.catalog.tableExists, qualified_names):
            if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} is in the way, and is not a published table"
                )
