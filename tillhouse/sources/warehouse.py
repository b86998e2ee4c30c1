"""A directory of versioned Parquet tables that stores job output."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from tillhouse.session import run_concurrently, force_full_parallelism
from tillhouse.sources import files
from tillhouse.sources.readers import TableReader, read_table
from tillhouse.sources.schema import Table
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.versions import (
    VERSION_PREFIX,
    TableSnapshot,
    get_current_snapshot,
    make_current,
    new_version_path,
)

# Spark decodes thousands of rows per batch, which with long arrays is an entire row group. These
# options keep row groups small and make Parquet check their size every few rows.
NESTED_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 4,
    "parquet.page.size.row.check.max": 64,
}


class Warehouse:
    """Named tables under one directory, which can also serve as the input of any job.

    Overwriting or dropping a table never deletes files, so an interrupted job loses no data and a
    table can be recomputed from itself. Without a ``folder``, tables are written to scratch space
    and last for the lifetime of the application. A job whose outputs must not shadow inputs with
    the same names passes its input directory as ``apart_from``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        apart_from: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, str(folder or new_scratch_path(spark)))
        self._may_be_in_catalog = bool(folder)
        if (
            folder
            and apart_from
            and self.folder == files.qualify_path(spark, str(apart_from))
        ):
            raise ValueError(
                f"This job cannot write into its input folder {self.folder}"
            )

    @cached_property
    def database(self) -> str:
        """The catalog database in which ``create`` registers this warehouse's tables."""
        return f"tillhouse_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"

    def has(self, name: str) -> bool:
        snapshot = self._contents(name)
        return snapshot is not None and snapshot.basis is None

    def names(self) -> list[str]:
        """List the names of all readable tables."""
        return list(filter(self.has, self.entries()))

    def entries(self) -> list[str]:
        """List all tables and job states ever written to this warehouse, including dropped ones."""
        return sorted({path.split("/")[-2] for path in self._version_paths()})

    def read(self, name: str) -> DataFrame:
        return self._existing(name).scan(self.spark)

    def schema(self, name: str) -> StructType:
        return self._existing(name).schema

    def home_of(self, name: str, at_first: str) -> str:
        """Return the warehouse directory if it contains the table, otherwise ``at_first``."""
        return self.folder if self.has(name) else at_first

    def tables(self, at_first: str) -> TableReader:
        """Return a reader that loads tables from this warehouse, falling back to ``at_first``."""
        return lambda table: read_table(
            self.spark, self.home_of(table.name, at_first), table
        )

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        options: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Overwrite a table and read it back. ``options`` are passed to the Parquet writer."""
        return self._add_version(name, rows, partition_by, kept=[], options=options)

    @contextmanager
    def replacing(self, name: str, schema: StructType) -> Iterator[str]:
        """Yield a new version path, then overwrite the table with the Parquet files written there."""
        root = f"{self.folder}/{name}"
        path = new_version_path(self.spark, root)
        yield path
        self._commit(
            name,
            path,
            TableSnapshot(root, [path.rpartition("/")[2]], schema.toNullable()),
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        written_dfs = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs, strict=True))

    def read_or_start(self, name: str, initial_df: DataFrame) -> DataFrame:
        """Read a table, initializing it from ``initial_df`` if it does not exist."""
        return self.read(name) if self.has(name) else self.write(name, initial_df)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to an unpartitioned table and return the full table.

        The rows are committed atomically as a new part when the version's metadata file is written.
        Existing files are not moved or rewritten, and an interrupted append has no effect.
        """
        snapshot = self._unpartitioned(name)
        path = new_version_path(self.spark, snapshot.root)
        _write_files(rows.to(snapshot.schema), path, partition_by=None)
        parts = [*snapshot.parts, path.removeprefix(f"{snapshot.root}/")]
        return self._commit(name, path, replace(snapshot, parts=parts))

    def state(self, name: str) -> str:
        """Return the state directory of an incremental job."""
        return self._existing(name).paths[0]

    def state_from(self, name: str, basis: Sequence[str]) -> str:
        """Return a job's state directory if it was computed from ``basis``, otherwise a new one."""
        snapshot = self._contents(name)
        if snapshot and snapshot.basis == list(basis):
            return snapshot.paths[0]
        root = f"{self.folder}/{name}"
        path = new_version_path(self.spark, root)
        parts = [path.removeprefix(f"{root}/")]
        make_current(
            self.spark,
            path,
            TableSnapshot(root, parts, StructType(), basis=list(basis)),
        )
        return path

    def replace_partitions(
        self, name: str, partition_values: Iterable[object], rows: DataFrame
    ) -> DataFrame:
        """Atomically overwrite the given numeric or date partitions and return the full table.

        All ``rows`` must belong to those partitions. A partition that receives no rows is emptied.
        """
        snapshot = self._existing(name)
        partition_col = snapshot.partition_by
        replaced_suffixes = tuple(
            f"/{partition_col}={value}" for value in partition_values
        )
        retained_paths = [
            path
            for path in snapshot.partitions(self.spark)
            if not path.endswith(replaced_suffixes)
        ]
        return self._add_version(name, rows, partition_col, retained_paths)

    def create(self, table: Table) -> None:
        """Register an empty table with its schema and comment in the session catalog for SQL access.

        Subsequent writes keep the catalog entry in sync. If the table has multiple parts, the entry
        is a view over all of them, which supports queries but not inserts.
        """
        empty_dir = new_version_path(self.spark, f"{self.folder}/{table.name}")
        files.make_directory(self.spark, empty_dir)
        self._may_be_in_catalog = True
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :folder",
            {"folder": self.folder},
        )
        columns_ddl = ", ".join(field.ddl for field in table.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.database}.{table.name} ({columns_ddl}) "
            "USING parquet COMMENT :comment LOCATION :path",
            {"comment": table.comment, "path": empty_dir},
        )

    def drop(self, *names: str) -> list[str]:
        """Drop tables in the given order, skipping missing ones, and return the dropped names."""
        dropped = []
        for name in names:
            if self._in_catalog(name):
                self._drop_from_catalog(name)
            if snapshot := self._contents(name):
                make_current(
                    self.spark, new_version_path(self.spark, snapshot.root), None
                )
                dropped.append(name)
        return dropped

    def superseded(self) -> list[str]:
        """List unreferenced version directories, which can be deleted while no job is running."""
        referenced_paths = {
            f"{snapshot.root}/{part.split('/')[0]}"
            for snapshot in filter(None, map(self._contents, self.entries()))
            for part in snapshot.parts
        }
        return [path for path in self._version_paths() if path not in referenced_paths]

    def _add_version(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None,
        kept: Sequence[str],
        options: Mapping[str, object] | None = None,
    ) -> DataFrame:
        root = f"{self.folder}/{name}"
        path = new_version_path(self.spark, root)
        _write_files(rows, path, partition_by, **options or {})
        parts = [part.removeprefix(f"{root}/") for part in (path, *kept)]
        snapshot = TableSnapshot(root, parts, rows.schema.toNullable(), partition_by)
        return self._commit(name, path, snapshot)

    def _commit(self, name: str, path: str, snapshot: TableSnapshot) -> DataFrame:
        make_current(self.spark, path, snapshot)
        if self._in_catalog(name):
            self._point_catalog_at(name, snapshot)
        return snapshot.scan(self.spark)

    def _version_paths(self) -> list[str]:
        return files.glob_paths(self.spark, f"{self.folder}/*/{VERSION_PREFIX}*")

    def _contents(self, name: str) -> TableSnapshot | None:
        return get_current_snapshot(self.spark, f"{self.folder}/{name}")

    def _existing(self, name: str) -> TableSnapshot:
        if snapshot := self._contents(name):
            return snapshot
        raise LookupError(f"No table {name} in {self.folder}")

    def _unpartitioned(self, name: str) -> TableSnapshot:
        snapshot = self._existing(name)
        if snapshot.partition_by:
            raise ValueError(
                f"Table {name} is partitioned; replace its partitions instead"
            )
        return snapshot

    def _in_catalog(self, name: str) -> bool:
        return self._may_be_in_catalog and self.spark.catalog.tableExists(
            f"{self.database}.{name}"
        )

    def _point_catalog_at(self, name: str, snapshot: TableSnapshot) -> None:
        qualified_name = f"{self.database}.{name}"
        catalog_entry = self.spark.catalog.getTable(qualified_name)
        if catalog_entry.tableType != "VIEW" and len(snapshot.parts) == 1:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION :path",
                {"path": snapshot.pattern},
            )
            return
        if catalog_entry.tableType != "VIEW":
            self._drop_from_catalog(name)
        comment = (catalog_entry.description or "").replace("'", "''")
        query = f"SELECT * FROM parquet.`{snapshot.pattern}`"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name} COMMENT '{comment}' AS {query}"
        )

    def _drop_from_catalog(self, name: str) -> None:
        qualified_name = f"{self.database}.{name}"
        is_view = self.spark.catalog.getTable(qualified_name).tableType == "VIEW"
        self.spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {qualified_name}")


def _write_files(
    rows: DataFrame, path: str, partition_by: str | None, **options: object
) -> None:
    # The metadata file marks a write as committed, so skip Spark's _SUCCESS marker.
    options |= {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    if any(isinstance(field.dataType, ArrayType) for field in rows.schema):
        options |= NESTED_WRITE_OPTIONS
    if partition_by:
        # Rebalancing writes one file per small partition and splits skewed ones across tasks.
        with force_full_parallelism(rows.sparkSession):
            writer = rows.hint("rebalance", partition_by).write.partitionBy(
                partition_by
            )
            writer.options(**options).parquet(path)
    else:
        rows.write.options(**options).parquet(path)
