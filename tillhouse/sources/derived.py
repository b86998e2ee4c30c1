"""Dependency graph (DAG) of derived tables and their inputs.

Each derived table is declared once, next to the job that writes it, with its inputs and build
function. These declarations alone determine staleness, cascading drops and execution order.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from enum import StrEnum, auto
from graphlib import TopologicalSorter
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.jobs import import_jobs
from tillhouse.session import run_concurrently
from tillhouse.sources.joblog import JobLog
from tillhouse.sources.readers import TableReader
from tillhouse.sources.schema import Table
from tillhouse.sources.warehouse import Warehouse

_declared: dict[str, DerivedTable] = {}


class DerivedTableKind(StrEnum):
    """Derived table type. ``RECORD`` tables, such as quarantines or stream state, are never stale."""

    SUMMARY = auto()
    COPY = auto()
    INDEX = auto()
    REPORT = auto()
    RECORD = auto()


class DerivedTable:
    """A table materialized from other tables. Instantiating one registers it in the DAG.

    ``recipe`` is the build function. It takes a reader restricted to the declared ``inputs``, plus
    any settings as keyword arguments, and returns a DataFrame. Settings are persisted with the
    table, so a refresh reuses those of the last job run.
    """

    def __init__(
        self,
        name: str,
        kind: DerivedTableKind,
        inputs: Iterable[Table | DerivedTable],
        recipe: Callable[..., DataFrame] | None = None,
        partition_by: str | None = None,
        options: Mapping[str, object] | None = None,
    ) -> None:
        self.name = name
        self.kind = kind
        self.recipe = recipe
        self.inputs = tuple(source.name for source in inputs)
        self._partition_by = partition_by
        self._options = options
        if _declared.setdefault(name, self) is not self:
            raise ValueError(f"Table {name} is declared twice")

    def store(
        self, warehouse: Warehouse, read: TableReader, **settings: Any
    ) -> DataFrame:
        """Rebuild and overwrite the table. Derived inputs are read as stored, without a refresh."""

        def read_input(source: Table | DerivedTable) -> DataFrame:
            if source.name not in self.inputs:
                raise LookupError(
                    f"{source.name} is not a declared input of {self.name}"
                )
            return (
                warehouse.read(source.name)
                if isinstance(source, DerivedTable)
                else read(source)
            )

        return self.write(warehouse, self.recipe(read_input, **settings), **settings)

    def write(
        self, warehouse: Warehouse, rows: DataFrame, **settings: Any
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame over the written data."""
        if settings:
            rows = rows.withMetadata(rows.columns[0], {self.name: json.dumps(settings)})
        return warehouse.write(self.name, rows, self._partition_by, self._options)

    def settings(self, warehouse: Warehouse) -> dict[str, Any]:
        """Return the table's persisted settings, or an empty dict if it is not materialized."""
        metadata = (
            warehouse.schema(self.name)[0].metadata if warehouse.has(self.name) else {}
        )
        return json.loads(metadata.get(self.name, "{}"))


def get_derived_tables() -> dict[str, DerivedTable]:
    """Return all registered derived tables by name, both built-in and user-defined."""
    import_jobs()
    return dict(_declared)


def get_downstream_tables(names: Collection[str]) -> list[DerivedTable]:
    """Return the direct and transitive dependents of the named tables, in topological order."""
    downstream: dict[str, DerivedTable] = {}
    for layer in _topological_layers():
        affected = {*names, *downstream}
        downstream |= {
            table.name: table for table in layer if affected.intersection(table.inputs)
        }
    return list(downstream.values())


def filter_materialized(
    warehouse: Warehouse, tables: Iterable[DerivedTable]
) -> list[DerivedTable]:
    known_names = set(warehouse.entries())
    return [
        table
        for table in tables
        if table.name in known_names and warehouse.has(table.name)
    ]


def refresh_tables(
    warehouse: Warehouse,
    tables: Collection[DerivedTable],
    read: TableReader,
    job_log: JobLog,
) -> dict[str, float]:
    """Recompute tables in topological order, running independent ones concurrently.

    Logs and returns each table's duration in seconds. Every write atomically replaces a whole
    table, so an interrupted refresh is safe to rerun.
    """

    def refresh_table(table: DerivedTable) -> tuple[str, float]:
        start_time = time.perf_counter()
        table.store(warehouse, read, **table.settings(warehouse))
        elapsed_seconds = time.perf_counter() - start_time
        job_log.record(table.name, "succeeded", elapsed_seconds)
        return table.name, elapsed_seconds

    durations = {}
    for layer in _topological_layers():
        durations.update(
            run_concurrently(
                warehouse.spark, refresh_table, filter(tables.__contains__, layer)
            )
        )
    return durations


def refresh_dependents(
    warehouse: Warehouse, changed_names: Collection[str], read: TableReader
) -> dict[str, float | None]:
    """Refresh only the materialized tables downstream of ``changed_names``.

    Returns each table's duration in seconds, in processing order. A stale table without a build
    function is dropped and maps to None.
    """
    dependents = filter_materialized(warehouse, get_downstream_tables(changed_names))
    stale_tables = [
        table for table in dependents if table.kind != DerivedTableKind.RECORD
    ]
    dropped_names = drop_tables_cascade(
        warehouse, [table.name for table in stale_tables if not table.recipe]
    )
    tables_to_refresh = [
        table for table in stale_tables if table.name not in dropped_names
    ]
    job_log = JobLog(warehouse, "refresh_dependents")
    return dict.fromkeys(dropped_names) | refresh_tables(
        warehouse, tables_to_refresh, read, job_log
    )


def drop_downstream_tables(warehouse: Warehouse, sources: Iterable[Table]) -> list[str]:
    """Drop the dependents of tables about to be overwritten, keeping ``sources`` themselves."""
    return _drop_downstream_tables(warehouse, [table.name for table in sources])


def drop_tables_cascade(warehouse: Warehouse, names: Collection[str]) -> list[str]:
    """Drop tables and all their dependents, and return the dropped names in order.

    Dependents are dropped first, so an interrupted drop leaves no orphaned tables and is safe to
    rerun. Missing tables are ignored.
    """
    return _drop_downstream_tables(warehouse, names) + warehouse.drop(*names)


def _drop_downstream_tables(warehouse: Warehouse, names: Collection[str]) -> list[str]:
    known_names = set(warehouse.entries())
    names_to_drop = (table.name for table in reversed(get_downstream_tables(names)))
    return warehouse.drop(*filter(known_names.__contains__, names_to_drop))


def _topological_layers() -> Iterator[list[DerivedTable]]:
    """Yield the DAG in topologically sorted layers, each depending only on earlier layers."""
    tables = get_derived_tables()
    sorter = TopologicalSorter({name: table.inputs for name, table in tables.items()})
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [tables[name] for name in sorted(ready) if name in tables]
        sorter.done(*ready)
