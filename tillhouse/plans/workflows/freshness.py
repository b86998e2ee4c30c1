"""Detect stale summaries, copies and indexes by reconciling them with their sources.

Only table contents are compared, so no change tracking is needed. Rewriting a source with the same
rows makes nothing stale, and a table corrupted by a manual edit is detected like any other.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, xxhash64

from tillhouse.jobs import job
from tillhouse.operators.differences import COUNT_DELTA, diff_rows
from tillhouse.session import run_concurrently
from tillhouse.sources.derived import (
    DerivedTable,
    DerivedTableKind,
    get_downstream_tables,
    refresh_tables,
    filter_materialized,
)
from tillhouse.sources.joblog import JobLog
from tillhouse.sources.readers import TableReader, literal_rows
from tillhouse.sources.schema import Table
from tillhouse.sources.scratch import materialize, short_lived_scratch
from tillhouse.sources.tables import ALL_TABLES, FLAT_TABLES
from tillhouse.sources.warehouse import Warehouse

AUDITED_KINDS = (
    DerivedTableKind.SUMMARY,
    DerivedTableKind.COPY,
    DerivedTableKind.INDEX,
)
# Rows are hashed into this many buckets. Only buckets with mismatched checksums are shuffled.
NUM_CHECKSUM_BUCKETS = 1 << 14
DRIFT_SCHEMA = """table_name string, stored_rows bigint, missing_rows bigint, surplus_rows bigint,
    status string"""


class Drift(NamedTuple):
    """Counts of rows stored, and rows a refresh would add and remove. An update counts as both."""

    stored_rows: int
    missing_rows: int
    surplus_rows: int

    @property
    def is_stale(self) -> bool:
        return bool(self.missing_rows or self.surplus_rows)


def measure_drift(stored: DataFrame, expected: DataFrame) -> Drift:
    """Diff rows on the columns of ``expected``, counting duplicates, with null-safe equality."""
    bucket_id = pmod(xxhash64(*expected.columns), lit(NUM_CHECKSUM_BUCKETS))
    bucketed_dfs = (
        df.withColumn("_checksum_no", bucket_id) for df in (stored, expected)
    )
    diff_counts = (F.sum(greatest(sign * col(COUNT_DELTA), lit(0))) for sign in (1, -1))
    missing, surplus = (
        diff_rows(*bucketed_dfs, by=["_checksum_no"]).agg(*diff_counts).first()
    )
    return Drift(stored.count(), missing or 0, surplus or 0)


def audit_derived_tables(
    warehouse: Warehouse, read: TableReader
) -> dict[DerivedTable, Drift]:
    """Measure the drift of every materialized summary, copy and index, in dependency order.

    A table built on other derived tables is checked against their expected contents rather than
    their stored contents. A table that only changes the physical layout of a flat table is
    compared directly with that source, without sorting it.
    """

    @cache
    def compute_expected(table: DerivedTable) -> DataFrame:
        if layout_source := _get_layout_source(warehouse, table):
            return read(layout_source)
        return materialize(table.recipe(read_input, **table.settings(warehouse)))

    def read_input(source: Table | DerivedTable) -> DataFrame:
        return (
            compute_expected(source)
            if isinstance(source, DerivedTable)
            else read(source)
        )

    derived_tables = get_downstream_tables([table.name for table in ALL_TABLES])
    tables = filter_materialized(
        warehouse, [table for table in derived_tables if table.kind in AUDITED_KINDS]
    )
    with short_lived_scratch(warehouse.spark):
        pairs = [
            (warehouse.read(table.name), compute_expected(table)) for table in tables
        ]
        drifts = run_concurrently(
            warehouse.spark, lambda pair: measure_drift(*pair), pairs
        )
    return dict(zip(tables, drifts, strict=True))


def _get_layout_source(warehouse: Warehouse, table: DerivedTable) -> Table | None:
    """Return a derived table's sole input if it is flat and all its columns are retained."""
    source = next(
        (
            flat_table
            for flat_table in FLAT_TABLES
            if table.inputs == (flat_table.name,)
        ),
        None,
    )
    has_all_columns = source and set(source.columns) <= set(
        warehouse.schema(table.name).names
    )
    return source if has_all_columns else None


def _refresh_with_reports(
    warehouse: Warehouse, stale_tables: Collection[DerivedTable], read: TableReader
) -> None:
    dependents = filter_materialized(
        warehouse, get_downstream_tables([table.name for table in stale_tables])
    )
    reports = [
        table
        for table in dependents
        if table.kind == DerivedTableKind.REPORT and table.recipe
    ]
    refresh_tables(
        warehouse,
        [*stale_tables, *reports],
        read,
        JobLog(warehouse, "find_stale_tables"),
    )


@job
def find_stale_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    action: str = "report",
) -> DataFrame:
    """Report which summaries, copies and indexes in ``output_dir`` are stale, and by how many rows.

    Sources are read from ``output_dir``, falling back to ``data_dir``. With ``action`` "report",
    no tables are written. With "refresh", only the stale tables and their downstream reports are
    rebuilt, in dependency order; an interrupted run is safe to retry. Returns one row per table,
    with the pre-refresh counts and a ``status`` of fresh, stale or refreshed. Sketches of the same
    values may serialize differently, so a summary of sketches can be falsely reported as stale.
    """
    if action not in ("report", "refresh"):
        raise ValueError(f"The action must be report or refresh, not {action}")
    warehouse = Warehouse(spark, output_dir)
    read = warehouse.tables(at_first=data_dir)
    drifts = audit_derived_tables(warehouse, read)
    stale_tables, stale_status = [
        table for table, drift in drifts.items() if drift.is_stale
    ], "stale"
    if stale_tables and action == "refresh":
        _refresh_with_reports(warehouse, stale_tables, read)
        stale_status = "refreshed"
    rows = [
        (table.name, *drift, stale_status if drift.is_stale else "fresh")
        for table, drift in drifts.items()
    ]
    return literal_rows(spark, rows, DRIFT_SCHEMA)
