"""Cascade table refreshes and drops to downstream tables in the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import job
from tillhouse.sources.derived import (
    get_derived_tables,
    drop_tables_cascade,
    refresh_dependents,
)
from tillhouse.sources.readers import literal_rows
from tillhouse.sources.tables import ALL_TABLES, FACT_SALES
from tillhouse.sources.warehouse import Warehouse


def _validate_table_names(tables: Sequence[str]) -> Sequence[str]:
    if (
        unknown := set(tables)
        - {table.name for table in ALL_TABLES}
        - set(get_derived_tables())
    ):
        raise ValueError(f"No job stores the tables {sorted(unknown)}")
    return tables


def _build_refresh_timings(
    spark: SparkSession, durations: Mapping[str, float | None]
) -> DataFrame:
    rows = [
        (position, name, "dropped" if seconds is None else "refreshed", seconds)
        for position, (name, seconds) in enumerate(durations.items(), 1)
    ]
    schema = "turn_no int, table_name string, action string, seconds double"
    return literal_rows(spark, rows, schema)


@job
def refresh_after_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = (FACT_SALES.name,),
) -> DataFrame:
    """Refresh every summary, copy, index and report in ``output_dir`` that depends on ``tables``.

    Tables are recomputed in dependency order, reading inputs from ``output_dir`` and falling back
    to ``data_dir``. No other tables are written. Returns the actions in execution order with their
    elapsed seconds.
    """
    warehouse = Warehouse(spark, output_dir)
    read = warehouse.tables(at_first=data_dir)
    return _build_refresh_timings(
        spark, refresh_dependents(warehouse, _validate_table_names(tables), read)
    )


@job
def drop_tables(
    spark: SparkSession, warehouse_dir: str, *, tables: Sequence[str] = ()
) -> DataFrame:
    """Drop the given warehouse tables and all their downstream tables, dependents first.

    Missing tables are ignored, and no files are deleted. Returns the dropped tables in order.
    """
    dropped = drop_tables_cascade(
        Warehouse(spark, warehouse_dir), _validate_table_names(tables)
    )
    return _build_refresh_timings(spark, dict.fromkeys(dropped))
