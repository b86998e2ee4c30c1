"""Test helpers for writing small input tables and comparing results."""

from __future__ import annotations

import io
import json
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.jobs import Job, get_equivalent_sql
from tillhouse.sources.tables import ALL_TABLES

TABLES = {table.name: table for table in ALL_TABLES}


def write_tables(folder: Path | str, **tables: Iterable[Sequence]) -> str:
    """Append the given rows to each named table as one Parquet file, and return the folder."""
    for name, rows in tables.items():
        table, path = TABLES[name], Path(folder) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(table.columns, row, strict=True)) for row in rows]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
        pq.write_table(
            arrow_table, path / f"part-{len(list(path.iterdir())):03d}.parquet"
        )
    return str(folder)


def list_data_files(folder: Path | str, table_name: str) -> list[Path]:
    """List a table's data files from its latest manifest, or from its extract if it has no manifest."""
    table_dir = Path(folder) / table_name
    extract_path = Path(folder) / f"{table_name}.parquet"
    locations = [extract_path]
    if manifest_paths := sorted(table_dir.glob("*/_table.json")):
        manifest = json.loads(manifest_paths[-1].read_text())
        locations = [table_dir / part for part in manifest["parts"]] if manifest else []
    candidates = (
        path
        for location in locations
        for path in (location, *location.rglob("*.parquet"))
    )
    return sorted(filter(Path.is_file, candidates))


def query(folder: Path | str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a folder."""
    with duckdb.connect() as connection:
        for name in {path.stem for path in Path(folder).iterdir() if path.stem in sql}:
            if files := [str(path) for path in list_data_files(folder, name)]:
                connection.read_parquet(files, hive_partitioning=False).create_view(
                    name
                )
        return connection.sql(sql).to_arrow_table()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return flat rows as sorted tuples, nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Only floats use a tolerance."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    left, right = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert left == right, f"{left} != {right}"
    left, right = map(rows_of, tables)
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    for actual_row, expected_row in zip(left, right):
        approx_row = tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, job: Job, folder: Path | str) -> None:
    assert_results_equal(result, query(folder, get_equivalent_sql(job)))


def get_query_plan(result: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows, and an accumulator incremented for every row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def count_scanned_rows(df: DataFrame) -> int:
    """Run a filtered scan and return the number of rows read after row group pruning."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_rows_per_task(result: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the result's final stage."""
    counts_df = (
        result.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return [count for _, count in counts_df.collect()]
