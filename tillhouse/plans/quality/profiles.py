"""Row counts and column statistics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.labels import audit_columns
from tillhouse.jobs import job
from tillhouse.operators import profiling
from tillhouse.operators.joins import union_all
from tillhouse.operators.nesting import each_region, each_store, line_objects
from tillhouse.sources.derived import DerivedTable, DerivedTableKind
from tillhouse.sources.readers import (
    TableReader,
    read_region_fields,
    read_table,
    read_tables,
    make_table_reader,
)
from tillhouse.sources.tables import (
    AMOUNT,
    FACT_SALES,
    FLAT_TABLES,
    REGION_OBJECTS,
    SNOW_SALE,
    SNOWFLAKE_TABLES,
    STAR_TABLES,
)
from tillhouse.sources.warehouse import Warehouse

# Minimum row counts for the star schema to pass the volume check.
MINIMUM_FACT_ROWS = 100_000
MINIMUM_DIMENSION_ROWS = 20


def _build_volume_report(
    read: TableReader, fact_rows: int, dimension_rows: int
) -> DataFrame:
    min_rows = when(col("table_name") == FACT_SALES.name, fact_rows).otherwise(
        dimension_rows
    )
    status_columns = {
        "minimum_rows": min_rows.cast("bigint"),
        "status": when(col("row_count") >= min_rows, "met").otherwise("short"),
    }
    counts = profiling.count_rows({table.name: read(table) for table in STAR_TABLES})
    return counts.withColumns(status_columns | audit_columns())


VOLUME_REPORT = DerivedTable(
    "volume_report", DerivedTableKind.REPORT, STAR_TABLES, _build_volume_report
)
# Several jobs write these two, each from different tables, so they have no single build function.
COLUMN_STATISTICS = DerivedTable(
    "column_statistics", DerivedTableKind.REPORT, [*FLAT_TABLES, REGION_OBJECTS]
)
ROW_COUNTS = DerivedTable(
    "row_counts", DerivedTableKind.REPORT, [*SNOWFLAKE_TABLES, REGION_OBJECTS]
)


def read_nested_levels(
    spark: SparkSession, data_dir: str
) -> dict[str, list[DataFrame]]:
    """Read the nested table's regions, stores and lines, with one pruned scan per data type."""

    def read_level(
        extract_level: Callable[[DataFrame], DataFrame], *paths: str
    ) -> DataFrame:
        fields = (path.rpartition(".")[2] for path in paths)
        return extract_level(read_region_fields(spark, data_dir, *fields)).select(
            *paths
        )

    return {
        "region": [
            read_level(each_region, "region_id"),
            read_level(each_region, "r_name"),
        ],
        "store": [
            read_level(each_store, "store.store_id"),
            read_level(each_store, "store.s_name"),
        ],
        "line": [
            read_level(
                line_objects, "line.sale_id", "line.qty", "line.prod.product_id"
            ),
            read_level(line_objects, "line.sale_date"),
            read_level(line_objects, "line.prod.p_name"),
            read_level(line_objects, "line.prod.unit_price"),
        ],
    }


def write_nested_statistics(
    warehouse: Warehouse, flat: Mapping[str, DataFrame]
) -> None:
    """Write statistics and row counts for the warehouse's nested table and the ``flat`` tables."""
    levels = read_nested_levels(warehouse.spark, warehouse.folder)
    tables = {
        **flat,
        **{f"{REGION_OBJECTS.name}.{name}": dfs for name, dfs in levels.items()},
    }
    statistics = COLUMN_STATISTICS.write(warehouse, profiling.column_statistics(tables))
    ROW_COUNTS.write(warehouse, statistics.select("table_name", "row_count").distinct())


def _read_nested_collections(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Read the nested table and its two inner arrays, pruned to the fields needed for counting."""
    table_name = REGION_OBJECTS.name
    return {
        table_name: each_region(read_region_fields(spark, data_dir)),
        f"{table_name}.stores": each_store(
            read_region_fields(spark, data_dir, "store_id")
        ),
        f"{table_name}.lines": line_objects(read_region_fields(spark, data_dir, "qty")),
    }


@job
def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of all business tables and of both inner levels of the nested table."""
    flat_tables = read_tables(spark, data_dir, FLAT_TABLES)
    return profiling.count_rows(flat_tables | _read_nested_collections(spark, data_dir))


@job
def volume_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fact_rows: int = MINIMUM_FACT_ROWS,
    dimension_rows: int = MINIMUM_DIMENSION_ROWS,
) -> DataFrame:
    """Check each star table against its minimum row count and write a report with audit columns."""
    warehouse = Warehouse(spark, output_dir)
    read = make_table_reader(spark, data_dir)
    thresholds = {"fact_rows": fact_rows, "dimension_rows": dimension_rows}
    return (
        VOLUME_REPORT.store(warehouse, read, **thresholds)
        .drop(*audit_columns())
        .orderBy("table_name")
    )


@job
def profile_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stored: Sequence[str] = (),
) -> DataFrame:
    """Write exact statistics for every column of the star and snowflake schemas.

    If ``stored`` names tables in the ``data_dir`` warehouse, such as summaries, profile those instead.
    """
    tables = {name: Warehouse(spark, data_dir).read(name) for name in stored}
    statistics = profiling.column_statistics(
        tables or read_tables(spark, data_dir, FLAT_TABLES)
    )
    return COLUMN_STATISTICS.write(Warehouse(spark, output_dir), statistics)


@job
def profile_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every field at each level of the nested table."""
    statistics = profiling.column_statistics(read_nested_levels(spark, data_dir))
    return statistics.withColumnsRenamed(
        {"table_name": "level", "column_name": "field_name"}
    )


@job
def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column of the two sales tables, in one pass each."""
    return union_all(
        profiling.estimate_distinct_counts(df).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in read_tables(spark, data_dir, (FACT_SALES, SNOW_SALE)).items()
    )


@job
def amount_histogram_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 100-bin equi-height histogram for each of the four fact measures."""
    measures = ("quantity_sold", "unit_price", "discount_pct", "line_amount")
    facts = read_table(spark, data_dir, FACT_SALES)
    return profiling.estimate_percentiles(facts.select(*measures), AMOUNT)


@job
def frequent_keys_approx(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find the days, products and stores that account for at least ``share`` of the fact rows."""
    key_columns = [field.name for field in FACT_SALES.foreign_keys]
    return profiling.find_frequent_values(
        read_table(spark, data_dir, FACT_SALES).select(*key_columns), share
    )
