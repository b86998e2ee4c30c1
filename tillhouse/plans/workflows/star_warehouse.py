"""End-to-end star schema warehouse build, from raw extracts to reports with audit columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.labels import audit_columns
from tillhouse.functions.money import rounded_mean
from tillhouse.jobs import job
from tillhouse.operators.dimensional import Star
from tillhouse.operators.joins import union_all
from tillhouse.operators.profiling import column_statistics
from tillhouse.plans.layout.copies import write_sorted_copy
from tillhouse.plans.loading.extracts import load_tables, recreate_tables
from tillhouse.plans.quality.profiles import COLUMN_STATISTICS, volume_check
from tillhouse.plans.star.reports import sales_measures
from tillhouse.plans.summaries.definitions import YEAR_CATEGORY, refresh_summaries
from tillhouse.plans.workflows.steps import LoggedRun
from tillhouse.sources.derived import DerivedTable, DerivedTableKind
from tillhouse.sources.readers import TableReader, read_tables, make_table_reader
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import FACT_SALES, STAR_TABLES
from tillhouse.sources.warehouse import Warehouse


def stacked_reports(read: TableReader) -> DataFrame:
    """Union the three standard star schema reports, with string keys and audit columns.

    The year/category report comes from the stored summary. Every loaded fact has a match in each
    dimension, so the other two can share a single scan of the fact table.
    """
    by_year_df = read(YEAR_CATEGORY).withColumnRenamed("total_amount", "sum_amount")
    measures = sales_measures() | {"price_sum": F.sum("unit_price")}
    subtotals_df = materialize(
        Star.of(read).totals(["quarter_no", "store_name", "region_name"], measures)
    )
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    avg_price = rounded_mean("price_sum", "cnt_rows", 4).cast("decimal(16,4)")
    by_region_df = (
        subtotals_df.groupBy("region_name")
        .agg(*sum_exprs)
        .withColumn("avg_price", avg_price)
    )
    by_quarter_df = subtotals_df.groupBy("quarter_no", "store_name").agg(*sum_exprs)
    reports = {
        "year_category": (by_year_df, col("year_no"), col("category_name")),
        "region": (by_region_df, col("region_name"), lit("")),
        "quarter_store": (by_quarter_df, col("quarter_no"), col("store_name")),
    }
    combined_df = union_all(
        report_df.withColumns(
            {"report": lit(name), "key1": key1.cast("string"), "key2": key2}
        )
        for name, (report_df, key1, key2) in reports.items()
    ).select("report", "key1", "key2", "cnt_rows", "sum_amount", "sum_qty", "avg_price")
    return combined_df.withColumns(audit_columns())


STAR_REPORTS = DerivedTable(
    "star_reports",
    DerivedTableKind.REPORT,
    [*STAR_TABLES, YEAR_CATEGORY],
    stacked_reports,
)


def _store_statistics(warehouse: Warehouse) -> None:
    tables = read_tables(warehouse.spark, warehouse.folder, STAR_TABLES)
    COLUMN_STATISTICS.write(warehouse, column_statistics(tables))


def _write_lookup_copy(warehouse: Warehouse) -> None:
    write_sorted_copy(
        warehouse, FACT_SALES, warehouse.read(FACT_SALES.name), FACT_SALES.key
    )


@job
def star_warehouse_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the star schema and build statistics, volume report, sorted copy, summaries and reports.

    A failed step is logged as a warning and the remaining steps still run. Previous outputs are
    dropped first, so a step with a missing input fails instead of reading stale data. Every write
    overwrites a whole table, so the job is safe to rerun after an interruption. Returns the three
    stored reports.
    """
    warehouse = Warehouse(spark, output_dir, apart_from=data_dir)
    warehouse_dir = warehouse.folder
    with LoggedRun(warehouse, "star_warehouse_job", keep_going=True) as run:
        run.step("create_tables", lambda: recreate_tables(warehouse, STAR_TABLES))
        run.step("load", lambda: load_tables(warehouse, data_dir, STAR_TABLES))
        run.side_by_side(
            {
                "statistics": lambda: _store_statistics(warehouse),
                "volumes": lambda: volume_check(spark, warehouse_dir, warehouse_dir),
                "layout": lambda: _write_lookup_copy(warehouse),
                "summaries": lambda: refresh_summaries(
                    warehouse, Star.read(spark, warehouse_dir)
                ),
            }
        )
        run.step(
            "reports",
            lambda: STAR_REPORTS.store(
                warehouse, make_table_reader(spark, warehouse_dir)
            ),
        )
    return warehouse.read(STAR_REPORTS.name).drop(*audit_columns())
