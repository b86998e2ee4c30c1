"""Snowflake workflow from raw extracts to nested region objects, with flat/nested reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillhouse.functions.dates import PERIOD_END, PERIOD_START, in_period
from tillhouse.functions.money import line_value, rounded_mean, total
from tillhouse.jobs import job
from tillhouse.operators.dimensional import Snowflake
from tillhouse.operators.joins import alias_columns, union_all
from tillhouse.operators.nesting import line_objects
from tillhouse.plans.loading.extracts import load_tables, recreate_tables
from tillhouse.plans.nested.upkeep import nest_sales
from tillhouse.plans.quality.profiles import write_nested_statistics
from tillhouse.plans.snowflake.reports import (
    DEFAULT_REGION_IDS,
    HIGH_VOLUME_UNITS,
    subset_measures,
)
from tillhouse.plans.workflows.steps import LoggedRun
from tillhouse.session import run_concurrently
from tillhouse.sources.derived import DerivedTable, DerivedTableKind
from tillhouse.sources.readers import read_region_fields, read_tables
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import REGION_OBJECTS, SNOWFLAKE_TABLES
from tillhouse.sources.warehouse import Warehouse

SHAPE_COMPARISON = DerivedTable(
    "shape_comparison", DerivedTableKind.REPORT, [*SNOWFLAKE_TABLES, REGION_OBJECTS]
)


def compare_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five regional reports from both the flat and the nested tables in ``folder``.

    All five are derived from a few per-region aggregates, so each representation is read once.
    """
    is_in_period = in_period(col("sale_date"), PERIOD_START, PERIOD_END)
    measures = subset_measures("qty", "unit_price") | {
        "total_value": total(line_value("unit_price", "qty")),
        "line_count": count("*"),
        "period_qty": F.sum(when(is_in_period, col("qty"))),
    }
    regions_df = read_region_fields(spark, folder, "qty", "sale_date", "unit_price")
    flattened_df = line_objects(regions_df).select("region_id", "line.*", "line.prod.*")
    region_totals = {
        "flat_value": Snowflake.read(spark, folder).totals(["region_id"], measures),
        "nested_value": flattened_df.groupBy("region_id").agg(*alias_columns(measures)),
    }
    metric_dfs = run_concurrently(
        spark,
        lambda name: _stack_report_metrics(materialize(region_totals[name]), name),
        region_totals,
    )
    value_cols = (F.max(name).alias(name) for name in region_totals)
    return union_all(metric_dfs).groupBy("measure", "region_id").agg(*value_cols)


def _stack_report_metrics(region_totals_df: DataFrame, value_column: str) -> DataFrame:
    """Unpivot the report metrics into rows of ``measure``, ``region_id`` and ``value_column``."""

    def unpivot_metrics(
        keys: Sequence[str], metrics: Mapping[str, Column]
    ) -> DataFrame:
        decimal_cols = (
            metric.cast("decimal(38,4)").alias(name) for name, metric in metrics.items()
        )
        return region_totals_df.select(*keys, *decimal_cols).unpivot(
            list(keys), None, "measure", value_column
        )

    def sum_default_regions(name: str) -> Column:
        return F.sum(when(col("region_id").isin(*DEFAULT_REGION_IDS), col(name)))

    regional_metrics = {
        "total_value": col("total_value"),
        "line_count": col("line_count"),
        "high_volume_qty": when(col("qty_sum") > HIGH_VOLUME_UNITS, col("qty_sum")),
    }
    overall_metrics = {
        "avg_qty": rounded_mean(
            sum_default_regions("qty_sum"), sum_default_regions("qty_count"), 4
        ),
        "sum_price": sum_default_regions("sum_price"),
        "period_qty": F.sum("period_qty"),
    }
    return union_all(
        [
            unpivot_metrics(["region_id"], regional_metrics).dropna(),
            unpivot_metrics([], overall_metrics),
        ]
    )


def _store_statistics(warehouse: Warehouse) -> None:
    flat_tables = read_tables(warehouse.spark, warehouse.folder, SNOWFLAKE_TABLES)
    write_nested_statistics(warehouse, flat_tables)


def _write_comparison(warehouse: Warehouse) -> None:
    comparison_df = SHAPE_COMPARISON.write(
        warehouse, compare_shapes(warehouse.spark, warehouse.folder)
    )
    if mismatch := comparison_df.where(
        ~col("flat_value").eqNullSafe(col("nested_value"))
    ).first():
        raise ValueError(f"The flat and the nested tables disagree: {mismatch}")


@job
def snowflake_nested_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the snowflake schema, nest it, and reconcile five reports across both representations.

    Raises ``StepFailed`` on the first failed step; a reconciliation mismatch counts as a failure.
    Every write overwrites a whole table, so the job is safe to rerun after an interruption.
    Returns each measure as computed from the flat tables and from the stored region objects.
    """
    warehouse = Warehouse(spark, output_dir, apart_from=data_dir)
    tables = SNOWFLAKE_TABLES
    with LoggedRun(warehouse, "snowflake_nested_job", keep_going=False) as run:
        run.step("create_tables", lambda: recreate_tables(warehouse, tables))
        run.step("load", lambda: load_tables(warehouse, data_dir, tables))
        run.step("nest", lambda: nest_sales(spark, warehouse.folder, warehouse.folder))
        run.step("statistics", lambda: _store_statistics(warehouse))
        run.step("compare", lambda: _write_comparison(warehouse))
    return warehouse.read(SHAPE_COMPARISON.name)
