"""End-to-end maintenance of the nested archive, with bounded row sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from tillhouse.functions import objects
from tillhouse.jobs import job
from tillhouse.operators.joins import union_all
from tillhouse.operators.nesting import explode_stores
from tillhouse.plans.nested.upkeep import merge_flat_sales
from tillhouse.plans.quality.profiles import write_nested_statistics
from tillhouse.plans.workflows.steps import LoggedRun
from tillhouse.sources.readers import read_region_fields
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def _compute_region_and_store_totals(regions: DataFrame) -> DataFrame:
    lines = col("store.lines")
    measures = {
        "line_count": objects.element_count(lines),
        "total_qty": objects.store_qty(lines),
        "total_value": objects.store_value(lines),
    }
    store_totals = materialize(
        explode_stores(regions, keep_empty=True)
        .groupBy(
            "region_id", "store.store_id", isnotnull("store_pos").alias("is_listed")
        )
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
    )
    region_totals = store_totals.groupBy(lit(1).alias("depth"), "region_id").agg(
        count("store_id").alias("store_count"),
        *(F.sum(name).alias(name) for name in measures),
    )
    store_level_columns = {
        "depth": lit(2),
        "store_count": isnotnull("store_id").cast("bigint"),
    }
    all_totals = union_all(
        [
            region_totals,
            store_totals.where("is_listed").withColumns(store_level_columns),
        ]
    )
    return all_totals.select("depth", "region_id", "store_id", "store_count", *measures)


@job
def nested_archive_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lines_per_row: int = 100,
) -> DataFrame:
    """Merge the flat sales into the archive, reprice it, and write it with its statistics.

    The archive is read from ``output_dir``, or from ``data_dir`` on the first run. It is replaced
    in a single write, so an interrupted job is safe to retry. Returns totals from the stored table
    for each region (``depth`` 1) and each store id within it (``depth`` 2).
    """
    warehouse = Warehouse(spark, output_dir)

    def merge_and_reprice() -> None:
        merge_flat_sales(warehouse, data_dir, lines_per_row, reprice=True)

    with LoggedRun(warehouse, "nested_archive_job", keep_going=False) as run:
        run.step("merge_and_reprice", merge_and_reprice)
        run.step("statistics", lambda: write_nested_statistics(warehouse, flat={}))
    regions = read_region_fields(
        spark, warehouse.folder, "store_id", "qty", "unit_price"
    )
    return _compute_region_and_store_totals(regions)
