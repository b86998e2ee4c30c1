"""Jobs that materialize a star schema summary, then return or query the stored table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tillhouse.jobs import job
from tillhouse.operators.dimensional import Star, order_dimension_columns
from tillhouse.operators.joins import union_all
from tillhouse.operators.lattice import get_grain_columns
from tillhouse.operators.profiling import distinct_sketch
from tillhouse.plans.star.reports import sales_measures
from tillhouse.plans.summaries.definitions import (
    BASE_SUMMARIES,
    CATEGORY_REGION,
    SUMMARY_PREFIX,
    REGION_MONTH,
    YEAR_CATEGORY,
    Summary,
    refresh_summaries,
    refresh_summary,
    refresh_statistics,
    summary_measures,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.derived import DerivedTable, DerivedTableKind
from tillhouse.sources.joblog import JobLog
from tillhouse.sources.readers import TableReader, make_table_reader
from tillhouse.sources.tables import DIM_CALENDAR, DIM_STORE, FACT_SALES, STAR_TABLES
from tillhouse.sources.warehouse import Warehouse

FACTS_SOURCE = "facts"
CUBE_KEYS = ["year_no", "category_name", "region_name"]
SKETCH_KEYS = ["region_name", "year_no", "month_no"]

# Maps each grain to its source summary and grouping keys. The last key becomes the member column.
GRAINS = {
    "year_category": (YEAR_CATEGORY, ("year_no", "category_name")),
    "category": (YEAR_CATEGORY, ("category_name",)),
    "year_region": (REGION_MONTH, ("year_no", "region_name")),
    "region": (REGION_MONTH, ("region_name",)),
}

# The base summaries restricted to facts with a matching day, product and store. Grand totals are
# the same whether a query reads either summary or those facts directly.
COMPLETE_SUMMARIES = {
    summary.name.removeprefix(SUMMARY_PREFIX): Summary(
        f"{summary.name}_complete", summary.keys, True
    )
    for summary in BASE_SUMMARIES
}
DEFAULT_REQUESTS = (
    "year_no,category_name",
    "year_no",
    "month_no,region_name",
    "category_name,region_name",
    "quarter_no,country_name",
)


def _build_sales_cube(read: TableReader) -> DataFrame:
    measures = sales_measures()
    base_totals = Star.of(read).totals(CUBE_KEYS, measures)
    sums = (F.sum(name).alias(name) for name in measures)
    cube = base_totals.cube(*CUBE_KEYS).agg(
        *sums, grouping_id().cast("int").alias("rolled_up")
    )
    return cube.select("rolled_up", *CUBE_KEYS, *measures)


def _build_product_sketches(read: TableReader) -> DataFrame:
    sale_lines = (
        Star.of(read).where(col("product_id").isNotNull()).rows_with(*SKETCH_KEYS)
    )
    return sale_lines.groupBy(*SKETCH_KEYS).agg(
        count("*").alias("cnt_rows"),
        distinct_sketch(col("product_id")).alias("products"),
    )


SALES_CUBE = DerivedTable(
    "sales_cube", DerivedTableKind.SUMMARY, STAR_TABLES, _build_sales_cube
)
PRODUCT_SKETCHES = DerivedTable(
    "summary_product_sketches",
    DerivedTableKind.SUMMARY,
    [FACT_SALES, DIM_CALENDAR, DIM_STORE],
    _build_product_sketches,
)


def _write_missing_summaries(
    warehouse: Warehouse, summaries: Iterable[Summary], load_star: Callable[[], Star]
) -> None:
    """Materialize any missing summaries. If none are missing, the fact files are never listed."""
    missing = [summary for summary in summaries if not warehouse.has(summary.name)]
    run_concurrently(
        warehouse.spark,
        lambda summary: summary.refresh(warehouse, load_star()),
        missing,
    )


@job
def summary_year_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize sales by year and category for downstream reports."""
    return YEAR_CATEGORY.refresh(
        Warehouse(spark, output_dir), Star.read(spark, data_dir)
    )


@job
def summary_region_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize sales by year, month and region for downstream reports."""
    return REGION_MONTH.refresh(
        Warehouse(spark, output_dir), Star.read(spark, data_dir)
    )


@job
def summary_category_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh all summaries and return the joined category and region summary.

    Each year, category and region combination appears once per month. Do not sum the measures.
    """
    warehouse = Warehouse(spark, output_dir)
    refresh_summaries(warehouse, Star.read(spark, data_dir))
    return warehouse.read(CATEGORY_REGION.name)


@job
def refresh_one_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    name: str = "region_month",
) -> DataFrame:
    """Refresh one summary, such as ``year_category`` or ``category_region``, and its statistics.

    Other summaries are left unchanged, and the elapsed time is written to the job log. Returns
    the summary's new column statistics.
    """
    warehouse = Warehouse(spark, output_dir)
    log = JobLog(warehouse, "refresh_one_summary")
    refresh_summary(warehouse, Star.read(spark, data_dir), SUMMARY_PREFIX + name, log)
    return refresh_statistics(warehouse, SUMMARY_PREFIX + name)


@job
def answer_named_grain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    requests: Sequence[str] = DEFAULT_REQUESTS,
) -> DataFrame:
    """Aggregate sales for each request, given as a comma-separated list of dimension columns.

    A result's ``source`` is the first stored summary that covers its columns, or else the facts.
    Only facts with a matching day, product and store are included. Summaries missing from
    ``output_dir`` are materialized first and are then included in later full refreshes.
    """
    grains = {request: get_grain_columns(request) for request in requests}
    columns = order_dimension_columns(get_grain_columns(*requests))
    warehouse = Warehouse(spark, output_dir)

    def load_star() -> Star:
        return replace(Star.read(spark, data_dir), complete=True)

    def query_grain(keys: list[str]) -> DataFrame:
        for source, summary in COMPLETE_SUMMARIES.items():
            if set(keys) <= set(summary.keys):
                return summary.answer(warehouse, keys).withColumn("source", lit(source))
        return (
            load_star()
            .totals(keys, summary_measures())
            .withColumn("source", lit(FACTS_SOURCE))
        )

    _write_missing_summaries(warehouse, COMPLETE_SUMMARIES.values(), load_star)
    results = (
        query_grain(keys).withColumn("grain", lit(grain))
        for grain, keys in grains.items()
    )
    return union_all(results).select("grain", *columns, "source", *summary_measures())


@job
def answer_from_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute four reports using only the two base summaries.

    Summaries missing from ``output_dir`` are materialized first. Existing ones are not refreshed.
    """
    warehouse = Warehouse(spark, output_dir)
    _write_missing_summaries(
        warehouse, BASE_SUMMARIES, lambda: Star.read(spark, data_dir)
    )
    return union_all(
        summary.answer(warehouse, keys)
        .withColumnRenamed(keys[-1], "member")
        .select(lit(grain).alias("grain"), "*")
        for grain, (summary, keys) in GRAINS.items()
    )


@job
def sales_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize a sales cube by year, category and region, including all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up columns: 4 for year, 2 for category, 1 for region.
    """
    return SALES_CUBE.store(
        Warehouse(spark, output_dir), make_table_reader(spark, data_dir)
    )


@job
def distinct_products_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct products sold by region (depth 1), year (2) and month (3).

    Distinct counts are not additive, so the summary stores a bounded-size HyperLogLog sketch per
    region and month, and every depth is computed by merging those sketches.
    """
    keys = SKETCH_KEYS
    sketches = PRODUCT_SKETCHES.store(
        Warehouse(spark, output_dir), make_table_reader(spark, data_dir)
    )
    estimates = sketches.groupingSets([keys[:1], keys[:2], keys], *keys).agg(
        (len(keys) - bit_count(grouping_id())).alias("depth"),
        F.sum("cnt_rows").alias("cnt_rows"),
        hll_sketch_estimate(hll_union_agg("products")).alias("approx_products"),
    )
    return estimates.select("depth", *keys, "cnt_rows", "approx_products")
