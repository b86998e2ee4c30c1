"""Sorted and partitioned copies of the sales tables that let selective reads skip most data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, trunc

from tillhouse.functions.dates import (
    PERIOD_END,
    PERIOD_START,
    in_period,
    list_month_starts,
)
from tillhouse.jobs import job
from tillhouse.operators.dimensional import Star
from tillhouse.operators.joins import look_up, alias_columns, union_all
from tillhouse.operators.ordering import sort_with_skew_handling
from tillhouse.plans.star.reports import sales_measures
from tillhouse.session import run_concurrently, force_full_parallelism
from tillhouse.sources.bloom import bloom_filter_options
from tillhouse.sources.derived import DerivedTable, DerivedTableKind
from tillhouse.sources.readers import (
    TableReader,
    literal_rows,
    read_table,
    make_table_reader,
)
from tillhouse.sources.schema import Table
from tillhouse.sources.tables import DIM_CALENDAR, FACT_SALES, SNOW_SALE
from tillhouse.sources.warehouse import Warehouse

LOOKUP_COLUMNS = ("store_id", "product_id", "sale_date")
FACT_FOREIGN_KEYS = tuple(field.name for field in FACT_SALES.foreign_keys)
MONTH_COLUMN = "month_start"
MAX_LISTED_KEYS = 5_000


def _declare_sorted_copy(table: Table, column: str) -> DerivedTable:
    def build_sorted(read: TableReader) -> DataFrame:
        return sort_with_skew_handling(read(table), [asc_nulls_last(column), table.key])

    return DerivedTable(
        f"{table.name}_by_{column}", DerivedTableKind.COPY, [table], build_sorted
    )


_SORTED_COPIES = {
    (table.name, column): _declare_sorted_copy(table, column)
    for table in (FACT_SALES, SNOW_SALE)
    for column in table.columns
}
FACTS_BY_DAY = DerivedTable(
    "fact_sales_per_day",
    DerivedTableKind.COPY,
    [FACT_SALES],
    lambda read: read(FACT_SALES),
    partition_by="calendar_id",
    options=bloom_filter_options(["product_id", "store_id"]),
)
# Reloaded months differ from the source sales, so this table cannot be rebuilt from them.
SALES_BY_MONTH = DerivedTable(
    f"snow_sale_by_{MONTH_COLUMN}",
    DerivedTableKind.RECORD,
    [SNOW_SALE],
    partition_by=MONTH_COLUMN,
)


def get_sorted_copy(table: Table, column: str) -> DerivedTable:
    return _SORTED_COPIES[table.name, column]


def write_sorted_copy(
    warehouse: Warehouse, table: Table, df: DataFrame, column: str
) -> DataFrame:
    """Write and return a copy sorted by one column in ascending order, with nulls last.

    File ranges overlap only at their boundaries, so Parquet min/max statistics prune all but a few
    row groups. A hot key is split across as many files as needed.
    """
    with force_full_parallelism(warehouse.spark):
        return get_sorted_copy(table, column).store(warehouse, lambda _: df)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter to the given keys. A short key list enables partition and row group pruning."""
    key_values = [row[0] for row in keys_df.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) > MAX_LISTED_KEYS:
        return look_up(df, keys_df, "left_semi")
    return df.where(col(keys_df.columns[0]).isin(key_values))


def _with_month(sales_df: DataFrame) -> DataFrame:
    return sales_df.withColumn(MONTH_COLUMN, trunc("sale_date", "month"))


@job
def layout_sorted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write copies of the snowflake schema's sales sorted by store, by product and by date.

    Returns the line count, total quantity and sale ID range per sort key value in each copy.
    """
    warehouse = Warehouse(spark, output_dir)
    sales_df = read_table(spark, data_dir, SNOW_SALE)
    measures = {
        "line_count": count("*"),
        "total_qty": F.sum("qty"),
        "first_sale_id": F.min("sale_id"),
        "last_sale_id": F.max("sale_id"),
    }

    def write_and_summarize(column: str) -> DataFrame:
        sorted_df = write_sorted_copy(warehouse, SNOW_SALE, sales_df, column)
        key_columns = lit(column).alias("key_column"), col(column).cast("string").alias(
            "key_value"
        )
        return (
            sorted_df.groupBy(column)
            .agg(*alias_columns(measures))
            .select(*key_columns, *measures)
        )

    with force_full_parallelism(spark):
        return union_all(run_concurrently(spark, write_and_summarize, LOOKUP_COLUMNS))


@job
def star_indexed_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    key_columns: Sequence[str] = FACT_FOREIGN_KEYS,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    product_ids: Sequence[int] = (1, 2, 3),
    store_ids: Sequence[int] = (1, 2, 3),
    look_up_only: bool = False,
) -> DataFrame:
    """Write copies of the facts sorted by day, by product and by store, and report on each copy.

    Returns sales by year and category for the full copy (scope ``all``) and for the selected days,
    products or stores (``lookup``). With ``look_up_only``, nothing is written and only the lookups
    are run, against the existing copies in ``output_dir``.
    """
    if unknown_columns := set(key_columns) - set(FACT_FOREIGN_KEYS):
        raise ValueError(
            f"The facts can be sorted by {FACT_FOREIGN_KEYS}, not by {sorted(unknown_columns)}"
        )
    warehouse = Warehouse(spark, output_dir)
    star = Star.read(spark, data_dir)
    days_df = star.table(DIM_CALENDAR).where(in_period(col("full_date"), start, end))
    lookup_keys = {
        "calendar_id": days_df.select("calendar_id"),
        "product_id": literal_rows(spark, zip(product_ids), "product_id bigint"),
        "store_id": literal_rows(spark, zip(store_ids), "store_id bigint"),
    }

    def build_reports(column: str) -> DataFrame:
        facts_by_scope = {}
        if not look_up_only:
            facts_by_scope["all"] = write_sorted_copy(
                warehouse, FACT_SALES, star.facts, column
            )
        sorted_df = warehouse.read(get_sorted_copy(FACT_SALES, column).name)
        facts_by_scope["lookup"] = _filter_by_keys(sorted_df, lookup_keys[column])
        return union_all(
            star.over(facts_df)
            .totals(["year_no", "category_name"], sales_measures())
            .select(lit(column).alias("key_column"), lit(scope).alias("scope"), "*")
            for scope, facts_df in facts_by_scope.items()
        )

    with force_full_parallelism(spark):
        return union_all(
            run_concurrently(spark, build_reports, dict.fromkeys(key_columns))
        )


@job
def layout_partitioned(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Write the facts partitioned by day, so that calendar filters read only matching partitions.

    Product and store have too high a cardinality to partition by and use Bloom filters instead.
    Returns daily totals for the full copy (scope ``all``) and for one ``period``.
    """
    partitioned_df = FACTS_BY_DAY.store(
        Warehouse(spark, output_dir), make_table_reader(spark, data_dir)
    )
    calendar_df = read_table(spark, data_dir, DIM_CALENDAR)
    days_df = calendar_df.where(in_period(col("full_date"), start, end)).select(
        "calendar_id"
    )
    daily_df = partitioned_df.groupBy("calendar_id").agg(
        *alias_columns(sales_measures())
    )
    return union_all(
        df.select(
            lit(scope).alias("scope"),
            "calendar_id",
            "cnt_rows",
            "sum_amount",
            "sum_qty",
        )
        for scope, df in {
            "all": daily_df,
            "period": _filter_by_keys(daily_df, days_df),
        }.items()
    )


@job
def reload_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Reload whole months of a month-partitioned sales table with cleaned rows.

    The table in ``output_dir`` is initialized as a copy of the input sales. The selected partitions
    are atomically overwritten with the deduplicated input rows that have a positive quantity, and
    no other partition is rewritten. Returns the line count and total quantity per month and store
    for the full table.
    """
    months = list_month_starts(start, end)
    sales_df = _with_month(read_table(spark, data_dir, SNOW_SALE))
    warehouse = Warehouse(spark, output_dir)
    table_name = SALES_BY_MONTH.name
    if not warehouse.has(table_name):
        SALES_BY_MONTH.write(warehouse, sales_df)

    cleaned_df = sales_df.where(
        in_period(col("sale_date"), start, end) & (col("qty") > 0)
    ).distinct()
    return (
        warehouse.replace_partitions(table_name, months, cleaned_df)
        .groupBy(MONTH_COLUMN, "store_id")
        .agg(count("*").alias("line_count"), F.sum("qty").alias("total_qty"))
    )
