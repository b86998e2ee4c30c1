"""Definitions of the three built-in summaries, and full refresh of all materialized summaries.

A summary is a regular table. It becomes stale as new facts arrive and is recomputed on demand.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from tillhouse.functions.money import total
from tillhouse.operators.dimensional import Star
from tillhouse.operators.profiling import column_statistics
from tillhouse.operators.subtotals import GRAIN_COLUMN, Subtotals
from tillhouse.sources.derived import (
    DerivedTable,
    DerivedTableKind,
    get_derived_tables,
    refresh_tables,
    filter_materialized,
)
from tillhouse.sources.joblog import JobLog
from tillhouse.sources.readers import TableReader
from tillhouse.sources.tables import FACT_SALES
from tillhouse.sources.warehouse import Warehouse


def summary_measures() -> dict[str, Column]:
    """Return the summary measures. All three are additive, so they roll up to any coarser grain."""
    return {
        "total_amount": total("line_amount"),
        "cnt_rows": count("*"),
        "sum_qty": F.sum("quantity_sold"),
    }


def roll_up_summary(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up a summary's ``summary_measures`` to a subset of its keys."""
    return summary.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in summary_measures())
    )


class Summary(DerivedTable):
    """Sales aggregated by dimension attributes, over the facts that match those dimensions.

    A ``complete`` summary includes only facts with a matching day, product and store.
    """

    def __init__(self, name: str, keys: Sequence[str], complete: bool = False) -> None:
        dimensions = (field.parent for field in FACT_SALES.foreign_keys)
        required_dimensions = (
            table
            for table in dimensions
            if complete or set(keys) & set(table.columns[1:])
        )
        inputs = [FACT_SALES, *required_dimensions]
        super().__init__(
            name,
            DerivedTableKind.SUMMARY,
            inputs,
            lambda read: self.compute(Star.of(read)),
        )
        self.keys, self._complete = tuple(keys), complete
        self.incremental_state = DerivedTable(
            f"{name}_incremental", DerivedTableKind.RECORD, inputs
        )
        _declare_statistics(self, self.keys)

    def compute(self, star: Star) -> DataFrame:
        if GRAIN_COLUMN in star.facts.columns:
            return Subtotals(star.facts, star.table).totals(
                self.keys, summary_measures()
            )
        return replace(star, complete=self._complete).totals(
            self.keys, summary_measures()
        )

    def refresh(self, warehouse: Warehouse, star: Star) -> DataFrame:
        """Overwrite the summary table and return it as read back from storage."""
        return self.store(warehouse, star.any_table)

    def answer(self, warehouse: Warehouse, keys: Sequence[str]) -> DataFrame:
        """Roll up the stored summary to a subset of its keys without scanning the facts."""
        if unknown := [key for key in keys if key not in self.keys]:
            raise ValueError(
                f"{self.name} holds {list(self.keys)} and cannot answer by {unknown}"
            )
        return roll_up_summary(warehouse.read(self.name), keys)


def get_statistics_table_name(summary: str) -> str:
    return f"{summary}_statistics"


def _declare_statistics(summary: DerivedTable, keys: Sequence[str]) -> None:
    compute_statistics = partial(_statistics, summary, keys)
    DerivedTable(
        get_statistics_table_name(summary.name),
        DerivedTableKind.REPORT,
        [summary],
        compute_statistics,
    )


def _statistics(
    summary: DerivedTable, keys: Sequence[str], read: TableReader
) -> DataFrame:
    summary_df = read(summary)
    sums = summary_df.agg(
        *(
            total(column).alias(column)
            for column in summary_df.columns
            if column not in keys
        )
    )
    sums = broadcast(sums.unpivot([], None, "column_name", "column_sum"))
    statistics = column_statistics(
        {summary.name.removeprefix(SUMMARY_PREFIX): summary_df}
    )
    stats_with_sums = statistics.join(sums, "column_name", "left").select(
        *statistics.columns, "column_sum"
    )
    return stats_with_sums.withColumnRenamed("table_name", "summary_name")


def _join_category_and_region(read: TableReader) -> DataFrame:
    """Join the stored yearly category summary to the monthly region summary on year.

    The result is for comparison only and must not be summed: the many-to-many join repeats each
    measure on many rows, and none represents a category's sales within a region. Use
    ``sales_cube`` for those totals.
    """
    categories = read(YEAR_CATEGORY).alias("category")
    regions = read(REGION_MONTH).alias("region")
    return categories.join(regions, "year_no").select(
        "year_no",
        "category_name",
        "region_name",
        col("category.total_amount").alias("amount_by_category_year"),
        col("region.total_amount").alias("amount_by_region_month"),
        col("category.sum_qty").alias("qty_by_category"),
        col("region.sum_qty").alias("qty_by_region_month"),
    )


SUMMARY_PREFIX = "summary_"
YEAR_CATEGORY = Summary("summary_year_category", ("year_no", "category_name"))
REGION_MONTH = Summary("summary_region_month", ("year_no", "month_no", "region_name"))
BASE_SUMMARIES = (YEAR_CATEGORY, REGION_MONTH)
CATEGORY_REGION = DerivedTable(
    "summary_category_region",
    DerivedTableKind.SUMMARY,
    BASE_SUMMARIES,
    _join_category_and_region,
)
_declare_statistics(CATEGORY_REGION, YEAR_CATEGORY.keys + REGION_MONTH.keys)

# Listed in refresh order.
SUMMARY_NAMES = (REGION_MONTH.name, YEAR_CATEGORY.name, CATEGORY_REGION.name)


def refresh_summary(warehouse: Warehouse, star: Star, name: str, log: JobLog) -> float:
    """Recompute one ``Summary`` or the joined summary, then log and return the elapsed seconds.

    The joined summary is built from the two stored base summaries.
    """
    tables = get_derived_tables()
    valid_names = [
        table_name
        for table_name in tables
        if get_statistics_table_name(table_name) in tables
    ]
    if name not in valid_names:
        raise ValueError(
            f"No summary is called {name}; there are {', '.join(valid_names)}"
        )
    return refresh_tables(warehouse, [tables[name]], star.any_table, log)[name]


def refresh_summaries(warehouse: Warehouse, star: Star) -> dict[str, float]:
    """Refresh the built-in and all other materialized summaries; return elapsed seconds by name."""
    summaries = [
        table
        for table in get_derived_tables().values()
        if table.kind == DerivedTableKind.SUMMARY
    ]
    other_summaries = filter_materialized(
        warehouse, [s for s in summaries if s.name not in SUMMARY_NAMES]
    )
    to_refresh = [*BASE_SUMMARIES, CATEGORY_REGION, *other_summaries]
    log = JobLog(warehouse, "refresh_summaries")
    return refresh_tables(warehouse, to_refresh, star.any_table, log)


def refresh_statistics(warehouse: Warehouse, name: str) -> DataFrame:
    """Overwrite a stored summary's column statistics, including the sum of each measure."""
    statistics_table = get_derived_tables()[get_statistics_table_name(name)]
    return statistics_table.store(
        warehouse, warehouse.tables(at_first=warehouse.folder)
    )
