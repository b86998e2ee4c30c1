"""Query interfaces for joining and aggregating the star and snowflake schemas."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.operators.hot_keys import join_dimension
from tillhouse.operators.joins import materialize_unless_small, join_and_aggregate
from tillhouse.sources.readers import TableReader, read_table, make_table_reader
from tillhouse.sources.schema import Table
from tillhouse.sources.tables import (
    FACT_SALES,
    SNOW_PRODUCT,
    SNOW_REGION,
    SNOW_SALE,
    SNOW_STORE,
)


def order_dimension_columns(names: Collection[str]) -> list[str]:
    """Return star dimension columns in schema order, raising ``ValueError`` for unknown names."""
    dimension_cols = [
        name for field in FACT_SALES.foreign_keys for name in field.parent.columns
    ]
    if unknown_cols := set(names) - set(dimension_cols):
        raise ValueError(f"No dimension has the columns {sorted(unknown_cols)}")
    return [name for name in dimension_cols if name in names]


@dataclass(frozen=True)
class Star:
    """A star schema: the sales fact table and a reader for its dimension tables.

    A dimension is joined only when one of its attributes is requested, unless ``complete`` is
    set, in which case all dimensions are joined. Facts whose foreign key is null or unmatched in
    a joined dimension are dropped.
    """

    facts: DataFrame
    table: TableReader
    complete: bool = False

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Star:
        return cls.around(read_table(spark, folder, FACT_SALES), folder)

    @classmethod
    def around(cls, facts: DataFrame, folder: str) -> Star:
        """Create a star schema from ``facts`` and the dimension tables in ``folder``."""
        return cls(facts, make_table_reader(facts.sparkSession, folder))

    @classmethod
    def of(cls, reader: TableReader, complete: bool = False) -> Star:
        return cls(reader(FACT_SALES), reader, complete)

    def any_table(self, table: Table) -> DataFrame:
        """Return a dimension table or this instance's facts. This is the inverse of ``of``."""
        return self.facts if table is FACT_SALES else self.table(table)

    def over(self, facts: DataFrame) -> Star:
        """Return a copy with the given facts and the same dimensions."""
        return replace(self, facts=facts)

    def where(self, condition: Column) -> Star:
        return self.over(self.facts.where(condition))

    def rows_with(self, *attributes: str) -> DataFrame:
        """Return the fact rows enriched with the given dimension attributes."""
        join = partial(join_dimension, like=self.facts)
        return reduce(join, self._dimensions(attributes), self.facts)

    def totals(self, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
        """Aggregate sums and counts of the facts by dimension attributes or fact columns."""
        return join_and_aggregate(self.facts, self._dimensions(keys), keys, measures)

    def _dimensions(self, attributes: Sequence[str]) -> list[DataFrame]:
        dimensions = []
        for field in FACT_SALES.foreign_keys:
            requested_cols = [
                name for name in field.parent.columns[1:] if name in attributes
            ]
            if requested_cols or self.complete:
                dimensions.append(
                    self.table(field.parent).select(field.name, *requested_cols)
                )
        return dimensions


@dataclass(frozen=True)
class Snowflake:
    """A snowflake schema: the sales table and a reader for the product, store and region tables.

    A *line* is a sale whose product, store and store's region all exist.
    """

    sales: DataFrame
    table: TableReader

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Snowflake:
        return cls.around(read_table(spark, folder, SNOW_SALE), folder)

    @classmethod
    def around(cls, sales: DataFrame, folder: str) -> Snowflake:
        """Create a snowflake schema from ``sales`` and the dimension tables in ``folder``."""
        return cls(sales, make_table_reader(sales.sparkSession, folder))

    def over(self, sales: DataFrame) -> Snowflake:
        """Return a copy with the given sales and the same dimensions."""
        return replace(self, sales=sales)

    def where(self, condition: Column) -> Snowflake:
        return self.over(self.sales.where(condition))

    def stores(self) -> DataFrame:
        """Inner-join stores to regions to add the region name."""
        return join_dimension(self.table(SNOW_STORE), self.table(SNOW_REGION))

    def priced_sales(self) -> DataFrame:
        """Inner-join sales to products to add the name and price, unless already present."""
        if set(SNOW_PRODUCT.columns) <= set(self.sales.columns):
            return self.sales
        return join_dimension(self.sales, self.table(SNOW_PRODUCT))

    def lines(self) -> DataFrame:
        """Return the denormalized lines, with the columns of all four tables."""
        stores = self.stores().select(*SNOW_STORE.columns, "r_name")
        return join_dimension(
            self.priced_sales(), materialize_unless_small(stores), like=self.sales
        )

    def distinct_lines(self) -> DataFrame:
        """Return the lines of the deduplicated sales, with ``region_id`` and the product columns.

        Deduplication runs only once, because hot keys are detected on the original sales.
        Products are joined last to keep their names out of every shuffle of the sales.
        """
        stores = materialize_unless_small(self.stores().select("store_id", "region_id"))
        join = partial(join_dimension, like=self.sales)
        return reduce(join, [stores, self.table(SNOW_PRODUCT)], self.sales.distinct())

    def totals(
        self,
        keys: Sequence[str],
        measures: Mapping[str, Column],
        region_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Aggregate sums and counts of the lines by ``keys``, optionally filtered by region."""
        stores = self.table(SNOW_STORE).select("store_id", "region_id")
        regions = self.table(SNOW_REGION).select("region_id")
        if region_ids is not None:
            regions = regions.where(regions["region_id"].isin(list(region_ids)))
        return join_and_aggregate(
            self.priced_sales(), [stores, regions], keys, measures
        )
