"""Column expressions for nested product, sale line, store and region structs.

Totals aggregate arrays within a single row, so they need no shuffle. Null structs, fields
and arrays are treated as zero.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    lit,
    struct,
    try_element_at,
)
from pyspark.sql.types import DataType, LongType

from tillhouse.functions.money import TOTAL_TYPE, line_value, or_zero


def product_struct() -> Column:
    """Build a denormalized product struct from the flat columns of the same names."""
    return struct("product_id", "p_name", "unit_price")


def line_struct() -> Column:
    """Build a ``line`` struct, with its nested product, from the matching flat columns."""
    return struct("sale_id", "qty", "sale_date", product_struct().alias("prod")).alias(
        "line"
    )


def element_count(array_col: Column) -> Column:
    """Return the array size, including null elements, or zero for a null array."""
    return or_zero(array_size(array_col))


def array_sum(
    array_col: Column, value: Callable[[Column], Column], result_type: DataType
) -> Column:
    """Apply ``value`` to each array element and sum the results."""
    zero = lit(0).cast(result_type)
    sum_col = aggregate(
        array_col, zero, lambda acc, x: (acc + value(x)).cast(result_type)
    )
    return coalesce(sum_col, zero)


def product_revenue(product: Column, qty: Column) -> Column:
    """Return the revenue for ``qty`` units at the product's unit price."""
    return line_value(product["unit_price"], qty)


def sale_line_value(line: Column) -> Column:
    """Return a sale line's revenue from its quantity and nested product price."""
    return product_revenue(line["prod"], line["qty"])


def store_value(lines: Column) -> Column:
    """Return the total value of a store's sale lines."""
    return array_sum(lines, sale_line_value, TOTAL_TYPE)


def store_qty(lines: Column) -> Column:
    """Return the total quantity of a store's sale lines."""
    return array_sum(lines["qty"], or_zero, LongType())


def region_total_value(stores: Column) -> Column:
    """Return the total sales value across a region's stores."""
    return array_sum(stores, lambda store: store_value(store["lines"]), TOTAL_TYPE)


def region_total_qty(stores: Column) -> Column:
    """Return the total quantity sold across a region's stores."""
    return array_sum(stores, lambda store: store_qty(store["lines"]), LongType())


def first_and_last_sale_ids(lines: Column) -> list[Column]:
    """Return the sale IDs of the first and last lines, or nulls if there are no lines."""
    return [
        try_element_at(lines, lit(1))["sale_id"].alias("first_sale_id"),
        try_element_at(lines, lit(-1))["sale_id"].alias("last_sale_id"),
    ]
