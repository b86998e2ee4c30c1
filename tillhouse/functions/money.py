"""Exact decimal arithmetic on prices and quantities, rounding half away from zero (HALF_UP)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, nullif
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(38, 2)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def or_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def total(amount: Column | str) -> Column:
    """Sum amounts as ``TOTAL_TYPE``. Return null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def net_amount(
    quantity: Column | str = "quantity_sold",
    unit_price: Column | str = "unit_price",
    discount_pct: Column | str = "discount_pct",
) -> Column:
    """Return quantity times discounted price, rounded once to cents; null if any input is null."""
    # Multiplying by 0.01 is exact, whereas decimal division may introduce intermediate rounding.
    discount_factor = (100 - _to_column(discount_pct)) * lit(Decimal("0.01"))
    return F.round(_to_column(quantity) * _to_column(unit_price) * discount_factor, 2)


def line_value(unit_price: Column | str, qty: Column | str) -> Column:
    """Return list price times quantity, rounded to cents, treating nulls as zero."""
    return F.round(or_zero(unit_price) * or_zero(qty), 2)


def rounded_mean(
    value_sum: Column | str, value_count: Column | str, scale: int
) -> Column:
    """Divide a sum by a count and round once. Return null if the count is zero.

    Spark's ``avg`` and decimal division already round, so rounding again can be off by one in
    the last digit. Truncating the quotient at ``scale + 1`` digits avoids this double rounding.
    """
    working_scale = scale + 1
    scaled_sum = _to_column(value_sum).cast(DecimalType(30, 2)) * 10**working_scale
    truncated = call_function(
        "div", scaled_sum, nullif(_to_column(value_count), lit(0))
    )
    return F.round(truncated * lit(Decimal(1).scaleb(-working_scale)), scale)
