"""Expressions that validate schema constraints. Nulls never violate range or width limits."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, length, lit, replace, when

from tillhouse.sources.schema import Field, Table
from tillhouse.sources.tables import TEXT


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def is_out_of_range(field: Field) -> Column:
    value = col(field.name)
    below_min = [] if field.low is None else [value < field.low]
    above_max = [] if field.high is None else [value > field.high]
    return any_of(below_min + above_max)


def field_width(field: Field) -> Column:
    """Return a string's length in code points, or an integer's digit count excluding the sign."""
    value = col(field.name)
    return length(value if field.type == TEXT else replace(value.cast(TEXT), lit("-")))


def is_too_wide(field: Field) -> Column:
    """Check for excess width. Numbers use a range check to allow Parquet predicate pushdown."""
    if field.type == TEXT:
        return field_width(field) > field.width
    max_value = 10**field.width - 1
    return ~col(field.name).between(-max_value, max_value)


def first_violated_rule(table: Table) -> Column:
    """Return the first rule a row violates (``not_null``, ``width``, ``range``), or null."""
    return (
        when(any_of(isnull(field.name) for field in table.required_fields), "not_null")
        .when(any_of(map(is_too_wide, table.sized_fields)), "width")
        .when(any_of(map(is_out_of_range, table.ranged_fields)), "range")
    )
