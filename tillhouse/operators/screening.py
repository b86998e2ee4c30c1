"""Validate rows against a table's declared constraints, as a database would on insert."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillhouse.functions.rules import any_of, first_violated_rule
from tillhouse.operators.constraints import select_parent_keys, find_invalid_keys
from tillhouse.operators.joins import (
    fits_broadcast,
    flag_existing_keys,
    look_up,
    materialize_unless_small,
)
from tillhouse.sources.schema import Field, Table

DUPLICATE_REASON = "extra_copy"


def with_defaults(table: Table, df: DataFrame) -> DataFrame:
    """Select the table's columns, filling missing ones with defaults. Existing nulls are kept."""
    missing_fields = [field for field in table.fields if field.name not in df.columns]
    defaults = {
        field.name: lit(field.default).cast(field.type) for field in missing_fields
    }
    return df.withColumns(defaults).select(*table.columns)


def find_rejected_rows(
    table: Table, df: DataFrame, parent_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the distinct rows that a load rejects, with a ``reason`` and a count of ``copies``.

    The reason is the first violation among ``not_null``, ``width``, ``range``, ``primary_key``
    (a different row has the same key) and ``foreign_key`` (no match in ``parent_dfs``). A valid
    row with duplicates is loaded once, and its other copies are rejected as ``extra_copy``. The
    loaded rows and the rejected copies therefore add up to the input row count.

    Valid rows with a unique key, normally almost all rows, are filtered out before any grouping.
    """
    flagged_df = look_up(df, find_invalid_keys(table, df), "left")
    for field in table.foreign_keys:
        flagged_df = _flag_orphans(flagged_df, df, field, parent_dfs[field.parent.name])
    is_orphan = any_of(col(f"orphan_{field.name}") for field in table.foreign_keys)
    violated_rule = first_violated_rule(table)
    candidates_df = flagged_df.where(
        violated_rule.isNotNull() | col("row_count").isNotNull() | is_orphan
    )
    # Group by a struct: plain columns would reuse the last join's partitioning, including its skew.
    row_struct = struct(*table.columns, "row_count", is_orphan.alias("orphan")).alias(
        "whole_row"
    )
    distinct_df = (
        candidates_df.groupBy(row_struct).count().select("whole_row.*", "count")
    )

    reason = coalesce(
        violated_rule,
        when(col("count") < col("row_count"), "primary_key"),
        when(col("orphan"), "foreign_key"),
        lit(DUPLICATE_REASON),
    )
    rejected_count = col("count") - (col("reason") == DUPLICATE_REASON).cast("int")
    rejected_df = distinct_df.withColumn("reason", reason)
    return rejected_df.select(*table.columns, "reason", rejected_count.alias("copies"))


def _flag_orphans(
    flagged_df: DataFrame, source_df: DataFrame, field: Field, parent_df: DataFrame
) -> DataFrame:
    """Add a column to ``flagged_df`` that marks rows whose foreign key has no parent row.

    ``flagged_df`` is ``source_df`` with extra columns. When the parent is too large to broadcast,
    the set of missing keys usually is not. Finding those first shuffles distinct keys instead of
    full rows.
    """
    flag_column = f"orphan_{field.name}"
    parent_keys_df = select_parent_keys(field, parent_df)
    if fits_broadcast(parent_keys_df):
        return flag_existing_keys(flagged_df, parent_keys_df, flag_column).withColumn(
            flag_column, ~col(flag_column)
        )
    missing_keys_df = look_up(
        source_df.select(field.name).distinct(), parent_keys_df, "left_anti"
    )
    return flag_existing_keys(
        flagged_df, materialize_unless_small(missing_keys_df), flag_column
    )


def get_accepted_rows(table: Table, df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the deduplicated rows that pass the checks in ``find_rejected_rows``."""
    rejected_keys_df = materialize_unless_small(
        rejected_df.select(table.key).distinct()
    )
    valid_df = look_up(df.dropna(subset=table.key), rejected_keys_df, "left_anti")
    deduplicated_df = rejected_df.where(col("reason") == DUPLICATE_REASON)
    return valid_df.unionByName(deduplicated_df.select(*table.columns))
