"""Report violations of a table's declared constraints, which Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct, when

from tillhouse.functions.rules import any_of, is_out_of_range, is_too_wide, field_width
from tillhouse.operators.joins import join_null_safe, look_up, materialize_unless_small
from tillhouse.sources.schema import Field, Table
from tillhouse.sources.tables import AMOUNT, PART_NO


def _field_identifiers(table: Table, field: Field) -> list[Column]:
    return [lit(table.name).alias("table_name"), lit(field.name).alias("column_name")]


def collect_null_counts(table: Table) -> Column:
    """Aggregate the row count and null count of each required column into an array."""
    column_stats = (
        struct(
            *_field_identifiers(table, field),
            count("*").alias("row_count"),
            (count("*") - count(field.name)).alias("null_count"),
        )
        for field in table.required_fields
    )
    return array(*column_stats)


def collect_range_violations(table: Table) -> Column:
    """Aggregate the count, min and max of each column's out-of-range values into an array."""
    column_stats = []
    for field in table.ranged_fields:
        invalid_value = when(is_out_of_range(field), col(field.name))
        column_stats.append(
            struct(
                *_field_identifiers(table, field),
                count(invalid_value).alias("violation_count"),
                F.min(invalid_value).cast(AMOUNT).alias("lowest_bad"),
                F.max(invalid_value).cast(AMOUNT).alias("highest_bad"),
            )
        )
    return array(*column_stats)


def null_counts(table: Table, rows: DataFrame) -> DataFrame:
    """Return the result of ``collect_null_counts`` as rows, computed in a single pass."""
    return rows.agg(collect_null_counts(table).alias("findings")).select(
        inline("findings")
    )


def range_violations(table: Table, rows: DataFrame) -> DataFrame:
    """Return the result of ``collect_range_violations`` as rows, computed in a single pass."""
    return rows.agg(collect_range_violations(table).alias("findings")).select(
        inline("findings")
    )


def width_violations(table: Table, rows: DataFrame) -> DataFrame:
    """Return one row per value that exceeds its column's declared width, with the row key."""
    violations = [
        when(
            is_too_wide(field),
            struct(
                *_field_identifiers(table, field),
                col(table.key).alias("row_key"),
                lit(field.width).alias("declared_width"),
                field_width(field).alias("actual_width"),
            ),
        )
        for field in table.sized_fields
    ]
    invalid_rows = rows.where(any_of(map(is_too_wide, table.sized_fields)))
    exploded = invalid_rows.select(explode(array(*violations)).alias("finding"))
    return exploded.where(col("finding").isNotNull()).select("finding.*")


def find_orphan_keys(
    table: Table, rows: DataFrame, field: Field, parent_df: DataFrame
) -> DataFrame:
    """Return the foreign key values missing from the parent table, with their row counts."""
    key_counts = rows.groupBy(field.name).agg(count("*").alias("row_count")).dropna()
    return look_up(
        key_counts, select_parent_keys(field, parent_df), "left_anti"
    ).select(
        *_field_identifiers(table, field),
        col(field.name).alias("missing_value"),
        lit(field.parent.name).alias("parent_table"),
        "row_count",
    )


def select_parent_keys(field: Field, parent_df: DataFrame) -> DataFrame:
    """Select the parent table's primary key, aliased to the foreign key that references it."""
    return parent_df.select(col(field.parent.key).alias(field.name))


def _get_unique_key_columns(table: Table, rows: DataFrame) -> list[str]:
    """Return the primary key column, plus the part number if records can span several rows."""
    return [name for name in (table.key, PART_NO) if name in rows.columns]


def find_invalid_keys(table: Table, rows: DataFrame) -> DataFrame:
    """Return the duplicate or null keys with their ``row_count``. Only keys are shuffled."""
    key_counts = rows.groupBy(_get_unique_key_columns(table, rows)).agg(
        count("*").alias("row_count")
    )
    return materialize_unless_small(
        key_counts.where((col("row_count") > 1) | col(table.key).isNull())
    )


def key_violations(table: Table, rows: DataFrame) -> DataFrame:
    """Count the total and distinct rows for each duplicate or null key.

    The parts of a split record are not duplicates. Each count is the maximum across its parts.
    """
    key_cols = _get_unique_key_columns(table, rows)
    invalid_rows = join_null_safe(
        rows, find_invalid_keys(table, rows), key_cols, "left_semi"
    )
    versions = invalid_rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
    part_counts = versions.groupBy(key_cols).agg(
        F.sum("copies").alias("rows"), count("*").alias("versions")
    )
    return part_counts.groupBy(
        lit(table.name).alias("table_name"), col(table.key).alias("key_value")
    ).agg(F.max("rows").alias("row_count"), F.max("versions").alias("version_count"))


def find_ambiguous_children(
    rows: DataFrame, child_col: str, parent_col: str
) -> DataFrame:
    """Return the values of a hierarchy level that map to more than one parent."""
    pair_counts = (
        rows.dropna(subset=[child_col, parent_col])
        .groupBy(child_col, parent_col)
        .count()
    )
    most_common_parent = F.min(struct(-col("count"), parent_col))[parent_col]
    children = pair_counts.groupBy(col(child_col).alias("child_name")).agg(
        count("*").alias("parent_count"),
        F.sum("count").alias("member_count"),
        most_common_parent.alias("main_parent"),
    )
    return children.where(col("parent_count") > 1)
