"""Joins between a large, possibly skewed table and its dimension tables.

A side is broadcast only when its estimated size is within the session's broadcast threshold.
Otherwise both sides are shuffled, and hot keys are either pre-aggregated or split by adaptive
query execution.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tillhouse.sources.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame; for a whole table, the size of its files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Tell whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def materialize_unless_small(rows: DataFrame) -> DataFrame:
    """Materialize an aggregate for a join to a large table, unless it can already be broadcast.

    Spark cannot predict how small an aggregate will be, and it does not split hot keys in a
    join that reuses an aggregate's partitioning. Once materialized, the side is broadcast if it
    fits, and otherwise reshuffled so that skew handling applies.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def look_up(rows: DataFrame, dimension: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``rows`` to a dimension on the dimension's first column."""
    right = broadcast(dimension) if fits_broadcast(dimension) else dimension
    return rows.join(right, dimension.columns[0], how)


def flag_existing_keys(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column for whether a row's key is in ``keys``, one column of unique values."""
    flagged = look_up(rows, keys.withColumn(flag_col, lit(True)), "left")
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def prune_lookup_keys(keys: DataFrame, probe_keys: DataFrame) -> DataFrame:
    """Deduplicate a large key column in preparation for looking up ``probe_keys`` in it.

    If ``probe_keys`` can be broadcast, a semi join filters the column during the scan, so that the
    full column is never shuffled.
    """
    return (
        look_up(keys, probe_keys, "left_semi") if fits_broadcast(probe_keys) else keys
    ).distinct()


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_and_aggregate(
    facts: DataFrame,
    dimensions: Sequence[DataFrame],
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Join facts to each dimension in turn and aggregate ``measures`` by ``keys``.

    Measures are sums or counts of fact columns, and a dimension's first column is its join key.
    As long as the dimensions can be broadcast, only the partial aggregates are shuffled.
    Before joining a larger dimension, the facts are pre-aggregated by key, so that a hot key
    contributes only a few rows to the join.
    """
    rows, aggregates = facts, alias_columns(measures)
    for index, dimension in enumerate(dimensions):
        can_broadcast = fits_broadcast(dimension)
        if not can_broadcast:
            required_cols = {
                *keys,
                *(remaining.columns[0] for remaining in dimensions[index:]),
            }
            rows = rows.groupBy(
                *(name for name in rows.columns if name in required_cols)
            ).agg(*aggregates)
            aggregates = [F.sum(name).alias(name) for name in measures]
        rows = rows.join(
            broadcast(dimension) if can_broadcast else dimension, dimension.columns[0]
        )
    return rows.groupBy(*keys).agg(*aggregates)
