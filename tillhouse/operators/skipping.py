"""Measure data skipping: the fraction of a table that a point lookup has to scan.

A block can be skipped if the lookup value is outside its min/max range. To count the blocks whose
range contains each value without joining values to blocks, a sweep-line algorithm sorts the range
endpoints together with the values and computes a running total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.operators.curves import to_numeric
from tillhouse.operators.ordering import with_running_totals
from tillhouse.sources.scratch import materialize

# Sort order for events at the same value, which makes ranges inclusive at both ends.
OPENS, LOOKS_UP, CLOSES = range(3)


def compute_scan_fractions(
    df: DataFrame, block_id: Column, keys: Sequence[str]
) -> DataFrame:
    """Compute the mean and maximum fraction of rows that a point lookup scans, per key column.

    A lookup scans every block whose range contains the value. Each distinct non-null value counts
    once, and a key with no such values has null fractions. The result also includes ``row_count``,
    ``block_count`` and ``value_count``. An empty table returns no rows.
    """
    key_structs = (
        struct(lit(k).alias("key_column"), to_numeric(df, k).alias("value"))
        for k in keys
    )
    nested_df = df.select(block_id.alias("block"), array(*key_structs).alias("own"))
    values_df = nested_df.select("block", inline("own"))
    ranges_df = values_df.groupBy("key_column", "block").agg(
        array(
            _sweep_event(F.min("value"), OPENS, count("*")),
            _sweep_event(F.max("value"), CLOSES, -count("*")),
        ).alias("events")
    )
    lookups_df = values_df.drop("block").dropna().distinct()
    lookups_df = lookups_df.withColumn(
        "events", array(_sweep_event(col("value"), LOOKS_UP, lit(0)))
    )
    range_events_df, lookup_events_df = (
        source_df.select("key_column", inline("events"))
        for source_df in (ranges_df, lookups_df)
    )

    weights = {"open_rows": col("rows"), "rows_seen": greatest("rows", lit(0))}
    events_df = materialize(range_events_df.union(lookup_events_df))
    running_totals_df = with_running_totals(
        events_df, ["key_column"], ["value", "kind"], weights
    )
    scan_fraction = when(
        col("kind") == LOOKS_UP, col("open_rows") / col("rows_seen_total")
    )
    return running_totals_df.groupBy("key_column").agg(
        F.max("rows_seen").alias("row_count"),
        count_if(col("kind") == OPENS).alias("block_count"),
        count(scan_fraction).alias("value_count"),
        avg(scan_fraction).alias("mean_read_share"),
        F.max(scan_fraction).alias("max_read_share"),
    )


def _sweep_event(value: Column, event_type: int, row_delta: Column) -> Column:
    return struct(
        value.alias("value"), lit(event_type).alias("kind"), row_delta.alias("rows")
    )
