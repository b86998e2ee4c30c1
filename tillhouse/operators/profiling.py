"""Exact and approximate row counts and column statistics."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType, IntegralType, LongType

from tillhouse.functions.money import or_zero
from tillhouse.operators.bitmaps import bit_mask, word_index
from tillhouse.operators.joins import alias_columns, union_all
from tillhouse.sources.readers import literal_rows

# 2**14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
SKETCH_PRECISION = 14
# A quantile sketch of this size has a rank error of about 0.01%.
QUANTILE_SKETCH_K = 20_000
# Per-task sketches are first merged into this many groups, so no single task merges them all.
NUM_MERGE_GROUPS = 512


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def column_statistics(
    tables: Mapping[str, DataFrame | Sequence[DataFrame]],
) -> DataFrame:
    """Compute the exact row, null and distinct counts and the min and max of every column.

    Columns of the same type are unpivoted across all tables and grouped by value, and all five
    statistics are derived from those groups. Each column is therefore read once, and a frequent
    value is shuffled once per task. A table may be passed as several DataFrames with different
    columns.
    """
    catalog, dfs_by_type = [], defaultdict(list)
    named_dfs = (
        (name, df)
        for name, source in tables.items()
        for df in ([source] if isinstance(source, DataFrame) else source)
    )
    for table_name, df in named_dfs:
        structs_by_type = defaultdict(list)
        for field in df.schema:
            data_type = (
                LongType()
                if isinstance(field.dataType, IntegralType)
                else field.dataType
            )
            value = col(field.name).cast(data_type).alias("value")
            structs_by_type[data_type].append(
                struct(lit(len(catalog)).alias("column_no"), value)
            )
            catalog.append((len(catalog), table_name, field.name))
        for data_type, columns in structs_by_type.items():
            dfs_by_type[data_type].append(df.select(inline(array(*columns))))

    stats_df = union_all(
        _compute_value_statistics(union_all(dfs)) for dfs in dfs_by_type.values()
    )
    columns = literal_rows(
        stats_df.sparkSession,
        catalog,
        "column_no int, table_name string, column_name string",
    )
    # The statistics have at most one row per column, and none for an empty table.
    return columns.join(broadcast(stats_df), "column_no", "left").select(
        "table_name",
        "column_name",
        *(
            or_zero(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        "min_value",
        "max_value",
    )


def _compute_value_statistics(values_df: DataFrame) -> DataFrame:
    counts = count("*").alias("rows"), count("value").alias("filled")
    if values_df.schema["value"].dataType == LongType():
        # Integers are often IDs: too many to group individually, but dense enough for bitmaps.
        partial_df = values_df.groupBy("column_no", word_index("value")).agg(
            *counts,
            bit_count(bit_or(bit_mask("value"))).alias("different"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    else:
        value = col("value")
        value_stats = {
            "different": value.isNotNull().cast("int"),
            "low": value,
            "high": value,
        }
        partial_df = (
            values_df.groupBy("column_no", value).agg(*counts).withColumns(value_stats)
        )
    return partial_df.groupBy("column_no").agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("filled")).alias("null_count"),
        F.sum("different").alias("distinct_count"),
        F.min("low").cast("string").alias("min_value"),
        F.max("high").cast("string").alias("max_value"),
    )


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION)


def _sketch_columns(
    df: DataFrame,
    partial_aggs: Callable[[str], Mapping[str, Column]],
    merge_aggs: Mapping[str, Column],
) -> DataFrame:
    """Run a single-pass, two-stage aggregation over every column and return one row per column.

    ``partial_aggs`` builds a column's aggregates for a group of tasks; ``merge_aggs`` merges them.
    """
    entries = (
        struct(lit(name).alias("column_name"), *alias_columns(partial_aggs(name)))
        for name in df.columns
    )
    grouped = df.withColumn("_group", spark_partition_id() % NUM_MERGE_GROUPS).groupBy(
        "_group"
    )
    sketches_df = grouped.agg(array(*entries).alias("entries")).select(
        inline("entries")
    )
    return sketches_df.groupBy("column_name").agg(*alias_columns(merge_aggs))


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""

    def build_partial_aggs(name: str) -> dict[str, Column]:
        sketch = distinct_sketch(col(name))
        return {"rows": count("*"), "values": count(name), "sketch": sketch}

    merge_aggs = {
        "row_count": F.sum("rows"),
        "null_count": F.sum("rows") - F.sum("values"),
        "approx_distinct": hll_sketch_estimate(hll_union_agg("sketch")),
    }
    column_names_df = literal_rows(
        df.sparkSession, zip(df.columns), "column_name string"
    )
    stats_df = broadcast(_sketch_columns(df, build_partial_aggs, merge_aggs))
    return column_names_df.join(stats_df, "column_name", "left").fillna(0)


def estimate_percentiles(df: DataFrame, result_type: DecimalType) -> DataFrame:
    """Estimate percentiles 0 to 100 of each non-empty column, with a rank error well below 0.1%.

    Every endpoint is a value from the data, cast to ``result_type``. The first and last are the
    exact minimum and maximum.
    """
    unit = lit(Decimal(1).scaleb(-result_type.scale))

    def build_partial_aggs(name: str) -> dict[str, Column]:
        unscaled = (col(name).cast(result_type) * 10**result_type.scale).cast("bigint")
        exact_aggs = {
            "values": count(name),
            "low": F.min(unscaled),
            "high": F.max(unscaled),
        }
        return exact_aggs | {
            "sketch": kll_sketch_agg_bigint(unscaled, QUANTILE_SKETCH_K)
        }

    sketch = kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_K)
    quantiles = kll_sketch_get_quantile_bigint(
        sketch, lit([pct / 100 for pct in range(1, 100)])
    )
    endpoints = concat(array(F.min("low")), quantiles, array(F.max("high")))
    merge_aggs = {
        "value_count": F.sum("values"),
        "endpoints": when(F.sum("values") > 0, endpoints),
    }
    exploded_df = _sketch_columns(df, build_partial_aggs, merge_aggs).select(
        "*", posexplode("endpoints").alias("percentile", "whole")
    )
    endpoint = (col("whole") * unit).cast(result_type).alias("endpoint")
    return exploded_df.select("column_name", "percentile", "value_count", endpoint)


def find_frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Find the values that make up at least ``min_share`` of a column's non-null values.

    There are no false negatives, no value below half that share is returned, and the count error
    is less than a quarter of the share. The sketch size follows from its error bound: a
    frequent-items sketch that tracks ``k`` of ``n`` values is off by at most ``2.7 * n / k``.
    """
    max_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)

    def build_partial_aggs(name: str) -> dict[str, Column]:
        sketch = f"approx_top_k_accumulate(`{name}`, {max_tracked}) FILTER (WHERE `{name}` IS NOT NULL)"
        return {"values": count(name), "sketch": expr(sketch)}

    top_values = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    merge_aggs = {"value_count": F.sum("values"), "top": top_values}
    candidates_df = _sketch_columns(df, build_partial_aggs, merge_aggs).select(
        "*", inline("top").alias("key_value", "approx_count")
    )
    frequent_df = candidates_df.where(
        col("approx_count") >= col("value_count") * (0.75 * min_share)
    )
    return frequent_df.select("column_name", "key_value", "value_count", "approx_count")
