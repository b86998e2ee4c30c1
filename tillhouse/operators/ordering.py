"""Running totals, quantiles and top-N over groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the
data evenly, compute within each partition, and carry one subtotal per partition across the
boundaries, so the work stays balanced even when one group holds most of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillhouse.operators.joins import fits_broadcast
from tillhouse.sources.scratch import materialize


def range_partition_evenly(
    rows: DataFrame, order: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition rows evenly, splitting long runs of equal values across partitions.

    Ties are broken by source partition ID, which is stable across task retries.
    """
    tagged = rows.withColumn("_origin", spark_partition_id())
    partition_args = [num_partitions] if num_partitions else []
    return tagged.repartitionByRange(*partition_args, *order, "_origin").drop("_origin")


def sort_with_skew_handling(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Sort globally, spreading heavily skewed values across multiple tasks."""
    tagged = rows.withColumn("_origin", spark_partition_id())
    return tagged.orderBy(*order, "_origin").drop("_origin")


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add running totals of ``weights``, which must not be null, in order within each group.

    Each entry of ``weights`` produces a column of that name with the sum up to and including
    the current row, and one with the suffix ``_total`` with the sum over the whole group. Grouped
    input that is small enough to broadcast skips range partitioning.
    """
    weighted = rows.withColumns(dict(weights))
    if group and fits_broadcast(rows):
        return _with_window_totals(weighted, group, order, weights)

    window_keys = {
        "_group": struct(*group) if group else lit(0),
        "_slice": spark_partition_id(),
    }
    # Range boundaries are sampled, so materialize to fix them before anything depends on them.
    partitioned = materialize(
        range_partition_evenly(weighted, [*group, *order]).withColumns(window_keys)
    )
    carryover = broadcast(_compute_partition_carryover(partitioned, list(weights)))
    local_totals = _with_window_totals(
        partitioned, list(window_keys), order, weights
    ).join(carryover, list(window_keys), "left")
    output_names = (name for weight in weights for name in (weight, f"{weight}_total"))
    output_cols = (
        (col(name) + zeroifnull(f"_carried_{name}")).alias(name)
        for name in output_names
    )
    return local_totals.select(*rows.columns, *output_cols)


def _with_window_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    weights: Iterable[str],
) -> DataFrame:
    """Add running and group totals with window functions, for groups known to fit in one task."""
    group_window = Window.partitionBy(*group)
    running_window = group_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for name in weights:
        totals |= {
            name: F.sum(name).over(running_window),
            f"{name}_total": F.sum(name).over(group_window),
        }
    return rows.withColumns(totals)


def _compute_partition_carryover(
    partitioned: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """For each partition of a split group, sum the group's preceding and all its other partitions.

    Only a partition's first and last groups can be split, so there are at most two rows for each.
    """
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_cols = {"_parts": count("*").over(group_window)}
    for name in weights:
        carryover_cols[f"_carried_{name}"] = F.sum(name).over(preceding_window)
        carryover_cols[f"_carried_{name}_total"] = F.sum(name).over(group_window) - col(
            name
        )
    subtotals = partitioned.groupBy("_group", "_slice").agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    return (
        subtotals.withColumns(carryover_cols)
        .where(col("_parts") > 1)
        .drop("_parts", *weights)
    )


def compute_exact_quantiles(
    frequencies: DataFrame,
    group: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact quantiles per group using the nearest-rank method (ranks are rounded up).

    ``frequencies`` has one row per group and value, with the number of occurrences in ``count_col``.
    """
    ranked = with_running_totals(
        frequencies, group, [value_col], {"_rank": col(count_col)}
    )
    quantile_cols = []
    for name, quantile in quantiles.items():
        reaches_quantile = (
            col("_rank") * quantile.denominator
            >= col("_rank_total") * quantile.numerator
        )
        quantile_cols.append(F.min(when(reaches_quantile, col(value_col))).alias(name))
    return ranked.groupBy(*group).agg(F.sum(count_col).alias(count_col), *quantile_cols)


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's first ``n`` rows, with their 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= n)
