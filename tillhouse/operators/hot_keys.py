"""Joins to a large dimension when the input is skewed toward a few hot keys.

A shuffle sends all rows of a key to one task. Adaptive query execution (AQE) can split that task,
but not under an aggregate that reuses the partitioning, for a bucketed table or when disabled.
``skew_join`` avoids shuffling hot-key rows but reads its input twice, which suits a stored table.
``salted_join`` reads it once and spreads those rows across tasks, which suits a derived DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.operators.joins import fits_broadcast

MAX_HOT_KEYS = 1_000
# Expected number of sampled rows for a key exactly at the hot-key threshold.
SAMPLES_PER_HOT_KEY = 200


def hot_keys(rows: DataFrame, key: str, tasks: int | None = None) -> list:
    """Return the keys, including null, that each hold about ``1 / tasks`` of the rows or more.

    ``tasks`` defaults to the number of shuffle partitions. Counts come from a sample of the key
    column, and only the ``MAX_HOT_KEYS`` most frequent keys are returned. The list affects the
    query plan, never the result.
    """
    rows_per_task = max(rows.count() / (tasks or _get_shuffle_partitions(rows)), 1)
    fraction = min(SAMPLES_PER_HOT_KEY / rows_per_task, 1.0)
    counts = (
        rows.select(col(key).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    # Use 75% of the expected count so that sampling error rarely hides a hot key.
    hot_counts = counts.where(col("count") >= 0.75 * fraction * rows_per_task)
    return [
        row.key for row in hot_counts.orderBy(desc("count"), "key").take(MAX_HOT_KEYS)
    ]


def skew_join(rows: DataFrame, dimension: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the dimension's first column, by broadcast for hot keys and by shuffle for the rest.

    That column must be unique, which limits the broadcast to ``MAX_HOT_KEYS`` rows. ``how`` must be
    an inner join or any kind of left join. ``rows`` is read once for each of the two joins.
    """
    _require_inner_or_left_join(how)
    key = dimension.columns[0]
    hot_values = hot_keys(rows, key)
    if not hot_values:
        return rows.join(dimension, key, how)
    is_hot = col(key).isin(
        [value for value in hot_values if value is not None]
    ) | isnull(key)
    hot_joined = rows.where(is_hot).join(broadcast(dimension.where(is_hot)), key, how)
    return hot_joined.union(rows.where(~is_hot).join(dimension, key, how))


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join in one pass over ``rows``, salting hot keys to spread them across all tasks.

    If the dimension is too large to broadcast, its hot-key rows are replicated once per salt. The
    salt comes from a row's source partition ID, so even exact duplicates are spread and task
    retries are deterministic. Filters on the result are not pushed down to ``rows``; apply them
    first. Hot keys are detected in ``like``, a stored table with the same keys, or else in ``rows``.
    """
    _require_inner_or_left_join(how)
    if fits_broadcast(dimension):
        return rows.join(broadcast(dimension), list(keys), how)
    # Cast to the dimension's types, because equal numbers of different types hash differently.
    key_hash = xxhash64(
        *(col(key).try_cast(dimension.schema[key].dataType) for key in keys)
    )
    hot_hashes = hot_keys(
        (rows if like is None else like).select(key_hash.alias("digest")), "digest"
    )
    if not hot_hashes:
        return rows.join(dimension, list(keys), how)
    num_salts = when(
        key_hash.isin(hot_hashes), _get_shuffle_partitions(rows)
    ).otherwise(1)
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join on the dimension's first column, broadcasting the dimension if it is small enough.

    Otherwise use ``skew_join`` for stored rows and ``salted_join`` for rows derived from the stored
    table ``like``, so that a chain of joins reads that table at most twice.
    """
    if fits_broadcast(dimension) or (like is not None and like is not rows):
        return salted_join(rows, dimension, dimension.columns[:1], how, like)
    return skew_join(rows, dimension, how)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _require_inner_or_left_join(how: str) -> None:
    if not how.startswith(("inner", "left")):
        raise ValueError(f"The hot keys of a {how} join cannot be shared between tasks")
