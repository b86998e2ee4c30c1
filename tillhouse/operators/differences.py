"""Compute row-level diffs between two large, mostly identical tables.

``exceptAll`` shuffles both tables in full. This module first reduces each group of rows to an
order-independent checksum, then compares only the groups whose checksums differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tillhouse.operators.hot_keys import salted_join
from tillhouse.sources.scratch import materialize

COUNT_DELTA = "gained"
COPIES_PER_TASK = 100_000


def diff_rows(old: DataFrame, new: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each row whose count differs between the tables, with the delta in ``gained``.

    The delta is negative for removed rows. The comparison is null-safe and uses the columns of
    ``new``. Choose low-cardinality ``by`` columns, such as a date, that confine changes to a few
    groups. Checksums are sums of 64-bit hashes, so a changed group is missed with a probability of
    about 1 in 2 ** 64.
    """
    columns = new.columns
    signed_rows = new.withColumn(COUNT_DELTA, lit(1)).union(
        old.select(*columns, lit(-1))
    )
    grouped = signed_rows.withColumn("_group", _row_hash(new.select(*by)))
    checksums = grouped.groupBy("_group").agg(
        F.sum(COUNT_DELTA).alias("rows"),
        F.sum(_row_hash(new).cast("decimal(20,0)") * col(COUNT_DELTA)).alias("digests"),
    )
    changed_groups = materialize(
        checksums.where("rows != 0 OR digests != 0").select("_group")
    )
    candidates = salted_join(grouped, changed_groups, ["_group"], "left_semi")
    return (
        candidates.groupBy(columns)
        .agg(F.sum(COUNT_DELTA).alias(COUNT_DELTA))
        .where(col(COUNT_DELTA) != 0)
    )


def explode_added_rows(diff: DataFrame) -> DataFrame:
    """Repeat each added row by its count delta, splitting large counts across tasks."""
    columns = diff.drop(COUNT_DELTA).columns
    delta = col(COUNT_DELTA)
    offsets = explode(sequence(lit(0), delta - 1, lit(COPIES_PER_TASK)))
    chunks = diff.where(delta > 0).withColumn("_start", offsets)
    copy_numbers = sequence(lit(1), least(delta - col("_start"), lit(COPIES_PER_TASK)))
    repartitioned = chunks.repartition(*columns, "_start")
    return repartitioned.withColumn("_copy", explode(copy_numbers)).select(columns)


def _row_hash(rows: DataFrame) -> Column:
    # Spark's hash functions skip nulls at any depth, so (null, 1) and (1, null) would collide.
    values = (
        field.name if isinstance(field.dataType, AtomicType) else to_json(field.name)
        for field in rows.schema
    )
    return xxhash64(*values, *map(isnull, rows.columns))
