"""Cluster a table on multiple keys with a Hilbert curve to improve data locality.

Each key is bucketed by quantile to even out gaps and skew, and the resulting grid is ordered along
a Hilbert curve. Unlike a Z-order curve it is continuous, so any range of it has a compact bounding
box. With ``k`` keys and ``b`` blocks, a given key value appears in a fraction of about
``b ** (-1 / k)`` of the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    getbit,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, NumericType

from tillhouse.operators.ordering import range_partition_evenly

BLOCK_NO = "block_no"
MAX_KEYS = 5
MIN_BLOCKS = 64
ROWS_PER_BLOCK = 4_000_000
# Bits of grid resolution per key beyond those needed to distinguish the blocks.
EXTRA_PRECISION_BITS = 3
SAMPLE_ROWS = 100_000


def cluster(
    rows: DataFrame,
    keys: Sequence[str],
    rows_per_block: int = ROWS_PER_BLOCK,
    min_blocks: int = MIN_BLOCKS,
) -> DataFrame:
    """Range-partition rows by Hilbert index into evenly sized blocks and add ``block_no``.

    Each block is one partition. Keys must be numeric or date columns, and nulls sort first. Large
    groups of rows with identical keys are split across blocks. Requires a single shuffle.
    """
    if not 1 <= len(keys) <= MAX_KEYS:
        raise ValueError(
            f"Rows can be clustered on 1 to {MAX_KEYS} keys, not on {list(keys)}"
        )
    values = [to_numeric(rows, key).cast("double") for key in keys]
    row_count = max(rows.count(), 1)
    num_blocks = max(math.ceil(row_count / rows_per_block), min(row_count, min_blocks))
    num_bits = math.ceil(math.log2(num_blocks) / len(keys)) + EXTRA_PRECISION_BITS

    probabilities = lit(np.arange(2**num_bits) / 2**num_bits)
    sample = rows.sample(min(SAMPLE_ROWS / row_count, 1.0), seed=0)
    quantiles = sample.agg(
        *(percentile_approx(value, probabilities) for value in values)
    ).first()
    bucket_cols = [f"_cell_{axis}" for axis in range(len(keys))]
    bucketed = _bucketize(
        rows, bucket_cols, values, [bounds or [0.0] for bounds in quantiles], num_bits
    )

    partitioned = range_partition_evenly(
        with_hilbert_index(bucketed, bucket_cols, num_bits), ["_position"], num_blocks
    )
    block_no = spark_partition_id().cast("bigint").alias(BLOCK_NO)
    return partitioned.sortWithinPartitions("_position").select(*rows.columns, block_no)


def with_hilbert_index(
    rows: DataFrame, coordinate_cols: Sequence[str], num_bits: int
) -> DataFrame:
    """Add ``_position``, the Hilbert index of ``coordinate_cols``, each ``num_bits`` bits wide."""
    num_corners = 2 ** len(coordinate_cols)
    transitions = lit(_build_hilbert_state_table(len(coordinate_cols)))
    digit = col("_step") % num_corners
    rows = rows.withColumns({"_step": lit(0), "_position": lit(0).cast("bigint")})
    # Use a projection per bit, because a single expression would double in size with every bit.
    for bit in reversed(range(num_bits)):
        corner = sum(
            getbit(name, lit(bit)) * 2**axis
            for axis, name in enumerate(coordinate_cols)
        )
        rows = rows.withColumn("_step", get(transitions, col("_step") - digit + corner))
        rows = rows.withColumn("_position", col("_position") * num_corners + digit)
    return rows.drop("_step")


def to_numeric(rows: DataFrame, key: str) -> Column:
    """Return a numeric or date column as a numeric column with the same sort order."""
    data_type = rows.schema[key].dataType if key in rows.columns else None
    if not isinstance(data_type, NumericType | DateType):
        raise ValueError(f"There is no column {key} of numbers or dates")
    return unix_date(key) if isinstance(data_type, DateType) else col(key)


def _bucketize(
    rows: DataFrame,
    bucket_cols: Sequence[str],
    values: Sequence[Column],
    boundaries: Sequence[list],
    num_bits: int,
) -> DataFrame:
    """Bucket each value by binary search for the last sorted boundary that does not exceed it."""
    boundaries = [lit(np.array(bounds)) for bounds in boundaries]
    rows = rows.withColumns(dict.fromkeys(bucket_cols, lit(0)))
    for bit in reversed(range(num_bits)):
        updates = {}
        for name, value, bounds in zip(bucket_cols, values, boundaries):
            midpoint = col(name) + 2**bit
            updates[name] = when(value >= get(bounds, midpoint), midpoint).otherwise(
                col(name)
            )
        rows = rows.withColumns(updates)
    return rows


def _build_hilbert_state_table(dimensions: int) -> np.ndarray:
    """Build the state transition table for one level of Hilbert curve subdivision.

    See Hamilton, "Compact Hilbert indices", 2006. A state is the corner at which the curve enters a
    hypercube and the axis along which it exits. Index ``state * num_corners + corner`` holds
    ``next_state * num_corners + digit``: the state of the subcube at that corner and its position
    in the traversal order.
    """
    num_corners = 2**dimensions

    def gray_code(number: int) -> int:
        return number ^ number >> 1

    def rotate_left(corner: int, axis: int) -> int:
        return sum(divmod(corner << axis + 1, num_corners))

    transitions = np.empty((num_corners, dimensions, num_corners), np.int32)
    for entry, axis, digit in product(
        range(num_corners), range(dimensions), range(num_corners)
    ):
        odd_digit = digit - 1 | 1
        next_entry = (
            entry ^ rotate_left(gray_code(odd_digit - 1), axis) if digit else entry
        )
        next_axis = (
            axis + ((odd_digit ^ odd_digit + 1).bit_length() if digit else 1)
        ) % dimensions
        next_state = next_entry * dimensions + next_axis
        transitions[entry, axis, entry ^ rotate_left(gray_code(digit), axis)] = (
            next_state * num_corners + digit
        )
    return transitions.ravel()
