"""Bloom filter and salting helpers for joins that avoid full-text shuffles and hot-key skew."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tillhouse.operators.joins import fits_broadcast
from tillhouse.sources.scratch import materialize

SIEVE_BLOCKS = 1 << 21
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match a row of ``keys`` and those that definitely do not.

    Uses a blocked Bloom filter (Putze et al., 2007): each key sets one bit in every word of one
    block. It takes two bytes per key and has a false positive rate of about 0.1%. The filter is
    capped at ``SIEVE_BLOCKS``, which limits the broadcast to 128 MB of words. That is enough for 67
    million keys; at three times as many the false positive rate is about 1/7, and it keeps rising.
    """
    key_hash = xxhash64(*keys.columns)
    hashes = materialize(keys.select(key_hash.alias("hash")).distinct())
    num_blocks = lit(min(hashes.count() // KEYS_PER_BLOCK + 1, SIEVE_BLOCKS))
    words = array(*map(bit_or, _bits(col("hash")))).alias("sieve_words")
    bloom_filter = materialize(
        hashes.groupBy(pmod("hash", num_blocks).alias("sieve_block")).agg(words)
    )

    probed = rows.join(
        broadcast(bloom_filter),
        pmod(key_hash, num_blocks) == col("sieve_block"),
        "left",
    )
    is_set = (
        col("sieve_words")[n].bitwiseAND(bit) != 0
        for n, bit in enumerate(_bits(key_hash))
    )
    might_match = coalesce(reduce(operator.and_, is_set), lit(False))
    return probed.where(might_match).select(rows.columns), probed.where(
        ~might_match
    ).select(rows.columns)


def _bits(key_hash: Column) -> list[Column]:
    """Return a single-bit mask per block word, rehashing to be independent of the block index."""
    shifted_hashes = (
        shiftright(xxhash64(key_hash), 6 * n) for n in range(WORDS_PER_BLOCK)
    )
    one = lit(1).cast("long")
    return [
        call_function("shiftleft", one, h.bitwiseAND(63).cast("int"))
        for h in shifted_hashes
    ]


def store_salted(rows: DataFrame) -> DataFrame:
    """Materialize rows with their partition ID as ``salt``, limiting a salt to one task's rows."""
    return materialize(rows.withColumn("salt", spark_partition_id()))


def join_salted(
    salted_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the result of ``store_salted`` to a lookup table with few rows per join key.

    If the table is too large to broadcast, each row is replicated for every salt its key has.
    """
    if fits_broadcast(lookup_df):
        return salted_df.join(broadcast(lookup_df), list(keys))
    replicated_df = (
        salted_df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "salt"])
