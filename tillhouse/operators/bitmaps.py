"""Exact id sets represented as sparse bitmaps.

A bitmap is stored as one row per non-zero 64-bit word: ``word_no`` is the id shifted right by six
bits and ``bits`` has one bit set per id. Spark's built-in bitmap functions allocate 4 KB for every
non-empty bucket, which for a product's sparse sale ids is far larger than the fact table. This
format never needs more rows than the facts, and it distributes a hot key's bitmap across all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, call_function, col, lit, shiftright

from tillhouse.functions.money import or_zero
from tillhouse.operators.joins import look_up, materialize_unless_small, union_all

POSITION_BITS = 6
WORD_BITS = 2**POSITION_BITS


def word_index(id_col: str) -> Column:
    """Return the ``word_no`` of the word that contains the id."""
    return shiftright(id_col, POSITION_BITS).alias("word_no")


def bit_mask(id_col: str) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    position = col(id_col).bitwiseAND(WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def build_bitmaps(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Aggregate the non-null ids in ``id_col`` into one bitmap per group of ``keys``."""
    grouped = df.dropna(subset=id_col).groupBy(*keys, word_index(id_col))
    return grouped.agg(bit_or(bit_mask(id_col)).alias("bits"))


def flag_members(
    df: DataFrame, id_col: str, bitmap: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each id is in ``bitmap``, which has no group keys.

    For dense ids, the bitmap has up to 64 times fewer rows to join than a list of the ids.
    """
    return _join_membership_flags(df, id_col, bitmap, {flag_col: "bits"})


def flag_memberships(
    df: DataFrame, id_col: str, bitmaps: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply ``flag_members`` for several bitmaps, keyed by flag column name, in a single join."""
    bits_cols = {flag: f"{flag}_bits" for flag in bitmaps}
    words = union_all(
        bitmaps[flag].withColumnRenamed("bits", bits_cols[flag]) for flag in bitmaps
    )
    merged = words.groupBy("word_no").agg(
        *(bit_or(name).alias(name) for name in bits_cols.values())
    )
    return _join_membership_flags(
        df, id_col, materialize_unless_small(merged), bits_cols
    )


def _join_membership_flags(
    df: DataFrame, id_col: str, words: DataFrame, bits_cols: Mapping[str, str]
) -> DataFrame:
    joined = look_up(df.select("*", word_index(id_col)), words, "left")
    masked_bits = {
        flag: or_zero(col(name).bitwiseAND(bit_mask(id_col)))
        for flag, name in bits_cols.items()
    }
    return joined.select(
        *df.columns, *((bit != 0).alias(flag) for flag, bit in masked_bits.items())
    )


def intersect(left: DataFrame, right: DataFrame) -> DataFrame:
    """Intersect each bitmap in ``left`` with each in ``right``, omitting empty results.

    The two inputs must have different key columns.
    """
    common_bits = col("bits").bitwiseAND(col("other_bits"))
    joined = left.join(right.withColumnRenamed("bits", "other_bits"), "word_no")
    return (
        joined.where(common_bits != 0)
        .withColumn("bits", common_bits)
        .drop("other_bits")
    )


def count_bitmap_members(bitmaps: DataFrame, output_col: str) -> DataFrame:
    """Return the cardinality of each bitmap in ``output_col``."""
    keys = [column for column in bitmaps.columns if column not in ("word_no", "bits")]
    return bitmaps.groupBy(*keys).agg(F.sum(bit_count("bits")).alias(output_col))
