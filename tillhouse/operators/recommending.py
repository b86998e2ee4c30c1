"""Find the top-ranked items that each member does not have yet."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    col,
    explode,
    lit,
    sequence,
    when,
)

from tillhouse.operators.bitmaps import WORD_BITS, build_bitmaps
from tillhouse.operators.ordering import top_n_per_group


def find_lowest_unused_ranks(
    members_df: DataFrame, used_ranks_df: DataFrame, n: int
) -> DataFrame:
    """Return each member's ``n`` lowest zero-based ranks that are not in ``used_ranks_df``.

    ``members_df`` holds only the member key columns, and ``used_ranks_df`` also has ``rank``. The
    result has the key columns, ``rank`` and its one-based ``place``.

    This avoids a cross join of members and ranks. Used ranks are packed into bitmap words, and a
    result can only be in one of those words, in the few empty words after one, or at the very
    start. The cost is therefore linear in ``used_ranks_df`` and the result is exact, however many
    ranks a member has used.
    """
    key_columns = members_df.columns
    seed_df = members_df.withColumns({"word_no": lit(0), "bits": lit(0)})
    words_df = build_bitmaps(used_ranks_df, key_columns, "rank").unionByName(seed_df)
    word_offset = explode(sequence(lit(0), lit(math.ceil(n / WORD_BITS))))
    candidate_words_df = (
        words_df.withColumn("step", word_offset)
        .groupBy(*key_columns, (col("word_no") + col("step")).alias("word_no"))
        .agg(bit_or(when(col("step") == 0, col("bits")).otherwise(0)).alias("bits"))
    )
    non_full_words_df = candidate_words_df.where(bit_count("bits") < WORD_BITS)
    positions_df = top_n_per_group(
        non_full_words_df, key_columns, ["word_no"], n
    ).withColumn("position", explode(sequence(lit(0), lit(WORD_BITS - 1))))
    unused_ranks_df = positions_df.where(bit_get("bits", "position") == 0).select(
        *key_columns, (col("word_no") * WORD_BITS + col("position")).alias("rank")
    )
    return top_n_per_group(unused_ranks_df, key_columns, ["rank"], n)
