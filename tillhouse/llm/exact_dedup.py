"""Exact deduplication by progressive refinement.

Documents are grouped by length, then by a hash of their prefix, and only those that still share a
group are hashed in full. The first two steps shuffle only partial counts, and documents ruled out
by those steps are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tillhouse.llm.corpus import null_to_empty, unpack_row
from tillhouse.llm.skew import join_salted, split_by_bloom_filter, store_salted

PREFIX_BYTES = 256
DEDUP_COLUMNS = ("keep_id", "group_size", "kept")


def mark_exact_duplicates(
    docs: DataFrame, columns: Sequence[str] = ("*",), prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return ``columns`` for every row, plus ``keep_id``, ``group_size`` and ``kept``.

    Texts are duplicates if they are byte-identical, with null treated as empty. Each group keeps
    its largest ``doc_id``; a null id is kept only if the group has no other. Fully duplicated rows
    each count towards ``group_size`` and get the same ``kept`` value. Long texts are compared in
    full. Input columns with the same names as the three output columns are replaced. Empty input
    produces empty output.
    """
    unique_docs, candidates = _split_duplicate_candidates(docs, columns, prefix_bytes)
    salted = store_salted(candidates)
    groups = salted.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    marked_candidates = join_salted(salted, groups, ["digest"]).select(
        "doc", "keep_id", "group_size", is_kept
    )
    marked_unique = unique_docs.select("doc", "doc_id", lit(1).cast("long"), lit(True))
    rows = marked_unique.union(marked_candidates).toDF("doc", *DEDUP_COLUMNS)
    return unpack_row(rows, **{name: col(name) for name in DEDUP_COLUMNS})


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Keep exactly one unchanged row per text, even if the retained row is itself duplicated.

    No text is materialized. Partial aggregation before the single shuffle means each task shuffles
    at most one row per text, regardless of the number of duplicates or Bloom filter false positives.
    """
    unique_docs, candidates = _split_duplicate_candidates(docs, ["*"], prefix_bytes)
    # Wrap the id in a struct so that a null sorts lowest instead of being ignored.
    deduplicated = candidates.groupBy("digest").agg(
        max_by("doc", struct("doc_id")).alias("doc")
    )
    return unpack_row(unique_docs.select("doc").union(deduplicated.select("doc")))


def _split_duplicate_candidates(
    docs: DataFrame, columns: Sequence[str], prefix_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those unique by length and prefix, and candidates with a full ``digest``."""
    content = null_to_empty().cast("binary")
    rows = docs.select(
        struct(*columns).alias("doc"),
        "doc_id",
        content.alias("content"),
        octet_length(null_to_empty()).alias("length"),
        xxhash64(substring(content, 1, prefix_bytes)).alias("prefix"),
    )
    same_length, _ = split_by_bloom_filter(rows, _find_duplicate_keys(rows, ["length"]))
    candidates, unique_docs = split_by_bloom_filter(
        rows, _find_duplicate_keys(same_length, ["length", "prefix"])
    )

    digest = unhex(sha2("content", 256)).alias("digest")
    return unique_docs, candidates.select("doc", "doc_id", digest)


def _find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).count().where(col("count") > 1).select(*keys)
