"""Rule-based quality filtering using per-document statistics and cross-document line frequency.

A line shared by many unrelated documents from the same host is treated as boilerplate. These lines
are removed, and documents that are mostly boilerplate are rejected. Boilerplate detection shuffles
only hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    get,
    inline,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    document_key,
    null_to_empty,
    materialize_and_clean_up,
    unpack_row,
    whole_row,
    split_words,
)
from tillhouse.llm.families import find_near_duplicate_clusters
from tillhouse.llm.jaccard_join import SimilarityConfig
from tillhouse.llm.skew import join_salted, split_by_bloom_filter, store_salted
from tillhouse.operators.joins import look_up, union_all
from tillhouse.sources.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and their lines.

    A line is removed if it appears in more than ``max_line_documents`` documents from the same
    host, regardless of the host's size. Near-duplicates, as defined by ``similarity``, count as one
    document, while pages that only share a template are counted separately.
    """

    host: str = "source"
    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    max_removed_share: float = 0.5
    similarity: SimilarityConfig = SimilarityConfig()


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's statistics, quality flags and text with frequent lines removed.

    The output has ``doc_id``, the ``STATISTIC_COLUMNS`` of the original text, ``base_failed`` (too
    short or too repetitive), ``kept``, ``n_removed_lines``, ``depleted`` (too much text removed)
    and ``text``.

    Lines are compared after lowercasing, collapsing whitespace and replacing every number with 0.
    Blank lines are never removed. Identical texts (including duplicate rows) and near-duplicate
    clusters each count once, so duplicates do not cause each other's lines to be removed. A null
    host is treated as its own host. Null or empty text has no words and is rejected, and long text
    is not truncated. A value equal to a threshold passes. Ids may be null or duplicated, other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    result_columns = ("base_failed", "kept", "n_removed_lines", "depleted", "text")
    return _apply_quality_rules(docs, rules).select(
        "key.doc_id", *STATISTIC_COLUMNS, *result_columns
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns and cleaned text."""
    return unpack_row(
        _apply_quality_rules(docs, rules, spare_texts=True).where("kept"),
        text=col("text"),
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, spare_texts: bool = False
) -> DataFrame:
    """Compute statistics and quality flags, and remove frequent lines.

    With ``spare_texts``, texts with no lines to remove bypass the join at the cost of an extra scan.
    """
    text = col("text")
    keyed_docs = docs.select(
        whole_row().withField("text", lit("")).alias("doc"),
        document_key().withField("host", xxhash64(rules.host)).alias("key"),
        null_to_empty().alias("text"),
    )
    to_remove = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_frequent_lines(keyed_docs, rules)
    )
    splits = (
        split_by_bloom_filter(keyed_docs, to_remove.select("key"))
        if spare_texts
        else [keyed_docs]
    )
    candidates, *unaffected = (
        df.select("*", length(text).alias("length"), _statistics(text)) for df in splits
    )
    joined = union_all([look_up(candidates, to_remove, "left"), *unaffected])

    removed = coalesce("removed", array())
    removed_size = aggregate(removed, lit(0), lambda acc, line: acc + line["size"])
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    result_columns = {
        "base_failed": (col("n_words") < rules.min_words) | is_repetitive,
        "depleted": removed_size > rules.max_removed_share * (col("length") + 1),
        "n_removed_lines": array_size(removed).cast("long"),
        "text": when(isnull("removed"), text).otherwise(
            _remove_lines(text, removed["line_no"])
        ),
    }
    passes_rules = ~col("base_failed") & ~col("depleted")
    return joined.withColumns(result_columns).withColumn("kept", passes_rules)


def _find_frequent_lines(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the line numbers and sizes of the lines to remove from each affected document."""
    digits_masked = regexp_replace(lower("content"), "[0-9]+", "0")
    normalised = trim(regexp_replace(digits_masked, r"\s{2,}|[\x09-\x0D]", " "))
    exploded = docs.select(
        "key", posexplode(split("text", "\n")).alias("line_no", "content")
    )
    lines = store_salted(
        exploded.where(col("content").rlike(WORD_PATTERN)).select(
            "key",
            "key.host",
            "line_no",
            xxhash64(normalised).alias("line"),
            (length("content") + 1).alias("size"),
        )
    )

    def find_lines_over_limit(df: DataFrame, distinct_key: Column) -> DataFrame:
        counts = df.groupBy("host", "line").agg(
            count_distinct(distinct_key).alias("documents")
        )
        exceeding = counts.where(col("documents") > rules.max_line_documents)
        return materialize(exceeding.select("host", "line"))

    # Clustering can only lower a count, so only cluster documents that contain a candidate line.
    candidate_lines = find_lines_over_limit(lines, col("key.text_hash"))
    occurrences = store_salted(join_salted(lines, candidate_lines, ["host", "line"]))
    node = xxhash64("key.host", "key.text_hash").alias("node")
    node_lines = materialize(
        occurrences.select("host", "line", node, "line_no", "size").distinct()
    )
    nodes = materialize(
        node_lines.groupBy("node").agg(F.sum("size").alias("common_size"))
    )
    clusters = find_near_duplicate_clusters(
        docs.select(node, "key.host", "text"), nodes, rules.similarity
    )
    frequent_lines = find_lines_over_limit(
        look_up(node_lines, clusters, "left"), coalesce("family", "node")
    )
    matches = join_salted(occurrences, frequent_lines, ["host", "line"])
    return matches.groupBy("key").agg(
        collect_set(struct("line_no", "size")).alias("removed")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        indices = array_except(sequence(lit(0), array_size(lines) - 1), line_numbers)
        return array_join(transform(indices, lambda index: get(lines, index)), "\n")

    return bind_once(split(text, "\n"), join_remaining_lines)


def _statistics(text: Column) -> Column:
    """Return ``STATISTIC_COLUMNS`` as a one-row generator, so later filters cannot re-evaluate it."""

    def compute_statistics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        values = (
            array_size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            bind_once(
                lines, lambda arr: array_size(arr) - array_size(array_distinct(arr))
            ),
            when(array_size(words) > 3, _count_repeated_words(words)).otherwise(0),
        )
        return struct(
            *(v.cast("long").alias(name) for name, v in zip(STATISTIC_COLUMNS, values))
        )

    return inline(transform(array(split_words(text)), compute_statistics))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams, found by sorting the trigram hashes."""

    def hash_trigram(start: Column) -> Column:
        hashed = xxhash64(*(get(words, start + offset) for offset in range(3)))
        return struct(hashed.alias("hash"), start.alias("start"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_trigrams, index + offset)["hash"] for offset in (-1, 1)
            )
            return (trigram["hash"] == prev_hash) | (trigram["hash"] == next_hash)

        starts = F.filter(sorted_trigrams, is_duplicate)["start"]
        positions = flatten(transform(starts, lambda start: sequence(start, start + 2)))
        return array_size(array_distinct(positions))

    trigrams = transform(sequence(lit(0), array_size(words) - 3), hash_trigram)
    return bind_once(sort_array(trigrams), count_covered_words)
