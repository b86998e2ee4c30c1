"""Language-agnostic, document-level text statistics computed as Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    greatest,
    inline,
    length,
    lit,
    log1p,
    regexp_count,
    regexp_replace,
    rtrim,
    split,
    struct,
    xxhash64,
    zip_with,
)

from tillhouse.llm.corpus import WORD_PATTERN, null_to_empty, split_words

PUNCTUATION = r""".,;:!?'"()\p{Pd}\p{Pi}\p{Pf}。、"""
SENTENCE_END = r"[.!?。](?!\S)"


def compute_text_statistics(
    docs: DataFrame, key: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Return each row's ``key`` column and the text statistics in ``names`` (default: all).

    Only the requested statistics are computed. Each is a double, and is 0 for null or empty text.
    """
    text = null_to_empty()
    stat_columns = _build_statistic_columns()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = docs.select(key, text, split_words(text), lines).toDF(
        key, "text", "words", "lines"
    )
    names = list(stat_columns) if names is None else names
    selected = [stat_columns[name].cast("double").alias(name) for name in names]
    # Use a one-row generator so that downstream filters cannot make Spark re-evaluate each reference.
    return (
        tokenized.select(key, inline(array(struct(*selected))))
        if selected
        else tokenized.select(key)
    )


def _build_statistic_columns() -> dict[str, Column]:
    text = col("text")
    words = col("words")
    lines = col("lines")
    n_chars = length(text)
    n_words = array_size(words)
    n_lines = array_size(lines)
    bigrams = zip_with(
        words, F.slice(words, 2, n_words), lambda left, right: xxhash64(left, right)
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def count_chars(char_class: str) -> Column:
        return n_chars - length(regexp_replace(text, f"[{char_class}]+", ""))

    def count_distinct(items: Column) -> Column:
        return array_size(array_distinct(items))

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    punctuated_lines = F.filter(
        lines, lambda line: F.right(rtrim(line), lit(2)).rlike("[.!?。]")
    )
    return {
        "n_words": n_words,
        "chars_per_word": safe_ratio(n_chars, n_words),
        "words_per_sentence": safe_ratio(n_words, count_matches(SENTENCE_END)),
        "words_per_line": safe_ratio(n_words, n_lines),
        "capital_share": safe_ratio(count_chars(r"\p{Lu}"), n_chars),
        "digit_share": safe_ratio(count_chars(r"\p{N}"), n_chars),
        "punctuation_share": safe_ratio(count_chars(PUNCTUATION), n_chars),
        "symbol_share": safe_ratio(
            count_chars(rf"^\p{{L}}\s\p{{M}}\p{{N}}{PUNCTUATION}"), n_chars
        ),
        "short_word_share": safe_ratio(
            count_matches(r"(?<!\S)\p{L}{1,3}(?!\S)"), n_words
        ),
        # Heaps' law exponent. A plain type-token ratio would decrease with text length.
        "vocabulary_growth": safe_ratio(log1p(count_distinct(words)), log1p(n_words)),
        "distinct_pair_share": safe_ratio(count_distinct(bigrams), n_words),
        "distinct_line_share": safe_ratio(count_distinct(lines), n_lines),
        "closed_line_share": safe_ratio(array_size(punctuated_lines), n_lines),
    }
