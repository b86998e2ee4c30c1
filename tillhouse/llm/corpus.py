"""Corpus reader, plus column expressions and helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from tillhouse.sources.scratch import materialize, new_scratch_path, short_lived_scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory, such as ``pages``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def null_to_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build the key for joining results back, since ``doc_id`` may be null or have several texts.

    Struct fields are compared null-safely in a join. Duplicate rows share a key.
    """
    return struct("doc_id", xxhash64(null_to_empty()).alias("text_hash")).alias("key")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inside a lambda, Spark re-evaluates it per element."""
    return transform(array(value), body)[0]


def whole_row() -> Column:
    """Pack all input columns into a ``doc`` struct to avoid clashes with intermediate columns."""
    return struct("*").alias("doc")


def unpack_row(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``whole_row`` struct and add ``new_columns``, replacing any of the same name."""
    doc = col("doc")
    for name, column in new_columns.items():
        doc = doc.withField(name, column)
    return rows.select(doc.alias("doc")).select("doc.*")


def sample_by_hash(rows: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows by hashing ``keys``."""
    key_hash = xxhash64(*keys)
    # Pre-filter so that not every task contributes ``max_rows`` rows to the top-k.
    prefiltered = rows.where(pmod(key_hash, lit(max(rows.count(), 1))) < 2 * max_rows)
    return prefiltered.orderBy(key_hash).limit(max_rows)


def materialize_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Materialize ``doc_id``, a boolean ``label_col`` and ``text`` for up to ``max_rows`` ids.

    Label rows with a null id or label are dropped. If an id has several labels or texts, the
    maximum of each is used.
    """
    doc_labels = labels.dropna(subset=["doc_id", label_col]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col(label_col).cast("int") > 0).alias(label_col))
    sampled_labels = broadcast(sample_by_hash(doc_labels, max_rows, "doc_id"))
    labelled = docs.select("doc_id", null_to_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return materialize(
        labelled.groupBy("doc_id", label_col).agg(F.max("text").alias("text"))
    )


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with short_lived_scratch(spark):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
