"""Queries that run each operator on a full table in a data directory and return a compact report."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    explode,
    floor,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from tillhouse.llm.corpus import document_key, null_to_empty, read_corpus
from tillhouse.llm.exact_dedup import DEDUP_COLUMNS, mark_exact_duplicates
from tillhouse.llm.extraction import extract_main_text, fit_labeller
from tillhouse.llm.jaccard_join import jaccard_join
from tillhouse.llm.lexical_search import search
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.packing import SequenceLimits, pack_conversations, pack_documents
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.quality_classifier import fit_quality, score_quality
from tillhouse.llm.secret_scan import BASE_RULES, RULES, find_secrets
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.token_matrices import write_token_matrices
from tillhouse.llm.tokens import Vocabulary
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.llm.whitening import (
    fit_whitening,
    identity_error,
    filter_valid_vectors,
    whiten,
)
from tillhouse.operators.joins import look_up, materialize_unless_small
from tillhouse.sources.scratch import new_scratch_path

# Columns describing a packed chunk's source document and its position in the output sequences.
PIECE_REPORT_COLUMNS = (
    "doc_id start length ids_crc32 doc_tokens sequence_id offset row_no".split()
)
# Scale (steps per unit) and zero point used to quantize embeddings to fixed point for reporting.
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
# High and low bits are summed separately so that each sum fits in 64 bits for 100 billion vectors.
HALF_BITS = 26


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed as 50-byte substrings seen in an earlier one."""
    return remove_duplicate_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        array_size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the quality rules."""
    return evaluate_quality(read_corpus(spark, data_dir)).drop("text")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using a labeller trained on a sample of the pages."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages, fit_labeller(pages))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, sorted by start and then rule order.

    The counts and ``base_sha256`` cover the three base kinds; ``spans`` covers all rules.
    """
    docs = read_corpus(spark, data_dir)
    rank = array_position(lit([rule.kind for rule in RULES]), col("kind"))
    span = struct("start", rank.alias("rank"), "kind", "end")
    findings = (
        find_secrets(docs)
        .groupBy("key")
        .agg(sort_array(collect_list(span)).alias("found"))
    )
    spans = coalesce("found", array())

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    def format_spans(selected_spans: Column) -> Column:
        parts = transform(
            selected_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return look_up(
        docs.select(document_key()), materialize_unless_small(findings), "left"
    ).select(
        "key.doc_id",
        *(
            array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _build_predictions(
    scores: DataFrame, held_out: Column, threshold: float, detail: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, detail
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity, excluding a ``held_out`` quarter from training."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    held_out = _in_fold(2, 4)
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return _build_predictions(scores, held_out, threshold, "n_clauses")


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score every document with a rule ensemble, excluding a ``held_out`` third from training."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    held_out = _in_fold(1, 3)
    scores = score_quality(docs, fit_quality(docs, labels.where(~held_out)))
    return _build_predictions(scores, held_out, threshold, "objection")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, which of its exact duplicates is retained."""
    docs = read_corpus(spark, data_dir).withColumn(
        "text_sha256", sha2(null_to_empty(), 256)
    )
    marked = mark_exact_duplicates(docs, ["doc_id", "text_sha256"])
    return marked.select("doc_id", *DEDUP_COLUMNS, "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix weighted 5, 2, 1, 5, ... by source."""
    return plan_mix(read_corpus(spark, data_dir)).drop("key")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    docs = read_corpus(spark, data_dir)
    vocabulary = Vocabulary.load(tokenizer)
    return pack_documents(docs, vocabulary, keep_ids=False).select(
        *PIECE_REPORT_COLUMNS
    )


def packed_conversations(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    loss_tokens: int = 1_024,
) -> DataFrame:
    """Pack all conversations into 2,048-token sequences with at most ``loss_tokens`` loss tokens."""
    turns = read_corpus(spark, data_dir, "conversations")
    return pack_conversations(
        turns, Vocabulary.load(tokenizer), SequenceLimits(loss_tokens=loss_tokens)
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's class and near-duplicate links at 0.8 Jaccard on word 5-grams."""
    return jaccard_join(read_corpus(spark, data_dir))


def token_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as packed matrices of token ids, and return the stored sequences."""
    docs = read_corpus(spark, data_dir)
    path = output_dir or new_scratch_path(spark)
    return write_token_matrices(docs, Vocabulary.load(tokenizer), path)


def benchmark_matches(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Rank all documents for each benchmark item by BM25 to detect possible contamination."""
    return search(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"), size
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 32
) -> DataFrame:
    """Quantize and whiten all valid embeddings, returning one row per vector and component.

    ``deviation`` is ``n`` squared times a vector's squared distance from the mean. It is exact, or
    null if it overflows 64 bits. ``identity_error`` is measured on the whitened output. Entries too
    large to quantize are treated as infinite.
    """

    def quantize(entry: Column) -> Column:
        scaled = entry.cast("double") * GRID_STEPS
        return when(F.abs(scaled) < 2**52, floor(scaled) + GRID_ORIGIN)

    embeddings = read_corpus(spark, data_dir, "embeddings")
    # Use a one-row generator so later filters cannot make Spark re-evaluate this per reference.
    quantized = explode(array(transform("embedding", quantize))).alias("embedding")
    vectors = filter_valid_vectors(embeddings.select("vec_id", quantized))
    model = fit_whitening(vectors, components)
    whitened = whiten(vectors, model)
    deviation = _scaled_squared_deviation(vectors, model.count).alias("deviation")
    entries = whitened.select("vec_id", deviation, "whitened").select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    )
    return entries.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained), "place").alias("explained"),
        lit(identity_error(vectors, model)).alias("identity_error"),
    )


def _scaled_squared_deviation(vectors: DataFrame, n: int) -> Column:
    """Sum ``(n * x - S) ** 2`` over a vector's entries ``x``, where ``S`` is the dimension's sum."""
    entries = vectors.select(posexplode("embedding").alias("place", "entry"))
    halves = shiftright("entry", HALF_BITS), col("entry").bitwiseAND(2**HALF_BITS - 1)
    partial_sums = sorted(entries.groupBy("place").agg(*map(F.sum, halves)).collect())
    sums = [(high << HALF_BITS) + low for _, high, low in partial_sums]
    # Store integer means and remainders, which fit in 64 bits even when the sums do not.
    means = np.array([divmod(total, n) for total in sums], np.int64).reshape(-1, 2)

    def scale_and_square(delta: Column, remainder: Column) -> Column:
        scaled = try_subtract(try_multiply(delta, lit(n)), remainder)
        return try_multiply(scaled, scaled)

    deltas = zip_with("embedding", lit(means[:, 0]), lambda entry, mean: entry - mean)
    squares = zip_with(deltas, lit(means[:, 1]), scale_and_square)
    return aggregate(squares, lit(0).cast("long"), lambda acc, x: try_add(acc, x))
