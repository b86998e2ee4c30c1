"""Batch BM25 ranking of all documents against many queries, using integer scores.

Queries are processed in blocks of bounded size, and several blocks share one scan of the texts:

1. The scan materializes each document's length and its term frequencies for those blocks' terms.
   The corpus statistics are aggregated from that table.
2. The term sets shared by a block's queries are mined into a ``QuerySharingGraph``.
3. Each task evaluates the graph over its own documents, so the accumulators of a shared term set
   are computed once and reused by every query that depends on them. Only the top k documents per
   query are kept.

Neither texts nor postings are shuffled, and every document is scored in full for every query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    xxhash64,
)

from tillhouse.llm.arrays import (
    to_binary_array,
    byte_view,
    sizes_to_offsets,
    ranges,
    find_runs,
    split_batches_by_bytes,
)
from tillhouse.llm.corpus import null_to_empty, materialize_and_clean_up
from tillhouse.llm.query_sharing import PostingsLookup, QuerySharingGraph
from tillhouse.operators.joins import look_up, union_all
from tillhouse.operators.ordering import with_running_totals, top_n_per_group
from tillhouse.sources.readers import literal_rows
from tillhouse.sources.scratch import materialize

BATCH_BYTES = 1 << 22
ACCUMULATORS = 1 << 22
# Minimum size counted for each query, which bounds the number of queries in a block.
MIN_QUERY_BYTES = 256
SCORES_SCHEMA = "query_no bigint, doc_id bigint, score bigint"

# Byte translation table: lowercases A-Z and maps ASCII term delimiters to 0.
TERM_BYTE_LOOKUP = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, with ``k1`` in tenths and ``b`` in percent.

    Scores are integers, so they do not depend on summation order.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def weights(self, doc_freqs: list[int], num_docs: int) -> np.ndarray:
        """Return each term's inverse document frequency, in thousandths."""
        idfs = (
            math.log((2 * num_docs + 2) / (2 * doc_freq + 1)) for doc_freq in doc_freqs
        )
        return np.array([math.floor(1000 * idf) for idf in idfs], np.int64)

    def damping(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length-normalised ``k1``, in thousandths.

        This is the term frequency at which a term contributes half its weight.
        """
        # Use Python integers, since the product can overflow 64 bits on a large corpus.
        relative_lengths = (
            self.b_percent * num_docs * doc_lengths.astype(object) // total_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    def saturation(self, frequencies: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency as a fraction of the term's weight, in millionths."""
        return 10**9 * frequencies // (1000 * frequencies + damping)


def search(
    docs: DataFrame,
    items: DataFrame,
    size: int = 20,
    scoring: Bm25 = Bm25(),
    block_bytes: int = 1 << 19,
    blocks_per_scan: int = 16,
) -> DataFrame:
    """Return each item's top ``size`` documents: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A term
    repeated in an item counts once per occurrence. Only positive scores are returned, with ties
    broken by ascending ``doc_id``, nulls last. A block holds ``block_bytes`` of items, plus any
    overflow from its last item. At most ``blocks_per_scan`` blocks are collected to the driver at a
    time, and they share one scan of the texts.

    Texts are never truncated. Null or empty texts have no terms: such documents are excluded from
    the corpus statistics and such items return no rows. Duplicate documents are counted and
    returned separately. Duplicate items are searched once, but different texts with the same id
    are searched separately. Ids may be null, other columns are ignored, and the result is empty if
    either input is empty.
    """
    spark = docs.sparkSession
    queries = _assign_query_ids(items, block_bytes)
    scan_results = [literal_rows(spark, [], f"{SCORES_SCHEMA}, place int")]
    scan_no = floor(col("block_no") / blocks_per_scan)
    for (current_scan,) in sorted(queries.select(scan_no).distinct().collect()):
        blocks = queries.where(scan_no == current_scan).drop("item_id").toArrow()
        scan_results.append(
            materialize_and_clean_up(
                spark, partial(_search_query_blocks, docs, blocks, size, scoring)
            )
        )
    hits = look_up(union_all(scan_results), queries.select("query_no", "item_id"))
    return hits.select("item_id", col("place").alias("rank"), "doc_id", "score")


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat array of terms and the term count per text."""
    data, offsets = byte_view(texts)
    normalised = TERM_BYTE_LOOKUP[data]
    in_term = normalised > 0
    curr_in_term = np.append(in_term, False)
    prev_in_term = np.append(False, in_term)
    boundaries = curr_in_term != prev_in_term
    boundaries[offsets] = True
    starts = np.flatnonzero(boundaries & curr_in_term)
    ends = np.flatnonzero(boundaries & prev_in_term)
    return to_binary_array(normalised[in_term], ends - starts), np.diff(
        np.searchsorted(starts, offsets)
    )


def _assign_query_ids(items: DataFrame, block_bytes: int) -> DataFrame:
    """Deduplicate items and derive each query id and block from its cumulative byte offset."""
    query_bytes = greatest(octet_length("text"), lit(MIN_QUERY_BYTES)).cast("long")
    distinct_items = items.select("item_id", null_to_empty().alias("text")).distinct()
    with_offsets = with_running_totals(
        distinct_items, [], ["item_id", xxhash64("text")], {"end": query_bytes}
    )
    start = col("end") - query_bytes
    id_columns = start.alias("query_no"), floor(start / block_bytes).alias("block_no")
    return materialize(with_offsets.select("item_id", "text", *id_columns))


def _search_query_blocks(
    docs: DataFrame, queries: pa.Table, size: int, scoring: Bm25
) -> DataFrame:
    terms, counts = split_terms(queries["text"].combine_chunks())
    encoded = terms.dictionary_encode()
    query_terms = np.split(encoded.indices.to_numpy(), np.cumsum(counts)[:-1])
    index = materialize(_term_frequencies(docs, encoded.dictionary))
    num_docs, total_terms = index.agg(count("*"), F.sum("length")).first()
    doc_freqs = dict(
        index.select(explode("terms").alias("term")).groupBy("term").count().collect()
    )
    weights = scoring.weights(
        [doc_freqs.get(term_id, 0) for term_id in range(len(encoded.dictionary))],
        num_docs,
    )

    def build_postings_lookup(rows: pa.RecordBatch) -> PostingsLookup:
        term_ids = rows["terms"].flatten().to_numpy()
        doc_indices = np.repeat(np.arange(len(rows)), rows["terms"].value_lengths())
        damping = scoring.damping(rows["length"].to_numpy(), num_docs, total_terms)[
            doc_indices
        ]
        frequencies = rows["frequencies"].flatten().to_numpy().astype(np.int64)
        term_scores = weights[term_ids] * scoring.saturation(frequencies, damping)
        postings = np.stack([doc_indices, term_scores]).take(
            np.argsort(term_ids), axis=1
        )
        offsets = sizes_to_offsets(np.bincount(term_ids, minlength=len(weights)))
        return lambda term_id: tuple(
            postings[:, offsets[term_id] : offsets[term_id + 1]]
        )

    def search_block(block: np.ndarray) -> DataFrame:
        graph = QuerySharingGraph.mine([query_terms[query].tolist() for query in block])
        query_ids = queries["query_no"].to_numpy()[block]

        def rank_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = _TopKCollector(len(block), size)
            chunk_size = max(ACCUMULATORS // len(graph.nodes), 1)
            for batch in batches:
                for rows in (
                    batch[start : start + chunk_size]
                    for start in range(0, len(batch), chunk_size)
                ):
                    top_k.offer(
                        graph.evaluate(build_postings_lookup(rows), len(rows)),
                        rows["doc_id"],
                    )
            yield from top_k.table(query_ids).to_batches()

        return index.mapInArrow(rank_partition, SCORES_SCHEMA)

    block_ids = queries["block_no"].to_numpy()
    blocks = (
        np.flatnonzero(block_ids == block_id) for block_id in np.unique(block_ids)
    )
    order = [desc("score"), asc_nulls_last("doc_id")]
    return top_n_per_group(
        union_all(map(search_block, blocks)), ["query_no"], order, size
    )


def _term_frequencies(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's ``length``, in-vocabulary ``terms`` and their ``frequencies``.

    Documents with no terms at all are dropped.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            terms, lengths = split_terms(batch["text"])
            term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
            doc_term_keys = np.repeat(np.arange(len(batch)) << 32, lengths) + term_ids
            doc_term_keys = np.sort(doc_term_keys[term_ids >= 0])
            run_starts, frequencies = find_runs(doc_term_keys)
            doc_indices, term_ids = np.divmod(doc_term_keys[run_starts], 1 << 32)
            offsets = sizes_to_offsets(np.bincount(doc_indices, minlength=len(batch)))
            list_arrays = (
                pa.ListArray.from_arrays(offsets, np.int32(v))
                for v in (term_ids, frequencies)
            )
            names = ["doc_id", "length", "terms", "frequencies"]
            yield pa.record_batch(
                [batch["doc_id"], lengths, *list_arrays], names
            ).filter(lengths > 0)

    texts = docs.select(col("doc_id").cast("long"), null_to_empty().alias("text"))
    array_fields = "terms array<int>, frequencies array<int>"
    return texts.mapInArrow(
        count_terms, f"doc_id bigint, length bigint, {array_fields}"
    )


class _TopKCollector:
    """Tracks the running top-k documents for each query within one task."""

    def __init__(self, queries: int, size: int) -> None:
        self._size = size
        self._needed = np.ones(queries, np.int64)
        self._kept = pa.table(
            dict.fromkeys(["query", "doc_id", "score"], pa.array([], pa.int64()))
        )

    def offer(self, scores: np.ndarray, doc_ids: pa.Array) -> None:
        """Merge in a score matrix with one row per query and one column per document."""
        if len(doc_ids) >= self._size:
            kth_scores = np.partition(scores, -self._size)[:, -self._size]
            self._needed = np.maximum(self._needed, kth_scores)
        query_indices, doc_indices = np.nonzero(scores >= self._needed[:, None])
        candidates = pa.table(
            [
                query_indices,
                doc_ids.take(doc_indices),
                scores[query_indices, doc_indices],
            ],
            self._kept.schema,
        )
        order = [
            ("query", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        ranked = pa.concat_tables([self._kept, candidates]).sort_by(order)
        run_starts, counts = find_runs(ranked["query"].to_numpy())
        self._kept = ranked.take(ranges(run_starts, np.minimum(counts, self._size)))

    def table(self, query_ids: np.ndarray) -> pa.Table:
        return self._kept.set_column(
            0, "query_no", [query_ids[self._kept["query"].to_numpy()]]
        )
