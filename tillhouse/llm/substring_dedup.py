"""Exact substring deduplication across documents, using partitioned suffix arrays.

Only suffixes with the same first ``window`` bytes need to be co-located. Each suffix is therefore
partitioned by its anchor: the minimum hash of any 16 bytes in its window (a minimizer). Adjacent
suffixes usually share an anchor and are shuffled as one fragment, which keeps the shuffle under
four times the text size. Each task sorts its suffixes one bounded block of anchors at a time.

Unique text does not need to be shuffled. A window's fingerprint (the ``mark`` column) is also a
minimizer, over half the window, so it rarely repeats by chance. Equal windows have equal
fingerprints, so fingerprints are counted first, without the text, and only passages with duplicate
fingerprints are split into fragments.

Two optimizations mitigate anchor skew. Identical fragments are deduplicated both before and after
the shuffle, and hot anchors, which have many distinct fragments in a sample, are replaced by the
hash of each full window. Neither changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    flatten,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
)

from tillhouse.llm.arrays import (
    to_binary_array,
    byte_view,
    sliding_uint64_view,
    sizes_to_offsets,
    ranges,
    find_runs,
    mix64,
    split_batches_by_bytes,
)
from tillhouse.llm.corpus import null_to_empty
from tillhouse.llm.suffix_array import TERMINATOR, build_suffix_array
from tillhouse.operators.hot_keys import salted_join
from tillhouse.operators.joins import look_up, materialize_unless_small, union_all
from tillhouse.session import default_setting
from tillhouse.sources.scratch import materialize

ANCHOR_BYTES = 16
FRAGMENT_WINDOWS = 64
SLICE_BYTES = 1 << 16
BATCH_BYTES = 1 << 22
BLOCK_FRAGMENTS = 15_000
SAMPLE_SHARE = 0.01
MAX_HOT_ANCHORS = 1 << 20
# Fingerprints keep 48 bits. A collision only causes a passage to be searched unnecessarily.
FINGERPRINT_MASK = -1 << 16
MAX_DOC_ID = 2**63 - 1
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A span is packed into a bigint: start offset in the high 32 bits, length in the low 32 bits.
SPANS_SCHEMA = "rank bigint, text_hash int, span bigint"
SPAN_COLUMNS = ["rank", "text_hash", "span"]
FINGERPRINTS_SCHEMA = "mark bigint, text_hash int, pair_no int"
PASSAGES_SCHEMA = f"{SPANS_SCHEMA}, content binary"
FRAGMENTS_SCHEMA = f"{SPANS_SCHEMA}, anchor int, fragment binary"
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, passes: int = 4, crowded_fragments: int = 50_000
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller ID.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and
    the ``kept`` bytes, which may not be valid UTF-8. Matches are computed on the original input and
    never cross document boundaries. Fingerprints and anchors are processed in ``passes`` passes,
    each of which frees its shuffle files before the next.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Null IDs rank
    last. Rows with the same ID, identical or not, are not deduplicated against each other, and each
    gets its own result. Long texts are searched in full, a few megabytes at a time. Other columns
    are ignored, and empty input produces empty output.
    """
    if window < ANCHOR_BYTES:
        raise ValueError(f"The window must have at least {ANCHOR_BYTES} bytes")
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("rank"),
        F.hash(null_to_empty()).alias("text_hash"),
        null_to_empty().cast("binary").alias("content"),
    )
    search_fn = partial(_search_fragment_blocks, window=window)
    with default_setting(docs.sparkSession, SHUFFLE_CLEANUP_KEY, "true"):
        passages = _find_candidate_passages(texts, window, passes)
        span_dfs = [passages.where(isnull("content")).select(SPAN_COLUMNS)]
        candidates = passages.where(isnotnull("content"))
        hot_anchors = _find_hot_anchors(candidates, window, crowded_fragments)
        for pass_no in range(passes):
            splitter = _PassageSplitter(window, passes, pass_no, hot_anchors)
            partitioned = candidates.mapInArrow(
                splitter.fragments, FRAGMENTS_SCHEMA
            ).repartition("anchor")
            spans = partitioned.sortWithinPartitions("anchor").mapInArrow(
                search_fn, SPANS_SCHEMA
            )
            span_dfs.append(materialize(spans))

    join_key = struct("rank", "text_hash").alias("key")
    spans_by_text = materialize_unless_small(
        union_all(span_dfs).groupBy(join_key).agg(collect_list("span").alias("spans"))
    )
    joined = look_up(texts.select(join_key, "doc_id", "content"), spans_by_text, "left")
    return joined.drop("key").mapInArrow(_remove_spans, RESULT_SCHEMA)


def _find_candidate_passages(texts: DataFrame, window: int, passes: int) -> DataFrame:
    """Materialize passages with duplicate fingerprints. Known duplicates have null ``content``."""
    duplicates = union_all(
        materialize(_find_duplicate_fingerprints(texts, window, passes, pass_no))
        for pass_no in range(passes)
    )
    fingerprints_by_text = duplicates.groupBy("text_hash").agg(
        flatten(collect_list("marks")).alias("marks")
    )
    # This join co-locates copies of a text, so all but one are marked as duplicates without a search.
    joined = salted_join(
        texts.drop("doc_id"),
        materialize_unless_small(fingerprints_by_text),
        ["text_hash"],
    )
    return materialize(
        joined.mapInArrow(
            partial(_extract_matching_passages, window=window), PASSAGES_SCHEMA
        )
    )


def _find_duplicate_fingerprints(
    texts: DataFrame, window: int, passes: int, pass_no: int
) -> DataFrame:
    """Collect the high 32 bits of each text's duplicate fingerprints in one pass as ``marks``."""
    fingerprint_fn = partial(
        _compute_fingerprints, window=window, passes=passes, pass_no=pass_no
    )
    fingerprints = texts.select("text_hash", "content").mapInArrow(
        fingerprint_fn, FINGERPRINTS_SCHEMA
    )
    # Fingerprints compress so well that Spark would otherwise coalesce too many into one partition.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = fingerprints.repartition(num_partitions, "mark", "pair_no")
    counted = partitioned.withColumn(
        "count", F.count("*").over(Window.partitionBy("mark", "pair_no"))
    )
    duplicates = counted.where((col("count") > 1) | (col("pair_no") > 0))
    high_bits = shiftright("mark", 32).cast("int")
    return duplicates.groupBy("text_hash").agg(collect_set(high_bits).alias("marks"))


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], window: int, passes: int, pass_no: int
) -> Iterator[pa.RecordBatch]:
    """Yield one pass's fingerprints, numbering the occurrences of each within a chunk in pairs.

    The first pair is enough to detect duplicates across chunks. Later pairs are known duplicates
    and can go to any partition, so ``pair_no`` acts as a salt for very common fingerprints.
    """
    for batch, runs in _iter_minimizer_runs(batches, window, window // 2):
        rows, _, _, hashes = runs[:, runs[-1] % passes == pass_no]
        order = np.argsort(hashes)
        pair_numbers = np.empty(len(order), np.int32)
        pair_numbers[order] = ranges(0, find_runs(hashes[order])[1]) // 2
        columns = [
            hashes & FINGERPRINT_MASK,
            batch["text_hash"].take(rows),
            pair_numbers,
        ]
        yield pa.record_batch(columns, ["mark", "text_hash", "pair_no"])


def _extract_matching_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract each text's maximal passages in which every window's fingerprint is in ``marks``."""
    for batch, runs in _iter_minimizer_runs(batches, window, window // 2):
        parent_rows = pc.list_parent_indices(batch["marks"]).to_numpy()
        duplicate_keys = (parent_rows << 32) + batch["marks"].flatten().to_numpy()
        is_candidate = pc.is_in(
            (runs[0] << 32) + (runs[-1] >> 32), pa.array(duplicate_keys)
        )
        rows, starts, counts, _ = runs[:, np.asarray(is_candidate)]
        # Merge consecutive runs that have no skipped window between them.
        first_runs, _ = find_runs(starts - sizes_to_offsets(counts)[:-1])
        sizes = np.add.reduceat(counts, first_runs) + window - 1
        rows = rows[first_runs]
        starts = starts[first_runs]

        data, offsets = byte_view(batch["content"])
        doc_keys = batch.select(["rank", "text_hash"]).take(rows)
        passages = to_binary_array(data[ranges(starts, sizes)], sizes)
        is_duplicate = _is_later_duplicate(passages, doc_keys["rank"].to_numpy())
        spans = (starts - offsets[rows]) << 32 | sizes
        columns = [*doc_keys.columns, spans, pc.if_else(is_duplicate, None, passages)]
        yield pa.record_batch(columns, [*SPAN_COLUMNS, "content"])


def _find_hot_anchors(passages: DataFrame, window: int, threshold: int) -> np.ndarray:
    sample = passages.sample(SAMPLE_SHARE, seed=0).mapInArrow(
        _PassageSplitter(window).fragments, FRAGMENTS_SCHEMA
    )
    counts = sample.groupBy("anchor").agg(
        count_distinct(F.hash("fragment")).alias("count")
    )
    hot_anchors = counts.where(col("count") > threshold * SAMPLE_SHARE)
    top_anchors = hot_anchors.orderBy(desc("count")).limit(MAX_HOT_ANCHORS)
    return top_anchors.select("anchor").toArrow()["anchor"].to_numpy()


@dataclass(frozen=True)
class _PassageSplitter:
    """Splits passages into the fragments for one pass. ``crowded`` lists the hot anchors."""

    window: int
    passes: int = 1
    pass_no: int = 0
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))

    def fragments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, runs in _iter_minimizer_runs(batches, self.window, ANCHOR_BYTES):
            doc_keys = batch.select(["rank", "text_hash"])
            is_duplicate_row = (
                batch.select(SPAN_COLUMNS).to_pandas().duplicated().to_numpy()
            )
            data, offsets = byte_view(batch["content"])
            run_mask = (runs[-1] % self.passes == self.pass_no) & ~is_duplicate_row[
                runs[0]
            ]
            rows, starts, sizes, anchors = self._cut_runs(data, runs[:, run_mask])
            passage_starts = batch["span"].to_numpy() >> 32
            spans = (passage_starts[rows] + starts - offsets[rows]) << 32 | sizes
            fragments = to_binary_array(data[ranges(starts, sizes)], sizes)
            yield _deduplicate_local_fragments(
                doc_keys.take(rows), spans, anchors, fragments
            )

    def _cut_runs(self, data: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Split runs from ``_iter_minimizer_runs`` into fragments: (row, start, size, anchor)."""
        rows, starts, counts, hashes = runs
        anchors = hashes.astype(np.int32)
        is_hot = np.isin(anchors, self.crowded)
        strides = np.where(is_hot, 1, FRAGMENT_WINDOWS)
        fragment_counts = -(-counts // strides)
        run_ids = np.repeat(np.arange(len(starts)), fragment_counts)
        run_offsets = ranges(0, fragment_counts) * strides[run_ids]
        starts = starts[run_ids] + run_offsets
        anchors = anchors[run_ids]
        is_hot = is_hot[run_ids]
        if is_hot.any():
            anchors[is_hot] = _window_hashes(data, starts[is_hot], self.window)
        sizes = (
            np.minimum(counts[run_ids] - run_offsets, strides[run_ids])
            + self.window
            - 1
        )
        return np.stack([rows[run_ids], starts, sizes, anchors])


def _deduplicate_local_fragments(
    doc_keys: pa.RecordBatch,
    spans: np.ndarray,
    anchors: np.ndarray,
    fragments: pa.Array,
) -> pa.RecordBatch:
    """Null out fragments that also occur in an earlier text in this batch, before the shuffle.

    These duplicates can go to any partition, so they get a pseudorandom anchor.
    """
    ranks = doc_keys["rank"].to_numpy()
    is_duplicate = _is_later_duplicate(fragments, ranks)
    random_anchors = mix64((ranks ^ spans).view(np.uint64)).view(np.int64)
    anchors = np.where(is_duplicate, random_anchors, anchors).astype(np.int32)
    columns = [
        *doc_keys.columns,
        spans,
        anchors,
        pc.if_else(is_duplicate, None, fragments),
    ]
    return pa.record_batch(columns, [*SPAN_COLUMNS, "anchor", "fragment"])


def _is_later_duplicate(strings: pa.Array, ranks: np.ndarray) -> np.ndarray:
    _, codes, min_ranks = _deduplicate_fragments(strings, ranks)
    return ranks > min_ranks[codes]


def _iter_minimizer_runs(
    batches: Iterator[pa.RecordBatch], window: int, size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the runs of windows that share a ``size``-byte minimizer, in bounded chunks."""
    for batch in split_batches_by_bytes(batches, "content", BATCH_BYTES):
        data, offsets = byte_view(batch["content"])
        slice_starts = np.arange(0, len(data) - window + 1, SLICE_BYTES)
        # Only a very long text produces more than one chunk.
        for first, count in zip(*find_runs(slice_starts // (2 * BATCH_BYTES))):
            chunk = slice_starts[first : first + count]
            yield batch, np.hstack(
                [
                    _find_runs_in_slice(data, offsets, start, window, size)
                    for start in chunk
                ]
            )


def _find_runs_in_slice(
    data: np.ndarray, offsets: np.ndarray, slice_start: int, window: int, size: int
) -> np.ndarray:
    """Return the row, start, window count and minimizer of each run that starts in a slice."""
    minimizers = _minimizers(
        data[slice_start : slice_start + SLICE_BYTES + window - 1], window, size
    )
    is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
    boundaries = np.append(offsets, offsets - window + 1) - slice_start
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]] = (
        True
    )
    starts = np.flatnonzero(is_run_start)
    counts = np.diff(starts, append=len(is_run_start))
    hashes = mix64(minimizers[starts]).view(np.int64)
    starts += slice_start
    rows = np.searchsorted(offsets, starts, "right") - 1
    within_text = starts + window <= offsets[rows + 1]
    return np.stack([rows, starts, counts, hashes]).compress(within_text, axis=1)


def _minimizers(data: np.ndarray, window: int, size: int) -> np.ndarray:
    """Return the minimum hash over all ``size``-byte substrings of each window."""
    golden_ratio = np.uint64(0x9E3779B97F4A7C15)
    words = sliding_uint64_view(data) * golden_ratio
    hashes = words[: len(data) - size + 1]
    for offset in [*range(8, size - 8, 8), size - 8]:
        hashes = (
            hashes.byteswap() + words[offset : offset + len(hashes)]
        ) * golden_ratio
    covered, hashes_per_window = 1, window - size + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _window_hashes(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, window - 8, 8), window - 8]:
        hashes = mix64(hashes ^ sliding_uint64_view(data)[starts + offset])
    return hashes.astype(np.int32)


def _deduplicate_fragments(
    fragments: pa.Array, ranks: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct fragments, each row's dictionary code and the minimum rank per code."""
    encoded = fragments.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ranks = np.full(len(encoded.dictionary), MAX_DOC_ID)
    np.minimum.at(min_ranks, codes, ranks)
    return encoded.dictionary, codes, min_ranks


def _search_fragment_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans to remove, given fragments sorted by anchor."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) < BLOCK_FRAGMENTS:
            continue
        # The last anchor may continue in the next batch, so deduplicate its rows and carry them over.
        block = pa.Table.from_batches(buffer)
        last_anchor_start = find_runs(block["anchor"].to_numpy())[0][-1]
        duplicate_spans, carryover = _split_duplicate_fragments(
            block[last_anchor_start:]
        )
        yield from duplicate_spans.to_batches() + _find_duplicate_spans(
            block[:last_anchor_start], window
        ).to_batches()
        buffer = carryover.to_batches()
    if buffer:
        yield from _find_duplicate_spans(
            pa.Table.from_batches(buffer), window
        ).to_batches()


def _split_duplicate_fragments(block: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the spans of fragments that also occur in an earlier text, and the remaining rows."""
    known_duplicates = block.select(SPAN_COLUMNS).filter(block["fragment"].is_null())
    block = block.drop_null()
    is_duplicate = _is_later_duplicate(
        block["fragment"].combine_chunks(), block["rank"].to_numpy()
    )
    new_duplicates = block.select(SPAN_COLUMNS).filter(is_duplicate)
    return pa.concat_tables([known_duplicates, new_duplicates]), block.filter(
        ~is_duplicate
    )


def _find_duplicate_spans(block: pa.Table, window: int) -> pa.Table:
    """Find the spans to remove in a block that contains every fragment for its anchors."""
    full_matches, block = _split_duplicate_fragments(block)
    ranks = block["rank"].to_numpy()
    fragments, codes, min_ranks = _deduplicate_fragments(
        block["fragment"].combine_chunks(), ranks
    )
    counts, spans = _search_fragments(fragments, min_ranks, window)
    # A fragment can occur several times in one text; remove the same spans from each occurrence.
    partial_matches = block.select(SPAN_COLUMNS).take(
        np.repeat(np.arange(len(block)), counts[codes])
    )
    packed_starts = partial_matches["span"].to_numpy() >> 32 << 32
    spans = (
        packed_starts + spans[ranges(sizes_to_offsets(counts)[codes], counts[codes])]
    )
    return pa.concat_tables(
        [full_matches, partial_matches.set_column(2, partial_matches.field(2), [spans])]
    )


def _search_fragments(
    fragments: pa.Array, ranks: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find spans that also occur in a lower-ranked fragment; return per-fragment counts and spans."""
    text, offsets = byte_view(pc.binary_join_element_wise(fragments, b"", TERMINATOR))
    sizes = np.diff(offsets)
    starts = ranges(offsets[:-1], sizes - len(TERMINATOR) - window + 1)
    suffixes, lcp = build_suffix_array(text, starts, window)

    # Equal windows are now adjacent. In each group, all but those with the lowest rank are duplicates.
    matches_previous = lcp == window
    has_match = matches_previous | np.roll(matches_previous, -1)
    suffixes = suffixes[has_match]
    group_starts = np.flatnonzero(~matches_previous[has_match])
    fragment_by_position = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    suffix_ranks = ranks[fragment_by_position[suffixes]]
    min_ranks = np.repeat(
        np.minimum.reduceat(suffix_ranks, group_starts),
        np.diff(group_starts, append=len(suffixes)),
    )
    duplicate_starts = np.sort(suffixes[suffix_ranks > min_ranks])

    group_starts, lengths = find_runs(
        duplicate_starts - np.arange(len(duplicate_starts))
    )
    fragment_ids = fragment_by_position[duplicate_starts[group_starts]]
    spans = (duplicate_starts[group_starts] - offsets[fragment_ids]) << 32 | (
        lengths + window - 1
    )
    return np.bincount(fragment_ids, minlength=len(sizes)), spans


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    for batch in split_batches_by_bytes(batches, "content", BATCH_BYTES):
        data, offsets = byte_view(batch["content"])
        rows = pc.list_parent_indices(batch["spans"]).to_numpy()
        packed_spans = batch["spans"].flatten().to_numpy()
        # Put the row index in the high bits so that spans from different texts are never merged.
        starts = rows << 32 | packed_spans >> 32
        starts, ends = np.sort(starts), np.sort(starts + (packed_spans & 0xFFFFFFFF))
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = starts[1:] > ends[:-1]
        rows = rows[is_new_span]
        starts = starts[is_new_span].astype(np.int32)
        ends = ends[np.roll(is_new_span, -1)].astype(np.int32)

        bounds = (np.column_stack([starts, ends]) + offsets[rows, None]).ravel()
        segment_sizes = np.diff(bounds, prepend=0, append=len(data))
        kept_bytes = data[
            np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        ]
        sizes = np.diff(offsets)
        removed_sizes = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
        spans = pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(rows, minlength=len(batch))),
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        )
        columns = [
            batch["doc_id"],
            sizes,
            spans,
            to_binary_array(kept_bytes, sizes - removed_sizes),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])
