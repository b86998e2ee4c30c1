"""Write a corpus as packed matrices of token ids.

Only documents longer than the sequence length are split, and none is truncated. Chunks are packed
with best-fit decreasing, using a segment tree to find the best-fitting sequence (Ding et al.,
"Fewer truncations improve language modeling", 2024). Each task packs one bounded pool at a time.

The output is Parquet, committed by Spark on any file system, with one row per sequence:

- ``input_ids`` and ``position_ids``: one matrix row each, as little-endian unsigned integers of
  ``id_bytes`` bytes. Positions restart at 0 in every segment, and are 0 in the padding.
- ``cu_seqlens``: the cumulative segment lengths, from 0 to ``n_tokens``.
- ``segments``: each segment's ``doc_id``, ``row_no`` and ``start`` within its document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import to_binary_array, byte_view, sizes_to_offsets, ranges
from tillhouse.llm.tokens import (
    Vocabulary,
    compute_pool_count,
    group_into_pools,
    tokenize_into_chunks,
)

SEQUENCE_SCHEMA = """
    sequence_id bigint, n_tokens int, id_bytes int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, segments array<struct<doc_id: bigint, row_no: bigint, start: bigint>>
"""


def write_token_matrices(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    capacity: int = 2_048,
    pad_id: int = 0,
) -> DataFrame:
    """Write the packed sequences to a new directory and return a DataFrame that reads them back.

    Null or empty text produces only the end-of-document id. Duplicate rows are packed separately
    and ``doc_id`` may be null. Chunks of equal length are ordered by ``row_no`` and ``start``.
    Other columns are ignored, and empty input produces empty output.
    """
    id_type = (
        vocabulary.narrowest_type() if max(capacity - 1, pad_id) < 1 << 16 else "<u4"
    )
    num_pools = compute_pool_count(docs)

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("row_no", "ascending"),
            ("start", "ascending"),
        ]
        pool = pool.sort_by(sort_keys)
        bin_ids = pack_best_fit(pool["length"].to_pylist(), capacity)
        chunks = pool.take(np.argsort(bin_ids, kind="stable"))
        counts = np.bincount(bin_ids)
        sequence_ids = np.arange(len(counts)) * num_pools + pool["pool"][0].as_py()
        columns = _build_padded_matrices(
            chunks, counts, np.full((len(counts), capacity), pad_id, id_type)
        )
        return pa.table({"sequence_id": sequence_ids} | columns)

    texts_df = docs.select(docs["doc_id"].cast("long"), "text")
    chunks_df = tokenize_into_chunks(texts_df, vocabulary, capacity, id_type)
    sequences_df = group_into_pools(chunks_df, num_pools).applyInArrow(
        pack_pool, SEQUENCE_SCHEMA
    )
    writer = sequences_df.write.option("compression", "zstd")
    # Limit the row group size: readers load a whole row group at a time, and these rows are wide.
    writer.option("parquet.block.size", 1 << 24).parquet(path)
    return docs.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def as_matrix(sequences: pa.Table, column: str = "input_ids") -> np.ndarray:
    """View ``input_ids`` or ``position_ids`` of one or more stored sequences as a matrix."""
    data, _ = byte_view(sequences[column].combine_chunks())
    return data.view(f"<u{sequences['id_bytes'][0]}").reshape(len(sequences), -1)


def pack_best_fit(lengths: list[int], capacity: int) -> np.ndarray:
    """Assign each length, in input order, to the fullest bin it fits in, and return the bin ids.

    Leaf ``r`` of the segment tree stores ``r`` if some bin has exactly that much free space, and
    each internal node stores the maximum of its children. A lookup is therefore O(log capacity),
    regardless of the number of bins.
    """
    num_leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * num_leaves)
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity)]

    def update_tree(free_space: int) -> None:
        node = num_leaves + free_space
        tree[node] = free_space if bins_by_free_space[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

    assignments, num_bins = [], 0
    for length in lengths:
        if tree[1] < length:
            free_space, bin_id = capacity, num_bins
            num_bins += 1
        else:
            node = 1
            while node < num_leaves:
                node = 2 * node + (tree[2 * node] < length)
            free_space = node - num_leaves
            bin_id = bins_by_free_space[free_space].pop()
            update_tree(free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        update_tree(free_space - length)
        assignments.append(bin_id)
    return np.array(assignments, np.int64)


def _build_padded_matrices(
    chunks: pa.Table, counts: np.ndarray, ids: np.ndarray
) -> dict[str, pa.Array]:
    """Copy chunks into the pre-padded ``ids`` matrix and return the output columns.

    ``chunks`` must be ordered by sequence, and ``counts`` gives the number of chunks per sequence.
    """
    lengths = chunks["length"].to_numpy()
    chunk_offsets = sizes_to_offsets(counts)
    token_offsets = sizes_to_offsets(lengths)
    n_tokens = np.diff(token_offsets[chunk_offsets]).astype(np.int32)
    token_mask = np.arange(ids.shape[1]) < n_tokens[:, None]
    ids[token_mask] = byte_view(chunks["ids"].combine_chunks())[0].view(ids.dtype)
    positions = np.zeros_like(ids)
    positions[token_mask] = ranges(0, lengths)

    cu_seqlens = token_offsets[ranges(chunk_offsets[:-1], counts + 1)] - np.repeat(
        token_offsets[chunk_offsets[:-1]], counts + 1
    )
    segments = (
        chunks.select(["doc_id", "row_no", "start"]).to_struct_array().combine_chunks()
    )
    row_bytes = np.full(len(ids), ids[0].nbytes)
    return {
        "n_tokens": pa.array(n_tokens),
        "id_bytes": pa.array(np.full(len(ids), ids.itemsize, np.int32)),
        "input_ids": to_binary_array(ids, row_bytes),
        "position_ids": to_binary_array(positions, row_bytes),
        "cu_seqlens": pa.ListArray.from_arrays(
            sizes_to_offsets(counts + 1), cu_seqlens.astype(np.int32)
        ),
        "segments": pa.ListArray.from_arrays(chunk_offsets, segments),
    }
