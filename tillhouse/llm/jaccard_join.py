"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding.

1. Identical texts are deduplicated into one node, and the nodes are shuffled by band hash.
2. Nodes connected through shared LSH buckets form a candidate component. Most components fit in
   one grid cell, which compares the full n-gram sets of its nodes in one matrix product.
3. In larger components, ``family_centres`` resolves most pairs in bulk. The unresolved nodes are
   split into tiles of bounded size. Each node is replicated, carrying only its diff from the
   centre, to the cells that pair its own tile with each tile that it shares a bucket with.
4. Each cell emits one row per node: a link count and one node that it is connected to.

As a result, pairs are never materialized as rows, each text is shuffled once, and no size caps
are applied.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    getbit,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftright,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.arrays import sizes_to_offsets, find_runs, split_batches_by_bytes
from tillhouse.llm.corpus import (
    null_to_empty,
    materialize_and_clean_up,
    unpack_row,
    whole_row,
)
from tillhouse.llm.family_centres import (
    diff_against_centres,
    overlap_weight,
    slack,
    with_guaranteed_links,
)
from tillhouse.llm.minhash import Banding, ngram_hashes
from tillhouse.llm.skew import join_salted, split_by_bloom_filter, store_salted
from tillhouse.operators.bitmaps import WORD_BITS, build_bitmaps
from tillhouse.operators.components import find_connected_components
from tillhouse.sources.scratch import materialize

BATCH_BYTES = 1 << 19
NODES_PER_TILE = 200
MATMUL_CHUNK_COLUMNS = 2_048
EVEN_BITS_MASK = 0x5555_5555_5555_5555


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria for linking two texts, and the target LSH recall at the threshold."""

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    tile_ngrams: int = 200_000

    @property
    def ratio(self) -> Fraction:
        return Fraction(str(self.threshold))


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's cluster id (``class_id``) and link count (``n_links``).

    Two rows are linked when the Jaccard similarity of their n-gram sets meets the threshold
    (inclusive), which includes identical texts. Every link is verified. A cluster is a connected
    component of the link graph, identified by its minimum ``doc_id``.

    Null, empty and blank texts form one cluster. A text shorter than ``n`` words is linked only to
    texts with the same words. Duplicate rows are linked to each other. A cluster id is null only
    if all of the cluster's ids are null. Long texts are not truncated and must fit in one task.
    Other columns are ignored, and empty input produces empty output.
    """
    doc_digests, digest_clusters = _cluster_documents(docs, similarity, count_all=True)
    return join_salted(doc_digests, digest_clusters, ["digest"]).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the minimum id from each ``jaccard_join`` cluster, unchanged."""

    def find_linked_docs() -> DataFrame:
        doc_digests, digest_clusters = _cluster_documents(
            docs, similarity, count_all=False
        )
        matched = join_salted(
            doc_digests,
            materialize(digest_clusters.where(col("n_links") > 0)),
            ["digest"],
        )
        return matched.select(_doc_id_struct("doc_id"), "digest", "leads")

    linked_docs = materialize_and_clean_up(docs.sparkSession, find_linked_docs)
    rows = docs.select(whole_row(), _doc_id_struct("doc_id"), _text_digest())
    candidates, unique_docs = split_by_bloom_filter(rows, linked_docs.select("holder"))
    deduplicated = candidates.groupBy("digest").agg(
        min_by("doc", _dedup_sort_key("holder.id")).alias("doc")
    )
    duplicate_digests = linked_docs.where(~col("leads")).select("digest").distinct()
    representatives = deduplicated.join(duplicate_digests, "digest", "left_anti")
    return unpack_row(unique_docs.select("doc").union(representatives.select("doc")))


def _text_digest() -> Column:
    return unhex(sha2(null_to_empty(), 256)).alias("digest")


def _doc_id_struct(doc_id: str) -> Column:
    return struct(col(doc_id).cast("long").alias("id")).alias("holder")


def _dedup_sort_key(doc_id: str, *tie_breakers: str) -> Column:
    return struct(isnull(doc_id), col(doc_id).alias("id"), *tie_breakers)


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, count_all: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest, and each digest's cluster, link count and representative flag.

    If ``count_all`` is false, links that cannot affect the clustering may not be counted.
    """
    banding = Banding.for_recall(similarity.threshold, similarity.recall)

    def compute_lsh_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            hashes, counts = ngram_hashes(batch["text"], similarity.n)
            offsets = np.arange(len(batch) + 1) * banding.bands
            buckets = pa.ListArray.from_arrays(
                offsets, banding.buckets(hashes, counts).ravel()
            )
            columns = [batch["doc_id"], batch["digest"], counts, buckets]
            yield pa.record_batch(columns, ["doc_id", "digest", "size", "buckets"])

    rows = docs.select(
        col("doc_id").cast("long"), _text_digest(), null_to_empty().alias("text")
    )
    signature_schema = (
        "doc_id bigint, digest binary, size bigint, buckets array<bigint>"
    )
    signatures = store_salted(rows.mapInArrow(compute_lsh_buckets, signature_schema))
    distinct_texts = signatures.groupBy("digest", "size", "buckets").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    sorted_texts = distinct_texts.sortWithinPartitions("digest")
    nodes = store_salted(sorted_texts.withColumn("node", monotonically_increasing_id()))

    partial_counts = materialize(
        _compute_partial_link_counts(rows, nodes, similarity, count_all)
    )
    link_counts = partial_counts.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = find_connected_components(
        partial_counts.select("node", "leader").toDF("src", "dst")
    )
    linked_nodes = store_salted(
        nodes.select("node", "first_id", "digest").join(clusters, "node")
    )
    representatives = linked_nodes.groupBy("component").agg(
        F.min(_dedup_sort_key("first_id", "digest")).alias("head")
    )
    assignments = (
        join_salted(linked_nodes, representatives, ["component"])
        .select("node", "head")
        .join(link_counts, "node")
    )
    digest_clusters = nodes.join(assignments, "node", "left").select(
        "digest",
        coalesce("head.id", "first_id").alias("class_id"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        (coalesce("head.digest", "digest") == col("digest")).alias("leads"),
    )
    return signatures.select("doc_id", "digest", "salt"), digest_clusters


def _compute_partial_link_counts(
    rows: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, count_all: bool
) -> DataFrame:
    """Return partial ``links`` counts per linked ``node``, each with a connected ``leader``."""
    node_buckets = nodes.select("node", "salt", explode("buckets").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    shared_buckets = materialize(buckets.where(col("size") > 1).drop("size"))
    bucket_members = materialize(
        join_salted(
            split_by_bloom_filter(node_buckets, shared_buckets.select("bucket"))[0],
            shared_buckets,
            ["bucket"],
        )
    )
    components = find_connected_components(
        bucket_members.select("node", "hub").toDF("src", "dst").distinct()
    )

    candidates = store_salted(nodes.drop("buckets").join(components, "node"))
    is_large = (_tile_count(col("size"), similarity) > 1).alias("is_large")
    component_sizes = candidates.groupBy("component").agg(
        count("*").alias("members"), is_large
    )
    ngram_sets = _materialize_ngram_sets(
        rows,
        materialize(join_salted(candidates, component_sizes, ["component"])),
        similarity.n,
    )

    # Small components need no centre, so each node's diff is its full n-gram set.
    set_size = array_size("ngrams")
    small_components = ngram_sets.where(~col("is_large")).select(
        "*", slack(set_size, set_size, similarity.ratio)
    )
    cells = _assign_grid_cells(
        small_components.withColumns({"tile": lit(0), "other": lit(0)})
    )
    large_components = ngram_sets.where("is_large")
    if large_components.isEmpty():
        return _verify(cells, similarity)

    diffs = with_guaranteed_links(
        diff_against_centres(large_components, similarity.ratio), similarity.ratio
    )
    # Pairs of settled nodes need no verification: their link is guaranteed or, if only cluster
    # membership matters, each has a guaranteed link to their leader.
    is_settled = col("slack") >= 0 if count_all else col("links") > 0
    diffs = store_salted(diffs.withColumn("settled", is_settled))
    cells = cells.union(
        _assign_grid_cells(
            _replicate_to_tile_pairs(
                diffs.where("in_doubt"), bucket_members, similarity
            )
        )
    )
    guaranteed_links = diffs.where(col("links") > 0).select("node", "links", "leader")
    return _verify(cells, similarity).union(guaranteed_links)


def _tile_count(ngram_count: Column, similarity: SimilarityConfig) -> Column:
    """Aggregate per-node n-gram counts into the number of tiles needed to hold the nodes."""
    return ceil(
        F.sum(greatest(ngram_count / similarity.tile_ngrams, lit(1 / NODES_PER_TILE)))
    )


def _materialize_ngram_sets(rows: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """Materialize the given nodes with the distinct ``ngrams`` of their texts."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            hashes, counts = ngram_hashes(batch["text"], n)
            sorted_hashes = map(
                np.sort, np.split(hashes.view(np.int64), np.cumsum(counts)[:-1])
            )
            ngram_sets = [
                values[np.append(True, values[1:] != values[:-1])]
                for values in sorted_hashes
            ]
            ngram_array = pa.ListArray.from_arrays(
                sizes_to_offsets(list(map(len, ngram_sets))), np.concatenate(ngram_sets)
            )
            yield batch.drop_columns("text").append_column("ngrams", ngram_array)

    candidates, _ = split_by_bloom_filter(
        rows.select("*", _doc_id_struct("doc_id")),
        nodes.select(_doc_id_struct("first_id")),
    )
    # Deduplicate on the join key alone, so that the join does not shuffle the texts again.
    texts = (
        candidates.select("digest", "text")
        .dropDuplicates(["digest"])
        .join(nodes, "digest")
    )
    texts = texts.select("component", "members", "is_large", "node", "copies", "text")
    schema = f"{texts.drop('text').schema.toNullable().toDDL()}, ngrams array<bigint>"
    return store_salted(texts.mapInArrow(hash_texts, schema))


def _replicate_to_tile_pairs(
    nodes: DataFrame, bucket_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each node a ``tile`` and replicate it per ``other`` tile that it shares a bucket with.

    Settled nodes are assigned to odd tiles and replicated only to even ones.
    """
    group_keys = ["component", "settled"]
    tile_counts = nodes.groupBy(group_keys).agg(
        _tile_count(array_size("ngrams"), similarity).alias("tiles")
    )
    tile = 2 * pmod(xxhash64("node"), col("tiles")) + col("settled").cast("int")
    tiled_nodes = materialize(
        join_salted(nodes, tile_counts, group_keys).withColumn("tile", tile)
    )

    # Encode tile sets as bitmaps, so that a large bucket yields one row per node per 64 tiles.
    bucket_tiles = bucket_members.join(tiled_nodes.select("node", "tile"), "node")
    bitmaps = join_salted(
        bucket_tiles, build_bitmaps(bucket_tiles, ["bucket"], "tile"), ["bucket"]
    )
    bitmaps = bitmaps.groupBy("node", "word_no").agg(bit_or("bits").alias("bits"))
    masked_bits = col("bits").bitwiseAND(
        when(col("settled"), EVEN_BITS_MASK).otherwise(-1)
    )
    set_bits = F.filter(
        lit(list(range(WORD_BITS))), lambda bit: getbit(masked_bits, bit) == 1
    )
    other_tile = explode(
        transform(set_bits, lambda bit: col("word_no") * WORD_BITS + bit)
    )
    return tiled_nodes.join(bitmaps, "node").withColumn("other", other_tile)


def _assign_grid_cells(tiled_nodes: DataFrame) -> DataFrame:
    low = least("tile", "other")
    high = greatest("tile", "other")
    return tiled_nodes.select(
        *("component", "node", "tile", "copies", "slack", "ngrams"),
        (shiftright(high * (high + 1), 1) + low).alias("cell"),
        (low == high).alias("at_home"),
    )


def _verify(cells: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count each cell's links not already guaranteed by slack. A pair belongs to only one cell."""
    weight = overlap_weight(similarity.ratio)

    def count_cell_links(cell: pa.Table) -> pa.Table:
        pair_slacks = np.add.outer(*[cell["slack"].to_numpy()] * 2)
        is_similar = (pair_slacks < 0) & (
            pair_slacks
            + weight * _count_pairwise_overlaps(cell["ngrams"].combine_chunks())
            >= 0
        )
        group_ids = cell["node" if cell["at_home"][0].as_py() else "tile"].to_numpy()
        adjacency = is_similar & np.not_equal.outer(group_ids, group_ids)
        nodes = cell["node"].to_numpy()
        has_links = adjacency.any(axis=1)
        link_counts = adjacency @ cell["copies"].to_numpy()
        columns = {
            "node": nodes,
            "links": link_counts,
            "leader": nodes[_label_connected_components(adjacency)],
        }
        return pa.table(columns).filter(has_links)

    # Partition a component's cells round-robin, because hashing would put several in one task.
    num_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = pmod(F.hash("component") + col("cell"), lit(num_partitions)).cast(
        "int"
    )
    partitioned = cells.withColumn("slot", partition_id).repartitionById(
        num_partitions, "slot"
    )
    by_cell = partitioned.groupBy("slot", "component", "cell")
    return by_cell.applyInArrow(
        count_cell_links, "node bigint, links bigint, leader bigint"
    )


def _count_pairwise_overlaps(ngram_sets: pa.ListArray) -> np.ndarray:
    """Return the intersection size of each pair of n-gram sets."""
    ngrams = ngram_sets.flatten().to_numpy()
    order = np.argsort(ngrams)
    set_indices = np.repeat(np.arange(len(ngram_sets)), ngram_sets.value_lengths())[
        order
    ]
    frequencies = find_runs(ngrams[order])[1]
    set_indices = set_indices[np.repeat(frequencies > 1, frequencies)]
    frequencies = frequencies[frequencies > 1]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)
    overlaps = np.zeros((len(ngram_sets), len(ngram_sets)), np.int64)
    for start in range(0, len(frequencies), MATMUL_CHUNK_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + MATMUL_CHUNK_COLUMNS]))
        block = np.zeros(
            (len(ngram_sets), min(MATMUL_CHUNK_COLUMNS, len(frequencies) - start)),
            np.float32,
        )
        block[set_indices[chunk], columns[chunk] - start] = 1
        np.add(overlaps, block @ block.T, out=overlaps, casting="unsafe")
    return overlaps


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
