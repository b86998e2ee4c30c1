"""Near-duplicate clustering within each host, using only built-in Spark functions.

Texts are linked using the same n-grams and threshold as ``jaccard_join``, so near-duplicate removal
would reduce each cluster (``family``) to one document.

1. A text's anchors (LSH bucket keys) are the adjacent pairs among its smallest word n-gram hashes.
   Enough are used for two texts at the threshold to share one with the target recall.
2. Each anchor's hub is its most representative text: the one whose anchors are shared by the most
   other texts, which among edited copies is the original. A text is compared on all n-grams with
   the hubs of its anchors only, so the cost is linear in the cluster size.
3. Each text is assigned to the cluster of the best-ranked hub that meets the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.corpus import bind_once, split_words
from tillhouse.llm.jaccard_join import SimilarityConfig
from tillhouse.llm.skew import join_salted, split_by_bloom_filter, store_salted
from tillhouse.operators.joins import look_up
from tillhouse.sources.scratch import materialize


def anchors_for_recall(similarity: SimilarityConfig) -> int:
    """Return the anchor count for the target recall. Disjoint pairs are two-row MinHash bands."""
    num_bands = math.ceil(
        math.log1p(-similarity.recall) / math.log1p(-(similarity.threshold**2))
    )
    return 2 * num_bands - 1


def find_near_duplicate_clusters(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Map each node with near-duplicates in ``nodes`` to ``family``, its cluster's root node.

    ``texts`` has ``host``, ``text`` and ``node``, a numeric id for that pair, and may contain
    duplicate rows. ``nodes`` is a materialized table with a unique ``node`` and its ``common_size``,
    the number of characters in lines shared by many texts. When anchors are equally representative,
    the text with the larger fraction of those characters ranks first.
    """
    pairs = materialize(_find_candidate_pairs(texts, nodes, similarity))
    paired_nodes = materialize(
        pairs.select(explode(array("node", "hub")).alias("node")).distinct()
    )
    ngram_sets = store_salted(
        _describe(texts, paired_nodes, _ngram_hash_set(similarity.n).alias("ngrams"))
    )
    hubs = look_up(
        ngram_sets, materialize(pairs.select(col("hub").alias("node")).distinct())
    )
    hubs = materialize(hubs.select("node", "ngrams").toDF("hub", "hub_ngrams"))

    p, q = similarity.ratio.as_integer_ratio()
    overlap = array_size(array_intersect("ngrams", "hub_ngrams")).cast("long")
    total_size = array_size("ngrams").cast("long") + array_size("hub_ngrams")
    matches = join_salted(look_up(ngram_sets, pairs), hubs, ["hub"]).where(
        (p + q) * overlap >= p * total_size
    )
    edges = materialize(matches.select("node", "hub", "hub_rank"))
    candidate_hubs = edges.union(edges.select("hub", "hub", "hub_rank"))
    return _resolve_roots(
        candidate_hubs.groupBy("node").agg(min_by("hub", "hub_rank").alias("family"))
    )


def _find_candidate_pairs(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each ``node`` with every ``hub`` of its anchors that passes the size filter."""
    num_anchors, (p, q) = (
        anchors_for_recall(similarity),
        similarity.ratio.as_integer_ratio(),
    )

    def build_sketch(hashes: Column) -> Column:
        positions = sequence(lit(1), least(array_size(hashes), lit(num_anchors)))
        anchors = transform(
            positions, lambda pos: xxhash64("host", F.slice(hashes, pos, 2))
        )
        return struct(
            array_size(hashes).cast("long").alias("size"), anchors.alias("anchors")
        )

    sketch = bind_once(sort_array(_ngram_hash_set(similarity.n)), build_sketch).alias(
        "sketch"
    )
    length = (F.length("text") + 1).alias("length")
    node_anchors = store_salted(_describe(texts, nodes, sketch, length)).select(
        *("node", "salt", "sketch.size"),
        (1 - col("common_size") / col("length")).alias("own_share"),
        explode("sketch.anchors").alias("anchor"),
    )
    shared_anchors = (
        node_anchors.groupBy("anchor")
        .agg((count("*") - 1).alias("others"))
        .where("others > 0")
    )
    outlier_score = -F.sum("others").over(Window.partitionBy("node"))
    rank = struct(outlier_score.alias("oddness"), "own_share", "node", "size").alias(
        "rank"
    )
    ranked = store_salted(
        join_salted(node_anchors, materialize(shared_anchors), ["anchor"]).select(
            "anchor", rank
        )
    )

    hubs = materialize(ranked.groupBy("anchor").agg(F.min("rank").alias("hub_rank")))
    sizes = col("rank.size"), col("hub_rank.size")
    candidates = join_salted(ranked, hubs, ["anchor"]).where(
        q * least(*sizes) >= p * greatest(*sizes)
    )
    pairs = candidates.select(
        "rank.node", col("hub_rank.node").alias("hub"), "hub_rank"
    )
    return pairs.where(col("node") != col("hub")).distinct()


def _describe(texts: DataFrame, nodes: DataFrame, *features: Column) -> DataFrame:
    """Compute ``features`` from the text of each node in ``nodes``, without shuffling the texts."""
    prefiltered, _ = split_by_bloom_filter(texts, nodes.select("node"))
    return look_up(
        prefiltered.select("node", *features).dropDuplicates(["node"]), nodes
    )


def _ngram_hash_set(n: int) -> Column:
    """Return a text's distinct n-gram hashes. A text with fewer than ``n`` words is one n-gram."""

    def hash_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(array_size(words) - n + 1, lit(1)))
        return transform(starts, lambda start: xxhash64(F.slice(words, start, n)))

    hashed_words = transform(split_words(col("text")), lambda word: xxhash64(word))
    return array_distinct(bind_once(hashed_words, hash_ngrams))


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each node's ``family`` to its root by pointer jumping, halving all paths per pass."""
    parents = store_salted(parents.withColumn("moved", col("node") != col("family")))
    while not parents.where("moved").isEmpty():
        grandparents = parents.select(col("node").alias("parent"), "family")
        edges = parents.select("node", col("family").alias("parent"), "salt")
        moved = (col("family") != col("parent")).alias("moved")
        joined = join_salted(edges, grandparents, ["parent"])
        parents = store_salted(joined.select("node", "family", moved))
    return parents.select("node", "family")
