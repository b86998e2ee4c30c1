"""Connected components by randomized graph contraction.

Each iteration maps every node to a representative, the lowest-hash node it is known to be
connected to, and merges nodes with the same representative. With a new hash per iteration,
considering only direct neighbors shrinks any graph, including long chains, by a constant factor
on average (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). This
implementation considers all nodes reachable within a chunk of edges, which saves iterations.
Chunks are bounded in size and their candidates are combined by aggregation, so high-degree nodes
are not a bottleneck.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import look_up, materialize_unless_small
from tillhouse.sources.scratch import materialize

ARROW_BATCHES_PER_CHUNK = 50


def group_by_shared_values(
    df: DataFrame, key: str, match_cols: Sequence[str]
) -> DataFrame:
    """Assign each ``key`` a ``component`` shared by all rows transitively linked by equal values.

    Values are compared within each of ``match_cols``, and nulls never match. Rows that share a
    value are linked to their lowest key rather than pairwise, so the edge count stays linear.
    """
    unpivoted = df.unpivot(key, list(match_cols), "column", "value").dropna()
    links = unpivoted.select(struct("column", "value").alias("link"), key)
    link_stats = links.groupBy("link").agg(
        F.min(key).alias("first"), count("*").alias("size")
    )
    matches = look_up(
        links, materialize_unless_small(link_stats.where(col("size") > 1))
    )
    edges = matches.select(col(key).alias("src"), col("first").alias("dst"))

    labels = find_connected_components(edges).toDF(key, "component")
    labeled = look_up(df.select(key), labels, "left")
    return labeled.withColumn("component", coalesce("component", key))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``src``, ``dst``) to its ``component``'s representative."""
    contractions = []
    edges = materialize(edges)
    while not contractions or not edges.isEmpty():
        representatives = materialize(
            _select_representatives(edges, salt=len(contractions))
        )
        contractions.append(representatives)
        contracted = _relabel(
            _relabel(edges, "src", representatives), "dst", representatives
        )
        endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias(
            "dst"
        )
        edges = materialize(
            contracted.where(col("src") != col("dst")).select(*endpoints).distinct()
        )

    labels = contractions.pop()
    for representatives in reversed(contractions):
        labels = materialize(_relabel(representatives, "component", labels))
    return labels


def _select_representatives(edges: DataFrame, salt: int) -> DataFrame:
    def find_local_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, ARROW_BATCHES_PER_CHUNK)):
            src, dst, *hashes = (
                column.to_numpy() for column in pa.Table.from_batches(chunk)
            )
            nodes, first_index, endpoints = np.unique(
                np.r_[src, dst], return_index=True, return_inverse=True
            )
            # Renumber nodes in hash order so each component's lowest index is its representative.
            hash_order = np.argsort(np.concatenate(hashes)[first_index])
            nodes = nodes[hash_order]
            endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)

            parent = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                endpoints = parent[endpoints]
            yield pa.record_batch({"node": nodes, "leader": nodes[parent]})

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(salt), node_col).alias(f"{node_col}_rank")

    hashed_edges = edges.select("src", "dst", hash_node("src"), hash_node("dst"))
    candidates = hashed_edges.mapInArrow(
        find_local_representatives, "node bigint, leader bigint"
    )
    return candidates.groupBy("node").agg(
        min_by("leader", hash_node("leader")).alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabeled nodes unchanged."""
    labeled = look_up(df, labels.toDF(column, "label"), "left")
    return labeled.withColumn(column, coalesce("label", column)).select(*df.columns)
