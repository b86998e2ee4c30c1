"""Roots, depths and subtree sizes in forests defined by parent links.

Both implementations use pointer doubling. After iteration ``k`` each node holds its ancestor
``2**k`` links up, or its root if that is nearer, and its subtree size down to that distance, so the
iteration count is logarithmic in the depth. Depths are contiguous: once an iteration resolves no
new node, every unresolved node leads to a cycle or a missing parent.

Small forests, normally all of them, are processed in batches within tasks, with a single shuffle.
Larger forests are processed with iterative joins and are never collected into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, isnotnull, lit, struct

from tillhouse.functions.money import or_zero
from tillhouse.operators.joins import look_up, materialize_unless_small
from tillhouse.sources.scratch import materialize

MAX_TASK_NODES = 10_000
POSITIONS_SCHEMA = (
    "forest bigint, node bigint, root bigint, depth int, descendants bigint"
)


def compute_tree_positions(
    nodes: DataFrame, max_task_nodes: int = MAX_TASK_NODES
) -> DataFrame:
    """Compute each node's ``root``, ``depth`` and number of ``descendants``.

    ``nodes`` has one row per ``forest`` and ``node``, with the ``parent`` node in the same forest
    or null for a root. All three results are null for a node that never reaches a root.
    """
    nodes = materialize(nodes)
    sizes = nodes.groupBy("forest").count()
    large_forests = materialize_unless_small(
        sizes.where(col("count") > max_task_nodes).select("forest")
    )
    if large_forests.isEmpty():
        return _traverse_in_tasks(nodes)
    # Materialize both subsets so that no later groupBy forces a large forest into one task.
    small_forest_nodes, large_forest_nodes = (
        materialize(look_up(nodes, large_forests, how)) for how in ("anti", "semi")
    )
    return _traverse_in_tasks(small_forest_nodes).unionByName(
        _traverse_with_joins(large_forest_nodes)
    )


def _traverse_in_tasks(nodes: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need to import this module.
    def traverse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            forest = np.repeat(
                batch["forest"].to_numpy(), members.value_lengths().to_numpy()
            )
            node, parent = members.flatten().flatten()
            node, is_root = node.to_numpy(), np.asarray(parent.is_null())
            parent_keys = pd.MultiIndex.from_arrays(
                [forest, parent.fill_null(0).to_numpy()]
            )
            parent_index = pd.MultiIndex.from_arrays([forest, node]).get_indexer(
                parent_keys
            )

            # Nodes are addressed by batch index. A root or orphan is its own ancestor.
            has_parent = ~is_root & (parent_index >= 0)
            ancestor = np.where(has_parent, parent_index, np.arange(len(node)))
            distance, size = has_parent.astype(np.int32), np.ones(len(node), np.int64)
            stride, prev_resolved_count = 1, -1
            while (
                resolved_count := np.count_nonzero(distance < stride)
            ) > prev_resolved_count:
                is_active = distance == stride
                np.add.at(size, ancestor[is_active], size[is_active])
                distance, ancestor = distance + distance[ancestor], ancestor[ancestor]
                stride = 2 * stride
                prev_resolved_count = resolved_count

            is_unrooted = ~is_root[ancestor]
            results = (
                pa.array(values, mask=is_unrooted)
                for values in (node[ancestor], distance, size - 1)
            )
            names = ["forest", "node", "root", "depth", "descendants"]
            yield pa.record_batch([forest, node, *results], names)

    members = collect_list(struct("node", "parent")).alias("members")
    return (
        nodes.groupBy("forest")
        .agg(members)
        .mapInArrow(traverse_batches, POSITIONS_SCHEMA)
    )


def _traverse_with_joins(nodes: DataFrame) -> DataFrame:
    state = nodes.select(
        "forest",
        "node",
        coalesce("parent", "node").alias("ancestor"),
        isnotnull("parent").cast("bigint").alias("distance"),
        lit(1).cast("bigint").alias("size"),
    )
    stride, prev_resolved_count = 1, -1
    while (
        resolved_count := state.where(col("distance") < stride).count()
    ) > prev_resolved_count:
        state = materialize(_jump_pointers(state, stride))
        stride = 2 * stride
        prev_resolved_count = resolved_count
    rooted = state.where(col("distance") < stride).select(
        "forest",
        "node",
        col("ancestor").alias("root"),
        col("distance").cast("int").alias("depth"),
        (col("size") - 1).alias("descendants"),
    )
    return nodes.select("forest", "node").join(rooted, ["forest", "node"], "left")


def _jump_pointers(state: DataFrame, stride: int) -> DataFrame:
    """Point each node to its ancestor's ancestor, dropping nodes whose ancestor is missing."""
    next_hops = state.select(
        "forest",
        col("node").alias("ancestor"),
        struct("ancestor", "distance").alias("onward"),
    )
    size_increments = (
        state.where(col("distance") == stride)
        .groupBy("forest", col("ancestor").alias("node"))
        .agg(F.sum("size").alias("gained"))
    )
    joined = state.join(size_increments, ["forest", "node"], "left").join(
        next_hops, ["forest", "ancestor"]
    )
    return joined.select(
        "forest",
        "node",
        "onward.ancestor",
        (col("distance") + col("onward.distance")).alias("distance"),
        (col("size") + or_zero("gained")).alias("size"),
    )
