"""Pack examples into training sequences using vector bin packing.

Each sequence is a bin with three dimensions: tokens, segments and loss tokens. Bins are filled
with the dot-product heuristic (Panigrahy et al., "Heuristics for vector bin packing", 2011), which
picks the example whose demand vector has the largest dot product with the remaining capacity.
Examples are partitioned into bounded pools. Each pool is packed by a single task that receives
only the example sizes, not their contents.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    crc32,
    element_at,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.corpus import unpack_row, whole_row
from tillhouse.llm.tokens import Vocabulary, group_into_pools, tokenize_into_chunks
from tillhouse.operators.joins import look_up
from tillhouse.operators.ordering import with_running_totals
from tillhouse.sources.scratch import materialize

TOKEN_ID_BYTES = 4
EXAMPLES_PER_POOL = 2_048
# Approximate maximum number of sequences from one conversation collected into a single row.
STRETCH_SEQUENCES = 64


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 2_048
    segments: int = 64
    loss_tokens: int = 2_048


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_examples: int = EXAMPLES_PER_POOL,
) -> DataFrame:
    """Assign each example a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    An example is identified by ``row_no`` and ``start`` and has ``length`` tokens, of which
    ``loss_tokens`` contribute to the loss. Null sizes count as 0. Other columns are joined back
    after packing unless their names collide with an output column. Ties are broken by ``row_no``
    and ``start``. An example that exceeds a limit on its own raises an error, and empty input
    returns an empty DataFrame.
    """
    sizes = (
        zeroifnull(name).cast("long").alias(name) for name in ("length", "loss_tokens")
    )
    example_id = monotonically_increasing_id().alias("example_no")
    indexed = examples.select(whole_row(), example_id, "row_no", "start", *sizes)
    materialized = materialize(indexed, compression="zstd")
    num_pools = max(math.ceil(materialized.count() / pool_examples), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("row_no", "start", "example_no")]
        )
        demands = np.stack(
            [pool["length"], np.ones(len(pool), np.int64), pool["loss_tokens"]]
        )
        bins, offsets = dot_product_packing(demands, np.array(astuple(limits)))
        assignments = {
            "sequence_id": bins * num_pools + pool["pool"][0].as_py(),
            "offset": offsets,
        }
        return pa.table({"example_no": pool["example_no"]} | assignments)

    schema = "example_no bigint, sequence_id bigint, offset bigint"
    assignments = materialize(
        group_into_pools(materialized.drop("doc"), num_pools).applyInArrow(
            pack_pool, schema
        )
    )
    packed = look_up(materialized.select("example_no", "doc"), assignments)
    return unpack_row(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits = SequenceLimits(),
    keep_ids: bool = True,
) -> DataFrame:
    """Chunk plain documents with ``tokenize_into_chunks`` and pack them, with loss on every token.

    Each chunk also gets an ``ids_crc32`` checksum. If ``keep_ids`` is false, the token ids are
    dropped and only the checksum remains. Null or empty text produces one token, long text spans
    several sequences, and duplicate rows are packed separately. Document ids may be null, other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    chunks = tokenize_into_chunks(
        docs, vocabulary, min(limits.tokens, limits.loss_tokens)
    )
    examples = chunks.withColumns(
        {"loss_tokens": col("length"), "ids_crc32": crc32("ids")}
    )
    return pack_examples(examples if keep_ids else examples.drop("ids"), limits)


def pack_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits = SequenceLimits(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Pack instruction data (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are concatenated in order, each terminated by the end token. A conversation is split only
    before a token that would exceed a limit and, if it is long enough, about once every
    ``STRETCH_SEQUENCES`` sequences. Each example has its token ``ids`` and a ``loss_mask`` with one
    byte per token, set to 1 in turns whose role is ``loss_role``.

    Rows with a null ``conv_id`` form one conversation, null turns sort first, and null text is
    treated as empty. Tied turns are ordered by role, and duplicate rows are retained. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    capacity = min(limits.tokens, limits.loss_tokens)
    texts = turns.select(struct("conv_id", "turn", "role").alias("turn"), "text")
    chunks = materialize(
        tokenize_into_chunks(texts, vocabulary, capacity, key="turn"),
        compression="zstd",
    )
    order = ["turn", "row_no", "start"]
    length = col("length")
    with_offsets = with_running_totals(
        chunks.select("*", "turn.conv_id"), ["conv_id"], order, {"end": length}
    )

    start_offset = col("end") - length
    has_loss = col("turn.role").eqNullSafe(loss_role)
    part = struct(
        start_offset.alias("start"),
        "length",
        has_loss.cast("long").alias("bears_loss"),
        "ids",
        unhex(repeat(when(has_loss, "01").otherwise("00"), length)).alias("loss_mask"),
    )
    buckets = with_offsets.groupBy(
        "conv_id", floor(start_offset / (STRETCH_SEQUENCES * limits.tokens))
    )
    concatenated = buckets.agg(sort_array(collect_list(part)).alias("parts")).select(
        "conv_id",
        col("parts")[0]["start"].alias("begin"),
        _example_boundaries(col("parts"), limits).alias("cuts"),
        *(
            _concat_binary(col(f"parts.{name}")).alias(name)
            for name in ("ids", "loss_mask")
        ),
    )
    relative_start = col("start") - col("begin")
    examples = concatenated.select("*", inline("cuts")).select(
        *(
            "conv_id",
            xxhash64("conv_id").alias("row_no"),
            "start",
            "length",
            "loss_tokens",
        ),
        substring(
            "ids", relative_start * TOKEN_ID_BYTES + 1, length * TOKEN_ID_BYTES
        ).alias("ids"),
        substring("loss_mask", relative_start + 1, length).alias("loss_mask"),
    )
    return pack_examples(examples, limits).drop("row_no")


def _example_boundaries(parts: Column, limits: SequenceLimits) -> Column:
    """Greedily merge parts into the longest examples allowed. Assumes no part exceeds a limit."""

    def make_example(*values: Column) -> Column:
        names = ("start", "length", "loss_tokens")
        return struct(
            *(value.cast("long").alias(name) for value, name in zip(values, names))
        )

    def append_part(examples: Column, part: Column) -> Column:
        last = element_at(examples, -1)
        has_loss = part["bears_loss"]
        loss_capacity = when(has_loss == 1, limits.loss_tokens - last["loss_tokens"])
        fit_length = least(
            part["length"], limits.tokens - last["length"], loss_capacity
        )
        overflow = part["length"] - fit_length
        loss_tokens = last["loss_tokens"] + fit_length * has_loss
        extended = make_example(last["start"], last["length"] + fit_length, loss_tokens)
        next_example = make_example(
            part["start"] + fit_length, overflow, overflow * has_loss
        )
        tail = when(overflow > 0, array(extended, next_example)).otherwise(
            array(extended)
        )
        return concat(F.slice(examples, 1, array_size(examples) - 1), tail)

    return aggregate(
        parts, array(make_example(parts[0]["start"], lit(0), lit(0))), append_part
    )


def _concat_binary(values: Column) -> Column:
    """Concatenate binary values via hex, since Spark can only join strings in linear time."""
    return unhex(array_join(transform(values, lambda value: F.hex(value)), ""))


def dot_product_packing(
    demands: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items (one per column) and return each item's bin and offset in the first dimension."""
    if (demands > limits[:, None]).any() or (demands < 0).any():
        raise ValueError(f"An example does not fit the limits {limits.tolist()}")
    normalised = demands / limits[:, None]
    # Large items score highest, which can leave too many small ones for the last bins. Unless the
    # result is near optimal, retry with less weight on magnitude and more on direction.
    packings = []
    for damping in (0, 0.75, 1):
        vectors = normalised / np.linalg.norm(normalised, axis=0) ** damping
        packings.append(_fill_bins(demands, limits, vectors))
        if packings[-1][0].max() <= 1.02 * normalised.sum(axis=1).max():
            break
    return min(packings, key=lambda packing: packing[0].max())


def _fill_bins(
    demands: np.ndarray, limits: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fill bins in turn, picking items by largest dot product with the normalised free capacity."""
    scores = vectors / limits[:, None]
    bins, offsets = np.full((2, demands.shape[1]), -1)
    bin_id = 0
    while len(candidates := np.flatnonzero(bins < 0)):
        remaining = limits.copy()
        while len(candidates):
            item = candidates[np.argmax(remaining @ scores.take(candidates, axis=1))]
            bins[item], offsets[item] = bin_id, limits[0] - remaining[0]
            remaining -= demands[:, item]
            fits = (demands.take(candidates, axis=1) <= remaining[:, None]).all(axis=0)
            candidates = candidates[fits & (candidates != item)]
        bin_id += 1
    return bins, offsets
