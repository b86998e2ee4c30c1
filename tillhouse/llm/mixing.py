"""Resample sources to target weights with the cube method (Deville and Tillé, 2004).

All documents in a source have the same expected number of copies. The integer part is always
included, and the fractional part is an inclusion probability. The flight phase updates these
probabilities by a random walk that preserves the source's expected word and document counts, until
almost all are 0 or 1. Large sources are processed in bounded blocks, and the few undecided
documents of each block are merged for another round. The landing phase resolves the remainder by
exhaustive search over all roundings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    create_map,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.corpus import (
    WORD_PATTERN,
    document_key,
    null_to_empty,
    unpack_row,
    whole_row,
)
from tillhouse.llm.skew import join_salted, split_by_bloom_filter, store_salted
from tillhouse.operators.joins import union_all
from tillhouse.operators.ordering import with_running_totals
from tillhouse.sources.scratch import materialize

Weights = Sequence[float] | Mapping[str, float]

LANDING_PHASE_UNITS = 16


def plan_mix(
    docs: DataFrame,
    weights: Weights = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 0,
    block_units: int = 4_096,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in a mix the same size as the corpus.

    A sequence of ``weights`` is assigned round-robin to the sources in code point order, nulls
    last. A mapping assigns weights by source name and defaults to 0. Each source's ``target`` is
    capped at ``max_repeats`` times its ``source_size``, and the excess is redistributed to the
    other sources by weight. Returns these columns along with ``doc_id``, ``size`` in words,
    ``taken`` (size times copies) and the join ``key`` used by ``apply_mix``.

    The result is deterministic for given rows and seed, regardless of row order or partitioning.
    Documents are never split, so a source with a few long documents may only approximate its
    target. Null text has size 0, and sources of size 0 are not sampled. A null source is treated
    as its own source. Duplicate rows are sampled separately, other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    if block_units < 2 * LANDING_PHASE_UNITS:
        raise ValueError(
            f"A block must hold at least {2 * LANDING_PHASE_UNITS} documents"
        )
    size = regexp_count(null_to_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    units = materialize(
        docs.select(_document_source_key(), struct("source").alias("stratum"), size)
    )
    random_order = [xxhash64("key", lit(seed)), "key"]
    ranked = store_salted(
        with_running_totals(units, ["stratum"], random_order, {"place": lit(1)})
    )
    sources = units.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    targets = materialize(
        _compute_source_targets(materialize(sources), weights, max_repeats)
    )

    expected_copies = least(
        zeroifnull(try_divide("target", "source_size")), lit(max_repeats)
    )
    pending = join_salted(ranked, targets, ["stratum"]).select(
        *("key", "stratum", "size", "source_size", "target", "place"),
        floor(expected_copies).alias("certain"),
        (expected_copies - floor(expected_copies)).alias("chance"),
        floor((col("place") - 1) / block_units).alias("block"),
        floor((col("place_total") - 1) / block_units).alias("last_block"),
    )
    copies = col("certain") + col("chance").cast("long")
    return _run_cube_sampling(pending, seed, block_units // LANDING_PHASE_UNITS).select(
        *("key.doc_id", "size", "source_size", "target"),
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row, unchanged, by the number of copies that ``plan_mix`` assigned to it.

    Rows with the same id, text and source are treated as interchangeable.
    """
    copy_counts = store_salted(plan.select("key", "copies"))
    per_key = copy_counts.groupBy("key").agg(
        F.sum("copies").alias("copies"), count("*").alias("rows")
    )
    duplicate_keys = per_key.where(col("rows") > 1).select("key")
    duplicates, unique = split_by_bloom_filter(
        docs.select(whole_row(), _document_source_key()), duplicate_keys
    )
    candidates, _ = split_by_bloom_filter(
        unique, copy_counts.where(col("copies") > 0).select("key")
    )
    sampled = union_all(
        df.select("doc", explode(array_repeat(lit(0), col("copies").cast("int"))))
        for df in (
            candidates.join(per_key, "key"),
            join_salted(copy_counts, duplicates.dropDuplicates(["key"]), ["key"]),
        )
    )
    return unpack_row(sampled)


def _document_source_key() -> Column:
    return document_key().withField("source", col("source")).alias("key")


def _compute_source_targets(
    sources: DataFrame, weights: Weights, max_repeats: int
) -> DataFrame:
    """Allocate the corpus size across sources by weight, using water-filling to respect caps."""
    if min(weights.values() if isinstance(weights, Mapping) else weights) < 0:
        raise ValueError("Weights cannot be negative")
    if isinstance(weights, Mapping):
        by_name = create_map(*(lit(item) for pair in weights.items() for item in pair))
        weight = zeroifnull(try_element_at(by_name, col("stratum.source")))
    else:
        by_name = [isnull("stratum.source"), "stratum"]
        sources = with_running_totals(sources, [], by_name, {"turn": lit(1)})
        weight = get(lit(list(weights)), ((col("turn") - 1) % len(weights)).cast("int"))
    weight = weight.cast("double")
    cap = col("source_size") * max_repeats
    weighted = sources.select("stratum", "source_size", weight.alias("weight"))

    # Sources reach their caps in order of cap / weight. Assuming that exactly the sources before a
    # given one are capped yields a lower bound on the level. One bound is exact, so take the max.
    weight = col("weight")
    capacity = when(weight > 0, cap).otherwise(0)
    sums = {"sizes": col("source_size"), "rooms": capacity, "weights": weight}
    cumulative = with_running_totals(
        weighted, [], [try_divide(cap, weight), "stratum"], sums
    )
    remaining_words = col("sizes_total") - col("rooms") + capacity
    remaining_weight = col("weights_total") - col("weights") + weight
    (level,) = (
        cumulative.where(weight > 0)
        .agg(F.max(remaining_words / remaining_weight))
        .first()
    )
    target = least(cap, weight * (level or 0)).alias("target")
    return weighted.select("stratum", "source_size", target)


def _run_cube_sampling(pending: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Sample per block, merging ``fan_in`` blocks each round, until all probabilities are 0 or 1."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        sizes = block["size"].to_numpy().astype(float)
        rng = np.random.default_rng(block["seed"][0].as_py() % 2**64)
        probs = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
        if block["last_block"][0].as_py() == 0:
            probs = run_landing_phase(probs, sizes)
        return block.set_column(
            block.schema.get_field_index("chance"), "chance", [probs]
        )

    decided = []
    is_decided = col("chance").isin(0.0, 1.0)
    merged_block_ids = {
        name: floor(col(name) / fan_in) for name in ("block", "last_block")
    }
    while not decided or not pending.isEmpty():
        block_seed = xxhash64("stratum", "block", lit(seed), lit(len(decided)))
        seeded = pending.withColumn("seed", block_seed)
        blocks = seeded.groupBy("stratum", "block")
        updated = materialize(
            blocks.applyInArrow(sample_block, seeded.schema.toNullable())
        )
        decided.append(updated.where(is_decided))
        pending = updated.where(~is_decided).withColumns(merged_block_ids)
    return union_all(decided)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve all but at most ``LANDING_PHASE_UNITS`` inclusion probabilities to 0 or 1.

    Preserves the word total, the document total and each unit's expected value. These two totals
    leave a triple of units one degree of freedom. Many triples are updated at once, each until one
    of its units reaches 0 or 1. This tends to leave the largest and smallest units undecided, so
    the first few units are reserved to give the landing phase some typical sizes.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero(probs % 1)) > LANDING_PHASE_UNITS:
        eligible = undecided[LANDING_PHASE_UNITS // 2 :]
        num_triples = min(len(eligible) // 3, len(undecided) - LANDING_PHASE_UNITS)
        triples = rng.permutation(eligible)[: 3 * num_triples].reshape(3, -1)
        current, size = probs[triples], sizes[triples]
        direction = np.roll(size, 1, axis=0) - np.roll(size, -1, axis=0)
        direction[:, ~direction.any(axis=0)] = [[1], [-1], [0]]
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / abs(direction)
            ).min(axis=0)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / abs(direction)
            ).min(axis=0)
        steps = np.where(
            rng.random(num_triples) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + steps * direction
        probs[triples] = np.where(
            abs(updated - updated.round()) < 1e-9, abs(updated.round()), updated
        )
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities to minimise error, favouring word over document totals."""
    undecided = np.flatnonzero(probs % 1)
    errors = np.zeros((2, 1))
    for unit in undecided:
        contribution = np.array([[sizes[unit]], [sizes.mean() / 50 + 1e-3]])
        errors = np.hstack([errors, errors + contribution]) - contribution * probs[unit]
    best_mask = np.argmin((errors**2).sum(axis=0))
    probs = probs.copy()
    probs[undecided] = best_mask >> np.arange(len(undecided)) & 1
    return probs
