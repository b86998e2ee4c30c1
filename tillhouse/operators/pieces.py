"""Splitting region objects into small chunks and restoring them losslessly.

A chunk holds a contiguous range of one store's lines. If it has no lines, ``shape`` records why,
so that null arrays, empty arrays and null stores are all preserved in a round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    ceil,
    coalesce,
    col,
    explode,
    flatten,
    greatest,
    isnull,
    lit,
    nullifzero,
    sequence,
    struct,
    when,
)

from tillhouse.functions.money import or_zero
from tillhouse.functions.objects import element_count
from tillhouse.operators.nesting import collect_in_order, has_split_rows, explode_stores


def _empty_collection_kind(collection: Column, name: str) -> Column:
    """Label an array as ``null_<name>`` or ``empty_<name>``; return null if it has elements."""
    size = array_size(collection)
    return when(size.isNull(), f"null_{name}").when(size == 0, f"empty_{name}")


def split_into_chunks(regions: DataFrame, chunk_size: int) -> DataFrame:
    """Split each store into chunks of ``chunk_size`` consecutive lines.

    ``store_pos`` and ``piece_no`` are 1-based. A store without lines yields one chunk, as does
    a region without stores, at ``store_pos`` 0. Only a table with split rows needs a shuffle,
    because a chunk may span several of its rows.
    """
    if chunk_size < 1:
        raise ValueError("A piece must hold at least one line")
    regions_with_shape = regions.withColumn(
        "shape", _empty_collection_kind(col("stores"), "stores")
    )
    stores = explode_stores(regions_with_shape, keep_empty=True).select(
        "region_id",
        "r_name",
        or_zero("store_pos").alias("store_pos"),
        or_zero(col("first_line_pos") - 1).alias("before"),
        "store.store_id",
        "store.s_name",
        isnull("store").alias("store_is_null"),
        coalesce(
            "shape", _empty_collection_kind(col("store.lines"), "lines"), lit("lines")
        ).alias("shape"),
        "store.lines",
    )
    offset = col("before")
    num_slots = greatest(element_count(col("lines")), lit(1))
    first_chunk, last_chunk = (
        ceil(line_pos / chunk_size).cast("int")
        for line_pos in (offset + 1, offset + num_slots)
    )
    end = col("piece_no") * chunk_size - offset
    start = greatest(end - chunk_size, lit(0))
    numbered = stores.withColumn("piece_no", explode(sequence(first_chunk, last_chunk)))
    chunks = numbered.withColumn("lines", F.slice("lines", start + 1, end - start))
    columns = [name for name in chunks.columns if name != "before"]
    if has_split_rows(regions):
        lines = flatten(collect_in_order(col("lines"), "before")).alias("lines")
        chunks = chunks.groupBy(*(name for name in columns if name != "lines")).agg(
            lines
        )
    return chunks.select(*columns)


def restore_regions(chunks: DataFrame) -> DataFrame:
    """Reverse ``split_into_chunks`` for regions that each fit in a single row."""
    region_cols = ["region_id", "r_name"]
    per_store = chunks.groupBy(
        *region_cols, "store_pos", "store_id", "s_name", "store_is_null", "shape"
    )
    stores = per_store.agg(
        flatten(collect_in_order(col("lines"), "piece_no")).alias("lines")
    )
    store = when(~col("store_is_null"), struct("store_id", "s_name", "lines"))
    has_stores_array = bool_and(col("shape") != "null_stores")
    elements = stores.withColumn("store_pos", nullifzero("store_pos"))
    return elements.groupBy(*region_cols).agg(
        when(has_stores_array, collect_in_order(store, "store_pos")).alias("stores")
    )
