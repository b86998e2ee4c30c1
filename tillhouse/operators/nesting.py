"""Conversion between flat rows and nested region > store > line objects.

A region can hold a large share of all sales, too much for a single row or task. ``nest`` therefore
splits a region across as many rows as needed. Each row is a region object with the usual schema and
a contiguous range of the region's lines. The readers here accept both split and unsplit tables, and
return positions relative to the whole region and the whole store.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    call_function,
    col,
    collect_list,
    greatest,
    inline,
    inline_outer,
    isnull,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.functions.money import or_zero
from tillhouse.operators.joins import (
    join_null_safe,
    look_up,
    materialize_unless_small,
    union_all,
)
from tillhouse.operators.ordering import with_running_totals
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import PART_COLUMNS, PART_NO

LINES_PER_ROW = 20_000
# Maximum number of a store's lines sorted as one array, unless a single chunk is larger.
LINES_PER_SORT = 10_000
LINES_PER_TASK = 500_000


def row_key(rows: DataFrame) -> list[str]:
    """Return the columns identifying a nested table's row, in that table or one derived from it."""
    return [name for name in ("region_id", PART_NO) if name in rows.columns]


def has_split_rows(regions: DataFrame) -> bool:
    """Return whether a nested table may split a region or store across multiple rows."""
    return PART_NO in regions.columns


def each_region(regions: DataFrame) -> DataFrame:
    """Return one row per region, keeping the first part of a split region."""
    return regions.where(col(PART_NO) == 1) if has_split_rows(regions) else regions


def each_store(regions: DataFrame) -> DataFrame:
    """Return one ``explode_stores`` row per store, keeping the first part of a split store."""
    return explode_stores(regions).where(col("first_line_pos") == 1)


def explode_stores(regions: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``stores`` into one row per ``store``, with ``store_pos`` and ``first_line_pos``.

    Both positions are 1-based. With ``keep_empty``, a region without stores yields a row of nulls.
    """
    explode = posexplode_outer if keep_empty else posexplode
    stores = regions.select("*", explode("stores").alias("offset", "store"))
    position_cols = {"store_pos": col("offset") + 1, "first_line_pos": lit(1)}
    if has_split_rows(regions):
        # Zip the arrays to avoid copying the whole positions array to every exploded store.
        pairs = explode(arrays_zip("stores", "positions")).alias("offset", "pair")
        stores = regions.select("*", pairs).withColumn("store", col("pair.stores"))
        position_cols = {
            name: col("pair.positions")[name].cast("int") for name in position_cols
        }
    return stores.withColumns(position_cols).drop(
        "stores", "offset", "pair", *PART_COLUMNS[1:]
    )


def line_objects(regions: DataFrame) -> DataFrame:
    """Explode every store's ``lines`` into one row per ``line``, with a 1-based ``line_pos``.

    The store's other fields become columns. Parents without lines are dropped.
    """
    stores = explode_stores(regions).select("*", "store.*").drop("store")
    lines = stores.select("*", posexplode("lines").alias("line_pos", "line"))
    line_pos = col("first_line_pos") + col("line_pos")
    return lines.withColumn("line_pos", line_pos).drop("lines", "first_line_pos")


def collect_in_order(element: Column, position_col: str) -> Column:
    """Aggregate elements into an array ordered by ``position_col``.

    Null elements are kept. Rows with a null position are skipped, so a group with only such rows
    yields an empty array.
    """
    entry = when(
        col(position_col).isNotNull(), struct(position_col, element.alias("element"))
    )
    return sort_array(collect_list(entry))["element"]


def count_lines(lines: DataFrame) -> DataFrame:
    """Materialize the ``line_count`` of each store present in ``lines``, the input to ``nest``."""
    store_key = [name for name in lines.columns if name != "line"]
    return materialize(lines.groupBy(*store_key).agg(F.count("*").alias("line_count")))


def nest(
    regions: DataFrame,
    stores: DataFrame,
    lines: DataFrame,
    lines_per_row: int = LINES_PER_ROW,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Build region objects with stores in ``store_id`` order and lines in ``sale_id`` order.

    ``regions`` has ``region_id`` and ``r_name``; ``stores`` has ``region_id``, ``store_id`` and
    ``s_name``; ``lines`` has the struct ``line`` and the key columns of its store.
    Orphaned children are dropped, and parents without children get empty arrays.
    ``lines`` is read more than once, so it should be cheap to compute or materialized. Pass a
    precomputed ``count_lines`` result as ``sizes`` to reuse it.

    No row holds more than ``lines_per_row`` lines or stores. A region's rows are numbered by
    ``part_no`` and carry its total ``store_count``. For each element of ``stores``, ``positions``
    gives its ``store_pos`` in the region, the store's total ``line_count`` and the
    ``first_line_pos`` of the lines in this row.
    """
    if lines_per_row < 1:
        raise ValueError("A row must hold at least one line")
    # Half a row, because a row holds all chunks that start within the same chunk-sized range.
    chunk_size = (lines_per_row + 1) // 2
    store_key = [name for name in lines.columns if name != "line"]
    sizes = count_lines(lines) if sizes is None else sizes
    joined_stores = join_null_safe(look_up(stores, regions), sizes, store_key, "left")
    stores_with_counts = materialize(joined_stores.fillna(0, "line_count"))

    (line_count,) = sizes.agg(or_zero(F.sum("line_count"))).first()
    tasks = math.ceil(line_count / LINES_PER_TASK)
    chunks = _collect_line_chunks(
        lines, sizes, _with_store_offsets(stores_with_counts), chunk_size, tasks
    )
    # Use a union instead of an outer join, whose child side Spark cannot split for a skewed region.
    empty_regions = look_up(regions, stores.select("region_id").distinct(), "left_anti")
    start_offset = or_zero(col("slots_before") + col("first_line_pos") - 1)
    element = struct(
        struct("store_id", "s_name", "lines").alias("stores"),
        struct("store_pos", "line_count", "first_line_pos").alias("positions"),
    )
    part_no = call_function("div", start_offset, lit(chunk_size)) + 1
    combined = union_all([chunks, empty_regions]).fillna(0, "store_count")
    group_cols = ["region_id", PART_NO, "r_name", "store_count"]
    return (
        _repartition_and_group(combined.withColumn(PART_NO, part_no), group_cols, tasks)
        .agg(collect_in_order(element, "store_pos").alias("held"))
        .select(
            "region_id",
            PART_NO,
            "r_name",
            "held.stores",
            "store_count",
            "held.positions",
        )
    )


def _repartition_and_group(rows: DataFrame, keys: list[str], tasks: int) -> GroupedData:
    """Repartition and group by ``keys``, using ``tasks`` partitions if above the session default.

    Map-side collection would not shrink the shuffle, yet would sort and spill each task's input.
    """
    exceeds_default = tasks > int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        rows.repartition(tasks, *keys) if exceeds_default else rows.repartition(*keys)
    ).groupBy(*keys)


def _collect_line_chunks(
    lines: DataFrame, sizes: DataFrame, stores: DataFrame, chunk_size: int, tasks: int
) -> DataFrame:
    """Return one row per sorted chunk of each store's ``lines``, with its ``first_line_pos``.

    Lines are collected in batches of whole chunks, and most stores fit in one batch. Store rows
    reach each of their batches in the same shuffle, so no join has to reshuffle the lines.
    """
    key = [name for name in lines.columns if name != "line"]
    batch_size = chunk_size * max(LINES_PER_SORT // chunk_size, 1)
    store_headers = stores.select(
        *key,
        struct(*(name for name in stores.columns if name not in key)).alias("store"),
        F.explode(_chunk_offsets(col("line_count"), batch_size)).alias("before"),
    )
    batch_rows = union_all(
        [_with_batch_offsets(lines, sizes, key, batch_size), store_headers]
    )
    # Wrap in a struct because collect_list skips nulls. The leading ID keeps most comparisons cheap.
    entry = when(isnull("store"), struct("line.sale_id", "line"))
    batches = _repartition_and_group(batch_rows, [*key, "before"], tasks).agg(
        collect_list("store").alias("stores"),
        sort_array(collect_list(entry))["line"].alias("batch"),
    )
    num_lines = array_size("batch")

    def build_chunk(offset: Column) -> Column:
        chunk = F.slice("batch", offset + 1, least(num_lines, lit(chunk_size)))
        return struct(
            (col("before") + offset + 1).alias("first_line_pos"), chunk.alias("lines")
        )

    chunks = transform(_chunk_offsets(num_lines, chunk_size), build_chunk)
    return batches.select("*", inline("stores")).select(*stores.columns, inline(chunks))


def _chunk_offsets(count: Column, step: int) -> Column:
    """Return the 0-based offset of each chunk of ``step`` elements; one chunk if ``count`` is 0."""
    return sequence(lit(0), greatest(count - 1, lit(0)), lit(step))


def _with_batch_offsets(
    lines: DataFrame, sizes: DataFrame, key: list[str], length: int
) -> DataFrame:
    """Add ``before``, the offset of each line's batch within its store.

    Lines only need to be numbered for stores that span more than one batch.
    """
    zero_offset_lines = lines.withColumn("before", lit(0).cast("bigint"))
    large_stores = materialize_unless_small(sizes.where(col("line_count") > length))
    if large_stores.isEmpty():
        return zero_offset_lines
    # Materialize because numbering reads its input twice, first to sample partition boundaries.
    large_store_lines = materialize(join_null_safe(lines, large_stores, key, "semi"))
    numbered = with_running_totals(
        large_store_lines, key, ["line"], {"line_pos": lit(1)}
    )
    offset = col("line_pos") - 1
    batched_lines = numbered.select(
        *lines.columns, (offset - offset % length).alias("before")
    )
    return join_null_safe(zero_offset_lines, large_stores, key, "anti").unionByName(
        batched_lines
    )


def _with_store_offsets(stores: DataFrame) -> DataFrame:
    """Add each store's position and slot offset in its region; an empty store takes one slot."""
    slots = greatest("line_count", lit(1))
    weights = {"store_pos": lit(1), "slots": slots}
    return with_running_totals(stores, ["region_id"], ["store_id"], weights).select(
        *stores.columns,
        "store_pos",
        col("store_pos_total").alias("store_count"),
        (col("slots") - slots).alias("slots_before"),
    )


def line_field_paths() -> list[str]:
    """Return the field paths of the ``line`` struct, including those of its embedded product."""
    line_fields = ("sale_id", "qty", "sale_date")
    product_fields = ("product_id", "p_name", "unit_price")
    return [
        *(f"line.{name}" for name in line_fields),
        *(f"line.prod.{name}" for name in product_fields),
    ]


def flatten_nested(nested: DataFrame) -> DataFrame:
    """Flatten the output of ``nest`` into one row per line, empty store and empty region."""
    region_cols = ["region_id", "r_name", "store_count"]
    elements = nested.select(
        *region_cols, inline_outer(arrays_zip("stores", "positions"))
    )
    stores = elements.select(*region_cols, "stores.*", "positions.*")
    lines = stores.select("*", posexplode_outer("lines").alias("offset", "line"))
    line_pos = (col("first_line_pos") + col("offset")).alias("line_pos")
    store_cols = ["store_pos", "store_id", "s_name", "line_count"]
    return lines.select(*region_cols, *store_cols, line_pos, *line_field_paths())
