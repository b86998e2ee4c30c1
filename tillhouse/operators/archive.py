"""Filter, reprice and upsert the sale lines nested in region objects."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    min_by,
    rank,
    sort_array,
    when,
)

from tillhouse.functions.objects import product_struct
from tillhouse.operators.bitmaps import flag_members
from tillhouse.operators.hot_keys import join_dimension
from tillhouse.operators.joins import look_up, materialize_unless_small
from tillhouse.operators.nesting import (
    LINES_PER_ROW,
    count_lines,
    each_region,
    each_store,
    has_split_rows,
    line_objects,
    nest,
    row_key,
    explode_stores,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize


def filter_lines(
    regions: DataFrame,
    predicate: Callable[[Column], Column],
    lines_per_row: int = LINES_PER_ROW,
) -> DataFrame:
    """Keep the lines that satisfy ``predicate``. Null stores and arrays stay null.

    Unsplit regions are filtered in place. If regions are split across rows, the remaining lines
    are re-nested because their positions change.
    """
    if not has_split_rows(regions):
        return _transform_lines(regions, lambda lines: F.filter(lines, predicate))
    stores = each_store(regions).select("region_id", "store.store_id", "store.s_name")
    lines = (
        line_objects(regions)
        .where(predicate(col("line")))
        .select("region_id", "store_id", "line")
    )
    region_names = each_region(regions).select("region_id", "r_name")
    return nest(region_names, materialize(stores), materialize(lines), lines_per_row)


def _transform_lines(
    regions: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    updated_stores = F.transform(
        "stores", lambda store: store.withField("lines", transform(store["lines"]))
    )
    return regions.withColumn("stores", updated_stores)


def build_price_lists(regions: DataFrame, products: DataFrame) -> DataFrame:
    """Collect the current version of the products embedded in each nested row, sorted by id.

    Ids are deduplicated before the join to ``products``, so neither table has to be small.
    """
    key = row_key(regions)
    product_ids = line_objects(regions).select(*key, "line.prod.product_id").distinct()
    price_list = sort_array(collect_list(product_struct())).alias("price_list")
    return materialize_unless_small(
        look_up(product_ids, products).groupBy(*key).agg(price_list)
    )


def refresh_product_copies(
    regions: DataFrame, price_lists: DataFrame, field: str = "prod"
) -> DataFrame:
    """Set each line's ``field`` to its product from ``price_lists``, or else its embedded copy.

    Rows are updated in place, so lines are not regrouped and all other data is unchanged.
    """
    price_list = col("price_list")

    def refresh_line(line: Column) -> Column:
        product_id = line["prod"]["product_id"]

        # Use binary search because Spark map lookups scan the keys linearly.
        def advance_index(index: Column, step: Column) -> Column:
            can_advance = get(price_list, index + step)["product_id"] <= product_id
            return when(can_advance, index + step).otherwise(index)

        def get_matching_product(index: Column) -> Column:
            candidate = get(price_list, index)
            return when(candidate["product_id"] == product_id, candidate)

        current_product = aggregate(
            "steps", lit(0), advance_index, get_matching_product
        )
        return line.withField(field, coalesce(current_product, line["prod"]))

    powers_of_two = lit([2**exponent for exponent in reversed(range(30))])
    steps = F.filter(powers_of_two, lambda step: step < array_size(price_list))
    joined = regions.join(
        price_lists.withColumn("steps", steps), row_key(regions), "left"
    )
    repriced = _transform_lines(joined, lambda lines: F.transform(lines, refresh_line))
    return repriced.select(regions.columns)


def find_regions_to_merge(
    archive: DataFrame, incoming: DataFrame, incoming_ids: DataFrame
) -> DataFrame:
    """Return the ids of the regions in which ``merge_lines`` would add or remove a line."""
    archived = line_objects(archive).select("region_id", "line.sale_id")
    replaced = flag_members(archived, "sale_id", incoming_ids, "is_replaced").where(
        "is_replaced"
    )
    return materialize(
        replaced.select("region_id").union(incoming.select("region_id")).distinct()
    )


def merge_lines(
    archive: DataFrame,
    incoming: DataFrame,
    incoming_ids: DataFrame,
    current_stores: DataFrame,
    lines_per_row: int = LINES_PER_ROW,
    products: DataFrame | None = None,
) -> DataFrame:
    """Upsert lines into region objects by ``sale_id`` and re-nest the result.

    ``incoming`` has ``region_id``, ``store_id`` and ``line``, and ``incoming_ids`` is the bitmap
    of its sale ids. Archived lines with those ids are removed from every region and store. All
    archived regions and stores are retained with their names, and stores are deduplicated within
    a region. Missing regions and stores are added from ``current_stores``, which has the ids and
    names of both. If ``products`` is given, the archived lines are repriced while flattened.
    """
    store_key = ["region_id", "store_id"]
    archived = line_objects(archive).select(*store_key, "line", "line.sale_id")
    flagged = flag_members(archived, "sale_id", incoming_ids, "is_replaced")
    retained = flagged.where(~col("is_replaced")).select(*store_key, "line")
    if products is not None:
        current_products = products.select(
            "product_id", product_struct().alias("current")
        )
        product_ids = archived.select("line.prod.product_id")
        joined = join_dimension(
            retained.select("*", "line.prod.product_id"),
            current_products,
            "left",
            product_ids,
        )
        repriced_line = col("line").withField("prod", coalesce("current", "line.prod"))
        retained = joined.select(*store_key, repriced_line.alias("line"))

    lines = materialize(retained).unionByName(incoming)
    line_counts = count_lines(lines)
    # Stores of retained lines are already archived, so only incoming lines can have missing stores.
    required = materialize_unless_small(
        current_stores.join(line_counts, store_key, "left_semi")
    )
    archived_stores = explode_stores(archive).select(
        "*", "store.store_id", "store.s_name"
    )
    stores = archived_stores.groupBy(*store_key).agg(
        min_by("s_name", "store_pos").alias("s_name")
    )
    regions = archive.select("region_id", "r_name").distinct()
    levels = _append_missing_rows(
        regions, required, ["region_id"]
    ), _append_missing_rows(stores, required, store_key)
    regions, stores = run_concurrently(archive.sparkSession, materialize, levels)
    return nest(regions, stores, lines, lines_per_row, line_counts)


def _append_missing_rows(
    existing: DataFrame, required: DataFrame, key: list[str]
) -> DataFrame:
    """Append the ``required`` rows whose key is not in ``existing``, scanning each input once."""
    candidates = (
        required.select(*existing.columns).distinct().withColumn("is_new", lit(True))
    )
    combined = existing.withColumn("is_new", lit(False)).unionByName(candidates)
    ranked = combined.withColumn(
        "rank", rank().over(Window.partitionBy(*key).orderBy("is_new"))
    )
    return ranked.where(col("rank") == 1).select(*existing.columns)
