"""Store segmentation and segment-based assortment recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
)

from tillhouse.jobs import job
from tillhouse.operators.clustering import segment_by_feature_shares
from tillhouse.operators.dimensional import Star
from tillhouse.operators.hot_keys import join_dimension, salted_join
from tillhouse.operators.joins import look_up
from tillhouse.operators.ordering import with_running_totals
from tillhouse.operators.recommending import find_lowest_unused_ranks
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DIM_PRODUCT, DIM_STORE

NUM_SEGMENTS = 4
SEED = 42
CHAIN_WIDE_SEGMENT = 0


def _compute_store_segments(star: Star, num_segments: int, seed: int) -> DataFrame:
    line_counts = star.totals(
        ["store_id", "category_name"], {"count": count("*")}
    ).dropna()
    matched_counts = look_up(
        line_counts, star.table(DIM_STORE).select("store_id"), "left_semi"
    )
    segmented = segment_by_feature_shares(
        matched_counts.toDF("member", "feature", "count"), num_segments, seed
    )
    return segmented.toDF("store_id", "line_count", "segment", "distance")


@job
def store_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = NUM_SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster stores into segments by the share of their sale lines in each category.

    ``distance`` is the distance from a store's category mix to its segment's centroid.
    """
    return _compute_store_segments(Star.read(spark, data_dir), segments, seed)


def _rank_products(assortments: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank products (zero-based) by how many stores sell them, per segment and chain-wide."""
    peer_groups = explode(array_distinct(array("segment", lit(CHAIN_WIDE_SEGMENT))))
    popularity = (
        assortments.withColumn("segment", peer_groups)
        .groupBy("segment", "product_id")
        .agg(count("*").alias("peer_stores"), F.sum("lines").alias("lines"))
    )
    order_by = [desc("peer_stores"), desc("lines"), "product_id"]
    ranked = with_running_totals(popularity, ["segment"], order_by, {"place": lit(1)})
    segment_sizes = stores.withColumn("segment", peer_groups).groupBy("segment").count()
    return ranked.join(broadcast(segment_sizes), "segment").select(
        "segment",
        (col("place") - 1).alias("rank"),
        "product_id",
        "peer_stores",
        (col("peer_stores") / col("count")).alias("peer_share"),
    )


@job
def assortment_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 10,
    segments: int = NUM_SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Recommend to each store the top ``size`` products that its peers sell and it does not.

    Peers are the stores in the same category-mix segment. A store with no usable sales history is
    assigned to segment 0 and falls back to the chain-wide ranking. ``peer_stores`` is the number
    of peers that sell the product, and ``peer_share`` is their fraction of the segment. Stores are
    never cross joined with each other or with products, so cost scales with the number of sales.
    """
    star = Star.read(spark, data_dir)
    products = star.table(DIM_PRODUCT).select(
        "product_id", "product_name", "category_name"
    )
    segmented = _compute_store_segments(star, segments, seed).select(
        "store_id", "segment"
    )
    all_stores = star.table(DIM_STORE).select("store_id")
    stores = materialize(
        look_up(all_stores, segmented, "left").fillna(CHAIN_WIDE_SEGMENT, "segment")
    )

    line_counts = materialize(
        star.totals(["store_id", "product_id"], {"lines": count("*")})
    )
    matched_counts = join_dimension(line_counts, products.select("product_id"))
    assortments = materialize(join_dimension(matched_counts, stores, like=line_counts))
    ranking = materialize(look_up(_rank_products(assortments, stores), products))
    ranks = ranking.select("segment", "product_id", "rank")
    used_ranks = salted_join(assortments, ranks, ["segment", "product_id"])
    # Most stores in a segment lack the same few products, so the join on rank is skewed.
    recommendations = materialize(find_lowest_unused_ranks(stores, used_ranks, size))
    return salted_join(recommendations, ranking, ["segment", "rank"]).select(
        "store_id", "place", *products.columns, "segment", "peer_stores", "peer_share"
    )
