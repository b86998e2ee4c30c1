"""K-means segmentation of members by the distribution of their counts across features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.operators.joins import look_up
from tillhouse.operators.ordering import with_running_totals
from tillhouse.session import run_concurrently
from tillhouse.sources.readers import literal_rows
from tillhouse.sources.scratch import materialize

NUM_RESTARTS = 4
SEGMENT_SCHEMA = "member bigint, total bigint, segment int, distance double"


def segment_by_feature_shares(counts: DataFrame, segments: int, seed: int) -> DataFrame:
    """Cluster members with k-means on the share of their ``count`` in each ``feature``.

    ``counts`` has one row per ``member`` and feature. Returns each member's ``total``, its
    ``segment``, numbered from 1 in order of each segment's lowest member id, and the Euclidean
    ``distance`` from its share vector to the segment centroid. Vectors are sparse, so the cost
    scales with the rows in ``counts`` regardless of the number of features.
    """
    counts = materialize(counts)
    features = counts.select("feature").distinct()
    feature_index = materialize(
        with_running_totals(features, [], ["feature"], {"number": lit(1)})
    )
    if feature_index.isEmpty():
        return literal_rows(counts.sparkSession, [], SEGMENT_SCHEMA)
    clustered = _fit_best_kmeans(
        _build_share_vectors(look_up(counts, feature_index)), segments, seed
    )
    shares = clustered.select("member", "total", "cluster", inline("mix"))
    return _compute_centroid_distances(look_up(shares, _number_segments(clustered)))


def _build_share_vectors(counts: DataFrame) -> DataFrame:
    """Materialize each member's shares as the array ``mix`` and the sparse vector ``features``."""
    entry = struct((col("number") - 1).cast("int").alias("index"), "count")
    members = counts.groupBy(
        "member", col("number_total").cast("int").alias("size")
    ).agg(
        F.sum("count").alias("total"), sort_array(collect_list(entry)).alias("entries")
    )
    indices = col("entries.index")
    shares = transform("entries.count", lambda count: count / col("total"))
    indexed_shares = arrays_zip(indices.alias("index"), shares.alias("share")).alias(
        "mix"
    )
    # Spark has no function to build a sparse vector, but can read one from its underlying struct.
    vector = struct(lit(0), "size", indices, shares).cast(
        VectorUDT.sqlType().toNullable()
    )
    vectors = members.select(
        "member", "total", indexed_shares, vector.alias("features")
    )
    schema = StructType(vectors.schema.fields[:-1]).add("features", VectorUDT())
    return materialize(vectors.sortWithinPartitions("member"), schema)


def _fit_best_kmeans(vectors: DataFrame, segments: int, seed: int) -> DataFrame:
    """Add ``cluster`` from the lowest-cost restart, since one run can end in a local minimum."""
    estimators = (
        KMeans(
            k=segments,
            seed=seed + restart,
            initSteps=3,
            maxIter=50,
            predictionCol="cluster",
        )
        for restart in range(NUM_RESTARTS)
    )
    models = run_concurrently(
        vectors.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)


def _number_segments(clustered: DataFrame) -> DataFrame:
    """Return one row per cluster with its ``segment`` number and its count of ``members``."""
    clusters = clustered.groupBy("cluster").agg(F.min("member"), F.count("*")).collect()
    numbered = enumerate(sorted(clusters, key=lambda row: row[1]), start=1)
    rows = [
        (cluster, segment, member_count)
        for segment, (cluster, _, member_count) in numbered
    ]
    return literal_rows(
        clustered.sparkSession, rows, "cluster int, segment int, members bigint"
    )


def _compute_centroid_distances(shares: DataFrame) -> DataFrame:
    """Compute each member's distance to its segment centroid.

    Centroids are recomputed because the model's cluster centers lag one iteration behind.
    """
    share_sums = shares.groupBy("segment", "index", "members").agg(
        F.sum("share").alias("sum")
    )
    mean = (col("sum") / col("members")).alias("mean")
    centroids = materialize(share_sums.select("segment", "index", mean))
    sum_of_squares = F.sum(col("mean") ** 2)
    deviation = col("share") - col("mean")
    centroid_stats = centroids.groupBy("segment").agg(
        sum_of_squares.alias("squares"), F.count("*").alias("width")
    )
    joined = shares.join(centroids, ["segment", "index"]).join(
        broadcast(centroid_stats), "segment"
    )
    # A feature the member lacks has a share of zero, so it contributes the squared mean.
    missing_squares = when(
        F.count("*") < F.max("width"), F.max("squares") - sum_of_squares
    )
    distance = sqrt(F.sum(deviation * deviation) + greatest(missing_squares, lit(0.0)))
    return joined.groupBy("member", "total", "segment").agg(distance.alias("distance"))
