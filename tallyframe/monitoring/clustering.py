"""Cluster high-cardinality segments by profile similarity, so they can be monitored as groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import column
from tallyframe.storage import ObservedCounts, materialize, new_checkpoint_path


def segment_shares(
    df: DataFrame, segment_column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return each non-null segment's row count ``n`` and the fraction matching each condition."""
    return (
        df.filter(column(segment_column).isNotNull())
        .groupBy(column(segment_column))
        .agg(
            F.count("*").alias("n"),
            *(
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )


def cluster_segments(
    segments_df: DataFrame, features: Sequence[str], clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster_id`` and the ``squared_distance`` to that cluster's centroid.

    All segments have equal weight. Small segments often have identical features, so the model is
    fitted on deduplicated feature vectors, each weighted by its segment count.
    """
    metrics = ObservedCounts(segments=F.count("*"))
    segments_df = materialize(
        metrics.watch(segments_df),
        new_checkpoint_path(segments_df.sparkSession, "segments"),
    )
    centroids = [[0.0] * len(features)]
    if metrics["segments"]:
        points_df = segments_df.groupBy(*features).count()
        points_df = points_df.select(
            array_to_vector(F.array(*features)).alias("features"), "count"
        )
        model = KMeans(k=clusters, weightCol="count", maxIter=100, seed=seed).fit(
            points_df
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    candidates = [
        F.struct(
            _squared_distance(features, centroid), F.lit(cluster_id).alias("cluster_id")
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    assigned_df = segments_df.withColumn(
        "cluster_id", F.array_min(F.array(*candidates))["cluster_id"]
    )
    means_df = assigned_df.groupBy("cluster_id").agg(
        F.array(*map(F.avg, features)).alias("_mean")
    )
    cluster_mean = [F.col("_mean")[i] for i in range(len(features))]
    # The means have one row per cluster, so they are always small enough to broadcast.
    return assigned_df.join(F.broadcast(means_df), "cluster_id").select(
        *segments_df.columns,
        "cluster_id",
        _squared_distance(features, cluster_mean).alias("squared_distance"),
    )


def _squared_distance(
    features: Sequence[str], point: Sequence[Column | float]
) -> Column:
    return sum((F.col(name) - value) ** 2 for name, value in zip(features, point))
